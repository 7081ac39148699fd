"""Competition payloads -> star-schema rows and standings snapshots.

Arrays of a payload (matches, teams, squads, standings blocks) are exploded with ``inline``;
each landed row keeps the payload position so that "later wins" is deterministic across
files and within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.functions.dates import parse_date, parse_utc, season_label
from pitchside.functions.text import strip_ws
from pitchside.operators.feed import MATCH_COLUMNS, latest_by
from pitchside.operators.players import with_helpers
from pitchside.operators.standings import SNAPSHOT_COLUMNS

DEFAULT_COMPETITION_ID = 1


def payload_matches(payloads: DataFrame) -> DataFrame:
    """Matches of competition payloads in the match-fact shape (both team ids required, 0 is none).

    Of several versions of a match the one of the latest extraction counts.
    """
    m = payloads.selectExpr(
        f"coalesce(competition.id, {DEFAULT_COMPETITION_ID}) AS competition_id", "season", "source_file",
        f"{parse_utc('extracted_at_utc')} AS extracted", "posexplode(matches) AS (pos, m)",
    ).where("m.homeTeam.id <> 0 AND m.awayTeam.id <> 0 AND m.id IS NOT NULL")
    rows = m.selectExpr("*", f"{parse_utc('m.utcDate')} AS _kickoff")
    out = rows.selectExpr(
        "m.id AS match_id",
        "CAST(competition_id AS INT) AS competition_id",
        "CAST(season AS INT) AS season_start",
        f"{season_label('season')} AS season",
        "CAST(_kickoff AS DATE) AS match_date",
        "_kickoff AS kickoff_utc",
        "m.status AS status",
        "m.matchday AS matchday",
        f"upper({strip_ws('m.stage')}) AS stage",
        "m.`group` AS group_name",
        "m.homeTeam.id AS home_team_id",
        "m.homeTeam.name AS home_team_name",
        "m.awayTeam.id AS away_team_id",
        "m.awayTeam.name AS away_team_name",
        "m.score.fullTime.home AS home_score",
        "m.score.fullTime.away AS away_score",
        "extracted",
        "source_file",
        "pos",
    )
    return latest_by(out, ["match_id"], ["extracted", "source_file", "pos"], MATCH_COLUMNS[1:]).select(*MATCH_COLUMNS)


def payload_competitions(payloads: DataFrame) -> DataFrame:
    """Competitions of the payloads, each with its newest name and country."""
    rows = payloads.where("competition.id IS NOT NULL").selectExpr(
        "competition.id AS competition_id", f"{parse_utc('extracted_at_utc')} AS extracted", "source_file",
        "competition.name AS competition_name", "competition_code AS code", "competition.area.name AS country",
    )
    return latest_by(rows, ["competition_id"], ["extracted", "source_file"], ["competition_name", "code", "country"])


def payload_teams(payloads: DataFrame) -> DataFrame:
    """Teams of competition payloads; squad-list teams only fill ids the teams array lacks."""
    listed = payloads.selectExpr("source_file", "posexplode(teams) AS (pos, t)", "0 AS prio")
    squads = payloads.selectExpr("source_file", "posexplode(squads_by_team) AS (pos, s)", "1 AS prio").selectExpr(
        "source_file", "pos", "s.team AS t", "prio"
    )
    rows = listed.unionByName(squads).where("t.id IS NOT NULL").selectExpr(
        "t.id AS team_id", "-prio AS prio", "source_file", "pos",
        f"{strip_ws('t.name')} AS team_name", "t.shortName AS short_name", "t.tla AS tla",
        "t.area.name AS country", "t.crest AS crest_url",
    )
    payload = ["team_name", "short_name", "tla", "country", "crest_url"]
    return latest_by(rows, ["team_id"], ["prio", "source_file", "pos"], payload)


def payload_players(payloads: DataFrame) -> DataFrame:
    """Squad players of competition payloads (last listed wins)."""
    squads = payloads.selectExpr("source_file", "posexplode(squads_by_team) AS (spos, s)")
    rows = squads.selectExpr("source_file", "spos", "s.team.id AS team_id", "posexplode(s.squad) AS (ppos, p)").where(
        "p.id IS NOT NULL"
    ).selectExpr(
        "p.id AS player_id", "source_file", "spos", "ppos", f"{strip_ws('p.name')} AS full_name",
        "p.position AS position", "p.nationality AS nationality", f"{parse_date('p.dateOfBirth')} AS birth_date", "team_id",
    )
    payload = ["full_name", "position", "nationality", "birth_date", "team_id"]
    return latest_by(rows, ["player_id"], ["source_file", "spos", "ppos"], payload)


def standings_from_payload(payloads: DataFrame) -> DataFrame:
    """TOTAL standings blocks copied into snapshot rows (team id 0 skipped).

    The matchday is the season's current matchday, else the payload's standings matchday;
    snapshot_ts is the payload's extraction time.
    """
    blocks = payloads.selectExpr(
        f"coalesce(competition.id, {DEFAULT_COMPETITION_ID}) AS competition_id", "season",
        "coalesce(standings.season.currentMatchday, standings_matchday) AS matchday",
        f"{parse_utc('extracted_at_utc')} AS snapshot_ts", "explode(standings.standings) AS b",
    ).where("b.type = 'TOTAL'")
    rows = blocks.selectExpr("*", "explode(b.table) AS r").where("r.team.id IS NOT NULL AND r.team.id <> 0")
    return rows.selectExpr(
        "CAST(competition_id AS INT) AS competition_id",
        "CAST(season AS INT) AS season_start",
        "matchday",
        "r.team.id AS team_id",
        "r.team.name AS team_name",
        "r.position AS position",
        "r.points AS points",
        "r.playedGames AS played_games",
        "r.won AS won",
        "r.draw AS draw",
        "r.lost AS lost",
        "r.goalsFor AS goals_for",
        "r.goalsAgainst AS goals_against",
        "r.goalDifference AS goal_difference",
        "snapshot_ts",
    ).select(*SNAPSHOT_COLUMNS)


def newest_standings(payloads: DataFrame) -> DataFrame:
    """``standings_from_payload`` with one row per competition season, matchday and team, of the newest extraction."""
    rows = standings_from_payload(payloads).where("matchday IS NOT NULL")
    keys = ["competition_id", "season_start", "matchday", "team_id"]
    payload = [c for c in rows.columns if c not in keys]
    return latest_by(rows, keys, ["snapshot_ts", *[c for c in payload if c != "snapshot_ts"]], payload).select(*rows.columns)


PAYLOAD_SEASONS_SQL = f"""
WITH landed AS (
    SELECT coalesce(competition.id, {DEFAULT_COMPETITION_ID}) AS competition_id, season AS season_start, source_file,
           $utc(extracted_at_utc) AS extracted, teams, matches
    FROM {{payloads}}
), games AS (
    SELECT competition_id, season_start, source_file, extracted, posexplode(matches) AS (pos, m) FROM landed
), items AS (
    SELECT competition_id, season_start, 'payload' AS kind, 0L AS id, '' AS day, NULL AS version FROM landed
    UNION ALL
    SELECT competition_id, season_start, 'team', explode(teams.id), '', NULL FROM landed
    UNION ALL
    SELECT competition_id, season_start, 'team', explode(array(m.homeTeam.id, m.awayTeam.id)), '', NULL FROM games
    UNION ALL
    SELECT competition_id, season_start, 'date', 0L, left(m.utcDate, 10), NULL FROM games
    UNION ALL
    SELECT competition_id, season_start, 'match', m.id, '',
           struct(extracted, source_file, pos, coalesce(m.status = 'FINISHED', false) AS finished,
                  coalesce(m.score.fullTime.home, 0) + coalesce(m.score.fullTime.away, 0) AS goals)
    FROM games WHERE m.homeTeam.id <> 0 AND m.awayTeam.id <> 0
), known AS (
    SELECT competition_id, season_start, kind, count(*) AS n, max(version) AS newest
    FROM items WHERE id IS NOT NULL AND day IS NOT NULL
    GROUP BY competition_id, season_start, kind, id, day
), tables AS (
    SELECT competition_id, season_start, count(*) AS standings_rows FROM {{standings}} GROUP BY ALL
), seasons AS (
    SELECT competition_id, season_start,
           sum(n) FILTER (WHERE kind = 'payload') AS payloads,
           count_if(kind = 'team') AS teams,
           count_if(kind = 'date') AS match_dates,
           count_if(kind = 'match') AS matches,
           count_if(newest.finished) AS finished,
           coalesce(sum(newest.goals) FILTER (WHERE newest.finished), 0L) AS goals
    FROM known GROUP BY competition_id, season_start
)
SELECT s.*, coalesce(t.standings_rows, 0L) AS standings_rows FROM seasons s LEFT JOIN tables t USING (competition_id, season_start)
"""


def payload_seasons(payloads: DataFrame, standings: DataFrame) -> DataFrame:
    """What the payloads hold of each competition season: teams, dates, matches, goals and table rows.

    Everything but ``payloads`` counts once however often it was landed.
    """
    query = with_helpers(PAYLOAD_SEASONS_SQL, {"utc": parse_utc})
    return payloads.sparkSession.sql(query, payloads=payloads, standings=standings)
