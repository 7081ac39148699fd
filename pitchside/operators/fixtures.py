"""Star-schema rows from fixture payloads; of several versions of a row the latest extraction counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.functions.dates import parse_date, parse_utc, season_label, season_start_of
from pitchside.functions.text import strip_ws
from pitchside.operators.feed import MATCH_COLUMNS, TEAM_ATTRIBUTES, latest_by
from pitchside.operators.standings import SNAPSHOT_COLUMNS

VERSION = ["extracted", "source_file", "pos"]
MOST_MINUTES = 130


def fixtures(payloads: DataFrame) -> DataFrame:
    """One row per fixture of every payload: the fixture as ``f`` and what tells its version."""
    rows = payloads.selectExpr("source_file", "season", "country", f"{parse_utc('extracted_at_utc')} AS extracted", "posexplode(fixtures) AS (pos, f)")
    return rows.where("f.match_id <> 0")


def fixture_matches(rows: DataFrame) -> DataFrame:
    """Matches in the match-fact shape; a score that is missing stays unknown."""
    dated = rows.selectExpr("*", f"{parse_utc('f.kickoff_utc')} AS kickoff_utc", f"{parse_date('f.date')} AS day")
    dated = dated.selectExpr("*", "coalesce(day, CAST(kickoff_utc AS DATE)) AS match_date")
    dated = dated.selectExpr("*", f"CAST(coalesce(season, {season_start_of('match_date')}) AS INT) AS season_start")
    sides = [f"f.{side}_team.{column} AS {side}_{column}" for side in ("home", "away") for column in ("team_id", "team_name")]
    matches = dated.selectExpr(
        *VERSION, "f.match_id", "f.competition_id", "season_start", f"{season_label('season_start')} AS season", "match_date", "kickoff_utc",
        "f.status", "f.matchday", f"upper({strip_ws('f.stage')}) AS stage", "f.group_name", *sides,
        "f.score.home AS home_score", "f.score.away AS away_score",
    )
    return latest_by(matches, ["match_id"], VERSION, MATCH_COLUMNS[1:]).select(*MATCH_COLUMNS)


def fixture_teams(rows: DataFrame) -> DataFrame:
    """Both teams of every fixture."""
    teams = rows.selectExpr(*VERSION, "explode(array(f.home_team, f.away_team)) AS t").where("t.team_id <> 0")
    named = teams.selectExpr(*VERSION, "t.*", "CAST(NULL AS STRING) AS tla")
    return latest_by(named, ["team_id"], VERSION, list(TEAM_ATTRIBUTES))


def player_stats(rows: DataFrame) -> DataFrame:
    """One row per player and fixture: ``player`` and ``stats`` as they came."""
    return rows.selectExpr(*VERSION, "f.match_id", "inline(f.player_stats)").where("player.player_id <> 0")


def fixture_players(payloads: DataFrame, stats: DataFrame) -> DataFrame:
    """Players of the squads and of the statistics; in the same payload the statistics count."""
    squads = payloads.selectExpr("source_file", f"{parse_utc('extracted_at_utc')} AS extracted", "posexplode(squad_players) AS (pos, player)")
    both = squads.selectExpr(*VERSION, "0 AS played", "player.*").unionByName(stats.selectExpr(*VERSION, "1 AS played", "player.*"))
    typed = both.where("player_id <> 0").withColumnRenamed("birth_date", "born").selectExpr("*", f"{parse_date('born')} AS birth_date")
    payload = ["full_name", "position", "nationality", "birth_date", "team_id"]
    return latest_by(typed, ["player_id"], ["extracted", "source_file", "played", "pos"], payload)


def valid_minutes(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statistics whose minutes can be true, and the others."""
    possible = f"coalesce(stats.minutes, 0) BETWEEN 0 AND {MOST_MINUTES}"
    return stats.where(possible), stats.where(f"NOT {possible}")


def fixture_lines(stats: DataFrame) -> DataFrame:
    """Player-match lines; missing figures are 0 and a pass accuracy in percent becomes a share."""
    counts = ["minutes", "goals", "assists", "shots", "passes"]
    share = "if(stats.pass_accuracy > 1, stats.pass_accuracy / 100, stats.pass_accuracy)"
    lines = stats.selectExpr(
        *VERSION, "match_id", "player.player_id", *[f"greatest(coalesce(stats.{c}, 0), 0) AS {c}" for c in counts],
        f"coalesce(least(greatest({share}, 0D), 1D), 0D) AS pass_accuracy",
    )
    return latest_by(lines, ["match_id", "player_id"], VERSION, [*counts, "pass_accuracy"])


def fixture_standings(payloads: DataFrame) -> DataFrame:
    """The payloads' tables as standings snapshots."""
    rows = payloads.selectExpr(
        "source_file", "standings.competition_id", "season AS season_start", "standings.matchday",
        f"{parse_utc('extracted_at_utc')} AS snapshot_ts", "inline(standings.`table`)",
    ).where("team_id <> 0 AND competition_id IS NOT NULL AND matchday IS NOT NULL")
    keys = ["competition_id", "season_start", "matchday", "team_id"]
    return latest_by(rows, keys, ["snapshot_ts", "source_file"], [c for c in SNAPSHOT_COLUMNS if c not in keys]).select(*SNAPSHOT_COLUMNS)
