"""Landing the API match feed and building the star-schema dimensions.

A match lands several times (schedule, result, late correction); the newest landed version
is the current one.  "Newest version per key" is computed with an aggregate (``max`` of a
struct whose leading fields are the ordering keys) rather than a ``row_number`` window: the
aggregate combines map-side, so a key that lands millions of times never gathers its rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import micros, parse_date, parse_utc, season_label, season_start_of
from pitchside.functions.text import strip_ws

MATCH_COLUMNS = (
    "match_id competition_id season_start season match_date kickoff_utc status matchday stage group_name "
    "home_team_id home_team_name away_team_id away_team_name home_score away_score"
).split()


def latest_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str], smallest: bool = False) -> DataFrame:
    """One row per key: the row whose ``order`` tuple (SQL expressions) is greatest.

    Implemented as a hash aggregate of ``max(struct(order..., payload...))`` so that partial
    aggregation runs before the shuffle and hot keys cost no more than cold ones.  With
    ``smallest`` the least tuple wins instead.
    """
    parts = [f"'_o{i}', {o}" for i, o in enumerate(order)] + [f"'{c}', `{c}`" for c in payload]
    fn = "min" if smallest else "max"
    agg = F.expr(f"{fn}(named_struct({', '.join(parts)})) AS _v")
    return df.groupBy(*keys).agg(agg).select(*keys, *[F.col(f"_v.`{c}`").alias(c) for c in payload])


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be landed because a team id is missing."""
    return feed.where("home_team.id IS NULL OR away_team.id IS NULL")


def current_match_versions(feed: DataFrame) -> DataFrame:
    """The current landed row of every match (raw feed columns, team structs kept)."""
    valid = feed.where("home_team.id IS NOT NULL AND away_team.id IS NOT NULL")
    payload = [c for c in feed.columns if c != "match_id"]
    return latest_by(valid, ["match_id"], ["extracted_at", "feed_file"], payload)


def land_match_feed(feed: DataFrame) -> DataFrame:
    """Current match fact: one row per match, newest landed version, parsed kickoff and season."""
    return project_matches(current_match_versions(feed))


def project_matches(versions: DataFrame) -> DataFrame:
    """Match-fact columns from current feed rows (kickoff parsed, season derived)."""
    parsed = versions.selectExpr("*", f"{parse_utc('utc_date')} AS _kickoff")
    return parsed.selectExpr(
        "CAST(match_id AS BIGINT) AS match_id",
        "CAST(competition_id AS INT) AS competition_id",
        f"CAST(coalesce(season, {season_start_of('CAST(_kickoff AS DATE)')}) AS INT) AS season_start",
        "CAST(_kickoff AS DATE) AS match_date",
        "_kickoff AS kickoff_utc",
        "status",
        "CAST(matchday AS INT) AS matchday",
        f"upper({strip_ws('stage')}) AS stage",
        "group_name",
        "home_team.id AS home_team_id",
        "home_team.name AS home_team_name",
        "away_team.id AS away_team_id",
        "away_team.name AS away_team_name",
        "CAST(CASE WHEN score.full_time.home >= 0 THEN score.full_time.home END AS INT) AS home_score",
        "CAST(CASE WHEN score.full_time.away >= 0 THEN score.full_time.away END AS INT) AS away_score",
    ).selectExpr(*MATCH_COLUMNS[:3], f"{season_label('season_start')} AS season", *MATCH_COLUMNS[4:])


def unreadable_kickoffs(feed: DataFrame) -> DataFrame:
    """Landed rows whose kickoff text cannot be read as an ISO-8601 timestamp."""
    return feed.where(f"{parse_utc('utc_date')} IS NULL").select("feed_file", "match_id", "utc_date")


TEAM_ATTRIBUTES = ("team_name", "short_name", "tla", "country", "crest_url")


def build_dim_team(teams: DataFrame, feed: DataFrame) -> DataFrame:
    """Team dimension: per attribute, the non-null value of the newest source row.

    Sources are the registry rows (time = last_updated) and every team struct in the feed
    (time = extracted_at).  Ties go to the registry row, then to the smallest value.
    """
    registry = teams.selectExpr(
        "CAST(team_id AS BIGINT) AS team_id",
        f"{micros('last_updated')} AS t",
        "0 AS src",
        "name AS team_name",
        "short_name",
        "tla",
        "area_name AS country",
        "crest_url",
    )
    from_feed = feed.selectExpr(f"{micros('extracted_at')} AS t", "explode(array(home_team, away_team)) AS tm").where(
        "tm.id IS NOT NULL"
    ).selectExpr(
        "tm.id AS team_id",
        "t",
        "1 AS src",
        "tm.name AS team_name",
        "tm.short_name AS short_name",
        "tm.tla AS tla",
        "CAST(NULL AS STRING) AS country",
        "tm.crest AS crest_url",
    )
    rows = registry.unionByName(from_feed)
    aggs = [
        F.expr(f"min(CASE WHEN {a} IS NOT NULL THEN named_struct('t', -t, 's', src, 'v', {a}) END) AS {a}")
        for a in TEAM_ATTRIBUTES
    ]
    picked = rows.groupBy("team_id").agg(*aggs)
    return picked.selectExpr(
        "team_id", f"{strip_ws('team_name.v')} AS team_name", *[f"{a}.v AS {a}" for a in TEAM_ATTRIBUTES[1:]]
    )


def team_source_times(teams: DataFrame, feed: DataFrame) -> DataFrame:
    """Latest time any source row of a team id was landed (registry or feed)."""
    registry = teams.selectExpr("CAST(team_id AS BIGINT) AS team_id", "CAST(last_updated AS TIMESTAMP) AS t")
    from_feed = feed.selectExpr("CAST(extracted_at AS TIMESTAMP) AS t", "explode(array(home_team, away_team)) AS tm").where(
        "tm.id IS NOT NULL"
    ).selectExpr("tm.id AS team_id", "t")
    return registry.unionByName(from_feed).groupBy("team_id").agg(F.max("t").alias("latest_time"))


def build_dim_player(squads: DataFrame) -> DataFrame:
    """Player dimension: each player's newest squad row (extracted_at, season, team_id)."""
    rows = squads.where("player_id IS NOT NULL")
    latest = latest_by(
        rows,
        ["player_id"],
        ["extracted_at", "season", "team_id"],
        ["name", "position", "nationality", "date_of_birth", "team_id"],
    )
    return latest.selectExpr(
        "CAST(player_id AS BIGINT) AS player_id",
        f"{strip_ws('name')} AS full_name",
        "position",
        "nationality",
        f"{parse_date('date_of_birth')} AS birth_date",
        "CAST(team_id AS BIGINT) AS team_id",
    )


def build_dim_competition(competitions: DataFrame) -> DataFrame:
    """Competition dimension with the continental flag (cups are continental)."""
    return competitions.selectExpr(
        "CAST(competition_id AS INT) AS competition_id",
        "name AS competition_name",
        "code",
        "area_name AS country",
        "kind = 'CUP' AS is_european",
    )


def build_dim_date(matches: DataFrame) -> DataFrame:
    """Date dimension over every match date, scheduled fixtures included."""
    dates = matches.selectExpr("match_date AS date_id").where("date_id IS NOT NULL").distinct()
    return dates.selectExpr("date_id", "year(date_id) AS year", "month(date_id) AS month", "day(date_id) AS day")
