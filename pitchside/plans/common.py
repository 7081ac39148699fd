"""Shared inputs of the jobs: landed tables read from a root folder, and the current matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators.feed import land_match_feed
from pitchside.operators.sides import team_match_sides
from pitchside.session import ensure_compiled, ensure_utc
from pitchside.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    ensure_compiled(spark)
    return read_table(spark, root, name)


def staged(df: DataFrame, path: str) -> DataFrame:
    """``df`` written under ``path`` and read from there, so that its work is done once for all that use it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_matches(spark: SparkSession, root: str) -> DataFrame:
    """The current match fact landed from the API feed."""
    return land_match_feed(table(spark, root, "match_feed"))


def sides(spark: SparkSession, root: str) -> DataFrame:
    """HOME and AWAY team rows of every current match."""
    return team_match_sides(current_matches(spark, root))


# DuckDB SQL of the current matches (newest landed version of each match), used as the first
# common table expression of the SQL statements that check the league jobs.
CURRENT_MATCHES_CTE = r"""
WITH landed AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY extracted_at DESC, feed_file DESC) AS rn
    FROM match_feed
    WHERE home_team.id IS NOT NULL AND away_team.id IS NOT NULL
), parsed AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(utc_date), '^\d{4}-\d\d-\d\d') THEN try_cast(trim(utc_date) AS TIMESTAMP) END AS kickoff_utc
    FROM landed WHERE rn = 1
), current_matches AS (
    SELECT
        match_id,
        competition_id,
        CAST(COALESCE(season, CASE WHEN month(kickoff_utc) >= 7 THEN year(kickoff_utc) ELSE year(kickoff_utc) - 1 END) AS INTEGER) AS season_start,
        CAST(kickoff_utc AS DATE) AS match_date,
        kickoff_utc,
        status,
        matchday,
        upper(trim(stage)) AS stage,
        group_name,
        home_team.id AS home_team_id,
        home_team.name AS home_team_name,
        away_team.id AS away_team_id,
        away_team.name AS away_team_name,
        CASE WHEN score.full_time.home >= 0 THEN score.full_time.home END AS home_score,
        CASE WHEN score.full_time.away >= 0 THEN score.full_time.away END AS away_score
    FROM parsed
), team_sides AS (
    SELECT match_id, 'HOME' AS venue, home_team_id AS team_id, home_team_name AS team_name, away_team_id AS opponent_id,
           away_team_name AS opponent_name, competition_id, season_start, match_date, kickoff_utc, status,
           home_score AS goals_for, away_score AS goals_against
    FROM current_matches
    UNION ALL
    SELECT match_id, 'AWAY', away_team_id, away_team_name, home_team_id, home_team_name, competition_id, season_start,
           match_date, kickoff_utc, status, away_score, home_score
    FROM current_matches
), sides AS (
    SELECT *,
        CASE WHEN status = 'FINISHED' AND goals_for IS NOT NULL AND goals_against IS NOT NULL THEN
            CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END END AS result,
        CASE WHEN status = 'FINISHED' AND goals_for IS NOT NULL AND goals_against IS NOT NULL THEN
            CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END END AS points
    FROM team_sides
)
"""
