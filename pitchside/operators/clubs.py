"""One team id per club across match logs and the API feed.

The API has its own team ids; match logs have ids made from the club's name.  Rows of both are one
club when their names are equal but for accents, case and white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import name_key
from pitchside.operators.feed import TEAM_ATTRIBUTES, latest_by
from pitchside.operators.matchlogs import log_matches_as_fact

MERGED_COLUMNS = (
    "match_id source competition_id season_start match_date status home_team_id away_team_id home_score away_score"
).split()


def matches_by_id(voted: DataFrame, competitions: DataFrame) -> DataFrame:
    """Voted match-log matches in the match-fact shape; of keys with the same id the greatest counts."""
    rest = [c for c in voted.columns if c != "match_id"]
    return log_matches_as_fact(latest_by(voted, ["match_id"], ["match_key"], rest), competitions)


def team_rows(dim_team: DataFrame, log_matches: DataFrame) -> DataFrame:
    """Teams of both sources: ``source`` (API or CSV), team_id and attributes; match logs know names alone."""
    sides = [f"named_struct('team_id', {side}_team_id, 'team_name', {side}_team_name)" for side in ("home", "away")]
    named = log_matches.selectExpr("'CSV' AS source", f"inline(array({', '.join(sides)}))")
    from_logs = named.groupBy("source", "team_id").agg(F.min("team_name").alias("team_name"))
    return dim_team.selectExpr("'API' AS source", "*").unionByName(from_logs, allowMissingColumns=True)


def canonical_ids(teams: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``source``, ``team_id`` and the ``canonical_team_id`` of the club.

    The id that is stored under the club's name counts; else that of a row with a crest, a country, a
    short name (in this order), then the smallest.  A team without a name stands alone.
    """
    keyed = teams.selectExpr("*", f"nullif({name_key('team_name')}, '') AS club")
    candidates = keyed.selectExpr("club", "1 AS fresh", "team_id", "crest_url", "country", "short_name")
    if stored is not None:
        known = stored.selectExpr(f"nullif({name_key('team_name')}, '') AS club", "0 AS fresh", "team_id", "crest_url", "country", "short_name")
        candidates = candidates.unionByName(known)
    rank = "struct(fresh, crest_url IS NULL, country IS NULL, short_name IS NULL, team_id)"
    best = candidates.where("club IS NOT NULL").groupBy("club").agg(F.expr(f"min({rank}).team_id AS best_id"))
    return keyed.join(best, "club", "left").selectExpr("source", "team_id", "coalesce(best_id, team_id) AS canonical_team_id")


def canonical_teams(teams: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per canonical id: each attribute from the API where it has one, else from the match logs."""
    rows = teams.join(ids, ["source", "team_id"])
    best = [F.expr(f"min_by({c}, struct(source, team_id <> canonical_team_id, team_id)) FILTER (WHERE {c} IS NOT NULL)").alias(c) for c in TEAM_ATTRIBUTES]
    return rows.groupBy(F.col("canonical_team_id").alias("team_id")).agg(*best)


def merged_matches(api: DataFrame, logs: DataFrame) -> DataFrame:
    """Matches of both sources with their ``source``; where both have an id, the API's row counts."""
    only_logs = logs.join(api.select("match_id"), "match_id", "left_anti")
    return api.selectExpr("'API' AS source", "*").unionByName(only_logs.selectExpr("'CSV' AS source", "*"))
