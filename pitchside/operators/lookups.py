"""Point lookups in bulk form: the requested ids arrive as a DataFrame and are joined.

A dashboard asks about one match or one team; the same operators take a DataFrame of ids so
that one job answers any number of requests with joins instead of per-id queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_detail(match_list: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Rows of the match list for the requested match ids."""
    return match_list.join(match_ids.select("match_id").distinct(), "match_id", "left_semi")


def match_picker(match_list: DataFrame, limit: int = 50) -> DataFrame:
    """The newest matches (by date, then id), as offered in a match picker."""
    return match_list.orderBy(F.col("match_date").desc_nulls_last(), F.col("match_id").desc()).limit(limit)


def match_player_stats(lines: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Player lines of the requested matches, most minutes first within a match."""
    rows = lines.join(match_ids.select("match_id").distinct(), "match_id", "left_semi")
    return rows.orderBy("match_id", F.col("minutes").desc(), "player_id")


def club_trajectory(history: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Final position and points of the requested teams season by season."""
    rows = history.join(team_ids.select("team_id").distinct(), "team_id", "left_semi")
    return rows.select("team_id", "competition_id", "season_start", "position", "points").orderBy("team_id", "season_start")


def alias_ids(alias_groups: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Every alias id of the requested teams' clubs (team_id, alias_id)."""
    pairs = alias_groups.select(F.explode("alias_ids").alias("team_id"), "alias_ids")
    asked = pairs.join(team_ids.select("team_id").distinct(), "team_id")
    return asked.select("team_id", F.explode("alias_ids").alias("alias_id"))


def home_away_long(split: DataFrame) -> DataFrame:
    """Home/away split in long form (one row per team, season, venue and measure) for charts."""
    keys = ["team_id", "competition_id", "season_start", "venue"]
    measures = ["points_per_match", "goals_for_per_match", "goals_against_per_match"]
    return split.unpivot(keys, measures, "measure", "value")


def top_per_group(df: DataFrame, group: list[str], order: list, n: int) -> DataFrame:
    """The first n rows of each group in ``order`` (a per-group limit, then the sort)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
