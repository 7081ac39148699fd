"""Every version of a match with its period of validity.

Feed rows are reduced to one state per match and extraction.  States that follow each other unchanged are one
version; all states are kept, because a file that arrives late may put another one between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_utc
from pitchside.operators.feed import latest_by
from pitchside.sinks.tables import VersionedTable

STATE = ["kickoff_utc", "status", "matchday", "home_score", "away_score"]


def match_states(feed: DataFrame) -> DataFrame:
    """What each extraction said about each match; of several files of one extraction the greatest name counts."""
    landed = feed.where("home_team.id IS NOT NULL AND away_team.id IS NOT NULL").selectExpr(
        "CAST(match_id AS BIGINT) AS match_id",
        "CAST(extracted_at AS TIMESTAMP) AS extracted_at",
        "feed_file",
        f"{parse_utc('utc_date')} AS kickoff_utc",
        "status",
        "CAST(matchday AS INT) AS matchday",
        "CAST(CASE WHEN score.full_time.home >= 0 THEN score.full_time.home END AS INT) AS home_score",
        "CAST(CASE WHEN score.full_time.away >= 0 THEN score.full_time.away END AS INT) AS away_score",
    )
    return newest_states(landed)


def newest_states(states: DataFrame) -> DataFrame:
    return latest_by(states, ["match_id", "extracted_at"], ["feed_file"], ["feed_file", *STATE])


def match_versions(states: DataFrame) -> DataFrame:
    """Versions with ``valid_from``, ``valid_to`` (null for the last) and whether a finished score was corrected."""
    in_time = Window.partitionBy("match_id").orderBy("extracted_at")
    state = F.struct(*STATE)
    changed = states.withColumn("before", F.lag(state).over(in_time)).where(~F.col("before").eqNullSafe(state))
    both_finished = (F.col("status") == "FINISHED") & (F.col("before.status") == "FINISHED")
    same_score = F.col("before.home_score").eqNullSafe(F.col("home_score")) & F.col("before.away_score").eqNullSafe(F.col("away_score"))
    return changed.select(
        "match_id",
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(in_time).alias("valid_to"),
        *STATE,
        F.coalesce(both_finished & ~same_score, F.lit(False)).alias("is_correction"),
    )


def state_at(history: DataFrame, moment: str) -> DataFrame:
    """The versions valid at ``moment`` (a timestamp as text), one per match known by then."""
    t = F.to_timestamp(F.lit(moment))
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


class MatchHistory:
    """The stored history under ``root``; new feed rows change it wherever they belong in time."""

    def __init__(self, spark, root: str, buckets: int = 32):
        self.states = VersionedTable(spark, f"{root}/match_states", ["match_id"], buckets)
        self.history = VersionedTable(spark, f"{root}/match_history", ["match_id"], buckets)

    def add(self, feed: DataFrame) -> None:
        """Merge feed rows, in any order, and rebuild the history of the buckets that their matches are in."""
        incoming = match_states(feed).persist()
        try:
            touched = self.states.buckets_of(incoming)
            stored = self.states.read(buckets=touched)
            merged = incoming if stored is None else newest_states(stored.unionByName(incoming))
            self.states.commit(merged, note="feed", buckets=touched)
        finally:
            incoming.unpersist()
        self.history.commit(match_versions(self.states.read(buckets=touched)), note="feed", buckets=touched)

    def read(self) -> DataFrame | None:
        return self.history.read()
