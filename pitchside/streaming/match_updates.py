"""Structured Streaming upkeep of the match fact and the standings.

Feed files land in a folder over time (schedules, results, late corrections weeks after the
match, repeats).  A file-source stream reads them:

1. the stream keeps the newest version of every match (greatest extracted_at, then feed file) in its state,
   keyed by match, and gives each batch only the matches that the new files mention;
2. ``foreachBatch`` merges these with the stored versions of the same matches and commits table version =
   batch id + 1.  The table is spread by match id, so a batch reads and writes the buckets of its own matches
   alone.  The merge does not depend on order, so late or repeated rows can never roll a match back, and
   a batch replayed after a restart finds its version committed and only writes its standings
   again, as the stop may have come before them;
3. standings of the (competition, season) scopes touched by the batch are recomputed from
   the stored matches and written with dynamic partition overwrite, so other scopes are
   untouched and a scope is always replaced whole.

Progress and state are kept in the stream's checkpoint folder, so a restart resumes after the last
committed batch without loss or double counting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.feed import current_match_versions, project_matches
from pitchside.operators.standings import SNAPSHOT_COLUMNS, standings_snapshots
from pitchside.sinks.tables import VersionedTable, read_scoped, replace_scopes
from pitchside.sources.tables import MATCH_FEED_SCHEMA

SCOPE = ["competition_id", "season_start"]


class MatchUpdateStore:
    """Stored state of the streaming upkeep: current match versions and standings."""

    def __init__(self, spark: SparkSession, root: str, competitions: DataFrame, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = VersionedTable(spark, f"{self.root}/match_versions", ["match_id"], buckets)
        self.standings_path = f"{self.root}/fact_standings_snapshot"
        self.competitions = competitions

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = int(batch_id) + 1
        incoming = batch.select(*[f.name for f in MATCH_FEED_SCHEMA.fields]).persist()
        try:
            touched = self.versions.buckets_of(incoming)
            stored = self.versions.read(version - 1, touched)
            merged_input = incoming if stored is None else stored.select(*incoming.columns).unionByName(incoming)
            self.versions.commit(current_match_versions(merged_input), version, f"batch {batch_id}", touched)
            # a correction can move a match to another season: the scope it leaves changes too
            held = incoming if stored is None else merged_input.join(incoming.select("match_id").distinct(), "match_id", "left_semi")
            scopes = project_matches(held).where(F.col("season_start").isNotNull()).select(*SCOPE).distinct()
            self.replace_standings(version, scopes)
        finally:
            incoming.unpersist()

    def replace_standings(self, version: int, scopes: DataFrame) -> None:
        """Write the standings of ``scopes`` anew from the matches of a table version.

        The standings read their matches several times, and the writer reads the standings twice.  So each is
        computed once and kept on disk meanwhile, which leaves the memory to joins and sorts.  The list of scopes
        goes through the driver, which lists their folders for the write as well.
        """
        scopes = self.spark.createDataFrame(scopes.toArrow())
        matches = project_matches(self.versions.read(version)).join(scopes, SCOPE, "left_semi").persist(StorageLevel.DISK_ONLY)
        standings = standings_snapshots(matches, self.competitions).persist(StorageLevel.DISK_ONLY)
        try:
            replace_scopes(standings, self.standings_path, SCOPE, scopes)
        finally:
            standings.unpersist()
            matches.unpersist()

    def match_fact(self) -> DataFrame:
        return project_matches(self.versions.read())

    def standings(self) -> DataFrame:
        return read_scoped(self.spark, self.standings_path, SNAPSHOT_COLUMNS, {"competition_id": "int", "season_start": "int"})


def run_match_updates(
    spark: SparkSession,
    landing_dir: str,
    store: MatchUpdateStore,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every feed file available in ``landing_dir`` and stop (availableNow trigger)."""
    reader = spark.readStream.schema(MATCH_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    newest = current_match_versions(reader.parquet(landing_dir))
    query = (
        newest.writeStream.outputMode("update")
        .foreachBatch(store.apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
