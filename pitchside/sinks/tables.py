"""Writers for the warehouse tables.

Without a table format that supports row-level operations, a changed table is a new version.  A table
with keys is spread over buckets by the hash of its keys, and a version holds only the buckets that
changed: an upsert reads and writes those of its own rows, however large the table is.  Each version lives in
its own folder and becomes current only once a row for it is appended to the table's commit log, so
readers never see a half-written version and no job overwrites a path that is being read.  Writing
a version whose number is already committed is skipped, which makes replays (for example a
restarted streaming batch) idempotent.  A table takes one writer at a time.

Scope replacement (standings by competition season) uses Spark's dynamic partition
overwrite: only the partitions present in the new rows are replaced.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.sources.files import CSV_FORMAT

#: ``filled`` and ``emptied`` are the buckets that a version replaces; ``layout`` is the schema of its rows.
COMMIT_SCHEMA = (
    "version long, committed_at timestamp, note string, bucket_count int, filled array<int>, emptied array<int>, layout string"
)
BUCKET = "_bucket"


class VersionedTable:
    """A Parquet table whose versions are committed through an append-only commit log.

    With ``keys`` the rows are spread over ``buckets`` folders by the keys' hash; the number of a stored table
    stays as it was created.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Iterable[str] = (), buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self._buckets = buckets

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, version: int) -> str:
        return f"{self.root}/data/version={version}"

    def committed_versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        commits = self.committed_versions()
        if commits is None:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def is_committed(self, version: int) -> bool:
        commits = self.committed_versions()
        return commits is not None and commits.where(F.col("version") == version).limit(1).count() > 0

    def bucket_count(self) -> int:
        commits = self.committed_versions()
        stored = None if commits is None else commits.agg(F.max("bucket_count")).first()[0]
        return stored or self._buckets

    def bucket(self, count: int) -> Column:
        """The bucket of a row; a key counts by its text, so that an int and a long agree."""
        return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.keys]), F.lit(count)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self.bucket(self.bucket_count())).distinct().collect())

    def read(self, version: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: the current one), or only some of its buckets."""
        v = self.current_version() if version is None else version
        if v is None or not self.keys:
            return None if v is None else self.spark.read.parquet(self.version_path(v))
        commits = self.committed_versions()
        if commits is None:
            return None
        commits = commits.where(F.col("version") <= v)
        last = commits.agg(F.max_by("layout", "version")).first()[0]
        if last is None:
            return None
        parts = commits.select("version", F.explode("filled").alias("b"), F.lit(True).alias("filled")).unionByName(
            commits.select("version", F.explode("emptied").alias("b"), F.lit(False).alias("filled"))
        ).groupBy("b").agg(F.max(F.struct("version", "filled")).alias("at"))
        wanted = None if buckets is None else set(buckets)
        paths = [
            f"{self.version_path(r['at']['version'])}/{BUCKET}={r['b']}"
            for r in parts.collect() if r["at"]["filled"] and (wanted is None or r["b"] in wanted)
        ]
        layout = T.StructType.fromJson(json.loads(last))
        return self.spark.read.schema(layout).parquet(*paths) if paths else self.spark.createDataFrame([], layout)

    def commit(self, df: DataFrame, version: int | None = None, note: str = "", buckets: Iterable[int] | None = None) -> int:
        """Write ``df`` as a new version and commit it; a committed version is never rewritten.

        ``df`` takes the place of the whole table, or of the given ``buckets`` alone.
        """
        commits = self.committed_versions()
        done = [] if commits is None else commits.select("version", "bucket_count").distinct().collect()
        v = max((r["version"] for r in done), default=0) + 1 if version is None else version
        if any(r["version"] == v for r in done):
            return v
        count, filled, emptied = None, None, None
        if self.keys:
            count = max((r["bucket_count"] or 0 for r in done), default=0) or self._buckets
            seen = Observation()
            spread = df.withColumn(BUCKET, self.bucket(count)).hint("rebalance", BUCKET)
            # observed after the rebalance: Spark drops what comes before it when no rows are left
            spread = spread.observe(seen, F.collect_set(BUCKET).alias("filled"))
            spread.write.mode("overwrite").partitionBy(BUCKET).parquet(self.version_path(v))
            filled = sorted(seen.get["filled"] or [])
            emptied = sorted(set(range(count) if buckets is None else buckets).difference(filled))
        else:
            df.write.mode("overwrite").parquet(self.version_path(v))
        row = [(int(v), datetime.now(timezone.utc).replace(tzinfo=None), note, count, filled, emptied, df.schema.json())]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)
        return v


def upsert_rows(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is absent from the source, plus every source row."""
    if target is None:
        return source
    kept = target.join(source.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_new_rows(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows plus source rows whose key is not stored yet (stored rows never change)."""
    if target is None:
        return source
    return target.unionByName(source.join(target.select(*keys).distinct(), keys, "left_anti").select(*target.columns))


def _merge(table: VersionedTable, source: DataFrame, keys: list[str], version: int | None, note: str, merge) -> int:
    """Commit ``merge(stored rows, source, keys)``, of the touched buckets alone if the table is spread by ``keys``."""
    if table.keys != keys:
        return table.commit(merge(table.read(), source, keys), version, note)
    if version is not None and table.is_committed(version):
        return version
    source = source.persist()
    try:
        touched = table.buckets_of(source)
        return table.commit(merge(table.read(buckets=touched), source, keys), version, note, touched)
    finally:
        source.unpersist()


def upsert(table: VersionedTable, source: DataFrame, keys: list[str], version: int | None = None) -> int:
    """Idempotent upsert committed as a new version."""
    return _merge(table, source, keys, version, "upsert", upsert_rows)


def insert_new(table: VersionedTable, source: DataFrame, keys: list[str], version: int | None = None) -> int:
    """Insert-only maintenance committed as a new version."""
    return _merge(table, source, keys, version, "insert", insert_new_rows)


def replace_scopes(df: DataFrame, path: str, scope_cols: list[str], touched: DataFrame | None = None) -> None:
    """Overwrite only the scope partitions present in ``df`` or ``touched`` (other scopes untouched).

    A touched scope without rows gets one row of nulls, which takes the place of its old rows and
    which ``read_scoped`` leaves out.
    """
    if touched is not None:
        emptied = touched.select(*scope_cols).distinct().join(df.select(*scope_cols).distinct(), scope_cols, "left_anti")
        df = df.unionByName(emptied, allowMissingColumns=True)
    (
        df.hint("rebalance", *scope_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*scope_cols)
        .parquet(path)
    )


def read_scoped(
    spark: SparkSession, path: str, columns: list[str], types: dict[str, str], schema: T.StructType | None = None
) -> DataFrame:
    """Read a scope-partitioned table back with its column order and partition column types.

    With ``schema`` (the schema of the rows that were written) an empty table reads as an
    empty DataFrame instead of failing schema inference.
    """
    df = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    df = df.na.drop("all", subset=[c for c in columns if c not in types])
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


def write_with_manifest(tables: dict[str, DataFrame], out_dir: str, season_col: str = "season_start") -> DataFrame:
    """Write each table as Parquet under ``out_dir`` and return the manifest rows.

    The manifest has one row per table with its row count and distinct seasons (ascending);
    it is computed from the written files and written next to them.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        df.write.parquet(f"{out_dir}/{name}")
        written = spark.read.parquet(f"{out_dir}/{name}")
        seasons = F.array_sort(F.collect_set(season_col)) if season_col in written.columns else F.array().cast("array<int>")
        parts.append(written.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), seasons.alias("seasons")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    manifest.coalesce(1).write.parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")


def patch_meta(meta: DataFrame, note: str, patch: dict[str, str]) -> DataFrame:
    """Append a note, merge a key/value patch (patch wins) and touch the timestamp."""
    new = F.create_map(*[x for k, v in patch.items() for x in (F.lit(k), F.lit(v))]).cast("map<string,string>")
    stored = F.coalesce(F.col("meta"), F.create_map().cast("map<string,string>"))
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~k.isin(*patch)), new)
    return meta.select(
        F.concat_ws("\n", F.col("notes"), F.lit(note)).alias("notes"),
        merged.alias("meta"),
        F.current_timestamp().alias("updated_at"),
    )


def patch_record(table: VersionedTable, note: str, patch: dict[str, str]) -> DataFrame:
    """Patch the one record that ``table`` holds, or begin it; the new record replaces the old one as a whole."""
    stored = table.read()
    if stored is None:
        stored = table.spark.createDataFrame([(None, {})], "notes string, meta map<string,string>")
    table.commit(patch_meta(stored, note, patch), note=note)
    return table.read()


def export_csv(df: DataFrame, path: str) -> None:
    """Write any result as CSV files with a header row, into a new folder."""
    df.write.options(**CSV_FORMAT).csv(path)
