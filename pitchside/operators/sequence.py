"""Global ordinals without a single-partition window.

``row_number()`` or ``dense_rank()`` over a window with no PARTITION BY moves every row to
one task.  These helpers rank across the whole dataset in a distributed way: rows are range
partitioned and sorted by the ordering, checkpointed so the partitioning is fixed, each
partition numbers its rows locally, and a prefix sum over the per-partition counts (one row
per partition) is broadcast as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import checkpoint_root


def _as_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """Add a 1-based ordinal over the whole DataFrame in ``order`` (ties broken arbitrarily
    unless ``order`` is a total order)."""
    checkpoint_root(df.sparkSession)
    cols = _as_columns(order)
    staged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    counts = staged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = staged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_pid", "_local", "_offset")


def dense_ids(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name`` = dense rank (from 1) of ``key`` ascending over the whole DataFrame.

    Ranks are computed over the distinct keys and joined back, so the sort and the join
    carry one row per key rather than one row per record.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    ranked = global_row_number(keys, [key], name)
    return df.join(ranked, key, "left")


def running_totals(df: DataFrame, group: list[str], order: list[Column | str], values: dict[str, str]) -> DataFrame:
    """Add, per row, the sums of ``values`` (name -> SQL expression) over its group's rows up
    to and including it in ``order`` (subtract the row's own value for "strictly before").

    A group that holds a large share of all rows is not sorted in one task: rows are
    range-partitioned by (group, order) so a hot group spans many partitions; each partition
    computes running sums of its slice of the group, per-(partition, group) totals (one row per
    slice) get an exclusive prefix sum over partition ids, and the offsets are joined back.
    The staged rows are checkpointed so the partition of each row is fixed before it is used
    twice.
    """
    checkpoint_root(df.sparkSession)
    sort_cols = [F.col(g) for g in group] + _as_columns(order)
    staged = (
        df.select("*", *[F.expr(v).alias(f"_v_{k}") for k, v in values.items()])
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy("_pid", *group).orderBy(*_as_columns(order)).rowsBetween(Window.unboundedPreceding, 0)
    with_local = staged.select("*", *[F.coalesce(F.sum(f"_v_{k}").over(local), F.lit(0)).alias(f"_l_{k}") for k in values])
    totals = staged.groupBy("_pid", *group).agg(*[F.coalesce(F.sum(f"_v_{k}"), F.lit(0)).alias(f"_t_{k}") for k in values])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(f"_og_{g}") for g in group],
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values],
    )
    cond = F.col("_pid") == F.col("_opid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_og_{g}"))
    joined = with_local.join(offsets, cond)
    out = joined.select("*", *[(F.col(f"_l_{k}") + F.col(f"_o_{k}")).alias(k) for k in values])
    drop = ["_pid", "_opid", *[f"_og_{g}" for g in group]] + [f"_{p}_{k}" for k in values for p in ("v", "l", "o")]
    return out.drop(*drop)
