"""pitchside: football (soccer) data engineering and analytics on Apache Spark.

The library lands raw football feeds (API match extractions, per-player match-log rows,
season "standard" files, provider stat records, round-result files, run and data-quality
logs), builds a star schema from them, keeps it current with idempotent upserts and
scope-replacing writes, and computes league, player, prediction and monitoring analytics.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so Catalyst plans it and the work is partitioned and shuffled by Spark.  Jobs that read a
folder of landed tables live in :mod:`pitchside.plans` and take ``(spark, root)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
