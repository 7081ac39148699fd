"""Readers for landed football tables (one Parquet dataset per table under a root folder).

Feeds with a nested layout are read with an explicit schema so that a malformed file fails
fast instead of silently changing the inferred types, and so that column pruning reaches the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEAM_STRUCT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("tla", T.StringType()),
        T.StructField("crest", T.StringType()),
    ]
)

MATCH_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("competition_id", T.IntegerType()),
        T.StructField("competition_code", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("utc_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("matchday", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("home_team", TEAM_STRUCT),
        T.StructField("away_team", TEAM_STRUCT),
        T.StructField(
            "score",
            T.StructType(
                [
                    T.StructField("winner", T.StringType()),
                    T.StructField(
                        "full_time",
                        T.StructType([T.StructField("home", T.IntegerType()), T.StructField("away", T.IntegerType())]),
                    ),
                ]
            ),
        ),
    ]
)

_STRING = T.StringType()

MATCH_LOG_TEXT_COLUMNS = (
    "date day comp round venue result squad opponent start pos min gls ast sh cmp cmp_pct player"
).split()

MATCH_LOGS_SCHEMA = T.StructType(
    [T.StructField(c, _STRING) for c in MATCH_LOG_TEXT_COLUMNS]
    + [T.StructField("source_file", _STRING), T.StructField("line_no", T.IntegerType())]
)

SCHEMAS = {
    "match_feed": MATCH_FEED_SCHEMA,
    "match_logs": MATCH_LOGS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; known feeds use their explicit schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
