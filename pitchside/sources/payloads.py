"""Readers for landed competition payloads (API-shaped JSON, one competition season per file).

A payload holds the competition, its teams, squads, matches and standings blocks.  It is read
with an explicit schema (``multiLine`` JSON, many files at once); operators in
:mod:`pitchside.operators.payloads` explode its arrays into star-schema rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEAM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("tla", T.StringType()),
        T.StructField("crest", T.StringType()),
        T.StructField("area", T.StructType([T.StructField("name", T.StringType())])),
    ]
)
_INT = T.IntegerType()
_TABLE_ROW = T.StructType(
    [T.StructField("position", _INT), T.StructField("team", T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]))]
    + [T.StructField(c, _INT) for c in ("points", "playedGames", "won", "draw", "lost", "goalsFor", "goalsAgainst", "goalDifference")]
)

COMPETITION_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("season", _INT),
        T.StructField("competition_code", T.StringType()),
        T.StructField("extracted_at_utc", T.StringType()),
        T.StructField("standings_matchday", _INT),
        T.StructField(
            "competition",
            T.StructType(
                [
                    T.StructField("id", _INT),
                    T.StructField("name", T.StringType()),
                    T.StructField("area", T.StructType([T.StructField("name", T.StringType())])),
                ]
            ),
        ),
        T.StructField("teams", T.ArrayType(_TEAM)),
        T.StructField(
            "squads_by_team",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("team", _TEAM),
                        T.StructField(
                            "squad",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("id", T.LongType()),
                                        T.StructField("name", T.StringType()),
                                        T.StructField("position", T.StringType()),
                                        T.StructField("nationality", T.StringType()),
                                        T.StructField("dateOfBirth", T.StringType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
        T.StructField(
            "matches",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("utcDate", T.StringType()),
                        T.StructField("status", T.StringType()),
                        T.StructField("matchday", _INT),
                        T.StructField("stage", T.StringType()),
                        T.StructField("group", T.StringType()),
                        T.StructField("homeTeam", _TEAM),
                        T.StructField("awayTeam", _TEAM),
                        T.StructField(
                            "score",
                            T.StructType(
                                [T.StructField("fullTime", T.StructType([T.StructField("home", _INT), T.StructField("away", _INT)]))]
                            ),
                        ),
                    ]
                )
            ),
        ),
        T.StructField(
            "standings",
            T.StructType(
                [
                    T.StructField("season", T.StructType([T.StructField("currentMatchday", _INT)])),
                    T.StructField(
                        "standings",
                        T.ArrayType(T.StructType([T.StructField("type", T.StringType()), T.StructField("table", T.ArrayType(_TABLE_ROW))])),
                    ),
                ]
            ),
        ),
    ]
)


#: A whole JSON object with a season.
_READABLE = "coalesce(json_object_keys(payload) IS NOT NULL AND p.season IS NOT NULL, false)"


def _parsed(landed: DataFrame) -> DataFrame:
    return landed.withColumn("p", F.from_json("payload", COMPETITION_PAYLOAD_SCHEMA))


def landed_payloads(landed: DataFrame) -> DataFrame:
    """Payloads landed as rows (source_file, landed_at, payload), parsed; unreadable ones are left out."""
    return _parsed(landed).where(_READABLE).select("source_file", "landed_at", "p.*")


def unreadable_payloads(landed: DataFrame) -> DataFrame:
    """Landed payloads that aren't a whole JSON object with a season, as they came."""
    return _parsed(landed).where(f"NOT {_READABLE}").drop("p")


def read_competition_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed competition payload file (with its source file)."""
    df = spark.read.schema(COMPETITION_PAYLOAD_SCHEMA).option("multiLine", True).json(path)
    return df.selectExpr("_metadata.file_path AS source_file", "*")
