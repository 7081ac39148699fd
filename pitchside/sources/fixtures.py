"""Fixture payloads: nested JSON with matches, the players' statistics in them, squads and a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TEAM = "struct<team_id:bigint,team_name:string,short_name:string,country:string,crest_url:string>"
_PLAYER = "struct<player_id:bigint,full_name:string,position:string,nationality:string,birth_date:string,team_id:bigint>"
_STATS = "struct<minutes:int,goals:int,assists:int,shots:int,passes:int,pass_accuracy:double>"
_ROW = (
    "struct<team_id:bigint,team_name:string,position:int,points:int,played_games:int,won:int,draw:int,lost:int,"
    "goals_for:int,goals_against:int,goal_difference:int>"
)
_FIXTURE = (
    "struct<match_id:bigint,date:string,competition_id:int,competition_name:string,status:string,matchday:int,stage:string,"
    f"group_name:string,kickoff_utc:string,home_team:{_TEAM},away_team:{_TEAM},score:struct<home:int,away:int>,"
    f"player_stats:array<struct<player:{_PLAYER},stats:{_STATS}>>>"
)
FIXTURE_PAYLOAD_SCHEMA = (
    f"extracted_at_utc string, season int, country string, fixtures array<{_FIXTURE}>, squad_players array<{_PLAYER}>, "
    f"standings struct<competition_id:int,matchday:int,`table`:array<{_ROW}>>"
)


def fixture_payloads(landed: DataFrame) -> DataFrame:
    """Payloads landed as rows (source_file, payload), parsed; what isn't a JSON object is left out."""
    parsed = landed.select("source_file", "payload", F.from_json("payload", FIXTURE_PAYLOAD_SCHEMA).alias("p"))
    return parsed.where("json_object_keys(payload) IS NOT NULL").select("source_file", "p.*")


def read_fixture_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Fixture payload files under ``path``, one payload each."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return fixture_payloads(files.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("payload")))
