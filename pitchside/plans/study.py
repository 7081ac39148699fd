"""Player-study jobs over the match-log rows and the season standard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import player_matches as PM
from pitchside.operators import standard as SD
from pitchside.operators import study as SY
from pitchside.plans.common import table
from pitchside.session import new_work_dir
from pitchside.sinks.tables import VersionedTable, export_csv, patch_record, read_scoped, replace_scopes
from pitchside.sources.files import matchlog_rows, read_player_matches


def built_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back, for jobs that use it several times."""
    path = new_work_dir(df.sparkSession, "study-rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def player_match(spark: SparkSession, root: str, competition: str = SY.DEFAULT_COMPETITION) -> DataFrame:
    return SY.study_player_match(table(spark, root, "match_logs"), competition)


def deduped(spark: SparkSession, root: str, competition: str = SY.DEFAULT_COMPETITION) -> DataFrame:
    return SY.player_season_dedupe(SY.study_player_season(player_match(spark, root, competition)))


def study_player_match(spark: SparkSession, root: str, competition: str = SY.DEFAULT_COMPETITION) -> DataFrame:
    """Canonical player-by-match rows of one competition."""
    return player_match(spark, root, competition)


def study_player_season(spark: SparkSession, root: str, competition: str = SY.DEFAULT_COMPETITION) -> DataFrame:
    """Player season aggregates of the study."""
    return SY.study_player_season(player_match(spark, root, competition))


def study_regularity(spark: SparkSession, root: str, min_minutes: int = 600) -> DataFrame:
    """Regularity score per player season."""
    return SY.study_regularity(player_match(spark, root), min_minutes)


def player_season_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One study row per player and season."""
    return deduped(spark, root)


def study_progression(spark: SparkSession, root: str, min_minutes: int = 600) -> DataFrame:
    """Season-on-season progression score per player."""
    return SY.study_progression(built_once(deduped(spark, root)), min_minutes)


def player_profiles(spark: SparkSession, root: str, min_minutes: int = 600) -> DataFrame:
    """Most regular, most improved and most undervalued player per season."""
    pm = built_once(player_match(spark, root))
    d = built_once(SY.player_season_dedupe(SY.study_player_season(pm)))
    return SY.player_profiles(SY.study_regularity(pm, min_minutes), SY.study_progression(d, min_minutes), d, min_minutes)


def player_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top twelve scorers and assisters per season."""
    return SY.player_leaders(player_match(spark, root))


def season_index(spark: SparkSession, root: str) -> DataFrame:
    """Season metrics as a share of each player's best season."""
    return SY.season_index(deduped(spark, root))


def profile_vs_position(spark: SparkSession, root: str) -> DataFrame:
    """Season metrics next to the position-group average."""
    return SY.profile_vs_position(deduped(spark, root))


def tracked_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest club and career totals per tracked player."""
    return SY.tracked_summary(deduped(spark, root))


def study_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Players, seasons, clubs and rows of the study."""
    return SY.study_coverage(SY.study_player_season(player_match(spark, root)))


def standard_player_season(spark: SparkSession, root: str) -> DataFrame:
    """Player seasons from the season standard files."""
    return SD.standard_player_season(table(spark, root, "season_standard"))


def historical_player_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of players across all season standard files."""
    return SD.historical_player_catalog(table(spark, root, "season_standard"))


def continental_standard_import(spark: SparkSession, root: str) -> DataFrame:
    """Player seasons of the continental cups with a three-part player key."""
    return SD.continental_standard_import(table(spark, root, "continental_standard"))


def tracked_season_base(spark: SparkSession, root: str) -> DataFrame:
    """Season rows of tracked players, standard files first, match logs otherwise."""
    pm = player_match(spark, root)
    d = SY.player_season_dedupe(SY.study_player_season(pm))
    return SY.tracked_season_base(pm, SD.standard_player_season(table(spark, root, "season_standard")), d)


def study_refresh(
    spark: SparkSession,
    root: str,
    competition: str = SY.DEFAULT_COMPETITION,
    min_minutes: int = 600,
    store: str | None = None,
) -> DataFrame:
    """Whole player-study run; returns the manifest of the written tables.

    Rebuilt seasons replace the same seasons in the stored study tables (partitioned by season), also where a table has
    no row left for one; other stored seasons are kept.  Progression is recomputed over stored plus new
    seasons; a manifest (rows and seasons per table) is written and the stored meta record patched.
    """
    base = store or new_work_dir(spark, "study")
    pm = built_once(SY.study_player_match(table(spark, root, "match_logs"), competition))
    rebuilt = pm.select("season_start").distinct()
    seasons = SY.player_season_dedupe(SY.study_player_season(pm))
    regularity = SY.study_regularity(pm, min_minutes)
    written = {
        "player_match": (pm, SY.PLAYER_MATCH_COLUMNS),
        "player_season": (seasons, SY.PLAYER_SEASON_COLUMNS),
        "regularity": (regularity, regularity.columns),
    }
    for name, (df, _) in written.items():
        replace_scopes(df, f"{base}/{name}", ["season_start"], rebuilt)
    stored_seasons = read_scoped(
        spark, f"{base}/player_season", SY.PLAYER_SEASON_COLUMNS, {"season_start": "int"}, seasons.schema
    )
    progression = SY.study_progression(stored_seasons, min_minutes)
    progression.write.mode("overwrite").parquet(f"{base}/progression")
    tables = {
        name: read_scoped(spark, f"{base}/{name}", cols, {"season_start": "int"}, df.schema)
        for name, (df, cols) in written.items()
    }
    tables["progression"] = spark.read.schema(progression.schema).parquet(f"{base}/progression")
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.array_sort(F.collect_set("season_start")).alias("seasons"))
        for name, df in tables.items()
    ]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{base}/_manifest")
    patch_record(VersionedTable(spark, f"{base}/_meta"), f"refreshed {competition}", {"competition": competition, "min_minutes": str(min_minutes)})
    return spark.read.parquet(f"{base}/_manifest")


def manual_csv_study(spark: SparkSession, root: str, competition: str = SY.DEFAULT_COMPETITION) -> DataFrame:
    """Player seasons from raw match-log files, by way of a player-match CSV that can be edited by hand."""
    logs = matchlog_rows(table(spark, root, "matchlog_files"))
    path = new_work_dir(spark, "player-matches")
    export_csv(PM.player_matches_from_logs(logs, competition), path)
    return PM.player_seasons_by_name(read_player_matches(spark, path))


def provider_player_study(spark: SparkSession, root: str) -> DataFrame:
    """Player-match study rows from provider records, with positions from the season files where they lack one."""
    return PM.provider_player_matches(table(spark, root, "provider_stats"), table(spark, root, "season_standard"))
