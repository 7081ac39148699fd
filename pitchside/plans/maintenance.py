"""Warehouse upkeep jobs: idempotent upserts, insert-only dates, scope replacement, legacy
cleanup, quality checks and the scheduled end-to-end refresh.

Stored tables live under a warehouse folder; when the caller passes none, a fresh folder
under the session's checkpoint root is used, so each run starts from its own state.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators import feed as FD
from pitchside.operators import matchlogs as ML
from pitchside.operators import provider as PV
from pitchside.operators import quality as QC
from pitchside.operators import runs as RN
from pitchside.operators import standings as ST
from pitchside.operators import zones as ZN
from pitchside.operators.sides import team_match_sides
from pitchside.plans.common import staged, table
from pitchside.session import new_work_dir
from pitchside.sinks.tables import (
    VersionedTable,
    insert_new,
    read_scoped,
    replace_scopes,
    upsert,
)

DEFAULT_CUT = "2024-01-01 00:00:00"
SCOPE = ["competition_id", "season_start"]
STAT_COLUMNS = ["match_id", "player_id", "minutes", "goals", "assists", "shots", "pass_accuracy"]
SCOPE_TYPES = {"competition_id": "int", "season_start": "int"}


def _split_feed(spark: SparkSession, root: str, cut: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    feed = table(spark, root, "match_feed")
    c = F.to_timestamp(F.lit(cut))
    return feed, feed.where(F.col("extracted_at") < c), feed.where(F.col("extracted_at") >= c)


def upsert_fact_match(spark: SparkSession, root: str, cut: str = DEFAULT_CUT, warehouse: str | None = None) -> DataFrame:
    """Match fact stored from versions landed before ``cut``, then upserted with later ones."""
    _, before, after = _split_feed(spark, root, cut)
    store = VersionedTable(spark, f"{warehouse or new_work_dir(spark, 'warehouse')}/fact_match", ["match_id"])
    store.commit(FD.land_match_feed(before), note="initial load")
    upsert(store, FD.land_match_feed(after), ["match_id"])
    return store.read()


def insert_new_dates(spark: SparkSession, root: str, cut: str = DEFAULT_CUT, warehouse: str | None = None) -> DataFrame:
    """Date dimension stored before ``cut``, then extended with unseen dates only."""
    _, before, after = _split_feed(spark, root, cut)
    store = VersionedTable(spark, f"{warehouse or new_work_dir(spark, 'warehouse')}/dim_date", ["date_id"])
    store.commit(FD.build_dim_date(FD.land_match_feed(before)), note="initial load")
    insert_new(store, FD.build_dim_date(FD.land_match_feed(after)), ["date_id"])
    return store.read()


def touched_scopes(current: DataFrame, later_rows: DataFrame) -> DataFrame:
    """(competition, season) of current matches that have a landed row in ``later_rows``."""
    ids = later_rows.select("match_id").distinct()
    return current.join(ids, "match_id", "left_semi").where(F.col("season_start").isNotNull()).select(*SCOPE).distinct()


def replace_standings_scopes(spark: SparkSession, root: str, cut: str = DEFAULT_CUT, warehouse: str | None = None) -> DataFrame:
    """Standings stored before ``cut``; scopes touched later are recomputed and replaced whole."""
    feed, before, after = _split_feed(spark, root, cut)
    comps = table(spark, root, "competitions")
    path = f"{warehouse or new_work_dir(spark, 'warehouse')}/fact_standings_snapshot"
    replace_scopes(ST.standings_snapshots(FD.land_match_feed(before), comps), path, SCOPE)
    current = FD.land_match_feed(feed)
    stored = FD.land_match_feed(before)
    touched = touched_scopes(current, after).union(touched_scopes(stored, after)).distinct()
    replace_scopes(ST.standings_snapshots(current, comps).join(touched, SCOPE, "left_semi"), path, SCOPE, touched)
    return read_scoped(spark, path, ST.SNAPSHOT_COLUMNS, SCOPE_TYPES)


def delete_legacy_matches(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Remove matches stored without a season and their player stat lines; report both counts."""
    base = warehouse or new_work_dir(spark, "warehouse")
    matches_t = VersionedTable(spark, f"{base}/fact_match")
    stats_t = VersionedTable(spark, f"{base}/fact_player_match_stats")
    feed = table(spark, root, "match_feed")
    matches_t.commit(FD.land_match_feed(feed), note="load")
    stats_t.commit(PV.land_provider_stats(table(spark, root, "provider_stats"), FD.current_match_versions(feed)), note="load")
    v_matches, v_stats = matches_t.read(), stats_t.read()
    legacy = v_matches.where(F.col("season_start").isNull()).select("match_id")
    lines = v_stats.join(legacy, "match_id", "left_semi")
    counts = legacy.select(F.lit("m").alias("k")).unionByName(lines.select(F.lit("s").alias("k"))).agg(
        F.count_if(F.col("k") == "m").alias("deleted_matches"), F.count_if(F.col("k") == "s").alias("deleted_stat_lines")
    )
    matches_t.commit(v_matches.join(legacy, "match_id", "left_anti"), note="delete legacy")
    stats_t.commit(v_stats.join(legacy, "match_id", "left_anti"), note="delete legacy")
    return counts


def warehouse_inputs(spark: SparkSession, root: str, staging: str) -> dict[str, DataFrame]:
    """Built warehouse tables as DataFrames (API matches, match-log matches, stats, dims).

    What several of them need is read from the feeds once and kept under ``staging``.
    """

    feed = table(spark, root, "match_feed")
    versions = staged(FD.current_match_versions(feed), f"{staging}/match_versions")
    current = FD.project_matches(versions)
    candidates = staged(ML.parsed_logs(table(spark, root, "match_logs")), f"{staging}/log_candidates")
    comps = table(spark, root, "competitions")
    voted = staged(ML.vote_matches(candidates), f"{staging}/voted_matches")
    return {
        "feed": feed,
        "current": current,
        "log_matches": ML.log_matches_as_fact(voted, comps),
        "voted": voted,
        "log_lines": staged(ML.player_line_columns(ML.candidate_lines(candidates)), f"{staging}/log_lines"),
        "provider_lines": staged(PV.land_provider_stats(table(spark, root, "provider_stats"), versions), f"{staging}/provider_lines"),
        "dim_team": FD.build_dim_team(table(spark, root, "teams"), feed),
        "dim_player": FD.build_dim_player(table(spark, root, "squad_players")),
        "dim_competition": FD.build_dim_competition(comps),
        "dim_date": FD.build_dim_date(current),
        "competitions": comps,
    }


def build_warehouse(spark: SparkSession, root: str, base: str) -> dict[str, object]:
    """Build the warehouse under ``base`` from all landed feeds; returns the measures taken while it was written."""
    seen = []

    def watched(df: DataFrame, name: str) -> DataFrame:
        df, observation = QC.measured(df, name)
        seen.append(observation)
        return df

    def store(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        table_ = VersionedTable(spark, f"{base}/{name}", keys)
        table_.commit(df, note="load")
        return table_.read()

    feed, logs, comps = (table(spark, root, name) for name in ("match_feed", "match_logs", "competitions"))
    # the log rows are parsed once for matches and lines
    candidates = staged(ML.parsed_logs(logs), f"{new_work_dir(spark, 'staging')}/log_candidates")
    current = store(FD.land_match_feed(watched(feed, "match_feed")), "feed_match", ["match_id"])
    matches = current.unionByName(ML.log_matches_as_fact(ML.vote_matches(candidates), comps))
    copy = F.row_number().over(Window.partitionBy("match_id").orderBy("competition_id"))
    fact = store(watched(matches.withColumn("_copy", copy), "fact_match").drop("_copy"), "fact_match", ["match_id"])

    lines = ML.player_line_columns(ML.candidate_lines(candidates)).select(*STAT_COLUMNS).unionByName(
        PV.land_provider_stats(table(spark, root, "provider_stats"), FD.current_match_versions(feed)).select(*STAT_COLUMNS)
    )
    known = fact.select("match_id").distinct().withColumn("_known", F.lit(True))
    lines = watched(lines.join(known, "match_id", "left"), "fact_player_match_stats").drop("_known")
    store(lines, "fact_player_match_stats", ["match_id", "player_id"])
    store(watched(FD.build_dim_team(table(spark, root, "teams"), feed), "dim_team"), "dim_team", ["team_id"])
    store(watched(FD.build_dim_date(current), "dim_date"), "dim_date", ["date_id"])
    snapshots = watched(ST.standings_snapshots(current, comps), "fact_standings_snapshot")
    replace_scopes(snapshots, f"{base}/fact_standings_snapshot", SCOPE)
    return {name: value for observation in seen for name, value in observation.get.items()}


def log_checks(results: DataFrame, run_id: str, path: str) -> DataFrame:
    """Append the check results of a run to the table under ``path``; returns the run's rows as stored."""
    rows = results.select(
        F.expr("uuid()").alias("check_id"),
        F.lit(run_id).alias("run_id"),
        "check_name",
        "status",
        "severity",
        "metric_value",
        F.lit(None).cast("double").alias("threshold"),
        F.lit("{}").alias("details"),
        F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )
    rows.write.mode("append").parquet(path)
    return results.sparkSession.read.parquet(path).where(F.col("run_id") == run_id)


def run_quality_checks(
    spark: SparkSession,
    root: str,
    today: str = "2025-06-30",
    mode: str = "api",
    warehouse: str | None = None,
    raise_on_fail: bool = False,
) -> DataFrame:
    """Build the warehouse and check it by what was measured while it was written.

    All results are appended to its ``data_quality_check`` table.  With ``raise_on_fail`` a check that fails
    then stops the run.
    """
    base = warehouse or new_work_dir(spark, "warehouse")
    measures = build_warehouse(spark, root, base)
    schema = ", ".join(f"{name} {'date' if name == 'd' else 'long'}" for name in measures)
    results = QC.check_results(spark.createDataFrame([tuple(measures.values())], schema), today, mode)
    logged = log_checks(results, str(uuid.uuid4()), f"{base}/data_quality_check")
    if raise_on_fail:
        QC.raise_on_failure(logged)
    return QC.check_rows(results)


def batch_refresh(
    spark: SparkSession,
    root: str,
    today: str = "2025-06-30",
    mode: str = "hybrid",
    warehouse: str | None = None,
    raise_on_fail: bool = False,
) -> DataFrame:
    """Scheduled end-to-end run.

    Lands every feed, builds and upserts the star schema, removes legacy matches, recomputes
    the standings of the API scopes and of match-log scopes the API does not cover, runs the
    quality checks, logs the run and its checks, and evaluates alerts.  Returns the run's
    log row with its alert severity and reasons.
    """
    base = warehouse or new_work_dir(spark, "warehouse")
    run_id = str(uuid.uuid4())
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    run_log = f"{base}/pipeline_run_log"
    schema = (
        "run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, status string, mode string, "
        "extracted_count long, loaded_count long, error_message string, metrics_json string, volumes_json string"
    )
    # a run that stops on the way leaves this row
    start_row = [(run_id, started, None, "RUNNING", mode, None, None, None, None, None)]
    spark.createDataFrame(start_row, schema).write.mode("append").parquet(run_log)
    timings: dict[str, int] = {}

    def tick(stage: str, t0: datetime) -> None:
        timings[stage] = int((datetime.now(timezone.utc).replace(tzinfo=None) - t0).total_seconds() * 1000)

    t0 = datetime.now(timezone.utc).replace(tzinfo=None)
    w = warehouse_inputs(spark, root, new_work_dir(spark, "staging"))
    tick("extract", t0)

    t0 = datetime.now(timezone.utc).replace(tzinfo=None)
    api = w["current"]
    log_scope_ids = ML.scopes_to_compute(w["voted"], api, w["competitions"]) if mode == "hybrid" else None
    fact = api
    if log_scope_ids is not None:
        fact = api.unionByName(w["log_matches"].join(log_scope_ids, SCOPE, "left_semi"))
    stored_logs = w["log_lines"].join(fact.select("match_id"), "match_id", "left_semi")
    lines = w["provider_lines"].select(*STAT_COLUMNS).unionByName(stored_logs.select(*STAT_COLUMNS))
    tables = {
        "dim_team": (w["dim_team"], ["team_id"]),
        "dim_player": (w["dim_player"], ["player_id"]),
        "dim_competition": (w["dim_competition"], ["competition_id"]),
        "fact_match": (fact, ["match_id"]),
        "fact_player_match_stats": (lines, ["match_id", "player_id"]),
    }
    volumes: dict[str, int] = {}
    for name, (df, keys) in tables.items():
        t = VersionedTable(spark, f"{base}/{name}")
        upsert(t, df, keys)
    insert_new(VersionedTable(spark, f"{base}/dim_date"), w["dim_date"], ["date_id"])
    tick("transform", t0)

    t0 = datetime.now(timezone.utc).replace(tzinfo=None)
    matches_t = VersionedTable(spark, f"{base}/fact_match")
    stored = matches_t.read()
    legacy = stored.where(F.col("season_start").isNull()).select("match_id")
    matches_t.commit(stored.join(legacy, "match_id", "left_anti"), note="delete legacy")
    clean = matches_t.read()
    stats_t = VersionedTable(spark, f"{base}/fact_player_match_stats")
    stats_t.commit(stats_t.read().join(legacy, "match_id", "left_anti"), note="delete legacy")
    stats = stats_t.read()
    standings_path = f"{base}/fact_standings_snapshot"
    replace_scopes(ST.standings_snapshots(clean, w["competitions"]), standings_path, SCOPE)
    for name in (*tables, "dim_date"):
        volumes[name] = VersionedTable(spark, f"{base}/{name}").read().count()
    volumes["fact_standings_snapshot"] = spark.read.parquet(standings_path).count()
    tick("load", t0)

    t0 = datetime.now(timezone.utc).replace(tzinfo=None)
    results = QC.run_quality_checks(
        clean.select("match_id"),
        stats,
        VersionedTable(spark, f"{base}/dim_team").read(),
        spark.read.parquet(standings_path),
        VersionedTable(spark, f"{base}/dim_date").read(),
        w["feed"],
        today,
        "mock" if mode == "mock" else "api",
    )
    log_checks(results, run_id, f"{base}/data_quality_check")
    tick("dq", t0)

    logged_checks = spark.read.parquet(f"{base}/data_quality_check")
    failed = logged_checks.where((F.col("run_id") == run_id) & (F.col("status") == "FAIL")).limit(1).count() > 0
    status = "FAILED" if failed else "SUCCESS"
    ended = datetime.now(timezone.utc).replace(tzinfo=None)
    run_row = [(
        run_id, started, ended, status, mode, volumes.get("fact_match"), sum(volumes.values()),
        "data-quality checks failed" if failed else None,
        json.dumps({"timings_ms": timings}), json.dumps(volumes),
    )]
    spark.createDataFrame(run_row, schema).write.mode("append").parquet(run_log)
    runs = spark.read.parquet(run_log)
    alerts = RN.evaluate_alerts(RN.latest_run_state(runs), logged_checks)
    out = RN.run_state_columns(RN.latest_run_state(runs)).where(F.col("run_id") == run_id).join(alerts, "run_id", "left")
    if raise_on_fail and failed:
        QC.raise_on_failure(logged_checks.where(F.col("run_id") == run_id))
    return out


def league_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones of every current table position, by the leagues' rules where they have any."""
    current = ST.current_standings(ST.standings_snapshots(FD.land_match_feed(table(spark, root, "match_feed")), table(spark, root, "competitions")))
    return ZN.league_zones(current, table(spark, root, "competitions"), table(spark, root, "zone_rules"))


def squad_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Clubs counted by squad data quality status, and the incomplete ones that have matches."""
    feed = table(spark, root, "match_feed")
    return ZN.squad_coverage(
        FD.build_dim_team(table(spark, root, "teams"), feed),
        table(spark, root, "squad_players"),
        team_match_sides(FD.land_match_feed(feed)),
    )
