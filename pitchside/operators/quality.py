"""Data-quality checks over the built warehouse: one result row per check.

Each input is aggregated once into named figures (counts with ``count_if``, ``max``); the
figures are unioned in long form, folded into one row, and the ten result rows are unpivoted
from it.  The check order is the order of :data:`CHECK_NAMES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

CHECK_NAMES = (
    "no_duplicate_match_id",
    "orphan_player_stats",
    "pass_accuracy_range",
    "minutes_sanity",
    "dim_team_nonempty",
    "fact_match_nonempty",
    "player_stats_volume",
    "standings_volume",
    "freshness",
    "finished_scores",
)
SEVERITY = {"PASS": "INFO", "WARN": "WARN", "FAIL": "ERROR"}
FRESHNESS_DAYS = 7
MAX_MINUTES = 120


_BAD_SCORE = (
    "score.full_time.home IS NULL OR score.full_time.away IS NULL OR score.full_time.home < 0 OR score.full_time.away < 0"
)
#: What the checks need to know of each table.  ``_copy`` numbers the rows of a match id, ``_known`` is null for a
#: line whose match isn't stored.
MEASURES = {
    "match_feed": {"bad": f"count_if(status = 'FINISHED' AND ({_BAD_SCORE}))", "fin": "count_if(status = 'FINISHED')"},
    "fact_match": {"dup": "count_if(_copy = 2)", "matches": "count(*)"},
    "fact_player_match_stats": {
        "orphans": "count_if(_known IS NULL)",
        "acc": "count_if(pass_accuracy < 0 OR pass_accuracy > 1)",
        "mins": f"count_if(minutes < 0 OR minutes > {MAX_MINUTES})",
        "stat_rows": "count(*)",
    },
    "dim_team": {"teams": "count(*)"},
    "fact_standings_snapshot": {"snaps": "count(*)"},
    "dim_date": {"d": "max(date_id)"},
}


def measured(df: DataFrame, table: str) -> tuple[DataFrame, Observation]:
    """``df`` that takes the measures of ``table`` as it is written, and where they can be read afterwards."""
    seen = Observation()
    return df.observe(seen, *[F.expr(measure).alias(name) for name, measure in MEASURES[table].items()]), seen


class QualityCheckFailed(RuntimeError):
    """Raised after logging when at least one check has status FAIL."""


def run_quality_checks(
    fact_match: DataFrame,
    stats: DataFrame,
    dim_team: DataFrame,
    standings: DataFrame,
    dim_date: DataFrame,
    feed: DataFrame,
    today: str,
    mode: str = "api",
) -> DataFrame:
    """The ten checks. ``fact_match`` and ``stats`` need ``match_id`` (stats also
    ``minutes`` and ``pass_accuracy``); ``feed`` is the raw landed match feed.

    Each input is aggregated once: the fact ids give the duplicate count and the row count in
    one pass, the stat lines give the orphan, range, sanity and volume figures in one pass
    (a left join to the distinct fact ids), and the ten result rows are unpivoted from the
    one-row aggregates.
    """
    fact_ids = fact_match.groupBy("match_id").agg(F.count("*").alias("_n"))
    fact_part = fact_ids.agg(F.count_if(F.col("_n") > 1).alias("dup"), F.coalesce(F.sum("_n"), F.lit(0)).alias("matches"))
    known = fact_ids.select("match_id", F.lit(True).alias("_known"))
    stats_part = stats.select("match_id", "minutes", "pass_accuracy").join(known, "match_id", "left").agg(
        F.count_if(F.col("_known").isNull()).alias("orphans"),
        F.count_if((F.col("pass_accuracy") < 0) | (F.col("pass_accuracy") > 1)).alias("acc"),
        F.count_if((F.col("minutes") < 0) | (F.col("minutes") > MAX_MINUTES)).alias("mins"),
        F.count("*").alias("stat_rows"),
    )
    feed_part = feed.agg(
        *[F.expr(measure).alias(name) for name, measure in MEASURES["match_feed"].items()]
    )
    parts = [
        fact_part.selectExpr("stack(2, 'dup', CAST(dup AS DOUBLE), 'matches', CAST(matches AS DOUBLE)) AS (k, v)"),
        stats_part.selectExpr(
            "stack(4, 'orphans', CAST(orphans AS DOUBLE), 'acc', CAST(acc AS DOUBLE), 'mins', CAST(mins AS DOUBLE), "
            "'stat_rows', CAST(stat_rows AS DOUBLE)) AS (k, v)"
        ),
        dim_team.agg(F.count("*").cast("double").alias("v")).selectExpr("'teams' AS k", "v"),
        standings.agg(F.count("*").cast("double").alias("v")).selectExpr("'snaps' AS k", "v"),
        dim_date.agg(F.max("date_id").alias("d")).selectExpr("'d' AS k", "CAST(unix_date(d) AS DOUBLE) AS v"),
        feed_part.selectExpr("stack(2, 'bad', CAST(bad AS DOUBLE), 'fin', CAST(fin AS DOUBLE)) AS (k, v)"),
    ]
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    names = ["dup", "matches", "orphans", "acc", "mins", "stat_rows", "teams", "snaps", "d", "bad", "fin"]
    figures = metrics.groupBy().agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])
    return check_results(figures.withColumn("d", F.expr("date_from_unix_date(CAST(d AS INT))")), today, mode)


def check_results(figures: DataFrame, today: str, mode: str = "api") -> DataFrame:
    """The ten results from one row with all measures."""
    mock = mode == "mock"
    nonempty_fail = "WARN" if mock else "FAIL"
    query = f"""
    SELECT inline(array(
        named_struct('_order', 0, 'check_name', 'no_duplicate_match_id',
                     'status', IF(dup = 0, 'PASS', 'FAIL'), 'metric_value', CAST(dup AS DOUBLE)),
        named_struct('_order', 1, 'check_name', 'orphan_player_stats',
                     'status', IF(orphans = 0, 'PASS', 'FAIL'), 'metric_value', CAST(orphans AS DOUBLE)),
        named_struct('_order', 2, 'check_name', 'pass_accuracy_range',
                     'status', IF(acc = 0, 'PASS', 'FAIL'), 'metric_value', CAST(acc AS DOUBLE)),
        named_struct('_order', 3, 'check_name', 'minutes_sanity',
                     'status', IF(mins = 0, 'PASS', 'FAIL'), 'metric_value', CAST(mins AS DOUBLE)),
        named_struct('_order', 4, 'check_name', 'dim_team_nonempty',
                     'status', IF(teams > 0, 'PASS', '{nonempty_fail}'), 'metric_value', CAST(teams AS DOUBLE)),
        named_struct('_order', 5, 'check_name', 'fact_match_nonempty',
                     'status', IF(matches > 0, 'PASS', '{nonempty_fail}'), 'metric_value', CAST(matches AS DOUBLE)),
        named_struct('_order', 6, 'check_name', 'player_stats_volume',
                     'status', IF(stat_rows > 0, 'PASS', 'FAIL'), 'metric_value', CAST(stat_rows AS DOUBLE)),
        named_struct('_order', 7, 'check_name', 'standings_volume',
                     'status', IF(snaps > 0, 'PASS', 'WARN'), 'metric_value', CAST(snaps AS DOUBLE)),
        named_struct('_order', 8, 'check_name', 'freshness',
                     'status', CASE WHEN d IS NULL THEN '{nonempty_fail}'
                                    WHEN d >= date_sub(DATE'{today}', {FRESHNESS_DAYS}) THEN 'PASS'
                                    WHEN {str(mock).lower()} OR d < make_date(
                                        IF(month(DATE'{today}') >= 7, year(DATE'{today}'), year(DATE'{today}') - 1), 7, 1)
                                    THEN 'WARN' ELSE 'FAIL' END,
                     'metric_value', CAST(datediff(d, DATE'0001-01-01') + 1 AS DOUBLE)),
        named_struct('_order', 9, 'check_name', 'finished_scores',
                     'status', CASE WHEN fin = 0 THEN '{"WARN" if mock else "PASS"}' WHEN bad = 0 THEN 'PASS' ELSE 'FAIL' END,
                     'metric_value', CAST(bad AS DOUBLE))
    ))
    FROM {{figures}}
    """
    rows = figures.sparkSession.sql(query, figures=figures)
    severity = "CASE status WHEN 'PASS' THEN 'INFO' WHEN 'WARN' THEN 'WARN' ELSE 'ERROR' END"
    return rows.selectExpr("check_name", "status", f"{severity} AS severity", "metric_value", "_order")


def check_rows(results: DataFrame) -> DataFrame:
    """Published columns of the check results, in check order."""
    return results.orderBy("_order").select("check_name", "status", "severity", "metric_value")


def summary(results: DataFrame) -> DataFrame:
    """PASS / WARN / FAIL counts of a set of check results."""
    return results.agg(
        F.count_if(F.col("status") == "PASS").alias("pass_count"),
        F.count_if(F.col("status") == "WARN").alias("warn_count"),
        F.count_if(F.col("status") == "FAIL").alias("fail_count"),
    )


def raise_on_failure(results: DataFrame) -> None:
    """Fail the run (after the results were logged) when any check is FAIL."""
    failed = [r["check_name"] for r in results.where(F.col("status") == "FAIL").select("check_name").collect()]
    if failed:
        raise QualityCheckFailed("data-quality checks failed: " + ", ".join(failed))
