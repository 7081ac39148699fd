"""Feeds are parsed once, however many tables are built from them."""

from __future__ import annotations

import re

import pytest

from pitchside.operators import matchlogs as ML
from pitchside.plans import backfill, maintenance
from pitchside.plans.common import table
from pitchside.sources.tables import MATCH_LOGS_SCHEMA


def inputs_read(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def rows(spark, schema: str, *values):
    return spark.createDataFrame(spark.sparkContext.parallelize(values or [tuple([None] * len(schema.split(",")))]), schema)


def test_player_lines_shuffle_each_column_once(spark):
    fields = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(fields)
    spark.conf.set(fields, 1000)
    try:
        lines = ML.player_lines(spark.createDataFrame(spark.sparkContext.emptyRDD(), MATCH_LOGS_SCHEMA))
        aggregate = re.search(r"Aggregate .*", lines._jdf.queryExecution().optimizedPlan().toString())[0]
    finally:
        spark.conf.set(fields, before)
    assert len(re.findall(r"source_file#", aggregate)) == len(re.findall(r"line_no#", aggregate)) == 1


def test_events_take_two_passes_over_the_player_lines(spark):
    schema = "match_id long, team_id long, player_id long, player_name string, goals int, assists int, minutes int"
    assert inputs_read(ML.event_timeline(rows(spark, schema))) == 2


@pytest.mark.parametrize("build", [maintenance.warehouse_inputs, maintenance.build_warehouse, backfill.hybrid_star_merge])
def test_match_logs_are_parsed_once_for_matches_and_lines(spark, sf_small, tmp_path, monkeypatch, build):
    calls, parse = [], ML.with_candidate
    monkeypatch.setattr(ML, "with_candidate", lambda logs: calls.append(logs) or parse(logs))
    build(spark, sf_small, str(tmp_path))
    assert len(calls) == 1


def test_generated_methods_stay_within_what_the_java_vm_compiles(spark, sf_small):
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 65535)
    table(spark, sf_small, "match_logs")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
