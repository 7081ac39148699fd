"""Writers and the streaming upkeep: upsert laws, insert-only, scope replacement, replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pitchside.operators.feed import land_match_feed
from pitchside.operators.standings import standings_snapshots
from pitchside.sinks.tables import VersionedTable, insert_new, read_scoped, replace_scopes, upsert
from pitchside.sources.tables import MATCH_FEED_SCHEMA, read_table
from pitchside.streaming import match_updates
from pitchside.streaming.match_updates import MatchUpdateStore, run_match_updates


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_is_idempotent_and_insert_never_touches_stored_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, os.path.join(root, "t"))
    table.commit(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    upsert(table, source, ["k"])
    once = rows(table.read(), "k")
    assert once == [(1, "a"), (2, "B"), (3, "C")]
    upsert(table, source, ["k"])
    assert rows(table.read(), "k") == once
    insert_new(table, spark.createDataFrame([(3, "X"), (4, "D")], "k int, v string"), ["k"])
    assert rows(table.read(), "k") == [(1, "a"), (2, "B"), (3, "C"), (4, "D")]
    # a committed version number is never rewritten (a replayed batch changes nothing)
    v = table.current_version()
    table.commit(spark.createDataFrame([(9, "z")], "k int, v string"), version=v)
    assert rows(table.read(), "k") == [(1, "a"), (2, "B"), (3, "C"), (4, "D")]


def test_an_upsert_writes_only_the_buckets_of_its_keys(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, root, ["k"], buckets=8)
    table.commit(spark.range(200).selectExpr("id AS k", "'old' AS v"))
    source = spark.createDataFrame([(7, "new"), (500, "new")], "k int, v string")
    version = upsert(table, source, ["k"])
    written = [name for name in os.listdir(table.version_path(version)) if name.startswith("_bucket=")]
    assert sorted(written) == sorted(f"_bucket={b}" for b in table.buckets_of(source)) and len(written) <= 2
    want = [(i, "new" if i in (7, 500) else "old") for i in [*range(200), 500]]
    assert sorted(map(tuple, table.read().collect())) == want
    assert table.read(1).where("v = 'new'").count() == 0  # earlier versions stay readable
    insert_new(table, spark.createDataFrame([(7, "later"), (501, "later")], "k long, v string"), ["k"])
    assert sorted(map(tuple, table.read().collect())) == [*want, (501, "later")]
    # the number of buckets is the stored table's own; replacing all rows leaves none of the old ones
    again = VersionedTable(spark, root, ["k"], buckets=3)
    again.commit(again.read().where("k = 7"))
    assert [tuple(r) for r in again.read().collect()] == [(7, "new")]
    again.commit(again.read().where("k = 8"))
    assert again.read().count() == 0 and again.read().columns == ["k", "v"]


def test_replace_scopes_keeps_other_scopes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "s")
    schema = "competition_id int, season_start int, v int"
    replace_scopes(spark.createDataFrame([(1, 2023, 1), (1, 2024, 2), (2, 2024, 3)], schema), path, ["competition_id", "season_start"])
    replace_scopes(spark.createDataFrame([(1, 2024, 20), (1, 2024, 21)], schema), path, ["competition_id", "season_start"])
    got = read_scoped(spark, path, ["competition_id", "season_start", "v"], {"competition_id": "int", "season_start": "int"})
    assert rows(got, "v") == [(1, 2023, 1), (1, 2024, 20), (1, 2024, 21), (2, 2024, 3)]


def test_stream_equals_batch_with_replays(spark, sf_small):
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = read_table(spark, sf_small, "match_feed")
    comps = read_table(spark, sf_small, "competitions")
    landing = os.path.join(ckpt, "landing")
    years = [r[0] for r in feed.select(F.year("extracted_at")).distinct().orderBy(1).collect()]
    for i, y in enumerate(years):
        feed.where(F.year("extracted_at") == y).coalesce(1).write.parquet(os.path.join(landing, f"batch={i:03d}"))
    store = MatchUpdateStore(spark, os.path.join(ckpt, "store"), comps, buckets=64)
    run_match_updates(spark, landing + "/*", store, os.path.join(ckpt, "checkpoint"), max_files_per_trigger=2)
    expected = land_match_feed(feed)
    assert rows(store.match_fact(), "match_id") == rows(expected, "match_id")
    assert rows(store.standings(), "team_id") == rows(standings_snapshots(expected, comps), "team_id")
    # replaying an already committed batch leaves the stored state unchanged
    store.apply_batch(feed.where(F.year("extracted_at") == years[0]), 0)
    assert rows(store.match_fact(), "match_id") == rows(expected, "match_id")
    # one corrected match touches its own bucket alone
    last = store.versions.current_version()
    late = feed.where("home_team.id IS NOT NULL AND away_team.id IS NOT NULL").limit(1).withColumn("feed_file", F.lit("late"))
    store.apply_batch(late, last)
    assert len([n for n in os.listdir(store.versions.version_path(last + 1)) if n.startswith("_bucket=")]) == 1
    # a restart with the same checkpoint finds nothing new to do
    run_match_updates(spark, landing + "/*", store, os.path.join(ckpt, "checkpoint"))
    assert rows(store.match_fact(), "match_id") == rows(expected, "match_id")


def test_a_batch_computes_the_standings_of_its_scopes_once(spark, monkeypatch, tmp_path):
    def landed(match_id, day, season, home=1):  # matches made up for the test
        teams = [(i, f"club {i}", None, None, None) for i in (home, 2)]
        return ("f", dt.datetime(2024, 1, day), 7, "X", season, match_id, "2023-09-01T18:00:00Z", "FINISHED", 1, None, None, *teams, (None, (2, 1)))

    kept, write = [], match_updates.replace_scopes
    monkeypatch.setattr(match_updates, "replace_scopes", lambda df, *rest: kept.append(df.storageLevel.useDisk) or write(df, *rest))
    competitions = spark.createDataFrame([(7, "LEAGUE")], "competition_id int, kind string")
    store = MatchUpdateStore(spark, str(tmp_path), competitions, buckets=4)
    # match 1 moves to another season; of match 2 an older row arrives late; match 3 has no home team; match 4 comes twice
    batches = [[landed(1, 2, 2023), landed(2, 2, 2023)], [landed(1, 3, 2024), landed(2, 1, 2022), landed(3, 3, 2021, None), *[landed(4, 3, None)] * 2], []]
    for i, batch in enumerate(batches):
        store.apply_batch(spark.createDataFrame(batch, MATCH_FEED_SCHEMA), i)
        expected = land_match_feed(spark.createDataFrame(sum(batches[: i + 1], []), MATCH_FEED_SCHEMA))
        assert rows(store.match_fact(), "match_id") == rows(expected, "match_id")
        assert rows(store.standings(), "team_id") == rows(standings_snapshots(expected, competitions), "team_id")
    assert kept == [True] * len(batches)
