"""Deliveries, files with any header, match history, pages, crosswalk and the logged checks, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pitchside.operators import quality as QC
from pitchside.operators.deliveries import delivery_records
from pitchside.operators.history import MatchHistory, state_at
from pitchside.plans import maintenance, warehouse
from pitchside.plans.study import study_refresh
from pitchside.sinks.tables import VersionedTable, patch_record
from pitchside.sources.headers import any_header_rows, files_without_any_header, resolve_columns
from pitchside.sources.tables import MATCH_FEED_SCHEMA


def test_deliveries_of_any_form_hold_the_same_records(spark):
    records = [{"player": "Ana", "min": 9}, "not an object", None, {"player": "Bea", "goals": [1]}]
    forms = [records, {"data": records}, {"data": [], "items": records}, {"page": 1, "results": records}, {"player_stats": records, "data": "x"}]
    texts = [json.dumps(form) for form in forms] + ["[]", "{}", '{"data": [1', "7"]
    rows = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(texts)], "source_file string, received_at timestamp, content string")
    found: dict[str, list] = {}
    for r in delivery_records(rows).collect():
        found.setdefault(r.source_file, []).append(json.loads(r.record))
    assert found == {str(i): records for i in range(len(forms))}


def test_columns_are_found_by_name():
    assert resolve_columns(["Minutes", "Match Date", "Team", "Performance Gls", "Gls", "Cmp%", "Total Cmp"]) == {
        "cmp_pct": 5, "date": 1, "squad": 2, "min": 0, "gls": 4, "cmp": 6
    }
    # the first name that occurs counts, then the first of equal columns
    assert resolve_columns(["team", "squad", "squad", "min played", "date"]) == {"squad": 1, "min": 3, "date": 4}


def test_files_with_renamed_and_moved_columns_read_the_same(spark):
    plain = "Date,Squad,Min,Gls,Cmp%,Player\n2024-03-01,Norte,90,1,80.5%,Ana\nbad,Norte,1,1,1,Ana\n"
    moved = '﻿Season\r\n\r\nPlayer Name,Performance Goals,Team,Pass Accuracy,Match Date,Minutes\r\nAna,1,Norte,80.5%,2024-03-01,90\r\n"A, B",2\r\n'
    files = spark.createDataFrame([("a.csv", plain), ("b.csv", moved), ("c.csv", "no header\n1,2")], "source_file string, content string")
    found = {r.source_file: r for r in any_header_rows(files).collect()}
    assert set(found) == {"a.csv", "b.csv"} and (found["a.csv"].line_no, found["b.csv"].line_no) == (2, 4)
    for r in found.values():
        assert (r.date, r.squad, r.min, r.gls, r.cmp_pct, r.player, r.sh) == ("2024-03-01", "Norte", "90", "1", "80.5%", "Ana", None)
    assert [r.source_file for r in files_without_any_header(files).collect()] == ["c.csv"]


def feed(spark, rows):
    """Feed rows of match 1 from (day, status, home goals)."""
    team = {"id": 1, "name": "Norte", "short_name": None, "tla": None, "crest": None}
    full = [
        {
            "feed_file": f"f{day}", "extracted_at": dt.datetime(2024, 3, day), "competition_id": 1, "season": 2023, "match_id": 1,
            "utc_date": "2024-03-01T20:00:00Z", "status": status, "home_team": team, "away_team": team | {"id": 2},
            "score": {"winner": None, "full_time": {"home": goals, "away": 0}},
        }
        for day, status, goals in rows
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in MATCH_FEED_SCHEMA.fields) for r in full], MATCH_FEED_SCHEMA)


def test_late_files_correct_the_history_where_they_belong(spark, tmp_path):
    states = [(1, "TIMED", None), (2, "FINISHED", 1), (3, "FINISHED", 1), (5, "FINISHED", 1), (6, "FINISHED", 2)]
    history = MatchHistory(spark, str(tmp_path), buckets=4)
    history.add(feed(spark, states))

    def versions():
        return [(r.valid_from.day, r.valid_to and r.valid_to.day, r.home_score, r.is_correction) for r in history.read().orderBy("valid_from").collect()]

    assert versions() == [(1, 2, None, False), (2, 6, 1, False), (6, None, 2, True)]
    history.add(feed(spark, [(4, "FINISHED", 3), (2, "FINISHED", 1)]))
    assert versions() == [(1, 2, None, False), (2, 4, 1, False), (4, 5, 3, True), (5, 6, 1, True), (6, None, 2, True)]
    assert [r.home_score for r in state_at(history.read(), "2024-03-04 12:00:00").collect()] == [3]


def test_pages_hold_every_match_and_club(spark, sf_small):
    matches = warehouse.land_match_feed(spark, sf_small).toPandas()
    pages = {r.match_id: r for r in warehouse.match_pages(spark, sf_small).collect()}
    assert set(pages) == set(matches.match_id)
    done = matches[(matches.status == "FINISHED") & matches.home_score.notna() & matches.away_score.notna()]
    for m in matches.itertuples():
        for side, team in (("home", m.home_team_id), ("away", m.away_team_id)):
            own = done[(done.home_team_id == team) | (done.away_team_id == team)]
            own = own[(own.competition_id == m.competition_id) & (own.season_start == m.season_start) & (own.kickoff_utc < m.kickoff_utc)]
            form = []
            for x in own.sort_values(["kickoff_utc", "match_id"]).tail(5).itertuples():
                lead = (x.home_score - x.away_score) * (1 if x.home_team_id == team else -1)
                form.append("W" if lead > 0 else "L" if lead < 0 else "D")
            assert pages[m.match_id][f"{side}_form"] == form
    lines = warehouse.land_provider_stats(spark, sf_small).toPandas()
    assert sum(len(page.players) for page in pages.values()) == lines.match_id.isin(matches.match_id).sum()
    clubs = warehouse.club_pages(spark, sf_small).collect()
    assert len(clubs) == warehouse.team_alias_groups(spark, sf_small).count() and all(len(c.form) <= 5 for c in clubs)


def test_checks_are_logged_before_a_failure_stops_the_run(spark, sf_small, tmp_path):
    base = str(tmp_path)
    with pytest.raises(QC.QualityCheckFailed):
        maintenance.run_quality_checks(spark, sf_small, "2025-06-30", warehouse=base, raise_on_fail=True)
    logged = spark.read.parquet(f"{base}/data_quality_check").collect()
    assert {r.check_name for r in logged} == set(QC.CHECK_NAMES) and len(logged) == 10
    stored = VersionedTable(spark, f"{base}/fact_match", ["match_id"]).read()
    assert {r.check_name: r.metric_value for r in logged}["fact_match_nonempty"] == stored.count()


def test_a_record_keeps_the_notes_of_every_patch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    patch_record(table, "first", {"a": "1", "b": "1"})
    record = patch_record(table, "second", {"b": "2"}).collect()
    assert [(r.notes, r.meta) for r in record] == [("first\nsecond", {"a": "1", "b": "2"})]


def test_a_season_left_empty_loses_its_old_rows(spark, sf_small, tmp_path):
    assert study_refresh(spark, sf_small, min_minutes=0, store=str(tmp_path)).where("table_name = 'regularity' AND rows > 0").count() == 1
    again = study_refresh(spark, sf_small, min_minutes=10**6, store=str(tmp_path))
    assert again.where("table_name = 'regularity'").first()["rows"] == 0
    assert again.where("table_name = 'player_match'").first()["rows"] > 0
