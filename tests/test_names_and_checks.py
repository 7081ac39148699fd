"""Club names, provider lines, quality checks, labels, filters and lookups, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pitchside.functions import labels as LB
from pitchside.functions.filters import MatchFilters, filter_matches, optional_column
from pitchside.operators import lookups as LK
from pitchside.operators import quality as QC
from pitchside.operators import rounds as RD


@pytest.mark.parametrize(
    ("expression", "text"),
    [
        (LB.status_bucket("'paused'"), "live"), (LB.status_bucket("'TIMED'"), "next"), (LB.status_bucket("'?'"), "other"),
        (LB.stage_label("'GROUP_STAGE'"), "Group Stage"), (LB.phase_label("'GROUP'", "'A'", "1"), "GROUP | A"),
        (LB.phase_label("'GROUP'", "NULL", "4"), "Matchday 4"), (LB.phase_label("NULL", "NULL", "NULL"), "Schedule"),
        (LB.trend_label("2"), "↑2"), (LB.trend_label("-3"), "↓3"), (LB.trend_label("0"), "="),
        (LB.duration_label("850"), "850 ms"), (LB.duration_label("12500"), "12.5 s"), (LB.duration_label("192000"), "3.2 min"),
        (LB.competition_display("' Primera  Sólar'", "1"), "Primera Solar"), (LB.competition_display("NULL", "7"), "Competition 7"),
        (LB.birth_date_from_year("1999"), "1999-01-01"),
        (LB.freshness_hours("TIMESTAMP'2024-01-01 00:00:00'", "TIMESTAMP'2024-01-02 01:59:00'"), "25"),
    ],
)
def test_labels(spark, expression, text):
    assert spark.range(1).selectExpr(f"CAST({expression} AS STRING) AS x").first().x == text


def test_match_filters(spark):
    rows = [(1, 7, 2023, dt.date(2024, 1, 1), 1, 2), (2, 7, None, dt.date(2024, 2, 1), 2, 3), (3, 8, 2023, None, 3, 1)]
    matches = spark.createDataFrame(rows, "match_id long, competition_id int, season_start int, match_date date, home_team_id long, away_team_id long")

    def ids(filters, teams=None):
        return {r.match_id for r in filter_matches(matches, filters, teams).collect()}

    assert ids(MatchFilters()) == {1, 2, 3} and ids(MatchFilters(competition_id=7, exclude_blank_seasons=True)) == {1}
    assert ids(MatchFilters(date_start="2024-01-01", date_end="2024-01-31")) == {1} and ids(MatchFilters(season_start=2023)) == {1, 3}
    assert ids(MatchFilters(), spark.createDataFrame([(1,), (1,)], "team_id long")) == {1, 3}
    assert matches.select(optional_column(matches, "match_id"), optional_column(matches, "new", 5, "int")).first().asDict() == {"match_id": 1, "new": 5}


def test_bulk_lookups(spark):
    matches = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, None), (3, dt.date(2024, 1, 2))], "match_id long, match_date date")
    asked = spark.createDataFrame([(1,), (1,), (9,)], "match_id long")
    assert [r.match_id for r in LK.match_detail(matches, asked).collect()] == [1]
    assert [r.match_id for r in LK.match_picker(matches, 2).collect()] == [3, 1]
    lines = spark.createDataFrame([(1, 5, 10), (1, 6, 90), (2, 5, 90)], "match_id long, player_id long, minutes int")
    assert [r.player_id for r in LK.match_player_stats(lines, asked).collect()] == [6, 5]
    groups = spark.createDataFrame([([1, 2],), ([3],)], "alias_ids array<long>")
    assert {tuple(r) for r in LK.alias_ids(groups, spark.createDataFrame([(2,)], "team_id long")).collect()} == {(2, 1), (2, 2)}
    history = spark.createDataFrame([(1, 7, 2023, 2, 50), (1, 7, 2022, 1, 60), (2, 7, 2022, 2, 50)], "team_id long, competition_id int, season_start int, position int, points int")
    assert [r.season_start for r in LK.club_trajectory(history, spark.createDataFrame([(1,)], "team_id long")).collect()] == [2022, 2023]


def test_round_files(spark):
    teams = spark.createDataFrame(
        [(4, "Norte", None, dt.datetime(2024, 1, 1)), (2, "RC Sur", "Sur", dt.datetime(2024, 1, 1)), (3, "Éste", None, dt.datetime(2024, 1, 1))],
        "team_id int, name string, short_name string, last_updated timestamp",
    )
    rows = [
        ("Matchday 1", "2023-08-12", "Norte ", "Sur (SUR)", [2, 0]), ("Matchday 1", "2023-08-12", "FC Este", "Nowhere", [1, 0]),
        ("Matchday 2", "2023-08-19", "Sur", "Este", [1, 1]), ("Matchday 3", "2023-08-26", "Norte", "Este", [1]), ("Matchday 3", "2023-08-26", "Sur", "Norte", None),
    ]
    rounds = spark.createDataFrame([("rounds/l1/2023-24.json", *r) for r in rows], "source_file string, round string, date string, team1 string, team2 string, ft array<int>")
    names = {r.name: (r.team_id, r.matched_by) for r in RD.resolve_team_names(RD.round_team_names(rounds), teams).collect()}
    assert names == {"Norte ": (4, 1), "Norte": (4, 1), "Sur (SUR)": (2, 2), "Sur": (2, 1), "FC Este": (3, 3), "Este": (3, 3), "Nowhere": (None, None)}
    assert [r.name for r in RD.unresolved_round_names(rounds, teams).collect()] == ["Nowhere"]
    competitions = spark.createDataFrame([("L1", 7)], "code string, competition_id int")
    table = {(r.matchday, r.team_id): (r.position, r.points) for r in RD.standings_from_rounds(rounds, competitions, teams).collect()}
    assert {k: v for k, v in table.items() if k[0] == 2} == {(2, 4): (1, 3), (2, 3): (2, 1), (2, 2): (3, 1)}


def test_quality_checks(spark):
    def run(facts, lines, teams, tables, day, goals, mode="api"):
        feed = [("FINISHED", {"full_time": {"home": g, "away": 0}}) for g in goals]
        results = QC.run_quality_checks(
            spark.createDataFrame([(f,) for f in facts], "match_id long"),
            spark.createDataFrame(lines, "match_id long, minutes int, pass_accuracy double"),
            spark.range(teams), spark.range(tables),
            spark.createDataFrame([(day,)] if day else [], "date_id date"),
            spark.createDataFrame(feed, "status string, score struct<full_time:struct<home:int,away:int>>"), "2025-06-30", mode,
        )
        return results, {r.check_name: (r.status, r.metric_value) for r in QC.check_rows(results).collect()}

    results, good = run([1, 2], [(1, 90, 0.5)], 1, 1, dt.date(2025, 6, 25), [1])
    assert {status for status, _ in good.values()} == {"PASS"} and list(good) == list(QC.CHECK_NAMES)
    QC.raise_on_failure(results)
    results, bad = run([1, 1], [(3, 121, 1.5), (1, -1, None)], 0, 0, dt.date(2024, 7, 1), [None, -1, 2])
    assert [bad[c][0] for c in QC.CHECK_NAMES] == ["FAIL"] * 5 + ["PASS", "PASS", "WARN", "FAIL", "FAIL"]
    assert [bad[c][1] for c in QC.CHECK_NAMES[:4]] == [1, 1, 1, 2] and bad["finished_scores"][1] == 2
    assert tuple(QC.summary(results).first()) == (2, 1, 7)
    with pytest.raises(QC.QualityCheckFailed, match="freshness"):
        QC.raise_on_failure(results)
    _, empty = run([], [], 0, 0, None, [], "mock")
    assert {c for c, (status, _) in empty.items() if status == "FAIL"} == {"player_stats_volume"}
