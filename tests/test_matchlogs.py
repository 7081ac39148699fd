"""Match-log rows to voted matches, reports, player lines and boards, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from pitchside.operators import matchlogs as ML
from pitchside.sources.tables import MATCH_LOG_TEXT_COLUMNS

COLUMNS = [*MATCH_LOG_TEXT_COLUMNS, "source_file", "line_no"]
SCHEMA = ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in COLUMNS)


def log(line_no, file="x/ana-de-sol_12_logs.csv", **values):
    row = {
        "date": "2023-08-12", "comp": " Primera  Solar", "round": "Matchweek 3", "venue": "Home", "result": "W 2–1",
        "squad": "Atlético Norte", "opponent": "Sur", "min": "90", "gls": "1", "cmp_pct": "81.4%", **values,
    }
    return tuple({**row, "source_file": file, "line_no": line_no}.get(c) for c in COLUMNS)


def stable(text):
    return int(hashlib.sha1(text.encode()).hexdigest()[:12], 16) % 2_000_000_000


KEY = "2023|2023-08-12|atletico norte|sur"


@pytest.fixture(scope="module")
def logs(spark):
    rows = [
        log(1), log(2, result="W 2 - 1"), log(3, result="W 3—1", round="Matchweek 4"),
        log(4, "x/b.csv", player=" Bea ", venue="Extérieur", squad="Sur", opponent="ATLETICO NORTE", result="L 1−2", round="Final", min="20", gls="0", ast="0"),
        log(5, "x/c.csv", player="Cleo", min="25", gls="", cmp_pct="x"), log(6, "x/d.csv", player="Dora", min="140.9", gls="-2", ast="2", cmp_pct="0.5"),
        log(7, "x/e.csv", player="Eva", min="30", gls="0"), log(8, "x/f.csv", player="Fay", min="10", gls="0"),
        log(9, date="2024-07-01", result=" W", opponent="Este"), log(10, date="2024-07-02", result="later", round="Cup", opponent="Este"),
        log(11, date="2023-02-30"), log(12, venue="Neutral"), log(13, squad=" "), log(14, result=None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_candidates_and_votes(logs):
    candidates = ML.side_candidates(logs)
    found = {r.line_no: (r.match_key, r.home_score, r.away_score, r.matchday, r.status) for r in candidates.collect()}
    assert sorted(found) == list(range(1, 11))
    assert found[3] == (KEY, 3, 1, 4, "FINISHED") and found[4] == (KEY, 2, 1, None, "FINISHED")
    assert found[9][1:] == (None, None, 3, "FINISHED") and found[10][1:] == (None, None, None, "SCHEDULED")
    voted = {r.match_key: r for r in ML.vote_matches(candidates).collect()}
    first = voted[KEY]
    assert (first.match_id, first.competition, first.season_start) == (stable(KEY), "primera solar", 2023)
    assert (first.home_score, first.away_score, first.matchday, first.status) == (2, 1, 3, "FINISHED")
    assert first.kickoff_utc == dt.datetime(2023, 8, 12, 12) and len(voted) == 3
    report = {(r.match_key, r.field): (r["values"], r.n_rows) for r in ML.divergence_report(candidates).collect()}
    assert report == {(KEY, "home_score"): (["2", "3"], 8), (KEY, "matchday"): (["3", "4"], 7)}


def test_votes_tie_to_the_smallest_value(spark):
    rows = [log(1, result="W 3-1"), log(2, result="W 2-1")]
    assert ML.vote_matches(ML.side_candidates(spark.createDataFrame(rows, SCHEMA))).first().home_score == 2


def test_player_lines_and_events(logs):
    lines = ML.player_lines(logs)
    found = {r.player_name: r for r in lines.where(f"match_id = {stable(KEY)}").collect()}
    assert set(found) == {"Ana De Sol", "Bea", "Cleo", "Dora", "Eva", "Fay"}
    assert found["Bea"].player_id == stable("player::bea") and found["Bea"].team_id == stable("team::sur")
    assert (found["Dora"].minutes, found["Dora"].goals, found["Dora"].assists, found["Dora"].pass_accuracy) == (130, 0, 2, 0.5)
    assert (found["Cleo"].goals, found["Cleo"].pass_accuracy) == (0, 0.0)
    assert found["Ana De Sol"].line_no == 3 and abs(found["Ana De Sol"].pass_accuracy - 0.814) < 1e-12
    events = {(r.player_name, r.kind, r["count"]) for r in ML.event_timeline(lines).where(f"match_id = {stable(KEY)}").collect()}
    assert events == {("Ana De Sol", "GOAL", 1), ("Dora", "ASSIST", 2), ("Bea", "BENCH", 1), ("Eva", "BENCH", 1), ("Cleo", "BENCH", 1)}


def test_repeated_lines_and_lines_without_a_file_keep_the_greatest(spark):
    unnamed = {"file": None, "player": "Ana"}
    rows = [
        log(5, "x/a.csv", player="Ana", gls="3"), log(5, "x/a.csv", player="Ana", gls="3"), log(9, player="Ana", **{"file": None}),
        log(7, **unnamed, opponent="Este", pos="FW", gls="2"), log(7, **unnamed, opponent="Este", pos="GK", gls="0", ast="1"),
        log(None, **unnamed, opponent="Este", pos="LB"), log(1, None, opponent="Oeste"), log(1, None, opponent="Oeste", min="80"),
    ]
    lines = ML.player_lines(spark.createDataFrame(rows, SCHEMA))
    found = [(r.player_name, r.position, r.minutes, r.goals, r.assists, r.source_file, r.line_no) for r in lines.collect()]
    assert sorted(found, key=repr) == [
        ("Ana", "GK", 90, 0, 1, None, 7), ("Ana", None, 90, 3, 0, "x/a.csv", 5), (None, None, 90, 1, 0, None, 1),
    ]
    events = [(r.player_name, r.kind, r["count"], r.minutes) for r in ML.event_timeline(lines).collect()]
    assert sorted(events, key=repr) == [("Ana", "ASSIST", 1, 90), ("Ana", "GOAL", 3, 90), (None, "GOAL", 1, 90)]
    assert ML.event_timeline(lines.limit(0)).count() == 0


def test_impact_and_board(logs):
    impact = ML.player_impact(ML.player_lines(logs))
    found = {(r.player_name, r.season_start): (r.matches, r.minutes, r.contributions, r.contributions_per_90) for r in impact.collect()}
    assert found[("Dora", 2023)] == (1, 130, 2, 180 / 130) and found[("Ana De Sol", 2024)] == (2, 180, 2, 1.0)
    board = [(r.season_start, r.rank, r.player_name) for r in ML.player_board(impact, min_minutes=90, top=1).orderBy("season_start").collect()]
    assert board == [(2023, 1, "Dora"), (2024, 1, "Ana De Sol")]


def test_scopes_that_the_feed_lacks(spark, logs):
    competitions = spark.createDataFrame([(7, "PRIMERA solar"), (8, "Cup")], "competition_id int, name string")
    api = spark.createDataFrame([(7, 2023), (7, None)], "competition_id int, season_start int")
    voted = ML.vote_matches(ML.side_candidates(logs))
    assert [tuple(r) for r in ML.scopes_to_compute(voted, api, competitions).collect()] == [(7, 2024)]
    fact = ML.log_matches_as_fact(voted, competitions).where(f"match_id = {stable(KEY)}").first()
    assert (fact.competition_id, fact.home_team_id, fact.season) == (7, stable("team::atletico norte"), "2023-2024")
