"""Payload backfill, club merging and player rows from CSV files and provider records, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
import unicodedata

import pytest

from pitchside.functions.text import ascii_key
from pitchside.operators.clubs import canonical_ids, canonical_teams, merged_matches
from pitchside.operators.payloads import newest_standings, payload_matches, payload_seasons
from pitchside.sources.payloads import landed_payloads, unreadable_payloads


def test_ascii_keys_follow_the_decomposition(spark):
    names = ["  Bjørn Åse-Ärger ", "ĲSSEL ﬁnn ½", "Ｆｕｌｌ width", "éa", "___", "", "Ł. O'Neil", "東京 9", "𝐀b", None]

    def key(name):
        plain = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode().lower()
        return re.sub("[^a-z0-9]+", "_", plain).strip("_")

    rows = spark.createDataFrame([(n,) for n in names], "n string").selectExpr("n", f"{ascii_key('n')} AS k").collect()
    assert {r.n: r.k for r in rows} == {n: None if n is None else key(n) for n in names}


def match(match_id, home, away, day="2024-08-10", status="FINISHED", score=(1, 0)):
    goals = {"home": score[0], "away": score[1]}
    return {"id": match_id, "utcDate": f"{day}T18:00:00Z", "status": status, "homeTeam": {"id": home}, "awayTeam": {"id": away}, "score": {"fullTime": goals}}


def test_payload_backfill(spark):
    row = {"team": {"id": 1, "name": "A"}, "position": 1, "points": 3}
    table = {"season": {"currentMatchday": 1}, "standings": [{"type": "TOTAL", "table": [row]}, {"type": "HOME", "table": [row]}]}
    first = {
        "season": 2024, "extracted_at_utc": "2024-08-11T00:00:00Z", "competition": {"id": 7}, "teams": [{"id": 1}, {"id": None}],
        "matches": [match(10, 1, 2, score=(0, 0)), match(11, 1, 0, day="2024-08-12"), match(12, 2, 3, score=(None, 2))], "standings": table,
    }
    later = {"season": 2024, "extracted_at_utc": "2024-08-12T00:00:00Z", "competition": {"id": 7}, "matches": [match(10, 1, 2, score=(4, 1)), match(13, 3, 1, status="TIMED", score=(None, None))]}
    nameless = {"season": 2023, "extracted_at_utc": "2023-08-12T00:00:00Z"}
    texts = [json.dumps(x) for x in (first, first, later, nameless, {"competition": {"id": 7}})]
    texts += [json.dumps(later)[:-30], "[1]", "", None]
    landed = spark.createDataFrame([(f"f{9 - i}", None, t) for i, t in enumerate(texts)], "source_file string, landed_at timestamp, payload string")
    payloads = landed_payloads(landed)
    assert (payloads.count(), unreadable_payloads(landed).count()) == (4, 5)
    found = {tuple(r) for r in payload_seasons(payloads, newest_standings(payloads)).collect()}
    assert found == {(7, 2024, 3, 4, 2, 3, 2, 7, 1), (1, 2023, 1, 0, 0, 0, 0, 0, 0)}
    assert {(r.match_id, r.home_score) for r in payload_matches(payloads).collect()} == {(10, 4), (12, None), (13, None)}


def test_one_id_per_club(spark):
    teams = spark.createDataFrame(
        [
            ("API", 5, "Atlético  Norte", None, None, None, None), ("API", 9, "ATLETICO NORTE", None, None, None, "crest"),
            ("CSV", 700, "atletico norte", None, None, None, None), ("CSV", 9, "sur", None, None, None, None),
            ("API", 3, " ", None, None, None, None), ("API", 4, None, None, None, None, None),
        ],
        "source string, team_id long, team_name string, short_name string, tla string, country string, crest_url string",
    )
    ids = canonical_ids(teams)
    assert {tuple(r) for r in ids.collect()} == {("API", 5, 9), ("API", 9, 9), ("CSV", 700, 9), ("CSV", 9, 9), ("API", 3, 3), ("API", 4, 4)}
    assert {r.team_id: r.team_name for r in canonical_teams(teams, ids).collect()} == {9: "ATLETICO NORTE", 3: " ", 4: None}
    stored = teams.where("team_id = 700").drop("source")
    assert {r.canonical_team_id for r in canonical_ids(teams, stored).where("team_id IN (5, 700)").collect()} == {700}


def test_api_match_wins_over_the_same_match_of_the_logs(spark):
    api, logs = (spark.createDataFrame(rows, "match_id long, status string") for rows in ([(1, "a"), (2, "a")], [(2, "l"), (3, "l")]))
    assert {tuple(r) for r in merged_matches(api, logs).collect()} == {("API", 1, "a"), ("API", 2, "a"), ("CSV", 3, "l")}
