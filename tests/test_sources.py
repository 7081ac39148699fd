"""Raw file readers and competition payloads, on small files written by the tests."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pitchside.operators import payloads as PL
from pitchside.sources.payloads import read_competition_payloads


def write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_competition_payload_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    team = {"id": 10, "name": " AC Norte ", "shortName": "Norte", "tla": "NOR", "area": {"name": "Valdoria"}}
    other = {"id": 11, "name": "Real Sur", "shortName": "Sur", "tla": "SUR", "area": {"name": "Valdoria"}}
    payload = {
        "season": 2023, "competition_code": "PSL", "extracted_at_utc": "2023-09-01T06:00:00Z", "standings_matchday": 4,
        "competition": {"id": 3101, "name": "Primera Solar", "area": {"name": "Valdoria"}},
        "teams": [team, other],
        "squads_by_team": [{"team": team, "squad": [{"id": 7, "name": "Ana Costa ", "position": "Offence", "dateOfBirth": "1999-02-30"}]}],
        "matches": [
            {"id": 1, "utcDate": "2023-08-12T18:00:00Z", "status": "FINISHED", "matchday": 1, "stage": "regular_season",
             "homeTeam": team, "awayTeam": other, "score": {"fullTime": {"home": 2, "away": 1}}},
            {"id": 2, "utcDate": "2023-08-19T18:00:00Z", "status": "SCHEDULED", "matchday": 2,
             "homeTeam": {"id": None, "name": "TBD"}, "awayTeam": team, "score": {"fullTime": {}}},
        ],
        "standings": {"season": {"currentMatchday": None}, "standings": [
            {"type": "TOTAL", "table": [
                {"position": 1, "team": {"id": 10, "name": "AC Norte"}, "points": 3, "playedGames": 1, "won": 1, "draw": 0,
                 "lost": 0, "goalsFor": 2, "goalsAgainst": 1, "goalDifference": 1},
                {"position": 2, "team": {"id": 0, "name": "placeholder"}, "points": 0, "playedGames": 0, "won": 0,
                 "draw": 0, "lost": 0, "goalsFor": 0, "goalsAgainst": 0, "goalDifference": 0}]},
            {"type": "HOME", "table": [{"position": 1, "team": {"id": 10, "name": "AC Norte"}, "points": 3}]},
        ]},
    }
    write(folder, "psl-2023.json", json.dumps(payload))
    payloads = read_competition_payloads(spark, folder)
    matches = PL.payload_matches(payloads).collect()
    assert [(m.match_id, m.stage, m.season) for m in matches] == [(1, "REGULAR_SEASON", "2023-2024")]
    teams = {t.team_id: t for t in PL.payload_teams(payloads).collect()}
    assert teams[10].team_name == "AC Norte" and teams[11].short_name == "Sur"
    (player,) = PL.payload_players(payloads).collect()
    assert (player.full_name, player.birth_date, player.team_id) == ("Ana Costa", None, 10)
    (snap,) = PL.standings_from_payload(payloads).collect()
    assert (snap.team_id, snap.matchday, snap.points, snap.competition_id) == (10, 4, 3, 3101)
