"""Fixture payload files into the star schema, on a payload made up for the test."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from pitchside.plans.backfill import load_fixture_payloads
from pitchside.sinks.tables import VersionedTable
from pitchside.sources.fixtures import read_fixture_payloads


def test_fixture_payload_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ana = {"player_id": 7, "full_name": "Ana", "team_id": 1}
    stats = [{"player": ana, "stats": {"minutes": 90, "goals": 1, "pass_accuracy": 81.5}}, {"player": {"player_id": 8}, "stats": {"minutes": 131}}]
    game = {
        "match_id": 5, "date": "2024-05-01", "competition_id": 3, "status": "FINISHED", "home_team": {"team_id": 1, "team_name": "Norte"},
        "away_team": {"team_id": 2, "team_name": "Sur"}, "score": {"home": 1}, "player_stats": stats,
    }
    old = {"extracted_at_utc": "2024-05-01T20:00:00Z", "fixtures": [game, {"match_id": 0}], "squad_players": [{**ana, "position": "FW"}, {"player_id": 9}]}
    new = {"extracted_at_utc": "2024-05-02T20:00:00Z", "fixtures": [{**game, "score": {"home": 1, "away": 2}}], "season": 2023,
           "standings": {"competition_id": 3, "matchday": 1, "table": [{"team_id": 2, "position": 1, "points": 3}]}}
    (folder / "in/sub").mkdir(parents=True)
    for name, text in (("b.json", json.dumps(old, indent=1)), ("sub/a.json", json.dumps(new)), ("c.json", '{"fixtures": ['), ("d.json", "")):
        (folder / "in" / name).write_text(text)
    payloads = read_fixture_payloads(spark, str(folder / "in"))
    want = {"rejected_player_stats": 2, "dim_team": 2, "dim_player": 3, "dim_date": 1, "fact_match": 1, "fact_player_match_stats": 1, "fact_standings_snapshot": 1}
    assert {r.table_name: r["rows"] for r in load_fixture_payloads(payloads, str(folder / "warehouse")).collect()} == want
    match = VersionedTable(spark, str(folder / "warehouse/fact_match")).read().first()
    assert (match.home_score, match.away_score, match.season, match.home_team_name) == (1, 2, "2023-2024", "Norte")
    line = VersionedTable(spark, str(folder / "warehouse/fact_player_match_stats")).read().first()
    assert (line.minutes, line.goals, line.assists, line.pass_accuracy) == (90, 1, 0, 0.815)
