"""Views over tables and team sides: seasons compared, form, fixtures, periods and group tables, on made-up matches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitchside.operators import sides as SD
from pitchside.operators import standings as ST
from tests.test_standings import MATCH_SCHEMA, competitions, match


@pytest.fixture(scope="module")
def games():
    random.seed(11)
    rows, number = [], 0
    for season, teams in ((2022, (1, 2, 3, 4)), (2023, (1, 2, 3, 5))):
        for matchday, ((a, b), (c, d)) in enumerate((((0, 1), (2, 3)), ((2, 0), (3, 1)), ((0, 3), (1, 2)), ((1, 0), (3, 2))), 1):
            for home, away in ((a, b), (c, d)):
                number += 1
                rows.append(match(number, 1, season, matchday, teams[home], teams[away], random.randrange(4), random.randrange(4), day=number % 3))
    return rows + [match(90, 1, 2023, 9, 1, 2, None, None, status="TIMED"), match(91, 1, 2023, 9, 3, 1, None, None, status="CANCELLED")]


@pytest.fixture(scope="module")
def matches(spark, games):
    return spark.createDataFrame(games, MATCH_SCHEMA)


def test_seasons_compared_and_positions_around_matches(spark, games, matches):
    snapshots = ST.standings_snapshots(matches, competitions(spark))
    place = {(r.season_start, r.matchday, r.team_id): (r.position, r.points) for r in snapshots.collect()}
    compared = {r.team_id: r for r in ST.compare_seasons(ST.season_history(snapshots)).collect()}
    assert set(compared) == {1, 2, 3, 4, 5} and {r.season_a for r in compared.values()} == {2022}
    for team, r in compared.items():
        before, after = place.get((2022, 4, team), (None, None)), place.get((2023, 4, team), (None, None))
        assert (r.position_a, r.points_a, r.position_b, r.points_b) == before + after
        assert r.position_gain == (before[0] - after[0] if before[0] and after[0] else None)
    counted = matches.where("home_score IS NOT NULL")
    context = ST.ranking_context(counted, snapshots).collect()
    season = {g[0]: g[2] for g in games}
    assert len(context) == 32
    for r in context:
        before, after = (place.get((season[r.match_id], r.matchday - i, r.team_id), (None, None)) for i in (1, 0))
        assert (r.position_before, r.points_before, r.position_after, r.points_after) == before + after
    current = ST.current_standings(snapshots)
    table = sorted(current.collect(), key=lambda r: r.position)
    leaders = ST.league_leaders(current).first()
    assert (leaders.leader_team_id, leaders.lead_points) == (table[0].team_id, table[0].points - table[1].points)
    assert leaders.best_attack_team_id == max(table, key=lambda r: (r.goals_for, -r.position)).team_id
    assert leaders.best_defence_team_id == min(table, key=lambda r: (r.goals_against, r.position)).team_id
    live = {r.team_id: r.points_behind_leader for r in ST.live_league_tables(current, competitions(spark)).collect()}
    assert live == {r.team_id: table[0].points - r.points for r in table}
    assert {(r.matchday, r.team_id) for r in ST.standings_curve(snapshots, 1).collect()} == {(day, table[0].team_id) for day in range(1, 5)}


def results(games, team, venue="ALL"):
    """(kickoff, match, points, result) of a team's played matches, oldest first."""
    out = []
    for g in games:
        for side, own, goals, against in (("HOME", g[10], g[14], g[15]), ("AWAY", g[12], g[15], g[14])):
            if own == team and goals is not None and venue in ("ALL", side):
                out.append((g[5], g[0], 3 if goals > against else int(goals == against), "W" if goals > against else "D" if goals == against else "L"))
    return sorted(out)


def test_form_windows(games, matches):
    found = SD.form_window(SD.team_match_sides(matches), (2, 5)).collect()
    assert len(found) == 5 * 3 * 2
    for r in found:
        last = results(games, r.team_id, r["filter"])[-r.n :]
        assert (r.matches, r.points, r.form) == (len(last), sum(x[2] for x in last), [x[3] for x in last])


def test_recent_and_upcoming(games, matches):
    found = SD.recent_and_upcoming(SD.team_match_sides(matches), "2023-08-20", 3).collect()
    recent = {}
    for r in found:
        if r.kind == "RECENT":
            recent.setdefault(r.team_id, {})[r.rank] = r.match_id
    assert recent == {t: dict(enumerate([x[1] for x in results(games, t)[::-1][:3]], 1)) for t in range(1, 6)}
    assert {(r.team_id, r.match_id) for r in found if r.kind == "UPCOMING"} == {(1, 90), (2, 90)}


def test_periods(games, matches):
    first, last = dt.date(2022, 8, 16), dt.date(2022, 8, 22)
    found = {r.team_id: r for r in SD.kpis_vs_previous_period(SD.team_match_sides(matches), str(first), str(last)).collect()}
    for team in range(1, 5):
        played = [(x[0].date(), x[2]) for x in results(games, team)]
        now = [p for day, p in played if first <= day <= last]
        before = [p for day, p in played if first - dt.timedelta(7) <= day < first]
        if now or before:
            r = found.pop(team)
            assert (r.matches, r.points, r.prev_matches, r.prev_points) == (len(now), sum(now), len(before), sum(before))
            assert r.delta_points == sum(now) - sum(before)
    assert not found
