"""Standings snapshots and the current-table views against a brute-force Python table."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from pitchside.operators import standings as ST

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("competition_id", T.IntegerType()),
        T.StructField("season_start", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("kickoff_utc", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("matchday", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("home_team_name", T.StringType()),
        T.StructField("away_team_id", T.LongType()),
        T.StructField("away_team_name", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
    ]
)


def match(mid, comp, season, md, home, away, hs, as_, status="FINISHED", stage="REGULAR_SEASON", day=1):
    ko = dt.datetime(season, 8, 1, 18, 0) + dt.timedelta(days=7 * (md or 0) + day)
    return (
        mid, comp, season, f"{season}-{season + 1}", ko.date(), ko, status, md, stage, None,
        home, f"Team {home}", away, f"Team {away}", hs, as_,
    )


def competitions(spark):
    return spark.createDataFrame(
        [(1, "L1", "League One", "Nowhere", "LEAGUE"), (2, "CC", "Cup", "Anywhere", "CUP")],
        "competition_id int, code string, name string, area_name string, kind string",
    )


def brute_force(rows):
    """Contract of the cumulative table, computed row by row in Python."""
    counted = [r for r in rows if r[6] == "FINISHED" and r[14] is not None and r[15] is not None and r[2] is not None
               and r[7] is not None and (r[1] == 1 or r[8] in ("GROUP_STAGE", "LEAGUE_STAGE") or (not r[8] and r[7] <= 8))]
    out = {}
    scopes = {(r[1], r[2]) for r in counted}
    for scope in scopes:
        ms = [r for r in counted if (r[1], r[2]) == scope]
        days = sorted({r[7] for r in ms})
        teams = {}
        for r in sorted(ms, key=lambda r: r[0]):
            teams[r[10]] = r[11]
            teams[r[12]] = r[13]
        for d in days:
            table = []
            for t, name in teams.items():
                p = w = dr = l = f = a = 0
                for r in ms:
                    if r[7] > d:
                        continue
                    if r[10] == t:
                        gf, ga = r[14], r[15]
                    elif r[12] == t:
                        gf, ga = r[15], r[14]
                    else:
                        continue
                    p += 1
                    f += gf
                    a += ga
                    w += gf > ga
                    dr += gf == ga
                    l += gf < ga
                table.append((t, name, p, w, dr, l, f, a, 3 * w + dr, f - a))
            table.sort(key=lambda x: (-x[8], -x[9], -x[6], x[1], x[0]))
            ts = max(r[5] for r in ms if r[7] <= d)
            for pos, x in enumerate(table, 1):
                out[(scope[0], scope[1], d, x[0])] = (pos, x[8], x[2], x[3], x[4], x[5], x[6], x[7], x[9], ts)
    return out


def test_snapshots_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    mid = 1
    for comp in (1, 2):
        for season in (2022, 2023):
            teams = list(range(comp * 100, comp * 100 + 6))
            for md in range(1, 9):
                rng.shuffle(teams)
                for i in range(0, 6, 2):
                    status = rng.choice(["FINISHED"] * 8 + ["SCHEDULED", "POSTPONED"])
                    hs = rng.randint(0, 3) if status == "FINISHED" else None
                    as_ = rng.randint(0, 3) if status == "FINISHED" else None
                    stage = "GROUP_STAGE" if comp == 2 and md <= 6 else ("LAST_16" if comp == 2 else "REGULAR_SEASON")
                    rows.append(match(mid, comp, season, md, teams[i], teams[i + 1], hs, as_, status, stage))
                    mid += 1
    # odd rows: missing matchday (left out and counted), blank cup stage at matchday 7, null score
    rows.append(match(mid, 1, 2022, None, 100, 101, 2, 0))
    rows.append(match(mid + 1, 2, 2022, 7, 200, 201, 1, 1, stage=""))
    rows.append(match(mid + 2, 1, 2023, 3, 100, 102, None, 1))
    matches = spark.createDataFrame(rows, MATCH_SCHEMA)
    got = ST.standings_snapshots(matches, competitions(spark)).collect()
    expected = brute_force(rows)
    assert len(got) == len(expected)
    for r in got:
        key = (r.competition_id, r.season_start, r.matchday, r.team_id)
        assert key in expected
        assert (r.position, r.points, r.played_games, r.won, r.draw, r.lost, r.goals_for, r.goals_against,
                r.goal_difference, r.snapshot_ts) == expected[key], key
    ignored = ST.null_matchday_count(matches, competitions(spark)).first()[0]
    assert ignored == 1


def test_ordinal_positions_break_ties_by_name_then_id(spark):
    rows = [
        match(1, 1, 2024, 1, 10, 11, 1, 1),
        match(2, 1, 2024, 1, 12, 13, 1, 1),
    ]
    rows[1] = rows[1][:11] + ("Team 10",) + rows[1][12:]  # made-up: team 12 shares team 10's name
    snap = ST.standings_snapshots(spark.createDataFrame(rows, MATCH_SCHEMA), competitions(spark))
    order = [r.team_id for r in snap.orderBy("position").collect()]
    assert order == [10, 12, 11, 13]


def test_current_standings_delta_and_guardrail(spark):
    rows = []
    mid = 1
    for md in range(1, 4):
        rows.append(match(mid, 1, 2024, md, 1, 2, md % 2, 0))
        rows.append(match(mid + 1, 1, 2024, md, 3, 4, 0, 2))
        mid += 2
    # an older season of the same competition is ignored
    rows.append(match(mid, 1, 2023, 1, 1, 2, 0, 0))
    snap = ST.standings_snapshots(spark.createDataFrame(rows, MATCH_SCHEMA), competitions(spark))
    cur = {r.team_id: r for r in ST.current_standings(snap).collect()}
    assert set(cur) == {1, 2, 3, 4}
    assert all(r.matchday == 3 and r.season_start == 2024 for r in cur.values())
    for r in cur.values():
        assert r.position_delta == r.previous_position - r.position
    # guardrail: a team with more games than matchdays + 1 suppresses the scope
    extra = [match(100 + i, 1, 2024, 1, 1, 3, 1, 0) for i in range(3)]
    snap2 = ST.standings_snapshots(spark.createDataFrame(rows + extra, MATCH_SCHEMA), competitions(spark))
    assert ST.current_standings(snap2).count() == 0
