"""Player study against plain Python, on rows made up for the tests."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from pitchside.operators import study as SY

SCHEMA = (
    "season_start int, match_id string, date_id date, player_key string, player_id long, player_name string, team_id long, "
    "team_name string, position_group string, is_starting boolean, minutes int, goals int, assists int, shots int, passes int, pass_accuracy double"
)


@pytest.fixture(scope="module")
def rows():
    random.seed(3)
    out = []
    for season in (2022, 2023):
        for player in range(1, 13):
            for game in range(random.randrange(1, 15)):
                team = 1 if game < 9 else 2
                stats = [random.choice((0, 20, 90, 90)), random.randrange(3), random.randrange(2), random.randrange(6), random.randrange(60)]
                out.append((season, f"m{season}{game}", None, f"k{player}", player, f"P{player:02}", team, f"T{team}", "FWD" if player % 2 else "DEF", game % 3 > 0, *stats, random.random()))
    return out


@pytest.fixture(scope="module")
def matches(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def seasons_of(rows):
    """Rows per (season, player, team)."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[0], r[4], r[6]].append(r)
    return groups


@pytest.mark.parametrize(("text", "group"), [("GK", "GK"), ("df,mf", "DEF"), ("AM,FW", "MID"), ("LW", "FWD"), (None, "UNK"), ("?", "UNK")])
def test_position_groups(spark, text, group):
    assert spark.createDataFrame([(text,)], "p string").selectExpr(f"{SY.position_group('p')} AS g").first().g == group


def test_season_totals(rows, matches):
    found = {(r.season_start, r.player_id, r.team_id): r for r in SY.study_player_season(matches).collect()}
    want = seasons_of(rows)
    assert set(found) == set(want)
    for key, games in want.items():
        r, minutes, ga = found[key], sum(g[10] for g in games), sum(g[11] + g[12] for g in games)
        assert (r.matches_played, r.starts, r.minutes_total, r.ga_total) == (sum(g[10] > 0 for g in games), sum(g[9] for g in games), minutes, ga)
        assert r.sub_apps == sum(g[10] > 0 and not g[9] for g in games) and r.eligible_600 == (minutes >= 600)
        assert r.ga_p90 == pytest.approx(ga * 90 / minutes if minutes else 0)
        assert r.pass_acc_mean == pytest.approx(statistics.fmean(g[15] for g in games))


def test_regularity(rows, matches):
    stats = {}
    for key, games in seasons_of(rows).items():
        games = [g for g in games if g[10] > 0]
        if sum(g[10] for g in games) < 200:
            continue
        rates = [[v(g) * 90 / g[10] for g in games] for v in (lambda g: g[11] + g[12], lambda g: g[13], lambda g: g[14])]
        spread = [statistics.stdev(x) if len(x) > 1 else 0 for x in rates]
        ratios = [s / statistics.fmean(x) for s, x in zip(spread, rates, strict=True) if statistics.fmean(x) > 0]
        stats[key] = (games[0][8], statistics.fmean(rates[0]), statistics.fmean(ratios) if ratios else 0)

    def z(key, i):
        group = [s[i] for k, s in stats.items() if (k[0], s[0]) == (key[0], stats[key][0])]
        deviation = statistics.pstdev(group)
        return 0 if deviation < 1e-12 else (stats[key][i] - statistics.fmean(group)) / deviation

    score = {key: 0.6 * z(key, 1) - 0.4 * z(key, 2) for key in stats}
    found = {(r.season_start, r.player_id, r.team_id): r for r in SY.study_regularity(matches, 200).collect()}
    assert set(found) == set(score) and len(score) > 8
    for key, r in found.items():
        assert r.regularity_score == pytest.approx(score[key], abs=1e-9)
        better = {round(score[k], 9) for k in score if (k[0], stats[k][0]) == (key[0], stats[key][0]) and score[k] > score[key] + 1e-9}
        assert r.regularity_rank_pos == len(better) + 1
        assert r.podium == {1: "🥇", 2: "🥈", 3: "🥉"}.get(r.regularity_rank_pos, "")


def test_views_of_deduplicated_seasons(matches):
    seasons = SY.study_player_season(matches)
    every = seasons.collect()
    deduped = SY.player_season_dedupe(seasons)
    kept = {(r.season_start, r.player_id): r for r in deduped.collect()}
    for key in {(r.season_start, r.player_id) for r in every}:
        best = min((r for r in every if (r.season_start, r.player_id) == key), key=lambda r: (-r.minutes_total, -r.matches_played, r.team_id))
        assert kept[key] == best
    for r in SY.season_index(deduped).collect():
        best = max(k[r.metric] for k in kept.values() if k.player_id == r.player_id)
        assert r["index"] == (pytest.approx(r.value / best) if best else None)
    for r in SY.profile_vs_position(deduped).collect():
        mean = statistics.fmean(k[r.metric] for k in kept.values() if (k.season_start, k.position_group) == (r.season_start, r.position_group))
        top = max(mean, r.player_value)
        assert (r.position_avg, r.player_scaled) == pytest.approx((mean, r.player_value / top if top else 0))
    progress = {r.player_id: r for r in SY.study_progression(deduped, 100).collect()}
    for player, r in progress.items():
        now, before = kept[2023, player], kept[2022, player]
        delta = {c: now[c] - before[c] for c in ("ga_p90", "shots_p90", "passes_p90", "pass_acc_mean")}
        assert r.progress_score == pytest.approx(0.45 * delta["ga_p90"] + 0.2 * delta["shots_p90"] + 0.15 * delta["passes_p90"] + 0.2 * delta["pass_acc_mean"])
    assert set(progress) == {p for s, p in kept if s == 2023 and kept[s, p].minutes_total >= 100 and kept[2022, p].minutes_total >= 100}
    for r in SY.tracked_summary(deduped).collect():
        own = [k for k in kept.values() if k.player_id == r.player_id]
        assert (r.latest_season, r.minutes, r.goals) == (2023, sum(k.minutes_total for k in own), sum(k.goals_total for k in own))
    assert tuple(SY.study_coverage(seasons).first()) == (12, 2, len({r.team_id for r in every}), len(every))


def test_leaders(rows, matches):
    found = [r for r in SY.player_leaders(matches, 3).collect() if (r.season_start, r.board) == (2022, "scorers")]
    totals = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r[0] == 2022:
            totals[r[5]] = [a + b for a, b in zip(totals[r[5]], (r[11], r[12], r[10]), strict=True)]
    best = sorted((-g, -a, m, name) for name, (g, a, m) in totals.items() if g)[:3]
    assert [(r.player_name, r.goals) for r in sorted(found, key=lambda r: r.rank)] == [(name, -g) for g, _, _, name in best]


def test_ids_follow_stored_ones(spark):
    schema = "season_start int, player_name string, team_name string, player_id long"
    stored = spark.createDataFrame([(2023, "Ana", "Norte", 5), (2023, "Ana", "Sur", 6), (2023, "Béa", "Sur", 9)], schema)
    new = spark.createDataFrame([(2023, "ANA", "norte", 1), (2023, "Bea", "Este", 2), (2023, "Ana", "Este", 3), (2024, "Zoe", "Sur", 4)], schema)
    assert {(r.player_name, r.player_id) for r in SY.align_player_ids(new, stored).collect()} == {("ANA", 5), ("Bea", 9), ("Ana", 10), ("Zoe", 11)}
