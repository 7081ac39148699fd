"""Player study: canonical player-by-match rows, season aggregates, regularity and progression.

All scores are aggregates and aggregate windows: per-row per-90 rates, sample standard
deviations per player season, z-scores with population deviations within (season, position
group), dense ranks within (season, position group).  Windows are partitioned by season and
position group; their size is the number of player seasons of a group, which the league
format bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_date, season_start_of
from pitchside.functions.numbers import clamp_int, per90, ratio01, truncated_int
from pitchside.functions.text import collapse_ws, is_blank, lit, name_key, slug_key, strip_ws
from pitchside.operators.feed import latest_by
from pitchside.operators.matchlogs import player_name_from
from pitchside.operators.sequence import dense_ids

DEFAULT_COMPETITION = "Primera Solar"
STARTER_WORDS = ("1", "true", "t", "yes", "y", "start", "starter", "started")
# Position tokens per group, tested in this order after GK.
DEF_TOKENS = ("DF", "CB", "LB", "RB", "WB")
MID_TOKENS = ("MF", "DM", "CM", "AM", "LM", "RM")
FWD_TOKENS = ("FW", "ST", "CF", "LW", "RW")
# Medals for ranks 1, 2 and 3.
PODIUM = {1: "🥇", 2: "🥈", 3: "🥉"}
Z_EPSILON = 1e-12

PLAYER_MATCH_COLUMNS = (
    "season_start match_id date_id player_key player_id player_name team_id team_name position_group is_starting "
    "minutes goals assists shots passes pass_accuracy"
).split()

SEASON_KEYS = ["season_start", "player_id", "player_name", "team_id", "team_name", "position_group"]

PLAYER_SEASON_COLUMNS = SEASON_KEYS + (
    "matches_played starts sub_apps minutes_total goals_total assists_total ga_total shots_total passes_total "
    "pass_acc_mean goals_p90 assists_p90 ga_p90 shots_p90 passes_p90 eligible_600 eligible_900"
).split()


def position_group(pos: str) -> str:
    """GK, DEF, MID, FWD or UNK from a position text by token containment."""
    p = f"upper(coalesce({pos}, ''))"

    def any_of(tokens: tuple[str, ...]) -> str:
        return " OR ".join(f"contains({p}, '{t}')" for t in tokens)

    return (
        f"(CASE WHEN contains({p}, 'GK') THEN 'GK' WHEN {any_of(DEF_TOKENS)} THEN 'DEF' "
        f"WHEN {any_of(MID_TOKENS)} THEN 'MID' WHEN {any_of(FWD_TOKENS)} THEN 'FWD' ELSE 'UNK' END)"
    )


def is_starter(start: str) -> str:
    words = ", ".join(f"'{w}'" for w in STARTER_WORDS)
    return f"coalesce(lower({strip_ws(start)}) IN ({words}), false)"


def podium(rank: Column) -> Column:
    out = F.lit("")
    for r in sorted(PODIUM, reverse=True):
        out = F.when(rank == r, F.lit(PODIUM[r])).otherwise(out)
    return out


def study_player_match(logs: DataFrame, competition: str = DEFAULT_COMPETITION) -> DataFrame:
    """Canonical player-by-match rows of one competition with position groups and dense ids."""
    wanted = lit(" ".join(competition.split()).lower())
    staged = logs.selectExpr(
        "*",
        f"{parse_date('date')} AS _d",
        f"{player_name_from('player', 'source_file')} AS _name",
        f"{slug_key('squad')} AS team_key",
    ).where(f"lower({collapse_ws('comp')}) = {wanted} AND _d IS NOT NULL AND NOT {is_blank('squad')}")
    rows = staged.selectExpr(
        f"{season_start_of('_d')} AS season_start",
        f"concat_ws('|', date_format(_d, 'yyyy-MM-dd'), team_key, {slug_key('opponent')}) AS match_id",
        "_d AS date_id",
        f"concat_ws('|', {slug_key('_name')}, team_key) AS player_key",
        "_name AS player_name",
        "team_key",
        f"{strip_ws('squad')} AS team_name",
        f"{position_group('pos')} AS position_group",
        f"{is_starter('start')} AS is_starting",
        f"{clamp_int(truncated_int('min'), 0, 130)} AS minutes",
        f"{truncated_int('gls')} AS goals",
        f"{truncated_int('ast')} AS assists",
        f"{truncated_int('sh')} AS shots",
        f"{truncated_int('cmp')} AS passes",
        f"{ratio01('cmp_pct')} AS pass_accuracy",
        "source_file",
        "line_no",
    )
    payload = [c for c in rows.columns if c not in ("match_id", "player_key")]
    best = latest_by(rows, ["match_id", "player_key"], ["minutes", "source_file", "line_no"], payload)
    best = dense_ids(best, "player_key", "player_id")
    best = dense_ids(best, "team_key", "team_id")
    return best.select(*PLAYER_MATCH_COLUMNS)


def with_match_features(pm: DataFrame) -> DataFrame:
    """Per-row flags and per-90 rates (0 when a row has no minutes)."""
    played = F.col("minutes") > 0
    return pm.select(
        "*",
        played.alias("played"),
        (played & ~F.col("is_starting")).alias("sub"),
        (F.col("goals") + F.col("assists")).alias("ga"),
        F.expr(per90("goals + assists", "minutes")).alias("ga_p90_row"),
        F.expr(per90("shots", "minutes")).alias("shots_p90_row"),
        F.expr(per90("passes", "minutes")).alias("passes_p90_row"),
    )


def study_player_season(pm: DataFrame) -> DataFrame:
    """Season aggregates: appearances, starts, minutes, totals, per-90 rates, eligibility."""
    f = with_match_features(pm)
    agg = f.groupBy(*SEASON_KEYS).agg(
        F.count_if("played").alias("matches_played"),
        F.count_if("is_starting").alias("starts"),
        F.count_if("sub").alias("sub_apps"),
        F.sum("minutes").cast("long").alias("minutes_total"),
        F.sum("goals").cast("long").alias("goals_total"),
        F.sum("assists").cast("long").alias("assists_total"),
        F.sum("ga").cast("long").alias("ga_total"),
        F.sum("shots").cast("long").alias("shots_total"),
        F.sum("passes").cast("long").alias("passes_total"),
        F.avg("pass_accuracy").alias("pass_acc_mean"),
    )
    m = F.col("minutes_total")
    return agg.select(
        *SEASON_KEYS,
        "matches_played",
        "starts",
        "sub_apps",
        "minutes_total",
        "goals_total",
        "assists_total",
        "ga_total",
        "shots_total",
        "passes_total",
        "pass_acc_mean",
        F.expr(per90("goals_total", "minutes_total")).alias("goals_p90"),
        F.expr(per90("assists_total", "minutes_total")).alias("assists_p90"),
        F.expr(per90("ga_total", "minutes_total")).alias("ga_p90"),
        F.expr(per90("shots_total", "minutes_total")).alias("shots_p90"),
        F.expr(per90("passes_total", "minutes_total")).alias("passes_p90"),
        (m >= 600).alias("eligible_600"),
        (m >= 900).alias("eligible_900"),
    )


def _zscore(x: Column, group: Window) -> Column:
    sd = F.stddev_pop(x).over(group)
    return F.when(sd < Z_EPSILON, F.lit(0.0)).otherwise((x - F.avg(x).over(group)) / sd)


def study_regularity(pm: DataFrame, min_minutes: int = 600) -> DataFrame:
    """Regularity score: per-90 level against match-to-match spread, standardised by group."""
    f = with_match_features(pm).where(F.col("minutes") > 0)
    agg = f.groupBy(*SEASON_KEYS).agg(
        F.sum("minutes").cast("long").alias("minutes_total"),
        F.count("*").alias("matches_played"),
        *[
            x
            for m in ("ga", "shots", "passes")
            for x in (
                F.avg(f"{m}_p90_row").alias(f"{m}_p90_mean"),
                F.coalesce(F.stddev_samp(f"{m}_p90_row"), F.lit(0.0)).alias(f"{m}_p90_std"),
            )
        ],
    ).where(F.col("minutes_total") >= min_minutes)

    def cv(m: str) -> Column:
        return F.when(F.col(f"{m}_p90_mean") > 0, F.col(f"{m}_p90_std") / F.col(f"{m}_p90_mean"))

    cvs = F.array(cv("ga"), cv("shots"), cv("passes"))
    non_null = F.filter(cvs, lambda x: x.isNotNull())
    stability = F.when(F.size(non_null) > 0, F.aggregate(non_null, F.lit(0.0), lambda a, x: a + x) / F.size(non_null)).otherwise(0.0)
    agg = agg.withColumn("stability_proxy", stability)
    group = Window.partitionBy("season_start", "position_group")
    agg = agg.withColumn("perf_z", _zscore(F.col("ga_p90_mean"), group)).withColumn(
        "stab_z", -_zscore(F.col("stability_proxy"), group)
    )
    agg = agg.withColumn("regularity_score", F.col("perf_z") * 0.6 + F.col("stab_z") * 0.4)
    rank = F.dense_rank().over(group.orderBy(F.col("regularity_score").desc()))
    agg = agg.withColumn("regularity_rank_pos", rank.cast("int"))
    return agg.select(
        *SEASON_KEYS,
        "minutes_total",
        "matches_played",
        "ga_p90_mean",
        "ga_p90_std",
        "shots_p90_mean",
        "shots_p90_std",
        "passes_p90_mean",
        "passes_p90_std",
        "stability_proxy",
        "perf_z",
        "stab_z",
        "regularity_score",
        "regularity_rank_pos",
        podium(F.col("regularity_rank_pos")).alias("podium"),
    )


def player_season_dedupe(seasons: DataFrame) -> DataFrame:
    """One row per (season, player): most minutes, then most matches, smallest team, group."""
    payload = [c for c in seasons.columns if c not in ("season_start", "player_id")]
    order = F.struct(
        (-F.col("minutes_total")).alias("_a"),
        (-F.col("matches_played")).alias("_b"),
        F.col("team_id").alias("_c"),
        F.col("position_group").alias("_d"),
        *[F.col(c) for c in payload],
    )
    best = seasons.groupBy("season_start", "player_id").agg(F.min(order).alias("_v"))
    return best.select("season_start", "player_id", *[F.col(f"_v.{c}").alias(c) for c in payload]).select(*seasons.columns)


PROGRESSION_DELTAS = ("goals_p90", "assists_p90", "ga_p90", "shots_p90", "passes_p90", "pass_acc_mean")


def study_progression(deduped: DataFrame, min_minutes: int = 600) -> DataFrame:
    """Season-on-season progression score from per-90 deltas, ranked by season and group."""
    cur = deduped.where(F.col("minutes_total") >= min_minutes)
    prev = cur.select(
        (F.col("season_start") + 1).alias("season_start"),
        "player_id",
        *[F.col(c).alias(f"{c}_prev") for c in (*PROGRESSION_DELTAS, "minutes_total")],
    )
    j = cur.join(prev, ["season_start", "player_id"])
    deltas = {c: F.coalesce(F.col(c) - F.col(f"{c}_prev"), F.lit(0.0)) for c in PROGRESSION_DELTAS}
    score = (
        deltas["ga_p90"] * 0.45 + deltas["shots_p90"] * 0.20 + deltas["passes_p90"] * 0.15 + deltas["pass_acc_mean"] * 0.20
    )
    out = j.select(
        "season_start",
        "player_id",
        "player_name",
        "team_name",
        "position_group",
        "minutes_total",
        F.col("minutes_total_prev").alias("minutes_total_prev"),
        *[deltas[c].alias(f"delta_{c}") for c in PROGRESSION_DELTAS],
        (F.col("minutes_total") - F.col("minutes_total_prev")).alias("delta_minutes_total"),
        score.alias("progress_score"),
    )
    group = Window.partitionBy("season_start", "position_group").orderBy(F.col("progress_score").desc())
    out = out.withColumn("progress_rank_pos", F.dense_rank().over(group).cast("int"))
    return out.withColumn("podium", podium(F.col("progress_rank_pos")))


def player_profiles(
    regularity: DataFrame, progression: DataFrame, deduped: DataFrame, min_minutes: int = 600
) -> DataFrame:
    """Per season: the most regular, the most improved and the most undervalued player."""

    def best(df: DataFrame, profile: str, value: Column) -> DataFrame:
        picked = df.withColumn("_val", value).where(F.col("_val").isNotNull()).groupBy("season_start").agg(
            F.min(
                F.struct((-F.col("_val")).alias("k"), F.col("player_id").alias("player_id"), "player_name", "team_name", F.col("_val").alias("value"))
            ).alias("_b")
        )
        return picked.select(
            "season_start",
            F.lit(profile).alias("profile"),
            F.col("_b.player_id").alias("player_id"),
            F.col("_b.player_name").alias("player_name"),
            F.col("_b.team_name").alias("team_name"),
            F.col("_b.value").alias("value"),
        )

    regular = best(regularity, "most_regular", F.col("regularity_score"))
    improved = best(progression, "most_improved", F.col("progress_score"))
    eligible = deduped.where(F.col("minutes_total") >= min_minutes)
    med = eligible.groupBy("season_start").agg(F.median("minutes_total").alias("_med"))
    under = eligible.join(med, "season_start").where(F.col("minutes_total") <= F.col("_med"))
    under_score = F.col("ga_p90") * (F.lit(1.0) - F.col("minutes_total") / F.col("_med"))
    undervalued = best(under, "undervalued", under_score)
    return regular.unionByName(improved).unionByName(undervalued)


def player_leaders(pm: DataFrame, top: int = 12) -> DataFrame:
    """Top scorers and assisters per season with the club where each played most."""
    per_club = pm.groupBy("season_start", "player_name", "team_name").agg(F.sum("minutes").alias("_club_min"))
    club = per_club.groupBy("season_start", "player_name").agg(
        F.min(F.struct((-F.col("_club_min")).alias("m"), F.col("team_name").alias("t"))).alias("_c")
    )
    totals = pm.groupBy("season_start", "player_name").agg(
        F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("minutes").cast("long").alias("minutes"),
    ).join(club, ["season_start", "player_name"])
    totals = totals.withColumn("team_name", F.col("_c.t"))
    boards = []
    for board, stat, other in (("scorers", "goals", "assists"), ("assisters", "assists", "goals")):
        w = Window.partitionBy("season_start").orderBy(
            F.col(stat).desc(), F.col(other).desc(), F.col("minutes").asc(), F.col("player_name").asc()
        )
        b = totals.where(F.col(stat) > 0).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
        boards.append(b.select("season_start", F.lit(board).alias("board"), "rank", "player_name", "team_name", "goals", "assists", "minutes"))
    return boards[0].unionByName(boards[1])


INDEX_METRICS = ("ga_p90", "shots_p90", "passes_p90", "pass_acc_mean", "minutes_total")


def _long_metrics(deduped: DataFrame, extra: list[str]) -> DataFrame:
    return deduped.select(
        "player_id",
        "season_start",
        *extra,
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in INDEX_METRICS])).alias("x"),
    ).select("player_id", "season_start", *extra, "x.metric", "x.value")


def season_index(deduped: DataFrame) -> DataFrame:
    """Each season metric as a share of the player's own best season (long form)."""
    long = _long_metrics(deduped, [])
    best = F.max("value").over(Window.partitionBy("player_id", "metric"))
    return long.select(
        "player_id", "season_start", "metric", "value", F.when(best != 0, F.col("value") / best).alias("index")
    )


def profile_vs_position(deduped: DataFrame) -> DataFrame:
    """Each season metric next to its position-group average, both scaled to the larger."""
    group = ["season_start", "position_group", "metric"]
    long = _long_metrics(deduped, ["position_group"])
    long = long.join(long.groupBy(*group).agg(F.avg("value").alias("position_avg")), group)
    top = F.greatest(F.col("value"), F.col("position_avg"))
    return long.select(
        "player_id",
        "season_start",
        "metric",
        "position_group",
        F.col("value").alias("player_value"),
        "position_avg",
        F.when(top != 0, F.col("value") / top).otherwise(0.0).alias("player_scaled"),
        F.when(top != 0, F.col("position_avg") / top).otherwise(0.0).alias("position_scaled"),
    )


def tracked_summary(deduped: DataFrame) -> DataFrame:
    """Per player: latest season's club and group, and career totals with per-90 rates."""
    agg = deduped.groupBy("player_id").agg(
        F.max_by(F.struct("player_name", "season_start", "team_name", "position_group"), "season_start").alias("_l"),
        F.sum("matches_played").cast("long").alias("matches"),
        F.sum("minutes_total").cast("long").alias("minutes"),
        F.sum("goals_total").cast("long").alias("goals"),
        F.sum("assists_total").cast("long").alias("assists"),
    )
    return agg.select(
        "player_id",
        F.col("_l.player_name").alias("player_name"),
        F.col("_l.season_start").alias("latest_season"),
        F.col("_l.team_name").alias("team_name"),
        F.col("_l.position_group").alias("position_group"),
        "matches",
        "minutes",
        "goals",
        "assists",
        F.expr(per90("goals", "minutes")).alias("goals_p90"),
        F.expr(per90("assists", "minutes")).alias("assists_p90"),
    )


def study_coverage(seasons: DataFrame) -> DataFrame:
    """Size of the study: players, seasons, clubs and rows."""
    return seasons.agg(
        F.count_distinct("player_id").alias("players"),
        F.count_distinct("season_start").alias("seasons"),
        F.count_distinct("team_id").alias("clubs"),
        F.count("*").alias("rows"),
    )


def tracked_season_base(pm: DataFrame, standard: DataFrame, deduped: DataFrame) -> DataFrame:
    """Season rows of tracked players: standard-file rows where present, else match-log rows."""
    tracked = pm.selectExpr(f"{name_key('player_name')} AS player_key").distinct()
    cols = ["player_key", "season_start", "team_key", "player_name", "team_name", "source", "_rank",
            "minutes_total", "matches_played", "goals_total", "assists_total", "ga_p90"]
    std = standard.selectExpr(
        f"{name_key('player_name')} AS player_key",
        "season_start",
        f"{name_key('team_name')} AS team_key",
        "player_name",
        "team_name",
        "'standard' AS source",
        "1 AS _rank",
        "minutes_total",
        "matches_played",
        "goals_total",
        "assists_total",
        "ga_p90",
    ).join(tracked, "player_key", "left_semi")
    logs = deduped.selectExpr(
        f"{name_key('player_name')} AS player_key",
        "season_start",
        f"{name_key('team_name')} AS team_key",
        "player_name",
        "team_name",
        "'matches' AS source",
        "2 AS _rank",
        "minutes_total",
        "matches_played",
        "goals_total",
        "assists_total",
        "ga_p90",
    )
    both = std.select(*cols).unionByName(logs.select(*cols))
    payload = [c for c in cols if c not in ("player_key", "season_start", "team_key", "_rank")]
    order = F.struct(F.col("_rank").alias("_r"), *[F.col(c) for c in payload])
    best = both.groupBy("player_key", "season_start", "team_key").agg(F.min(order).alias("_v"))
    return best.select(
        "player_key", "season_start", "team_key", *[F.col(f"_v.{c}").alias(c) for c in payload]
    ).select(
        "player_key", "season_start", "team_key", "player_name", "team_name", "source",
        F.col("minutes_total").cast("long").alias("minutes_total"),
        F.col("matches_played").cast("long").alias("matches_played"),
        F.col("goals_total").cast("long").alias("goals_total"),
        F.col("assists_total").cast("long").alias("assists_total"),
        "ga_p90",
    )


def align_player_ids(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Give new study rows the player ids already stored.

    Both frames carry season_start, player_name, team_name and player_id.  A new row takes
    the stored id of the same (season, player, club); else the stored id of the same
    (season, player) when exactly one id exists for it; else a new id above the stored
    maximum, numbered by player name key (dense, ascending) among the unmatched rows.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{name_key('player_name')} AS _pk", f"{name_key('team_name')} AS _tk")

    s = keyed(stored).select("season_start", "_pk", "_tk", F.col("player_id").alias("_sid"))
    exact = s.groupBy("season_start", "_pk", "_tk").agg(F.min("_sid").alias("_exact"))
    unique = s.groupBy("season_start", "_pk").agg(F.min("_sid").alias("_only"), F.count_distinct("_sid").alias("_n")).where(
        F.col("_n") == 1
    ).drop("_n")
    n = keyed(new_rows).join(exact, ["season_start", "_pk", "_tk"], "left").join(unique, ["season_start", "_pk"], "left")
    n = n.withColumn("_matched", F.coalesce("_exact", "_only"))
    top = stored.agg(F.coalesce(F.max("player_id"), F.lit(0)).alias("_max"))
    unmatched = n.where(F.col("_matched").isNull()).select("_pk").distinct()
    ranked = dense_ids(unmatched, "_pk", "_rank")
    n = n.join(ranked, "_pk", "left").join(F.broadcast(top), how="left")
    new_id = F.coalesce(F.col("_matched"), F.col("_max") + F.col("_rank")).cast("long")
    return n.withColumn("player_id", new_id).select(*new_rows.columns)
