"""Team perspective of matches and the team-level analytics built on it.

``team_match_sides`` turns each match into a HOME and an AWAY row with one ``explode`` of a
two-element array, so a single scan feeds every team-level aggregate.  Top-n per team uses
``row_number() <= n`` which Spark executes with a per-group limit before the full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import micros

SIDE_COLUMNS = (
    "match_id venue team_id team_name opponent_id opponent_name competition_id season_start match_date "
    "kickoff_utc status goals_for goals_against result points"
).split()


def team_match_sides(matches: DataFrame) -> DataFrame:
    """One row per match and side with venue, goals, result (W/D/L) and points."""

    def side(venue: str, me: str, other: str) -> Column:
        return F.struct(
            F.lit(venue).alias("venue"),
            F.col(f"{me}_team_id").alias("team_id"),
            F.col(f"{me}_team_name").alias("team_name"),
            F.col(f"{other}_team_id").alias("opponent_id"),
            F.col(f"{other}_team_name").alias("opponent_name"),
            F.col(f"{me}_score").alias("goals_for"),
            F.col(f"{other}_score").alias("goals_against"),
        )

    exploded = matches.select(
        "match_id",
        "competition_id",
        "season_start",
        "match_date",
        "kickoff_utc",
        "status",
        F.explode(F.array(side("HOME", "home", "away"), side("AWAY", "away", "home"))).alias("s"),
    ).select("*", "s.*").drop("s")
    decided = (F.col("status") == "FINISHED") & F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    result = (
        F.when(~decided, F.lit(None))
        .when(F.col("goals_for") > F.col("goals_against"), "W")
        .when(F.col("goals_for") == F.col("goals_against"), "D")
        .otherwise("L")
    )
    points = F.when(result == "W", 3).when(result == "D", 1).when(result == "L", 0)
    return exploded.withColumn("result", result).withColumn("points", points.cast("int")).select(*SIDE_COLUMNS)


def _played(sides: DataFrame) -> DataFrame:
    return sides.where(F.col("result").isNotNull())


def _latest_first() -> list[Column]:
    return [F.col("kickoff_utc").desc_nulls_last(), F.col("match_date").desc_nulls_last(), F.col("match_id").desc()]


def recent_form(sides: DataFrame, n: int = 5) -> DataFrame:
    """Last n results of every team in every competition season, most recent first."""
    keys = ["competition_id", "season_start", "team_id"]
    w = Window.partitionBy(*keys).orderBy(*_latest_first())
    top = _played(sides).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return (
        top.groupBy(*keys)
        .agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_rn", "result"))), lambda x: x["result"]).alias("form"),
            F.sum("points").cast("int").alias("form_points"),
            F.min_by("match_date", "_rn").alias("last_match_date"),
        )
        .select(*keys, "form", "form_points", "last_match_date")
    )


def _outcome_sums(df: DataFrame) -> list[Column]:
    return [
        F.count_if(F.col("result") == "W").cast("int").alias("won"),
        F.count_if(F.col("result") == "D").cast("int").alias("draw"),
        F.count_if(F.col("result") == "L").cast("int").alias("lost"),
        F.coalesce(F.sum(F.when(F.col("result").isNotNull(), F.col("goals_for"))), F.lit(0)).cast("int").alias("goals_for"),
        F.coalesce(F.sum(F.when(F.col("result").isNotNull(), F.col("goals_against"))), F.lit(0)).cast("int").alias("goals_against"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("int").alias("points"),
    ]


def team_kpis(sides: DataFrame) -> DataFrame:
    """Played, W/D/L, goals, points, win rate and unplayed count per team and competition season."""
    keys = ["team_id", "competition_id", "season_start"]
    agg = sides.groupBy(*keys).agg(
        F.count_if(F.col("result").isNotNull()).cast("int").alias("matches"),
        *_outcome_sums(sides),
        F.count_if(F.col("result").isNull()).cast("int").alias("scheduled"),
    )
    win_rate = F.when(F.col("matches") > 0, F.round(F.col("won") * 100.0 / F.col("matches"), 1))
    return agg.select(
        *keys,
        "matches",
        "won",
        "draw",
        "lost",
        "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        "points",
        win_rate.alias("win_rate"),
        "scheduled",
    )


def kpis_vs_previous_period(sides: DataFrame, date_start: str, date_end: str) -> DataFrame:
    """Team numbers in [date_start, date_end] next to the same-length period just before."""
    start = F.to_date(F.lit(date_start))
    end = F.to_date(F.lit(date_end))
    length = F.datediff(end, start) + 1
    prev_start = F.date_sub(start, length)
    prev_end = F.date_sub(start, 1)
    played = _played(sides)
    cur = F.col("match_date").between(start, end)
    prev = F.col("match_date").between(prev_start, prev_end)
    rows = played.where(cur | prev).withColumn("_cur", cur)

    def s(cond: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("int")

    c, p = F.col("_cur"), ~F.col("_cur")
    agg = rows.groupBy("team_id").agg(
        s(c, F.lit(1)).alias("matches"),
        s(c & (F.col("result") == "W"), F.lit(1)).alias("won"),
        s(c & (F.col("result") == "D"), F.lit(1)).alias("draw"),
        s(c & (F.col("result") == "L"), F.lit(1)).alias("lost"),
        s(c, F.col("goals_for")).alias("goals_for"),
        s(c, F.col("goals_against")).alias("goals_against"),
        s(c, F.col("points")).alias("points"),
        s(p, F.lit(1)).alias("prev_matches"),
        s(p, F.col("points")).alias("prev_points"),
        s(p, F.col("goals_for")).alias("_prev_gf"),
        s(p, F.col("goals_against")).alias("_prev_ga"),
    )
    return agg.select(
        "team_id",
        "matches",
        "won",
        "draw",
        "lost",
        "goals_for",
        "goals_against",
        "points",
        "prev_matches",
        "prev_points",
        (F.col("points") - F.col("prev_points")).alias("delta_points"),
        ((F.col("goals_for") - F.col("goals_against")) - (F.col("_prev_gf") - F.col("_prev_ga"))).alias(
            "delta_goal_difference"
        ),
    )


def team_points_progress(sides: DataFrame) -> DataFrame:
    """Each played match of a team's competition season in order, with cumulative points."""
    keys = ["team_id", "competition_id", "season_start"]
    order = [F.col("kickoff_utc").asc_nulls_last(), F.col("match_date").asc_nulls_last(), F.col("match_id")]
    w = Window.partitionBy(*keys).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _played(sides).select(
        "team_id",
        "match_id",
        "competition_id",
        "season_start",
        F.row_number().over(w).cast("int").alias("match_number"),
        "points",
        F.sum("points").over(running).cast("int").alias("cumulative_points"),
        (F.col("goals_for") + F.col("goals_against")).cast("int").alias("total_goals"),
    )


def league_table_from_matches(sides: DataFrame) -> DataFrame:
    """Plain P/W/D/L/GF/GA/GD/Pts table per competition season over every played match."""
    keys = ["competition_id", "season_start", "team_id"]
    agg = _played(sides).groupBy(*keys).agg(F.count("*").cast("int").alias("played"), *_outcome_sums(sides))
    agg = agg.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    w = Window.partitionBy("competition_id", "season_start").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team_id")
    )
    return agg.select(
        *keys,
        "played",
        "won",
        "draw",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def home_away_split(sides: DataFrame) -> DataFrame:
    """Home against away: matches, points, goals and per-match rates (2 decimals)."""
    keys = ["team_id", "competition_id", "season_start", "venue"]
    agg = _played(sides).groupBy(*keys).agg(
        F.count("*").cast("int").alias("matches"),
        F.sum("points").cast("int").alias("points"),
        F.sum("goals_for").cast("int").alias("goals_for"),
        F.sum("goals_against").cast("int").alias("goals_against"),
    )
    return agg.select(
        *keys,
        "matches",
        "points",
        "goals_for",
        "goals_against",
        F.round(F.col("points") / F.col("matches"), 2).alias("points_per_match"),
        F.round(F.col("goals_for") / F.col("matches"), 2).alias("goals_for_per_match"),
        F.round(F.col("goals_against") / F.col("matches"), 2).alias("goals_against_per_match"),
    )


def form_window(sides: DataFrame, sizes: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Each team's last n played matches (all competitions), overall and by venue."""
    played = _played(sides)
    tagged = played.select(
        "*", F.explode(F.array(F.lit("ALL"), F.col("venue"))).alias("filter")
    )
    w = Window.partitionBy("team_id", "filter").orderBy(*_latest_first())
    top = tagged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max(sizes))
    per_n = top.select("*", F.explode(F.array(*[F.lit(n) for n in sizes])).alias("n")).where(F.col("_rn") <= F.col("n"))
    return per_n.groupBy("team_id", "filter", "n").agg(
        F.count("*").cast("int").alias("matches"),
        F.sum("points").cast("int").alias("points"),
        F.transform(F.reverse(F.array_sort(F.collect_list(F.struct(F.col("_rn").alias("k"), "result")))), lambda x: x["result"]).alias(
            "form"
        ),
    ).select("team_id", "filter", F.col("n").cast("int").alias("n"), "matches", "points", "form")


def recent_and_upcoming(sides: DataFrame, today: str, n: int = 5) -> DataFrame:
    """Each team's n latest played matches and n next fixtures relative to ``today``."""
    day = F.to_date(F.lit(today))
    both_scores = F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    played = (F.col("status") == "FINISHED") | (both_scores & (F.col("match_date") < day))
    upcoming = ~played & ~F.coalesce(F.col("status") == "CANCELLED", F.lit(False)) & (F.col("match_date") >= day)
    rows = sides.withColumn(
        "kind", F.when(played, F.lit("RECENT")).when(upcoming, F.lit("UPCOMING"))
    ).where(F.col("kind").isNotNull())
    kick_null = F.col("kickoff_utc").isNull().cast("long")
    ko_micros = F.expr(micros("kickoff_utc"))
    days = F.unix_date("match_date").cast("long")

    def order(a: Column, b: Column, c: Column, d: Column) -> Column:
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"), c.cast("long").alias("c"), d.cast("long").alias("d"))

    recent_order = order(kick_null, -ko_micros, -days, -F.col("match_id"))
    next_order = order(days, kick_null, ko_micros, F.col("match_id"))
    rows = rows.withColumn("_ord", F.when(F.col("kind") == "RECENT", recent_order).otherwise(next_order))
    w = Window.partitionBy("team_id", "kind").orderBy("_ord")
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("team_id", "kind", "rank", "match_id", "match_date", "opponent_id", "venue", "goals_for", "goals_against", "status")
    )


def result_distribution(sides: DataFrame) -> DataFrame:
    """W/D/L counts per team and competition season, zero-filled."""
    keys = ["team_id", "competition_id", "season_start"]
    agg = sides.groupBy(*keys).agg(
        F.count_if(F.col("result") == "W").alias("W"),
        F.count_if(F.col("result") == "D").alias("D"),
        F.count_if(F.col("result") == "L").alias("L"),
    )
    return agg.unpivot(keys, ["W", "D", "L"], "result", "matches").select(
        *keys, "result", F.col("matches").cast("long").alias("matches")
    )
