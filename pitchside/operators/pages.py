"""Match and club pages prepared for all matches and clubs at once, one row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import micros

FORM_MATCHES = 5
PLAYER_FIELDS = ["player_id", "player_name", "team_name", "minutes", "goals", "assists", "shots", "passes", "pass_accuracy"]


def _results(rows: Column) -> Column:
    return F.coalesce(F.transform(rows, lambda r: r["result"]), F.array().cast("array<string>"))


def form_before(sides: DataFrame, n: int = FORM_MATCHES) -> DataFrame:
    """``match_id``, ``venue`` and ``form``: the side's latest n results of the same season before this kickoff, oldest first."""
    earlier = (
        Window.partitionBy("team_id", "competition_id", "season_start").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    )
    known = F.when(F.col("result").isNotNull() & F.col("at").isNotNull(), F.struct("at", "match_id", "result"))
    placed = sides.withColumn("at", F.expr(micros("kickoff_utc"))).withColumn("earlier", F.array_sort(F.collect_list(known).over(earlier)))
    latest = F.slice("earlier", F.greatest(F.size("earlier") - n + 1, F.lit(1)), n)
    dated = F.col("at").isNotNull() & F.col("season_start").isNotNull()
    return placed.select("match_id", "venue", _results(F.when(dated, latest)).alias("form"))


def player_lists(lines: DataFrame) -> DataFrame:
    """``match_id`` and ``players``: its player lines, most minutes, goals and assists first."""
    best_first = [F.coalesce(-F.col(c), F.lit(1)).alias(f"_{c}") for c in ("minutes", "goals", "assists")]
    order = F.struct(*best_first, F.col("player_name").alias("_name"), F.col("player_id").alias("_id"), *PLAYER_FIELDS)
    listed = lines.groupBy("match_id").agg(F.array_sort(F.collect_list(order)).alias("rows"))
    return listed.select("match_id", F.transform("rows", lambda r: F.struct(*[r[c].alias(c) for c in PLAYER_FIELDS])).alias("players"))


def match_pages(matches: DataFrame, names: DataFrame, teams: DataFrame, sides: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per match: its details, both clubs with crest and form before the match, and the player lines.

    ``names`` has the competition name of each match.
    """
    form, pages = form_before(sides), matches.join(names.select("match_id", "competition_name"), "match_id", "left")
    for side in ("home", "away"):
        club = teams.select(
            F.col("team_id").alias(f"{side}_team_id"), F.col("team_name").alias(f"{side}_name"),
            F.col("short_name").alias(f"{side}_short_name"), F.col("crest_url").alias(f"{side}_crest_url"),
        )
        own = form.where(F.col("venue") == side.upper()).select("match_id", F.col("form").alias(f"{side}_form"))
        pages = pages.join(club, f"{side}_team_id", "left").join(own, "match_id", "left")
    pages = pages.join(player_lists(lines), "match_id", "left")
    clubs = {side: [f"{side}_team_id", F.col(f"{side}_name").alias(f"{side}_team_name"), *(f"{side}_{c}" for c in ("short_name", "crest_url", "form"))]
             for side in ("home", "away")}
    none = F.array().cast(pages.schema["players"].dataType)
    return pages.select(
        "match_id", "competition_name", "season", "match_date", "kickoff_utc", "status", "matchday", "stage", "group_name",
        *clubs["home"], *clubs["away"], "home_score", "away_score", F.coalesce("players", none).alias("players"),
    )


def club_pages(groups: DataFrame, history: DataFrame, sides: DataFrame, players: DataFrame) -> DataFrame:
    """One row per club: its ids, its seasons in order, titles, latest results (oldest first) and squad names.

    ``groups`` are the alias groups of all team ids; what belongs to any id belongs to the club.
    """
    members = groups.select("alias_key", F.explode("alias_ids").alias("team_id"))
    season = ["season_start", "competition_id", "position", "team_id"]
    fields = ["season_start", "competition_id", "team_id", "position", "points", "played_games", "goals_for", "goals_against"]
    ordered = F.struct(*[F.col(c).alias(f"_{c}") for c in season], *fields)
    seasons = history.join(members, "team_id").groupBy("alias_key").agg(
        F.array_sort(F.collect_list(ordered)).alias("seasons"), F.count_if("is_champion").cast("int").alias("titles")
    )
    trajectory = F.transform("seasons", lambda s: F.struct(*[s[c].alias(c) for c in fields]))
    # of a match between two ids of the club the away row is the later
    latest = Window.partitionBy("alias_key").orderBy(
        F.col("kickoff_utc").desc_nulls_last(), F.col("match_date").desc_nulls_last(), F.col("match_id").desc(), "venue"
    )
    recent = sides.where("result IS NOT NULL").join(members, "team_id").withColumn("place", F.row_number().over(latest))
    form = recent.where(F.col("place") <= FORM_MATCHES).groupBy("alias_key").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("place")).alias("at"), "result"))).alias("recent")
    )
    squad = players.join(members, "team_id").groupBy("alias_key").agg(F.array_sort(F.collect_set("full_name")).alias("squad"))
    pages = groups.join(seasons, "alias_key", "left").join(form, "alias_key", "left").join(squad, "alias_key", "left")
    pages = pages.withColumn("trajectory", trajectory)
    return pages.select(
        "alias_key", "label", "alias_ids",
        F.coalesce("trajectory", F.array().cast(pages.schema["trajectory"].dataType)).alias("trajectory"),
        F.coalesce("titles", F.lit(0)).alias("titles"),
        _results(F.col("recent")).alias("form"),
        F.coalesce("squad", F.array().cast("array<string>")).alias("squad"),
    )
