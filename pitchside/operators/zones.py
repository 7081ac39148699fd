"""Table zones (continental places, danger, relegation) and squad coverage status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squad size at which a club's squad data counts as complete.
COMPLETE_SQUAD = 18


def generic_zone(position: Column, team_count: Column) -> Column:
    """Zone by place alone: four, one and one continental places, three relegated teams, danger above them."""
    from_below = team_count - position
    small = team_count < 4
    return (
        F.when(position <= 4, "UCL")
        .when(position == 5, "UEL")
        .when(position == 6, "UECL")
        .when(small, None)
        .when(from_below < 3, "RELEGATION")
        .when(from_below == 3, "DANGER")
    )


def league_zones(current: DataFrame, competitions: DataFrame, rules: DataFrame) -> DataFrame:
    """Zones of every row of the current tables.

    ``rules`` (competition_id, position, zone) says which; a position can have several zones.
    Competitions without any rule use the generic zone of the position.
    """
    ids = F.col("competition_id").cast("int").alias("competition_id")
    ruled = rules.groupBy(ids, "position").agg(F.array_sort(F.collect_set("zone")).alias("ruled"))
    sizes = current.groupBy("competition_id").agg(F.count("*").cast("int").alias("team_count"))
    rows = (
        current.join(sizes, "competition_id")
        .join(competitions.select(ids, F.col("name").alias("competition_name")), "competition_id", "left")
        .join(rules.select(ids, F.lit(True).alias("has_rules")).distinct(), "competition_id", "left")
        .join(ruled, ["competition_id", "position"], "left")
    )
    generic = F.array_compact(F.array(generic_zone(F.col("position"), F.col("team_count"))))
    zones = F.when(F.col("has_rules"), F.coalesce("ruled", F.array().cast("array<string>"))).otherwise(generic)
    columns = ["competition_id", "competition_name", "team_id", "team_name", "position", "team_count"]
    return rows.select(*columns, zones.alias("zones"))


def squad_status(players: Column) -> Column:
    return F.when(players >= COMPLETE_SQUAD, "COMPLET").when(players > 0, "PARTIEL").otherwise("INCOMPLET")


def club_squad_summary(dim_team: DataFrame, squads: DataFrame, sides: DataFrame) -> DataFrame:
    """Per club: distinct squad players of its latest squad season, matches, status."""
    s = squads.where(F.col("player_id").isNotNull()).select(F.col("team_id").cast("long").alias("team_id"), "season", "player_id")
    latest = s.groupBy("team_id").agg(F.max("season").alias("season"))
    players = s.join(latest, ["team_id", "season"]).groupBy("team_id").agg(F.count_distinct("player_id").alias("squad_players"))
    matches = sides.groupBy("team_id").agg(F.count("*").alias("matches_in_scope"))
    t = dim_team.select("team_id", "team_name").join(players, "team_id", "left").join(matches, "team_id", "left")
    t = t.na.fill(0, ["squad_players", "matches_in_scope"])
    return t.withColumn("data_quality_status", squad_status(F.col("squad_players")))


def squad_coverage(dim_team: DataFrame, squads: DataFrame, sides: DataFrame) -> DataFrame:
    """Clubs per squad data quality status, and each incomplete club that has matches.

    Rows with a ``team_id`` name a club and its matches; the others count the clubs of a status.
    """
    summary = club_squad_summary(dim_team, squads, sides)
    counts = summary.groupBy("data_quality_status").agg(F.count("*").alias("clubs"))
    missing = summary.where((F.col("data_quality_status") == "INCOMPLET") & (F.col("matches_in_scope") > 0))
    return counts.unionByName(
        missing.select("data_quality_status", "team_id", "team_name", "matches_in_scope"), allowMissingColumns=True
    )
