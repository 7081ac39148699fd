"""Jobs that land feeds and build the star-schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import aliases as AL
from pitchside.operators import deliveries as DL
from pitchside.operators import feed as FD
from pitchside.operators import provider as PV
from pitchside.operators import rounds as RD
from pitchside.operators import standings as ST
from pitchside.operators.crosswalk import player_crosswalk as crosswalk
from pitchside.operators.history import MatchHistory
from pitchside.operators.matches import match_list
from pitchside.operators.matchlogs import player_lines
from pitchside.operators.pages import club_pages as clubs
from pitchside.operators.pages import match_pages as pages
from pitchside.operators.payloads import newest_standings
from pitchside.operators.sides import team_match_sides
from pitchside.plans.common import current_matches, staged, table
from pitchside.session import new_work_dir
from pitchside.sinks.tables import VersionedTable, upsert
from pitchside.sources.payloads import landed_payloads


def standings_from_payload(spark: SparkSession, root: str) -> DataFrame:
    """The provider's own tables from landed payloads: a row per competition season, matchday and team.

    Of several payloads for a matchday the newest extraction counts.
    """
    return newest_standings(landed_payloads(table(spark, root, "competition_payloads")))


def land_match_feed(spark: SparkSession, root: str) -> DataFrame:
    """Current match fact: one row per match, newest landed version."""
    return current_matches(spark, root)


def build_dim_team(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension from the registry and the feed's team structs."""
    return FD.build_dim_team(table(spark, root, "teams"), table(spark, root, "match_feed"))


def build_dim_player(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension from the newest squad row of each player."""
    return FD.build_dim_player(table(spark, root, "squad_players"))


def build_dim_competition(spark: SparkSession, root: str) -> DataFrame:
    """Competition dimension with the continental flag."""
    return FD.build_dim_competition(table(spark, root, "competitions"))


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over every current match date."""
    return FD.build_dim_date(current_matches(spark, root))


def land_provider_stats(spark: SparkSession, root: str) -> DataFrame:
    """Provider player lines resolved to current matches, one per match and player."""
    versions = FD.current_match_versions(table(spark, root, "match_feed"))
    return PV.land_provider_stats(table(spark, root, "provider_stats"), versions)


def resolve_round_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Club names of round-result files mapped to team ids."""
    rounds = table(spark, root, "round_results")
    return RD.resolve_team_names(RD.round_team_names(rounds), table(spark, root, "teams"))


def standings_from_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Standings snapshots backfilled from round-result files."""
    return RD.standings_from_rounds(
        table(spark, root, "round_results"), table(spark, root, "competitions"), table(spark, root, "teams")
    )


def dim_team(spark: SparkSession, root: str) -> DataFrame:
    return FD.build_dim_team(table(spark, root, "teams"), table(spark, root, "match_feed"))


def team_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    """Club ids grouped by alias key with display id, label and alias lists."""
    return AL.team_alias_groups(dim_team(spark, root), current_matches(spark, root))


def merge_team_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Every team id mapped to its club's canonical id."""
    times = FD.team_source_times(table(spark, root, "teams"), table(spark, root, "match_feed"))
    return AL.merge_team_aliases(dim_team(spark, root), times)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed rows set aside because a team id is missing."""
    return FD.feed_quarantine(table(spark, root, "match_feed"))


def unreadable_kickoffs(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed rows whose kickoff text cannot be read."""
    return FD.unreadable_kickoffs(table(spark, root, "match_feed"))


def provider_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Provider records that are not valid JSON objects."""
    return PV.quarantined_records(table(spark, root, "provider_stats"))


def provider_unresolved(spark: SparkSession, root: str) -> DataFrame:
    """Provider lines that resolve to no current match."""
    versions = FD.current_match_versions(table(spark, root, "match_feed"))
    return PV.unresolved_records(table(spark, root, "provider_stats"), versions)


def unresolved_round_names(spark: SparkSession, root: str) -> DataFrame:
    """Club names of round-result files that match no team."""
    return RD.unresolved_round_names(table(spark, root, "round_results"), table(spark, root, "teams"))


def import_deliveries(spark: SparkSession, deliveries: DataFrame, feed: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Read whole provider deliveries (source_file, received_at, content) and store their player lines.

    The lines are upserted into ``fact_player_match_stats``; returns per delivery how many records
    were mapped and skipped.
    """
    staging = new_work_dir(spark, "deliveries")
    records = staged(DL.delivery_records(deliveries), f"{staging}/records")
    resolved, _ = PV.resolve_matches(PV.provider_rows(records), FD.current_match_versions(feed))
    resolved = staged(resolved, f"{staging}/resolved")
    keys = ["match_id", "player_id"]
    store = VersionedTable(spark, f"{warehouse or new_work_dir(spark, 'warehouse')}/fact_player_match_stats", keys)
    upsert(store, PV.best_lines(resolved).where("player_id IS NOT NULL"), keys)
    return DL.delivery_report(deliveries, records, resolved)


def match_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of every match with its period of validity, stored under ``store``.

    Called again with other feed rows, it puts them where they belong in the stored history.
    """
    history = MatchHistory(spark, store or new_work_dir(spark, "match-history"))
    history.add(table(spark, root, "match_feed"))
    return history.read()


def match_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per match with all that its page shows."""
    matches = current_matches(spark, root)
    names = match_list(matches, table(spark, root, "competitions"))
    return pages(matches, names, dim_team(spark, root), team_match_sides(matches), land_provider_stats(spark, root))


def club_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per club with all that its page shows."""
    matches = current_matches(spark, root)
    history = ST.season_history(ST.standings_snapshots(matches, table(spark, root, "competitions")))
    return clubs(team_alias_groups(spark, root), history, team_match_sides(matches), build_dim_player(spark, root))


def player_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The ids that squad lists, match logs and provider records give to each player."""
    return crosswalk(
        table(spark, root, "squad_players"),
        table(spark, root, "season_standard"),
        table(spark, root, "continental_standard"),
        player_lines(table(spark, root, "match_logs")),
        land_provider_stats(spark, root),
    )
