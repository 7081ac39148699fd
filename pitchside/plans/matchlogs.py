"""Jobs over the per-player match-log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import expected_shots, players
from pitchside.operators import matchlogs as ML
from pitchside.operators.feed import build_dim_player, current_match_versions, project_matches
from pitchside.operators.player_matches import typed_player_matches
from pitchside.operators.provider import land_provider_stats
from pitchside.operators.standard import ranked_rows
from pitchside.plans.common import current_matches, table
from pitchside.sources import headers as HD
from pitchside.sources.files import files_without_header, matchlog_rows


def logs(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "match_logs")


def matchlog_side_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Home/away oriented match candidates parsed from match-log rows."""
    return ML.side_candidates(logs(spark, root))


def land_match_logs(spark: SparkSession, root: str) -> DataFrame:
    """One voted match per match key."""
    return ML.vote_matches(ML.side_candidates(logs(spark, root)))


def matchlog_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """Match keys where files disagree on score, matchday or status."""
    return ML.divergence_report(ML.side_candidates(logs(spark, root)))


def lines(spark: SparkSession, root: str) -> DataFrame:
    return ML.player_lines(logs(spark, root))


def matchlog_player_lines(spark: SparkSession, root: str) -> DataFrame:
    """Player-match stat lines with stable player and team ids."""
    return ML.player_line_columns(lines(spark, root))


def event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Goal, assist and short bench events per match."""
    return ML.event_timeline(lines(spark, root))


def player_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per player, club and season totals and per-90 rates."""
    return ML.player_impact(lines(spark, root))


def player_board(spark: SparkSession, root: str, min_minutes: int = 900) -> DataFrame:
    """Top twelve players by contributions per 90 per season."""
    return ML.player_board(ML.player_impact(lines(spark, root)), min_minutes)


def scopes_to_compute(spark: SparkSession, root: str) -> DataFrame:
    """Match-log competition seasons that the API feed does not cover."""
    voted = ML.vote_matches(ML.side_candidates(logs(spark, root)))
    return ML.scopes_to_compute(voted, current_matches(spark, root), table(spark, root, "competitions"))


def xg_proxy(spark: SparkSession, root: str) -> DataFrame:
    """Shot-based expected goals per finished match and side, goals when no shots are known."""
    versions = current_match_versions(table(spark, root, "match_feed"))
    return expected_shots.xg_proxy(versions, land_provider_stats(table(spark, root, "provider_stats"), versions))


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Matches of the match logs compared with those of the API feed."""
    versions = current_match_versions(table(spark, root, "match_feed"))
    return players.source_reconciliation(land_match_logs(spark, root), versions, project_matches(versions))


def player_list(spark: SparkSession, root: str) -> DataFrame:
    """Players of every club and season, from the best source that knows the club."""
    feed = table(spark, root, "match_feed")
    versions = current_match_versions(feed)
    lines = land_provider_stats(table(spark, root, "provider_stats"), versions)
    standard = ranked_rows(table(spark, root, "season_standard"))
    return players.player_list(feed, project_matches(versions), standard, lines, build_dim_player(table(spark, root, "squad_players")))


def matchlog_files_reader(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw match-log files in the ``match_logs`` layout."""
    return matchlog_rows(table(spark, root, "matchlog_files"))


def matchlog_files_without_header(spark: SparkSession, root: str) -> DataFrame:
    """Raw match-log files that have no header, and so give no rows."""
    return files_without_header(table(spark, root, "matchlog_files"))


def any_header_import(spark: SparkSession, root: str) -> DataFrame:
    """Typed player-match rows of raw files, whatever their columns are called."""
    return typed_player_matches(HD.any_header_rows(table(spark, root, "matchlog_files")))


def files_without_any_header(spark: SparkSession, root: str) -> DataFrame:
    """Raw files whose first lines name no date, club and minutes, so that the import takes nothing from them."""
    return HD.files_without_any_header(table(spark, root, "matchlog_files"))
