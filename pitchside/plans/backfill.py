"""Jobs that fill the warehouse from several sources: landed API payloads, and match logs next to the API feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import clubs as CL
from pitchside.operators import feed as FD
from pitchside.operators import fixtures as FX
from pitchside.operators import matchlogs as ML
from pitchside.operators import payloads as PL
from pitchside.operators.aliases import remap_team_ids
from pitchside.operators.provider import land_provider_stats
from pitchside.operators.standings import standings_snapshots
from pitchside.plans.common import staged, table
from pitchside.session import new_work_dir
from pitchside.sinks.tables import VersionedTable, upsert
from pitchside.sources.payloads import landed_payloads, unreadable_payloads

STANDINGS_KEYS = ["competition_id", "season_start", "matchday", "team_id"]


def backfill_competition_payloads(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert everything that landed competition payloads hold, and report each competition season.

    Unreadable payloads go to ``payload_quarantine`` in the warehouse folder.
    """
    base = warehouse or new_work_dir(spark, "warehouse")
    landed = table(spark, root, "competition_payloads")
    unreadable_payloads(landed).write.mode("append").parquet(f"{base}/payload_quarantine")
    parsed, folder = landed_payloads(landed), new_work_dir(spark, "payloads")
    parsed.write.parquet(folder)  # the JSON is parsed once for all tables
    payloads = spark.read.schema(parsed.schema).parquet(folder)
    matches = PL.payload_matches(payloads)
    upsert(VersionedTable(spark, f"{base}/dim_competition"), PL.payload_competitions(payloads), ["competition_id"])
    upsert(VersionedTable(spark, f"{base}/dim_team"), PL.payload_teams(payloads), ["team_id"])
    upsert(VersionedTable(spark, f"{base}/dim_date"), FD.build_dim_date(matches), ["date_id"])
    upsert(VersionedTable(spark, f"{base}/fact_match"), matches, ["match_id"])
    standings = VersionedTable(spark, f"{base}/fact_standings_snapshot")
    upsert(standings, PL.newest_standings(payloads), STANDINGS_KEYS)
    return PL.payload_seasons(payloads, PL.newest_standings(payloads))


def hybrid_star_merge(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One star schema from match logs and the API feed, with one team id per club; returns its matches.

    A club that the warehouse knows under its name keeps the stored id.  Player lines of both sources are stored too.
    """
    base = warehouse or new_work_dir(spark, "warehouse")
    stores = {
        name: VersionedTable(spark, f"{base}/{name}")
        for name in ("dim_team", "team_id_map", "dim_player", "fact_match", "fact_player_match_stats", "fact_standings_snapshot")
    }
    feed, logs, competitions = (table(spark, root, name) for name in ("match_feed", "match_logs", "competitions"))
    staging = new_work_dir(spark, "staging")
    versions = staged(FD.current_match_versions(feed), f"{staging}/match_versions")
    candidates = staged(ML.parsed_logs(logs), f"{staging}/log_candidates")  # the log rows are parsed once for matches and lines
    log_matches = staged(CL.matches_by_id(ML.vote_matches(candidates), competitions), f"{staging}/log_matches")

    teams = CL.team_rows(FD.build_dim_team(table(spark, root, "teams"), feed), log_matches)
    stores["team_id_map"].commit(CL.canonical_ids(teams, stores["dim_team"].read()), note="merge")
    ids = stores["team_id_map"].read()
    upsert(stores["dim_team"], CL.canonical_teams(teams, ids), ["team_id"])
    from_api, from_logs = ids.where("source = 'API'"), ids.where("source = 'CSV'")

    players = FD.build_dim_player(table(spark, root, "squad_players"))
    upsert(stores["dim_player"], remap_team_ids(players, from_api, ["team_id"]), ["player_id"])
    sides = ["home_team_id", "away_team_id"]
    matches = CL.merged_matches(
        remap_team_ids(FD.project_matches(versions), from_api, sides), remap_team_ids(log_matches, from_logs, sides)
    )
    upsert(stores["fact_match"], matches, ["match_id"])
    stored = stores["fact_match"].read()
    upsert(stores["fact_standings_snapshot"], standings_snapshots(stored, competitions), STANDINGS_KEYS)

    log_lines = remap_team_ids(ML.player_line_columns(ML.candidate_lines(candidates)), from_logs, ["team_id"])
    provider_lines = land_provider_stats(table(spark, root, "provider_stats"), versions)
    lines = log_lines.unionByName(provider_lines.drop("team_name"), allowMissingColumns=True)
    upsert(stores["fact_player_match_stats"], lines, ["match_id", "player_id"])
    return stored.select(*CL.MERGED_COLUMNS)


def load_fixture_payloads(payloads: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Upsert parsed fixture payloads into the star schema; returns the rows of each table.

    Player lines with impossible minutes go to ``rejected_player_stats`` in the warehouse folder, and are counted too.
    """
    spark = payloads.sparkSession
    base = warehouse or new_work_dir(spark, "warehouse")
    rows = FX.fixtures(payloads)
    matches, every = FX.fixture_matches(rows), FX.player_stats(rows)
    stats, rejected = FX.valid_minutes(every)
    rejected.write.mode("append").parquet(f"{base}/rejected_player_stats")
    tables = {
        "dim_team": (FX.fixture_teams(rows), ["team_id"]),
        "dim_player": (FX.fixture_players(payloads, every), ["player_id"]),
        "dim_date": (FD.build_dim_date(matches), ["date_id"]),
        "fact_match": (matches, ["match_id"]),
        "fact_player_match_stats": (FX.fixture_lines(stats), ["match_id", "player_id"]),
        "fact_standings_snapshot": (FX.fixture_standings(payloads), STANDINGS_KEYS),
    }
    stored = {"rejected_player_stats": spark.read.schema(rejected.schema).parquet(f"{base}/rejected_player_stats")}
    for name, (table_rows, keys) in tables.items():
        store = VersionedTable(spark, f"{base}/{name}")
        upsert(store, table_rows, keys)
        stored[name] = store.read()
    counts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)
