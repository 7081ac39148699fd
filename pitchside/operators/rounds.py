"""Round-result files: club-name resolution and standings backfill.

Club names in round files vary (short names, no accents, a trailing "(TLA)").  Each distinct
name tries an ordered list of candidate spellings; candidates are exploded with their
position and equi-joined with a lookup of registry names, and the first position that hits
wins (``min`` of a (position, team_id) struct).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import noon_utc, parse_date
from pitchside.functions.numbers import first_int
from pitchside.functions.text import club_key, strip_ws
from pitchside.operators.feed import latest_by
from pitchside.operators.standings import table_snapshots

# A trailing parenthesised group such as " (TLA)".
PAREN_TAIL = "regexp_replace({}, '\\\\s*\\\\([^()]*\\\\)$', '')"


def name_lookup(teams: DataFrame) -> DataFrame:
    """(style, key, team_id) for every registry name and short name."""
    names = teams.selectExpr("CAST(team_id AS BIGINT) AS team_id", "explode(array(name, short_name)) AS n").where("n IS NOT NULL")
    trimmed = names.selectExpr("'trim' AS style", f"{strip_ws('n')} AS key", "team_id")
    keyed = names.selectExpr("'club' AS style", f"{club_key('n')} AS key", "team_id")
    return trimmed.unionByName(keyed).distinct()


def resolve_team_names(names: DataFrame, teams: DataFrame) -> DataFrame:
    """Map distinct club texts (column ``name``) to team ids by ordered alias candidates.

    Candidates: (1) the trimmed text; (2) without a trailing parenthesised group; (3) the club
    key of (2).  matched_by is the first candidate position that hits; team_id the smallest
    id it hits; both null when nothing hits.
    """
    distinct = names.select("name").where("name IS NOT NULL").distinct()
    staged = distinct.selectExpr("name", f"{strip_ws('name')} AS _first").selectExpr(
        "name", "_first", f"{strip_ws(PAREN_TAIL.format('_first'))} AS _second"
    )
    cands = staged.selectExpr(
        "name",
        "inline(array("
        "named_struct('pos', 1, 'style', 'trim', 'key', _first), "
        "named_struct('pos', 2, 'style', 'trim', 'key', _second), "
        f"named_struct('pos', 3, 'style', 'club', 'key', {club_key('_second')})))",
    )
    hits = cands.join(name_lookup(teams), ["style", "key"])
    best = hits.groupBy("name").agg(F.min(F.struct("pos", "team_id")).alias("_b"))
    return distinct.join(best, "name", "left").select(
        "name", F.col("_b.team_id").alias("team_id"), F.col("_b.pos").cast("int").alias("matched_by")
    )


def round_team_names(rounds: DataFrame) -> DataFrame:
    return rounds.select(F.explode(F.array("team1", "team2")).alias("name"))


def round_rows(rounds: DataFrame, competitions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Round rows with scope, resolved team ids, matchday, goals and a counted flag."""
    comps = F.broadcast(competitions.selectExpr("code AS _code", "CAST(competition_id AS INT) AS competition_id"))
    rows = rounds.selectExpr(
        "*",
        "upper(regexp_extract(source_file, 'rounds/([^/]+)/', 1)) AS _code",
        "try_cast(nullif(regexp_extract(source_file, '/(\\\\d{4})-\\\\d+\\\\.json$', 1), '') AS INT) AS season_start",
    ).join(comps, "_code")
    ids = resolved.select("name", "team_id")
    rows = (
        rows.join(ids.withColumnsRenamed({"name": "team1", "team_id": "home_team_id"}), "team1", "left")
        .join(ids.withColumnsRenamed({"name": "team2", "team_id": "away_team_id"}), "team2", "left")
    )
    two = "coalesce(size(ft) = 2, false)"
    return rows.selectExpr(
        "competition_id",
        "season_start",
        "monotonically_increasing_id() AS match_id",
        f"{first_int('round')} AS matchday",
        f"{noon_utc(parse_date('date'))} AS kickoff_utc",
        "home_team_id",
        "away_team_id",
        f"CASE WHEN {two} THEN element_at(ft, 1) END AS home_score",
        f"CASE WHEN {two} THEN element_at(ft, 2) END AS away_score",
        f"{two} AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AS counted",
    )


def standings_from_rounds(rounds: DataFrame, competitions: DataFrame, teams: DataFrame) -> DataFrame:
    """Standings snapshots backfilled from round-result files."""
    resolved = resolve_team_names(round_team_names(rounds), teams)
    rows = round_rows(rounds, competitions, resolved).where(F.col("season_start").isNotNull())
    names = latest_by(teams, ["team_id"], ["last_updated", "name"], ["name"]).select(
        F.col("team_id").cast("long").alias("team_id"), F.col("name").alias("team_name")
    )
    scope_teams = (
        rows.select("competition_id", "season_start", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        .where(F.col("team_id").isNotNull())
        .distinct()
        .join(names, "team_id", "left")
    )
    results = rows.where(F.col("counted") & F.col("matchday").isNotNull()).select(
        "competition_id",
        "season_start",
        "matchday",
        "match_id",
        "kickoff_utc",
        "home_team_id",
        F.lit(None).cast("string").alias("home_team_name"),
        "away_team_id",
        F.lit(None).cast("string").alias("away_team_name"),
        "home_score",
        "away_score",
    )
    return table_snapshots(results, scope_teams)


def unresolved_round_names(rounds: DataFrame, teams: DataFrame) -> DataFrame:
    """Club names in round files that resolve to no team."""
    return resolve_team_names(round_team_names(rounds), teams).where(F.col("team_id").isNull()).select("name")
