"""Per-player match-log rows -> voted matches, divergence report and player stat lines.

Every team match appears once per tracked player of the club, so the same match is seen in
many files, and files can disagree.  Each row becomes a home/away oriented candidate with a
match key (season|date|home key|away key); matches are voted per key with ``mode``
(deterministic: the smallest value wins ties).  ``mode`` and ``collect_set`` aggregate
partially before the shuffle, so a match key mentioned by a third of all rows does not
overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import noon_utc, parse_date, season_label, season_start_of
from pitchside.functions.ids import prefixed_id, stable_id
from pitchside.functions.numbers import clamp_int, first_int, per90, ratio01, truncated_int
from pitchside.functions.text import blank_to_null, collapse_ws, is_blank, lit, name_key, strip_ws, title_words
from pitchside.operators.feed import MATCH_COLUMNS, latest_by

REQUIRED = ("date", "comp", "round", "venue", "result", "squad", "opponent")
HOME_WORDS = ("home", "domicile")
AWAY_WORDS = ("away", "exterieur", "extérieur")
# Dash glyphs that separate the goals in a result text: en dash, em dash, minus sign.
DASHES = "–—−"

CANDIDATE_COLUMNS = (
    "match_key competition season_start date_id home_team away_team home_score away_score matchday status "
    "source_file line_no"
).split()

#: What the player lines read besides the candidate columns.
LINE_INPUTS = "club_key player pos min gls ast sh cmp cmp_pct".split()

VOTED_FIELDS = ("home_score", "away_score", "matchday", "status")


def _in(x: str, words: tuple[str, ...]) -> str:
    return f"{x} IN ({', '.join(lit(w) for w in words)})"


def normalise_venue(venue: str) -> str:
    """'Home' / 'Away' from the venue text (French words included); null otherwise."""
    v = f"lower({strip_ws(venue)})"
    return f"(CASE WHEN {_in(v, HOME_WORDS)} THEN 'Home' WHEN {_in(v, AWAY_WORDS)} THEN 'Away' END)"


def competition_key(comp: str) -> str:
    """Competition name trimmed, white space collapsed, lower case."""
    return f"lower({collapse_ws(comp)})"


RESULT_PATTERN = "(\\\\d+)\\\\s*-\\\\s*(\\\\d+)"


def with_candidate(logs: DataFrame) -> DataFrame:
    """Keep valid match-log rows and add the oriented candidate columns (raw columns kept)."""
    valid = " AND ".join(f"NOT {is_blank(c)}" for c in REQUIRED)
    staged = logs.selectExpr(
        "*",
        f"{parse_date('date')} AS date_id",
        f"{normalise_venue('venue')} AS _venue",
        f"translate(result, {lit(DASHES)}, '---') AS _result",
    ).where(f"{valid} AND date_id IS NOT NULL AND _venue IS NOT NULL")
    staged = staged.selectExpr(
        "*",
        f"{name_key('squad')} AS club_key",
        f"{name_key('opponent')} AS _opp_key",
        f"_result RLIKE '{RESULT_PATTERN}' AS _found",
        "_venue = 'Home' AS _home",
    )
    club = f"CASE WHEN _found THEN try_cast(regexp_extract(_result, '{RESULT_PATTERN}', 1) AS INT) END"
    opp = f"CASE WHEN _found THEN try_cast(regexp_extract(_result, '{RESULT_PATTERN}', 2) AS INT) END"
    played = f"_found OR {strip_ws('_result')} RLIKE '^[WDL]\\\\b'"
    rows = staged.selectExpr(
        *[c for c in staged.columns if not c.startswith("_")],
        f"{competition_key('comp')} AS competition",
        f"{season_start_of('date_id')} AS season_start",
        "CASE WHEN _home THEN club_key ELSE _opp_key END AS home_team",
        "CASE WHEN _home THEN _opp_key ELSE club_key END AS away_team",
        f"CASE WHEN _home THEN {club} ELSE {opp} END AS home_score",
        f"CASE WHEN _home THEN {opp} ELSE {club} END AS away_score",
        f"{first_int('round')} AS matchday",
        f"CASE WHEN {played} THEN 'FINISHED' ELSE 'SCHEDULED' END AS status",
    )
    return rows.selectExpr(
        "*", "concat_ws('|', CAST(season_start AS STRING), date_format(date_id, 'yyyy-MM-dd'), home_team, away_team) AS match_key"
    )


def parsed_logs(logs: DataFrame) -> DataFrame:
    """What both the vote and the player lines need of the kept match-log rows, to be stored and read by both."""
    return with_candidate(logs).select(*CANDIDATE_COLUMNS, *LINE_INPUTS)


def side_candidates(logs: DataFrame) -> DataFrame:
    """Home/away oriented match candidates, one per kept match-log row (repeats included)."""
    return with_candidate(logs).select(*CANDIDATE_COLUMNS)


def vote_matches(candidates: DataFrame) -> DataFrame:
    """One match per key: most frequent non-null value of each voted field, smallest on ties."""
    agg = candidates.groupBy("match_key").agg(
        F.min("competition").alias("competition"),
        F.min("season_start").alias("season_start"),
        F.min("date_id").alias("date_id"),
        F.min("home_team").alias("home_team"),
        F.min("away_team").alias("away_team"),
        *[F.mode(c, True).alias(c) for c in VOTED_FIELDS],
    )
    return agg.selectExpr(
        "match_key",
        f"{stable_id('match_key')} AS match_id",
        "competition",
        "season_start",
        "date_id",
        f"{noon_utc('date_id')} AS kickoff_utc",
        "home_team",
        "away_team",
        "CAST(home_score AS INT) AS home_score",
        "CAST(away_score AS INT) AS away_score",
        "CAST(matchday AS INT) AS matchday",
        "coalesce(status, 'SCHEDULED') AS status",
    )


def divergence_report(candidates: DataFrame) -> DataFrame:
    """Match keys and fields on which match-log files disagree, with the distinct values."""
    pairs = ", ".join(f"named_struct('field', '{c}', 'value', CAST({c} AS STRING))" for c in VOTED_FIELDS)
    long = candidates.selectExpr("match_key", f"explode(array({pairs})) AS x").where("x.value IS NOT NULL")
    agg = long.groupBy("match_key", F.col("x.field").alias("field")).agg(
        F.array_sort(F.collect_set("x.value")).alias("values"), F.count("*").alias("n_rows")
    )
    return agg.where(F.size("values") > 1).select("match_key", "field", "values", "n_rows")


def player_name_from(player: str, source_file: str) -> str:
    """Player column trimmed, else the file name's leading slug ("ana-costa_123_..." -> "Ana Costa")."""
    base = f"regexp_extract({source_file}, '([^/]*)$', 1)"
    slug = f"regexp_extract({base}, '^([^_]*)', 1)"
    from_file = title_words(f"replace({slug}, '-', ' ')")
    return f"coalesce({blank_to_null(strip_ws(player))}, {from_file})"


def player_lines(logs: DataFrame) -> DataFrame:
    """Player-match stat lines with stable ids; one per (match_id, player_id).

    Internal columns ``season_start`` and ``date_id`` are kept for downstream aggregates;
    :func:`player_line_columns` projects the published shape.
    """
    return candidate_lines(with_candidate(logs))


def candidate_lines(candidates: DataFrame) -> DataFrame:
    """The lines of :func:`player_lines` from log rows that have their candidate columns."""
    rows = candidates.selectExpr("*", f"{player_name_from('player', 'source_file')} AS _name")
    lines = rows.selectExpr(
        f"{stable_id('match_key')} AS match_id",
        f"{prefixed_id('player::', 'lower(_name)')} AS player_id",
        "_name AS player_name",
        f"{prefixed_id('team::', 'club_key')} AS team_id",
        "pos AS position",
        f"{clamp_int(truncated_int('min'), 0, 130)} AS minutes",
        f"{clamp_int(truncated_int('gls'), 0)} AS goals",
        f"{clamp_int(truncated_int('ast'), 0)} AS assists",
        f"{clamp_int(truncated_int('sh'), 0)} AS shots",
        f"{clamp_int(truncated_int('cmp'), 0)} AS passes",
        f"{ratio01('cmp_pct')} AS pass_accuracy",
        "season_start",
        "date_id",
        "source_file",
        "line_no",
    )
    # The newest line is the greatest by file and line, which lead the payload and so are shuffled once.  Sorted by
    # player first, neighbouring rows share names, clubs and files, and shuffle blocks compress better.
    payload = ["source_file", "line_no", *[c for c in lines.columns if c not in ("match_id", "player_id", "source_file", "line_no")]]
    return latest_by(lines, ["player_id", "match_id"], [], payload).select(*lines.columns)


LINE_COLUMNS = (
    "match_id player_id player_name team_id position minutes goals assists shots passes pass_accuracy"
).split()


def player_line_columns(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLUMNS)


def event_timeline(lines: DataFrame, bench_per_team: int = 2) -> DataFrame:
    """Goal and assist events by player plus up to two short bench appearances per team."""
    base = ["match_id", "team_id", "player_id", "player_name"]
    counts = "inline(array(named_struct('kind', 'GOAL', 'count', goals), named_struct('kind', 'ASSIST', 'count', assists)))"
    scored = lines.selectExpr(*base, counts, "minutes").where("count > 0")
    bench = lines.where("minutes BETWEEN 1 AND 30 AND goals = 0 AND assists = 0")
    w = Window.partitionBy("match_id", "team_id").orderBy(F.col("minutes").desc(), F.col("player_id"))
    bench = bench.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= bench_per_team)
    bench = bench.selectExpr(*base, "'BENCH' AS kind", "1 AS count", "minutes")
    return scored.unionByName(bench).selectExpr(*base, "kind", "CAST(count AS INT) AS count", "CAST(minutes AS INT) AS minutes")


IMPACT_COLUMNS = (
    "player_id player_name team_id season_start matches minutes goals assists shots contributions "
    "goals_per_90 assists_per_90 contributions_per_90"
).split()


def player_impact(lines: DataFrame) -> DataFrame:
    """Per player, club and season: matches, totals, contributions and per-90 rates."""
    agg = lines.groupBy("player_id", "team_id", "season_start").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("minutes").cast("long").alias("minutes"),
        F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("shots").cast("long").alias("shots"),
        F.max_by("player_name", "match_id").alias("player_name"),
    )
    return agg.selectExpr(
        *IMPACT_COLUMNS[:9],
        "goals + assists AS contributions",
        f"{per90('goals', 'minutes')} AS goals_per_90",
        f"{per90('assists', 'minutes')} AS assists_per_90",
        f"{per90('goals + assists', 'minutes')} AS contributions_per_90",
    )


def player_board(impact: DataFrame, min_minutes: int = 900, top: int = 12) -> DataFrame:
    """Per season, the top players by goal contributions per 90 above a minutes threshold."""
    w = Window.partitionBy("season_start").orderBy(
        F.col("contributions_per_90").desc(),
        F.col("contributions").desc(),
        F.col("minutes").desc(),
        F.col("player_id"),
        F.col("team_id"),
    )
    ranked = impact.where(F.col("minutes") >= min_minutes).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(*IMPACT_COLUMNS, "rank")


def _competition_ids(competitions: DataFrame) -> DataFrame:
    """Competition id per normalised competition name (a small fixed dimension, broadcast)."""
    return F.broadcast(
        competitions.selectExpr("CAST(competition_id AS INT) AS competition_id", f"{competition_key('name')} AS competition")
    )


def scopes_to_compute(voted: DataFrame, api_matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Competition seasons seen in match logs that the API feed does not cover."""
    log_scopes = voted.select("competition", "season_start").distinct().join(_competition_ids(competitions), "competition")
    api_scopes = api_matches.where("season_start IS NOT NULL").select("competition_id", "season_start")
    return log_scopes.select("competition_id", "season_start").join(
        api_scopes, ["competition_id", "season_start"], "left_anti"
    ).distinct()


def log_matches_as_fact(voted: DataFrame, competitions: DataFrame) -> DataFrame:
    """Voted match-log matches in the match-fact shape.

    The competition name is mapped to its id; team ids are stable ids of the team keys, so
    they agree with the team ids of the player lines.
    """
    m = voted.join(_competition_ids(competitions), "competition", "left")
    return m.selectExpr(
        "match_id",
        "competition_id",
        "season_start",
        f"{season_label('season_start')} AS season",
        "date_id AS match_date",
        "kickoff_utc",
        "status",
        "matchday",
        "CAST(NULL AS STRING) AS stage",
        "CAST(NULL AS STRING) AS group_name",
        f"{prefixed_id('team::', 'home_team')} AS home_team_id",
        "home_team AS home_team_name",
        f"{prefixed_id('team::', 'away_team')} AS away_team_id",
        "away_team AS away_team_name",
        "home_score",
        "away_score",
    ).select(*MATCH_COLUMNS)
