"""League standings: cumulative tables after every matchday, and the views built on them.

The table of a competition season after matchday d sums every counted match of the team with
matchday <= d.  The computation is relational, not a per-team loop:

1. one ``explode`` gives two side rows per counted match;
2. side rows are pre-aggregated per (scope, team, matchday) before any join, so the data
   that is joined or windowed afterwards is bounded by teams x matchdays of a scope, never
   by the raw row count (a competition holding a third of all matches costs no more);
3. the scaffold (every scope team x every scope matchday) is an equi-join of the distinct
   teams and distinct matchdays of each scope;
4. running sums per team over matchdays and an ordinal ``row_number`` per (scope, matchday).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.text import is_blank

SCOPE = ["competition_id", "season_start"]

SNAPSHOT_COLUMNS = (
    "competition_id season_start matchday team_id team_name position points played_games won draw lost "
    "goals_for goals_against goal_difference snapshot_ts"
).split()

LEAGUE_STAGES = ("GROUP_STAGE", "LEAGUE_STAGE")
BLANK_STAGE_MAX_MATCHDAY = 8


def is_league_stage(kind: Column, stage: str, matchday: Column) -> Column:
    """League competitions count every match; continental cups only their league phase.

    A cup match counts when its stage is a group or league stage, or when the stage is blank
    and the matchday is at most 8 (the league-phase matchdays).
    """
    blank = F.expr(is_blank(stage))
    cup_league = F.col(stage).isin(*LEAGUE_STAGES) | (blank & (matchday <= BLANK_STAGE_MAX_MATCHDAY))
    return F.when(kind == "CUP", F.coalesce(cup_league, F.lit(False))).otherwise(F.lit(True))


def standings_candidates(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Finished, scored, league-stage matches with a season (matchday may still be null).

    The competition list is a small fixed dimension and is broadcast.
    """
    kinds = F.broadcast(competitions.select(F.col("competition_id").cast("int").alias("competition_id"), "kind"))
    m = matches.join(kinds, "competition_id", "left")
    keep = (
        (F.col("status") == "FINISHED")
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
        & F.col("season_start").isNotNull()
        & is_league_stage(F.col("kind"), "stage", F.col("matchday"))
    )
    return m.where(keep).drop("kind")


def counted_matches(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Matches that enter the standings: candidates with a matchday."""
    return standings_candidates(matches, competitions).where(F.col("matchday").isNotNull())


def null_matchday_count(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Side output: how many otherwise counted matches were left out for lacking a matchday."""
    cands = standings_candidates(matches, competitions)
    return cands.agg(F.count_if(F.col("matchday").isNull()).alias("ignored_null_matchday"))


SNAPSHOTS_SQL = """
WITH sides AS (
    SELECT competition_id, season_start, matchday, match_id, kickoff_utc,
           inline(array(
               named_struct('team_id', home_team_id, 'team_name', home_team_name, 'gf', home_score, 'ga', away_score),
               named_struct('team_id', away_team_id, 'team_name', away_team_name, 'gf', away_score, 'ga', home_score)))
    FROM {results}
), per_day AS (
    SELECT competition_id, season_start, team_id, matchday, count(*) AS p,
           count_if(gf > ga) AS w, count_if(gf = ga) AS d, count_if(gf < ga) AS l, sum(gf) AS f, sum(ga) AS a
    FROM sides GROUP BY competition_id, season_start, team_id, matchday
), days AS (
    SELECT competition_id, season_start, matchday,
           max(max(kickoff_utc)) OVER (PARTITION BY competition_id, season_start ORDER BY matchday
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS snapshot_ts
    FROM {results} GROUP BY competition_id, season_start, matchday
), cum AS (
    SELECT t.competition_id, t.season_start, d.matchday, t.team_id, t.team_name, d.snapshot_ts,
           sum(coalesce(p.p, 0)) OVER w AS played_games, sum(coalesce(p.w, 0)) OVER w AS won,
           sum(coalesce(p.d, 0)) OVER w AS draw, sum(coalesce(p.l, 0)) OVER w AS lost,
           sum(coalesce(p.f, 0)) OVER w AS goals_for, sum(coalesce(p.a, 0)) OVER w AS goals_against
    FROM {teams} t
    JOIN days d ON d.competition_id = t.competition_id AND d.season_start = t.season_start
    LEFT JOIN per_day p ON p.competition_id = t.competition_id AND p.season_start = t.season_start
        AND p.team_id = t.team_id AND p.matchday = d.matchday
    WINDOW w AS (PARTITION BY t.competition_id, t.season_start, t.team_id ORDER BY d.matchday
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pts AS (
    SELECT *, CAST(won * 3 + draw AS INT) AS points, CAST(goals_for - goals_against AS INT) AS goal_difference FROM cum
)
SELECT competition_id, season_start, matchday, team_id, team_name,
       CAST(row_number() OVER (PARTITION BY competition_id, season_start, matchday
            ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_name ASC NULLS LAST, team_id) AS INT) AS position,
       points, CAST(played_games AS INT) AS played_games, CAST(won AS INT) AS won, CAST(draw AS INT) AS draw,
       CAST(lost AS INT) AS lost, CAST(goals_for AS INT) AS goals_for, CAST(goals_against AS INT) AS goals_against,
       goal_difference, snapshot_ts
FROM pts
"""

DEFAULT_SCOPE_TEAMS_SQL = """
SELECT competition_id, season_start, team_id, max_by(team_name, match_id) AS team_name
FROM (
    SELECT competition_id, season_start, match_id, home_team_id AS team_id, home_team_name AS team_name FROM {results}
    UNION ALL
    SELECT competition_id, season_start, match_id, away_team_id, away_team_name FROM {results}
)
GROUP BY competition_id, season_start, team_id
"""


def table_snapshots(results: DataFrame, scope_teams: DataFrame | None = None) -> DataFrame:
    """Cumulative tables per (competition, season, matchday, team) with ordinal positions.

    ``results`` has one row per counted match: scope columns, matchday, match_id,
    kickoff_utc (time used for ``snapshot_ts``), home/away team id and name, home/away score.
    ``scope_teams`` (scope, team_id, team_name) lists the teams of each scope; by default the
    teams of the scope's counted matches, named after their match with the greatest id.

    Side rows are pre-aggregated per (scope, team, matchday) before the scaffold join of
    scope teams and scope matchdays; running sums per team and an ordinal row number per
    (scope, matchday) finish the table.  The statement is planned once as Spark SQL.
    """
    spark = results.sparkSession
    if scope_teams is None:
        scope_teams = spark.sql(DEFAULT_SCOPE_TEAMS_SQL, results=results)
    return spark.sql(SNAPSHOTS_SQL, results=results, teams=scope_teams)


def standings_snapshots(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Cumulative league table after every matchday of every competition season."""
    return table_snapshots(counted_matches(matches, competitions))


LATEST_SCOPE_SQL = """
WITH latest AS (
    SELECT *, max(season_start) OVER (PARTITION BY competition_id) AS _s FROM {snapshots}
), scoped AS (
    SELECT *, max(matchday) OVER (PARTITION BY competition_id) AS m FROM latest WHERE season_start = _s
)
SELECT *, max(CASE WHEN matchday < m THEN matchday END) OVER (PARTITION BY competition_id) AS prev FROM scoped
"""


def latest_scope_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of each competition's latest season, with m (last matchday) and prev matchday.

    Window aggregates partitioned by competition: one shuffle, and the partitions hold
    snapshot rows (teams x matchdays), which the league format bounds.
    """
    return snapshots.sparkSession.sql(LATEST_SCOPE_SQL, snapshots=snapshots).drop("_s")


CURRENT_STANDINGS_SQL = """
WITH moved AS (
    SELECT *, max(CASE WHEN matchday = prev THEN position END) OVER (PARTITION BY competition_id, team_id)
              AS previous_position
    FROM {rows}
), at_m AS (
    SELECT *, max(played_games) OVER (PARTITION BY competition_id) AS _maxp,
              min(played_games) OVER (PARTITION BY competition_id) AS _minp
    FROM moved WHERE matchday = m
)
SELECT competition_id, season_start, matchday, team_id, team_name, position, points, played_games, won, draw, lost,
       goals_for, goals_against, goal_difference, CAST(previous_position AS INT) AS previous_position,
       CAST(coalesce(previous_position - position, 0) AS INT) AS position_delta
FROM at_m
WHERE NOT ((m >= 10 AND _maxp - _minp > 2) OR _maxp > m + 1)
"""


def current_standings(snapshots: DataFrame) -> DataFrame:
    """Latest table of each competition with movement since the previous matchday.

    A scope is suppressed (no rows) when, at its last matchday m >= 10, played games of its
    teams differ by more than 2, or when a team has played more than m + 1 games.
    """
    return snapshots.sparkSession.sql(CURRENT_STANDINGS_SQL, rows=latest_scope_rows(snapshots))


LIVE_TABLES_SQL = """
SELECT c.competition_id, n.competition_name, c.season_start, c.matchday, c.team_id, c.team_name, c.position,
       c.points, c.played_games, c.goal_difference, c.position_delta,
       CAST(max(CASE WHEN c.position = 1 THEN c.points END) OVER (PARTITION BY c.competition_id) - c.points AS INT)
           AS points_behind_leader
FROM {current} c
LEFT JOIN (SELECT /*+ BROADCAST(x) */ CAST(competition_id AS INT) AS competition_id, name AS competition_name
           FROM {competitions} x) n
  ON n.competition_id = c.competition_id
"""


def live_league_tables(current: DataFrame, competitions: DataFrame) -> DataFrame:
    """Current table of every competition with its name and the gap to the leader."""
    return current.sparkSession.sql(LIVE_TABLES_SQL, current=current, competitions=competitions)


def standings_curve(snapshots: DataFrame, top: int = 5) -> DataFrame:
    """Position and points by matchday over each competition's latest season, current top n."""
    query = """
    SELECT competition_id, season_start, matchday, team_id, team_name, position, points FROM (
        SELECT *, max(CAST(matchday = m AND position <= {top} AS INT))
                  OVER (PARTITION BY competition_id, team_id) AS _top
        FROM {rows})
    WHERE _top = 1
    """
    return snapshots.sparkSession.sql(query, rows=latest_scope_rows(snapshots), top=top)


def season_history(snapshots: DataFrame) -> DataFrame:
    """Final table of every competition season (rows at the season's last matchday)."""
    query = """
    SELECT competition_id, season_start, matchday, team_id, team_name, position, points, played_games, won, draw,
           lost, goals_for, goals_against, goal_difference, position = 1 AS is_champion
    FROM (SELECT *, max(matchday) OVER (PARTITION BY competition_id, season_start) AS _m FROM {snapshots})
    WHERE matchday = _m
    """
    return snapshots.sparkSession.sql(query, snapshots=snapshots)


def compare_seasons(history: DataFrame) -> DataFrame:
    """Each final table against the next season's: position and points gaps per team."""
    query = """
    WITH seasons AS (SELECT DISTINCT competition_id, season_start FROM {history}),
    pairs AS (
        SELECT a.competition_id, a.season_start AS season_a
        FROM seasons a JOIN seasons b ON a.competition_id = b.competition_id AND b.season_start = a.season_start + 1
    ),
    a AS (
        SELECT h.competition_id, h.season_start AS season_a, h.team_id, h.team_name AS name_a,
               h.position AS position_a, h.points AS points_a
        FROM {history} h LEFT SEMI JOIN pairs p ON p.competition_id = h.competition_id AND p.season_a = h.season_start
    ),
    b AS (
        SELECT h.competition_id, h.season_start - 1 AS season_a, h.team_id, h.team_name AS name_b,
               h.position AS position_b, h.points AS points_b
        FROM {history} h LEFT SEMI JOIN pairs p ON p.competition_id = h.competition_id AND p.season_a = h.season_start - 1
    )
    SELECT coalesce(a.competition_id, b.competition_id) AS competition_id, coalesce(a.season_a, b.season_a) AS season_a,
           coalesce(a.team_id, b.team_id) AS team_id, coalesce(b.name_b, a.name_a) AS team_name,
           a.position_a, a.points_a, b.position_b, b.points_b,
           CAST(a.position_a - b.position_b AS INT) AS position_gain, CAST(b.points_b - a.points_a AS INT) AS points_gain
    FROM a FULL OUTER JOIN b
      ON a.competition_id = b.competition_id AND a.season_a = b.season_a AND a.team_id = b.team_id
    """
    return history.sparkSession.sql(query, history=history)


def ranking_context(counted: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each team's position and points before and after every counted match."""
    query = """
    WITH sides AS (
        SELECT match_id, competition_id, season_start, matchday, explode(array(home_team_id, away_team_id)) AS team_id
        FROM {counted}
    )
    SELECT s.match_id, s.team_id, s.matchday, b.position AS position_before, b.points AS points_before,
           a.position AS position_after, a.points AS points_after,
           CAST(b.position - a.position AS INT) AS position_change
    FROM sides s
    LEFT JOIN {snapshots} a ON a.competition_id = s.competition_id AND a.season_start = s.season_start
        AND a.matchday = s.matchday AND a.team_id = s.team_id
    LEFT JOIN {snapshots} b ON b.competition_id = s.competition_id AND b.season_start = s.season_start
        AND b.matchday = s.matchday - 1 AND b.team_id = s.team_id
    """
    return counted.sparkSession.sql(query, counted=counted, snapshots=snapshots)


def league_leaders(current: DataFrame) -> DataFrame:
    """Leader, best attack, best defence, best goal difference and the lead per competition."""
    query = """
    SELECT competition_id,
           min_by(team_id, position) AS leader_team_id,
           min_by(points, position) AS leader_points,
           min(named_struct('k', -goals_for, 'p', position, 't', team_id)).t AS best_attack_team_id,
           -min(named_struct('k', -goals_for, 'p', position, 't', team_id)).k AS best_attack_goals,
           min(named_struct('k', goals_against, 'p', position, 't', team_id)).t AS best_defence_team_id,
           min(named_struct('k', goals_against, 'p', position, 't', team_id)).k AS best_defence_goals_against,
           min(named_struct('k', -goal_difference, 'p', position, 't', team_id)).t AS best_goal_difference_team_id,
           -min(named_struct('k', -goal_difference, 'p', position, 't', team_id)).k AS best_goal_difference,
           CAST(CASE WHEN count(*) > 1 THEN min_by(points, position) - max(CASE WHEN position = 2 THEN points END) END
                AS INT) AS lead_points
    FROM {current}
    GROUP BY competition_id
    """
    return current.sparkSession.sql(query, current=current)
