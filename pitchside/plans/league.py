"""League and team jobs over the landed API match feed.

Each job takes ``(spark, root)`` where ``root`` holds the landed tables, and returns a
DataFrame.  Jobs that number rows over a whole table write an intermediate result while they are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import matches as M
from pitchside.operators import sides as S
from pitchside.operators import standings as ST
from pitchside.plans.common import CURRENT_MATCHES_CTE, current_matches, sides, table


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return ST.standings_snapshots(current_matches(spark, root), table(spark, root, "competitions"))


def standings_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative league table after every matchday of every competition season."""
    return snapshots(spark, root)


def standings_null_matchday(spark: SparkSession, root: str) -> DataFrame:
    """Count of counted matches left out of the standings for lacking a matchday."""
    return ST.null_matchday_count(current_matches(spark, root), table(spark, root, "competitions"))


def current_standings(spark: SparkSession, root: str) -> DataFrame:
    """Latest table of each competition with movement since the previous matchday."""
    return ST.current_standings(snapshots(spark, root))


def live_league_tables(spark: SparkSession, root: str) -> DataFrame:
    """Current table of every competition with its name and the points gap to the leader."""
    return ST.live_league_tables(current_standings(spark, root), table(spark, root, "competitions"))


def standings_curve(spark: SparkSession, root: str) -> DataFrame:
    """Position and points by matchday of each competition's current top five."""
    return ST.standings_curve(snapshots(spark, root))


def season_history(spark: SparkSession, root: str) -> DataFrame:
    """Final table of every competition season."""
    return ST.season_history(snapshots(spark, root))


def compare_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Each final table compared with the next season's."""
    return ST.compare_seasons(season_history(spark, root))


def ranking_context(spark: SparkSession, root: str) -> DataFrame:
    """Position and points of both teams before and after every counted match."""
    matches = current_matches(spark, root)
    comps = table(spark, root, "competitions")
    return ST.ranking_context(ST.counted_matches(matches, comps), ST.standings_snapshots(matches, comps))


def league_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Leader, best attack, defence and goal difference of each current table."""
    return ST.league_leaders(current_standings(spark, root))


def team_match_sides(spark: SparkSession, root: str) -> DataFrame:
    """One row per match and side with venue, goals, result and points."""
    return sides(spark, root)


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Last five results of every team per competition season."""
    return S.recent_form(sides(spark, root))


def team_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers per team and competition season."""
    return S.team_kpis(sides(spark, root))


def kpis_vs_previous_period(
    spark: SparkSession, root: str, date_start: str = "2024-01-01", date_end: str = "2024-06-30"
) -> DataFrame:
    """Team numbers for a date period next to the same-length period before it."""
    return S.kpis_vs_previous_period(sides(spark, root), date_start, date_end)


def team_points_progress(spark: SparkSession, root: str) -> DataFrame:
    """Played matches in order with cumulative points."""
    return S.team_points_progress(sides(spark, root))


def league_table_from_matches(spark: SparkSession, root: str) -> DataFrame:
    """Plain table per competition season over every played match."""
    return S.league_table_from_matches(sides(spark, root))


def home_away_split(spark: SparkSession, root: str) -> DataFrame:
    """Home against away performance per team and competition season."""
    return S.home_away_split(sides(spark, root))


def form_window(spark: SparkSession, root: str) -> DataFrame:
    """Last 5 and 10 played matches per team, overall and by venue."""
    return S.form_window(sides(spark, root))


def recent_and_upcoming(spark: SparkSession, root: str, today: str = "2025-03-01") -> DataFrame:
    """Five latest played and five next fixtures per team around a reference day."""
    return S.recent_and_upcoming(sides(spark, root), today)


def result_distribution(spark: SparkSession, root: str) -> DataFrame:
    """W/D/L counts per team and competition season, zero-filled."""
    return S.result_distribution(sides(spark, root))


def match_list(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised list of all current matches."""
    return M.match_list(current_matches(spark, root), table(spark, root, "competitions"))


def fixture_schedule_local(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming fixtures with Paris wall-time kickoff text."""
    return M.fixture_schedule_local(current_matches(spark, root))


def competition_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Competitions and seasons present, with date bounds."""
    return M.competition_catalog(current_matches(spark, root), table(spark, root, "competitions"))


def season_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, played, upcoming matches and clubs per competition season."""
    return M.season_match_counts(current_matches(spark, root))


def goal_total_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each total number of goals per competition season."""
    return M.goal_total_distribution(current_matches(spark, root))


def phase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Continental matches by phase and status per season."""
    return M.phase_summary(current_matches(spark, root), table(spark, root, "competitions"))


def group_qualification(spark: SparkSession, root: str) -> DataFrame:
    """Group tables of continental competitions with qualification estimates."""
    matches = current_matches(spark, root)
    return M.group_qualification(S.team_match_sides(matches), matches, table(spark, root, "competitions"))


def match_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Score completion and anomalies per competition season."""
    return M.match_reliability(current_matches(spark, root))


def incremental_window(spark: SparkSession, root: str, today: str = "2025-03-01", days: int = 14) -> DataFrame:
    """Matches inside the incremental refresh window around a reference day."""
    return M.incremental_window(current_matches(spark, root), today, days)


def match_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each team's three previous and three next matches around every kickoff."""
    return M.match_neighbors(sides(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Latest five earlier finished meetings of the same clubs for every match."""
    return M.head_to_head(current_matches(spark, root))


# DuckDB SQL stating what each league job returns, over the landed tables as views.
LAND_MATCH_FEED_SQL = CURRENT_MATCHES_CTE + """
SELECT match_id, competition_id, season_start,
       CAST(season_start AS VARCHAR) || '-' || CAST(season_start + 1 AS VARCHAR) AS season,
       match_date, kickoff_utc, status, matchday, stage, group_name, home_team_id, home_team_name,
       away_team_id, away_team_name, home_score, away_score
FROM current_matches
"""

TEAM_KPIS_SQL = CURRENT_MATCHES_CTE + """
SELECT team_id, competition_id, season_start,
       count(result) AS matches,
       count(*) FILTER (WHERE result = 'W') AS won,
       count(*) FILTER (WHERE result = 'D') AS draw,
       count(*) FILTER (WHERE result = 'L') AS lost,
       coalesce(sum(goals_for) FILTER (WHERE result IS NOT NULL), 0) AS goals_for,
       coalesce(sum(goals_against) FILTER (WHERE result IS NOT NULL), 0) AS goals_against,
       coalesce(sum(goals_for) FILTER (WHERE result IS NOT NULL), 0)
         - coalesce(sum(goals_against) FILTER (WHERE result IS NOT NULL), 0) AS goal_difference,
       coalesce(sum(points), 0) AS points,
       CASE WHEN count(result) > 0 THEN round(100.0 * count(*) FILTER (WHERE result = 'W') / count(result), 1) END AS win_rate,
       count(*) - count(result) AS scheduled
FROM sides GROUP BY team_id, competition_id, season_start
"""

LEAGUE_TABLE_FROM_MATCHES_SQL = CURRENT_MATCHES_CTE + """
, t AS (
    SELECT competition_id, season_start, team_id, count(*) AS played,
           count(*) FILTER (WHERE result = 'W') AS won, count(*) FILTER (WHERE result = 'D') AS draw,
           count(*) FILTER (WHERE result = 'L') AS lost, sum(goals_for) AS goals_for, sum(goals_against) AS goals_against,
           sum(goals_for) - sum(goals_against) AS goal_difference, sum(points) AS points
    FROM sides WHERE result IS NOT NULL GROUP BY competition_id, season_start, team_id
)
SELECT *, row_number() OVER (PARTITION BY competition_id, season_start
                             ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_id) AS rank
FROM t
"""

HOME_AWAY_SPLIT_SQL = CURRENT_MATCHES_CTE + """
SELECT team_id, competition_id, season_start, venue, count(*) AS matches, sum(points) AS points,
       sum(goals_for) AS goals_for, sum(goals_against) AS goals_against,
       round(sum(points) / count(*), 2) AS points_per_match,
       round(sum(goals_for) / count(*), 2) AS goals_for_per_match,
       round(sum(goals_against) / count(*), 2) AS goals_against_per_match
FROM sides WHERE result IS NOT NULL GROUP BY team_id, competition_id, season_start, venue
"""

RESULT_DISTRIBUTION_SQL = CURRENT_MATCHES_CTE + """
, keys AS (SELECT DISTINCT team_id, competition_id, season_start FROM sides),
outcomes AS (SELECT unnest(['W', 'D', 'L']) AS result)
SELECT k.team_id, k.competition_id, k.season_start, o.result,
       (SELECT count(*) FROM sides s WHERE s.team_id = k.team_id AND s.competition_id IS NOT DISTINCT FROM k.competition_id
          AND s.season_start IS NOT DISTINCT FROM k.season_start AND s.result = o.result) AS matches
FROM keys k, outcomes o
"""

GOAL_TOTAL_DISTRIBUTION_SQL = CURRENT_MATCHES_CTE + """
, f AS (SELECT competition_id, season_start, home_score + away_score AS total_goals FROM current_matches
        WHERE status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT competition_id, season_start, total_goals, count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY competition_id, season_start) AS share
FROM f GROUP BY competition_id, season_start, total_goals
"""

SEASON_MATCH_COUNTS_SQL = CURRENT_MATCHES_CTE + """
, m AS (SELECT * FROM current_matches WHERE season_start IS NOT NULL),
clubs AS (SELECT competition_id, season_start, count(DISTINCT t) AS clubs FROM (
    SELECT competition_id, season_start, home_team_id AS t FROM m UNION ALL
    SELECT competition_id, season_start, away_team_id FROM m) GROUP BY ALL)
SELECT m.competition_id, m.season_start, count(*) AS total,
       count(*) FILTER (WHERE status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL) AS played,
       count(*) FILTER (WHERE status IN ('SCHEDULED', 'TIMED')) AS upcoming,
       any_value(c.clubs) AS clubs
FROM m JOIN clubs c ON c.competition_id IS NOT DISTINCT FROM m.competition_id AND c.season_start = m.season_start
GROUP BY m.competition_id, m.season_start
"""

MATCH_RELIABILITY_SQL = CURRENT_MATCHES_CTE + """
SELECT competition_id, season_start,
       count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL) AS scored,
       CASE WHEN count(*) FILTER (WHERE status = 'FINISHED') > 0 THEN
         round(100.0 * count(*) FILTER (WHERE status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL)
               / count(*) FILTER (WHERE status = 'FINISHED'), 1) END AS completion_pct,
       count(*) FILTER (WHERE status = 'FINISHED' AND (home_score IS NULL OR away_score IS NULL
                                                     OR home_score + away_score > 15)) AS anomalies,
       count(*) FILTER (WHERE kickoff_utc IS NULL) AS missing_kickoff
FROM current_matches WHERE season_start IS NOT NULL GROUP BY competition_id, season_start
"""

STANDINGS_SNAPSHOTS_SQL = CURRENT_MATCHES_CTE + """
, counted AS (
    SELECT m.* FROM current_matches m LEFT JOIN competitions c USING (competition_id)
    WHERE m.status = 'FINISHED' AND m.home_score IS NOT NULL AND m.away_score IS NOT NULL
      AND m.season_start IS NOT NULL AND m.matchday IS NOT NULL
      AND (c.kind IS DISTINCT FROM 'CUP' OR m.stage IN ('GROUP_STAGE', 'LEAGUE_STAGE')
           OR (coalesce(trim(m.stage), '') = '' AND m.matchday <= 8))
), s AS (
    SELECT competition_id, season_start, matchday, match_id, kickoff_utc, home_team_id AS team_id,
           home_team_name AS team_name, home_score AS gf, away_score AS ga FROM counted
    UNION ALL
    SELECT competition_id, season_start, matchday, match_id, kickoff_utc, away_team_id, away_team_name,
           away_score, home_score FROM counted
), teams AS (
    SELECT competition_id, season_start, team_id, arg_max(team_name, match_id) AS team_name
    FROM s GROUP BY ALL
), day_ts AS (
    SELECT competition_id, season_start, matchday, max(kickoff_utc) AS ts FROM counted GROUP BY ALL
), days AS (
    SELECT competition_id, season_start, matchday,
           max(ts) OVER (PARTITION BY competition_id, season_start ORDER BY matchday
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS snapshot_ts
    FROM day_ts
), per_day AS (
    SELECT competition_id, season_start, team_id, matchday, count(*) AS p,
           count(*) FILTER (WHERE gf > ga) AS w, count(*) FILTER (WHERE gf = ga) AS d, count(*) FILTER (WHERE gf < ga) AS l,
           sum(gf) AS f, sum(ga) AS a
    FROM s GROUP BY ALL
), grid AS (
    SELECT t.competition_id, t.season_start, t.team_id, t.team_name, d.matchday, d.snapshot_ts,
           coalesce(p.p, 0) AS p, coalesce(p.w, 0) AS w, coalesce(p.d, 0) AS d, coalesce(p.l, 0) AS l,
           coalesce(p.f, 0) AS f, coalesce(p.a, 0) AS a
    FROM teams t JOIN days d USING (competition_id, season_start)
    LEFT JOIN per_day p USING (competition_id, season_start, team_id, matchday)
), cum AS (
    SELECT competition_id, season_start, matchday, team_id, team_name, snapshot_ts,
           sum(p) OVER w AS played_games, sum(w) OVER w AS won, sum(d) OVER w AS draw, sum(l) OVER w AS lost,
           sum(f) OVER w AS goals_for, sum(a) OVER w AS goals_against
    FROM grid
    WINDOW w AS (PARTITION BY competition_id, season_start, team_id ORDER BY matchday
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pts AS (
    SELECT *, won * 3 + draw AS points, goals_for - goals_against AS goal_difference FROM cum
)
SELECT competition_id, season_start, matchday, team_id, team_name,
       row_number() OVER (PARTITION BY competition_id, season_start, matchday
                          ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_name, team_id) AS position,
       points, played_games, won, draw, lost, goals_for, goals_against, goal_difference, snapshot_ts
FROM pts
"""

SEASON_HISTORY_SQL = STANDINGS_SNAPSHOTS_SQL.replace(
    "\nSELECT competition_id, season_start, matchday, team_id, team_name,\n       row_number()",
    "\n, snap AS (SELECT competition_id, season_start, matchday, team_id, team_name,\n       row_number()",
) + """)
SELECT competition_id, season_start, matchday, team_id, team_name, position, points, played_games, won, draw, lost,
       goals_for, goals_against, goal_difference, position = 1 AS is_champion
FROM snap
WHERE matchday = (SELECT max(matchday) FROM snap s2
                  WHERE s2.competition_id = snap.competition_id AND s2.season_start = snap.season_start)
"""

HEAD_TO_HEAD_SQL = CURRENT_MATCHES_CTE + """
, q AS (SELECT * FROM current_matches WHERE kickoff_utc IS NOT NULL),
meetings AS (SELECT * FROM q WHERE status = 'FINISHED' AND home_score IS NOT NULL AND away_score IS NOT NULL),
pairs AS (
    SELECT q.match_id, p.match_id AS previous_match_id, p.kickoff_utc AS previous_kickoff_utc,
           p.home_team_id AS previous_home_team_id, p.away_team_id AS previous_away_team_id,
           p.home_score AS previous_home_score, p.away_score AS previous_away_score,
           row_number() OVER (PARTITION BY q.match_id ORDER BY p.kickoff_utc DESC, p.match_id DESC) AS rank
    FROM q JOIN meetings p
      ON least(q.home_team_id, q.away_team_id) = least(p.home_team_id, p.away_team_id)
     AND greatest(q.home_team_id, q.away_team_id) = greatest(p.home_team_id, p.away_team_id)
     AND p.kickoff_utc < q.kickoff_utc
)
SELECT match_id, rank, previous_match_id, previous_kickoff_utc, previous_home_team_id, previous_away_team_id,
       previous_home_score, previous_away_score
FROM pairs WHERE rank <= 5
"""

RECENT_FORM_SQL = CURRENT_MATCHES_CTE + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY competition_id, season_start, team_id
                                 ORDER BY kickoff_utc DESC NULLS LAST, match_date DESC NULLS LAST, match_id DESC) AS rn
    FROM sides WHERE result IS NOT NULL
)
SELECT competition_id, season_start, team_id, list(result ORDER BY rn) AS form, CAST(sum(points) AS INTEGER) AS form_points,
       arg_min(match_date, rn) AS last_match_date
FROM ranked WHERE rn <= 5 GROUP BY competition_id, season_start, team_id
"""

TEAM_POINTS_PROGRESS_SQL = CURRENT_MATCHES_CTE + """
SELECT team_id, match_id, competition_id, season_start,
       row_number() OVER w AS match_number, points,
       sum(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points,
       goals_for + goals_against AS total_goals
FROM sides WHERE result IS NOT NULL
WINDOW w AS (PARTITION BY team_id, competition_id, season_start
             ORDER BY kickoff_utc ASC NULLS LAST, match_date ASC NULLS LAST, match_id)
"""

COMPETITION_CATALOG_SQL = CURRENT_MATCHES_CTE + """
SELECT m.competition_id, c.name AS competition_name, m.season_start,
       CAST(m.season_start AS VARCHAR) || '-' || CAST(m.season_start + 1 AS VARCHAR) AS season,
       count(*) AS matches,
       coalesce(min(m.match_date), make_date(m.season_start, 7, 1)) AS first_date,
       coalesce(max(m.match_date), make_date(m.season_start + 1, 6, 30)) AS last_date,
       bool_or(m.kickoff_utc IS NOT NULL) AS has_kickoff
FROM current_matches m LEFT JOIN competitions c USING (competition_id)
WHERE m.season_start IS NOT NULL
GROUP BY m.competition_id, c.name, m.season_start
"""

PHASE_SUMMARY_SQL = CURRENT_MATCHES_CTE + """
, g AS (
    SELECT m.competition_id, m.season_start, coalesce(m.stage, 'UNKNOWN') AS phase, m.status, count(*) AS matches
    FROM current_matches m WHERE m.competition_id IN (SELECT competition_id FROM competitions WHERE kind = 'CUP')
    GROUP BY ALL
)
SELECT *, round(100.0 * matches / max(matches) OVER (PARTITION BY competition_id, season_start), 1) AS relative_pct FROM g
"""

MATCH_LIST_SQL = CURRENT_MATCHES_CTE + """
SELECT m.match_id, m.competition_id, coalesce(c.name, 'Competition ' || CAST(m.competition_id AS VARCHAR)) AS competition_name,
       CAST(m.season_start AS VARCHAR) || '-' || CAST(m.season_start + 1 AS VARCHAR) AS season,
       m.match_date, m.kickoff_utc, coalesce(m.status, 'UNKNOWN') AS status,
       CASE WHEN m.group_name IS NOT NULL THEN concat_ws(' | ', m.stage, m.group_name)
            WHEN m.matchday IS NOT NULL THEN 'Matchday ' || CAST(m.matchday AS VARCHAR)
            WHEN m.stage IS NOT NULL THEN m.stage ELSE 'Schedule' END AS phase,
       m.home_team_id, m.home_team_name, m.away_team_id, m.away_team_name, m.home_score, m.away_score,
       CASE WHEN m.home_score IS NOT NULL AND m.away_score IS NOT NULL
            THEN CAST(m.home_score AS VARCHAR) || '-' || CAST(m.away_score AS VARCHAR) ELSE '-' END AS score_text
FROM current_matches m LEFT JOIN competitions c USING (competition_id)
"""

BUILD_DIM_DATE_SQL = CURRENT_MATCHES_CTE + """
SELECT DISTINCT match_date AS date_id, year(match_date) AS year, month(match_date) AS month, day(match_date) AS day
FROM current_matches WHERE match_date IS NOT NULL
"""
