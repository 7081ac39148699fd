"""The player list of every club and season, from the best source that knows the club."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.functions.numbers import first_int
from pitchside.functions.text import name_key, strip_ws

PLAYER_LIST_SQL = """
WITH clubs AS (
    SELECT DISTINCT season_start, inline(array(named_struct('team_id', home_team_id), named_struct('team_id', away_team_id)))
    FROM {matches} WHERE season_start IS NOT NULL
), structs AS (
    SELECT DISTINCT inline(array(home_team, away_team)) FROM {feed}
), names AS (
    SELECT DISTINCT id AS team_id, $key(name) AS club, true AS full_name FROM structs WHERE name IS NOT NULL
    UNION ALL
    SELECT DISTINCT id, $key(short_name), false FROM structs WHERE short_name IS NOT NULL
), catalogue AS (
    SELECT s.season_start, n.team_id, $trim(player) AS player_name, 1 AS rank, $int(born) AS birth_year
    FROM {standard} s JOIN names n ON n.full_name AND n.club = $key(s.squad)
), stats AS (
    SELECT m.season_start, n.team_id, $trim(l.player_name) AS player_name, 2 AS rank, CAST(NULL AS INT) AS birth_year
    FROM {lines} l JOIN {matches} m ON m.match_id = l.match_id
    JOIN names n ON n.club = $key(l.team_name) AND n.team_id IN (m.home_team_id, m.away_team_id)
), squads AS (
    SELECT c.season_start, c.team_id, $trim(full_name) AS player_name, 3 AS rank, year(birth_date) AS birth_year
    FROM {players} p JOIN clubs c ON c.team_id = p.team_id
), known AS (
    SELECT k.* FROM (SELECT * FROM catalogue UNION ALL SELECT * FROM stats UNION ALL SELECT * FROM squads) k
    JOIN clubs USING (season_start, team_id) WHERE player_name <> ''
), listed AS (
    SELECT season_start, team_id, player_name, rank, min(birth_year) AS birth_year FROM known GROUP BY ALL
), best AS (
    SELECT season_start, team_id, min(rank) AS rank FROM listed GROUP BY ALL
)
SELECT season_start, team_id, player_name, element_at(array('CATALOGUE', 'STATS', 'SQUAD'), rank) AS source, birth_year
FROM listed JOIN best USING (season_start, team_id, rank)
"""


def with_helpers(query: str, helpers: dict) -> str:
    """Put the SQL of column helpers in place of ``$name(column)``; their braces are doubled for ``spark.sql``."""
    for name, helper in helpers.items():
        while (start := query.find(f"${name}(")) >= 0:
            end = query.index(")", start)
            text = helper(query[start + len(name) + 2 : end]).replace("{", "{{").replace("}", "}}")
            query = query[:start] + text + query[end + 1 :]
    return query


def player_list(feed: DataFrame, matches: DataFrame, standard: DataFrame, lines: DataFrame, players: DataFrame) -> DataFrame:
    """Players per club and season: from season files, else from match statistics, else from squad lists.

    All of a club's players in a season come from the first source that has any.
    """
    query = with_helpers(PLAYER_LIST_SQL, {"key": name_key, "trim": strip_ws, "int": first_int})
    return feed.sparkSession.sql(query, feed=feed, matches=matches, standard=standard, lines=lines, players=players)


RECONCILIATION_SQL = """
WITH feed_names AS (
    SELECT m.match_id, m.match_date, m.status, m.home_score, m.away_score,
           array_distinct(array($key(v.home_team.name), $key(v.home_team.short_name))) AS homes,
           array_distinct(array($key(v.away_team.name), $key(v.away_team.short_name))) AS aways
    FROM {matches} m JOIN {versions} v ON v.match_id = m.match_id
), keyed AS (
    SELECT match_id, match_date, home_score, away_score, home, explode(aways) AS away
    FROM (SELECT *, explode(homes) AS home FROM feed_names)
), hits AS (
    SELECT l.match_key, min(struct(k.match_id, k.home_score, k.away_score)) AS hit
    FROM {logs} l JOIN keyed k ON k.match_date = l.date_id AND k.home = $key(l.home_team) AND k.away = $key(l.away_team)
    GROUP BY l.match_key
)
SELECT l.match_key, h.hit.match_id AS feed_match_id, l.date_id AS match_date,
       CASE WHEN h.hit IS NULL THEN 'LOGS_ONLY'
            WHEN l.home_score + l.away_score + h.hit.home_score + h.hit.away_score IS NULL THEN 'UNKNOWN'
            WHEN l.home_score = h.hit.home_score AND l.away_score = h.hit.away_score THEN 'SAME'
            ELSE 'DIFFERENT' END AS verdict
FROM {logs} l LEFT JOIN hits h ON h.match_key = l.match_key
UNION ALL
SELECT CAST(NULL AS STRING), m.match_id, m.match_date, 'FEED_ONLY'
FROM {matches} m LEFT ANTI JOIN hits h ON h.hit.match_id = m.match_id
WHERE m.status = 'FINISHED'
"""


def source_reconciliation(logs: DataFrame, versions: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches known from match logs next to the feed's: same score, another score, or missing on one side."""
    query = with_helpers(RECONCILIATION_SQL, {"key": name_key})
    return logs.sparkSession.sql(query, logs=logs, versions=versions, matches=matches)
