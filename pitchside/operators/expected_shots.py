"""Expected goals of a match side from its players' shots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.functions.text import name_key
from pitchside.operators.feed import project_matches

# Expected goals credited per shot.
XG_PER_SHOT = 0.11

XG_PROXY_SQL = """
WITH played AS (
    SELECT m.match_id, m.home_team_id, m.away_team_id, m.home_score, m.away_score,
           array({home_name}, {home_short}) AS home_keys, array({away_name}, {away_short}) AS away_keys
    FROM {current} m JOIN {versions} v ON v.match_id = m.match_id
    WHERE m.status = 'FINISHED' AND m.home_score IS NOT NULL AND m.away_score IS NOT NULL
), club_shots AS (
    SELECT match_id, {club} AS club, sum(shots) AS shots FROM {lines} GROUP BY ALL
), shots AS (
    SELECT p.match_id,
           coalesce(sum(s.shots) FILTER (WHERE array_contains(p.home_keys, s.club)), 0) AS home_shots,
           coalesce(sum(s.shots) FILTER (WHERE array_contains(p.away_keys, s.club)), 0) AS away_shots
    FROM played p LEFT JOIN club_shots s ON s.match_id = p.match_id GROUP BY p.match_id
), sides AS (
    SELECT match_id, home_shots + away_shots AS total, inline(array(
        named_struct('venue', 'HOME', 'team_id', home_team_id, 'shots_for', home_shots, 'shots_against', away_shots,
                     'goals_for', home_score, 'goals_against', away_score),
        named_struct('venue', 'AWAY', 'team_id', away_team_id, 'shots_for', away_shots, 'shots_against', home_shots,
                     'goals_for', away_score, 'goals_against', home_score)))
    FROM played JOIN shots USING (match_id)
)
SELECT match_id, venue, team_id, CAST(shots_for AS INT) AS shots_for, CAST(shots_against AS INT) AS shots_against,
       CAST(if(total = 0, goals_for, round(shots_for * {per_shot}, 2)) AS DOUBLE) AS xg_for,
       CAST(if(total = 0, goals_against, round(shots_against * {per_shot}, 2)) AS DOUBLE) AS xg_against,
       if(total = 0, 'goals', 'shots') AS source
FROM sides
"""


def xg_proxy(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Shot-based expected goals per finished match and side.

    Each side's expected goals are the shots of its players' lines times 0.11.  A line belongs to the
    side whose name or short name is its team's; where a match has no shot at all, the goals stand in.
    """
    texts = {
        "{home_name}": name_key("v.home_team.name"),
        "{home_short}": name_key("v.home_team.short_name"),
        "{away_name}": name_key("v.away_team.name"),
        "{away_short}": name_key("v.away_team.short_name"),
        "{club}": name_key("team_name"),
        "{per_shot}": str(XG_PER_SHOT),
    }
    query = XG_PROXY_SQL
    for mark, text in texts.items():
        query = query.replace(mark, text.replace("{", "{{").replace("}", "}}"))
    return versions.sparkSession.sql(query, current=project_matches(versions), versions=versions, lines=lines)
