"""Match filters as Column predicates, and schema-drift tolerant column access.

A filter omits a predicate when its value is None, so Catalyst sees only real conditions and
pushes them to the Parquet scan.  Team filters take a DataFrame of alias ids and are applied
as a semi join on the exploded team sides, never as an OR of IN-lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MatchFilters:
    competition_id: int | None = None
    season_start: int | None = None
    date_start: str | None = None
    date_end: str | None = None
    exclude_blank_seasons: bool = False


def match_predicates(filters: MatchFilters) -> list[Column]:
    preds: list[Column] = []
    if filters.competition_id is not None:
        preds.append(F.col("competition_id") == filters.competition_id)
    if filters.season_start is not None:
        preds.append(F.col("season_start") == filters.season_start)
    elif filters.exclude_blank_seasons:
        preds.append(F.col("season_start").isNotNull())
    if filters.date_start is not None:
        preds.append(F.col("match_date") >= F.to_date(F.lit(filters.date_start)))
    if filters.date_end is not None:
        preds.append(F.col("match_date") <= F.to_date(F.lit(filters.date_end)))
    return preds


def filter_matches(matches: DataFrame, filters: MatchFilters, team_ids: DataFrame | None = None) -> DataFrame:
    """Matches passing the filters; with ``team_ids`` (column team_id) only matches of those teams."""
    out = matches
    for p in match_predicates(filters):
        out = out.where(p)
    if team_ids is not None:
        sides = out.select("match_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        keep = sides.join(team_ids.select("team_id").distinct(), "team_id", "left_semi").select("match_id").distinct()
        out = out.join(keep, "match_id", "left_semi")
    return out


def optional_column(df: DataFrame, name: str, default=None, dtype: str = "string") -> Column:
    """The column when the frame has it, else a typed literal default (tolerates schema drift)."""
    if name in df.columns:
        return F.col(name)
    return F.lit(default).cast(dtype).alias(name)
