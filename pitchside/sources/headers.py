"""Read player-match files whatever their columns are called, grouped or ordered.

The names in a header are compared as words with the names that each field may have.  Finding the header
and its columns is one small Python call per file; lines are cut and typed by Spark.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_date
from pitchside.sources.files import HEADER_SEARCH_LINES, csv_cells, text_lines

#: The names of each field, in order of preference; fields choose their columns in this order.
FIELD_NAMES = {
    "cmp_pct": ("cmp pct", "pass accuracy", "pass completion"),
    "date": ("date", "match date"),
    "squad": ("squad", "team", "team name"),
    "player": ("player", "player name"),
    "min": ("min", "minutes"),
    "gls": ("gls", "goals"),
    "ast": ("ast", "assists"),
    "sh": ("sh", "shots"),
    "cmp": ("cmp", "passes", "passes completed"),
}
REQUIRED_FIELDS = ("date", "squad", "min")


def as_words(name: str) -> str:
    """A column name as words: lower case, ``%`` as pct, anything but letters and digits separates."""
    return " ".join(re.findall("[a-z0-9]+", (name or "").lower().replace("%", " pct ")))


def resolve_columns(names: list[str], fields: dict[str, tuple[str, ...]] = FIELD_NAMES) -> dict[str, int]:
    """The place of each field's column among ``names``.

    A field takes the column named like the first of its names that occurs.  Fields still without one then take a
    free column that contains one of their names as whole words, as under a group title ("Performance Gls").
    """
    words = [as_words(name) for name in names]
    found: dict[str, int] = {}
    for fits in (str.__eq__, lambda column, name: f" {name} " in f" {column} "):
        for field, wanted in fields.items():
            if field not in found:
                places = (i for name in wanted for i, column in enumerate(words) if i not in found.values() and fits(column, name))
                place = next(places, None)
                if place is not None:
                    found[field] = place
    return found


def find_header(lines: list[list[str]]) -> tuple[int, list[int | None]] | None:
    """The first line, from 1, whose cells name all required fields, and the column of every field."""
    for number, cells in enumerate(lines or [], 1):
        columns = resolve_columns(cells)
        if all(field in columns for field in REQUIRED_FIELDS):
            return number, [columns.get(field) for field in FIELD_NAMES]
    return None


def _with_header(files: DataFrame) -> DataFrame:
    find = F.udf(find_header, "line int, columns array<int>")
    lines = files.selectExpr("source_file", f"{text_lines('content')} AS lines")
    first = f"transform(slice(lines, 1, {HEADER_SEARCH_LINES}), line -> {csv_cells('line', ',')})"
    return lines.withColumn("header", find(F.expr(first)))


def any_header_rows(files: DataFrame) -> DataFrame:
    """Rows of player-match files (source_file, content) with a valid date: a text column for each field.

    A column that a file lacks, or a short line doesn't reach, is null.
    """
    rows = _with_header(files).where("header IS NOT NULL").selectExpr("source_file", "header", "posexplode(lines) AS (pos, line)")
    cells = rows.where("pos >= header.line").selectExpr("*", f"{csv_cells('line', ',')} AS cells")
    fields = [f"get(cells, header.columns[{i}]) AS {field}" for i, field in enumerate(FIELD_NAMES)]
    return cells.selectExpr("source_file", "pos + 1 AS line_no", *fields).where(f"{parse_date('date')} IS NOT NULL")


def files_without_any_header(files: DataFrame) -> DataFrame:
    """The files (source_file) among whose first lines none names the required fields."""
    return _with_header(files).where("header IS NULL").select("source_file")
