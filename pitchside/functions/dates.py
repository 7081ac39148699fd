"""Dates, seasons and kickoff times (helpers take and return SQL expression text).

A football season runs from 1 July to 30 June and is named by its start year; the label form
is ``'2024-2025'``.  Kickoff text is ISO-8601; a trailing ``Z``, ``+00:00`` or no zone all
mean UTC.
"""

from __future__ import annotations

from pitchside.functions.text import strip_ws

SEASON_FIRST_MONTH = 7


def parse_utc(x: str) -> str:
    """ISO-8601 text to a timestamp; naive text is UTC; blank or invalid text gives null."""
    t = strip_ws(x)
    zoned = f"{t} RLIKE '(Z|[+-]\\\\d\\\\d:?\\\\d\\\\d)$'"
    shaped = f"{t} RLIKE '^\\\\d{{4}}-\\\\d\\\\d-\\\\d\\\\d([T ]\\\\d\\\\d:\\\\d\\\\d(:\\\\d\\\\d(\\\\.\\\\d+)?)?)?'"
    with_zone = f"(CASE WHEN {zoned} THEN {t} ELSE concat({t}, 'Z') END)"
    return f"(CASE WHEN {shaped} THEN try_cast({with_zone} AS TIMESTAMP) END)"


def parse_date(x: str) -> str:
    """``yyyy-MM-dd`` text to a date; anything else gives null."""
    t = strip_ws(x)
    return f"(CASE WHEN {t} RLIKE '^\\\\d{{4}}-\\\\d\\\\d-\\\\d\\\\d$' THEN try_cast({t} AS DATE) END)"


def season_start_of(d: str) -> str:
    """Start year of the season holding date ``d`` (July rule)."""
    return f"(CASE WHEN month({d}) >= {SEASON_FIRST_MONTH} THEN year({d}) ELSE year({d}) - 1 END)"


def season_label(start: str) -> str:
    """``'2024-2025'`` from 2024."""
    return f"(CASE WHEN {start} IS NOT NULL THEN format_string('%d-%d', {start}, {start} + 1) END)"


def season_start_from_label(label: str) -> str:
    """2024 from ``'2024-2025'`` (or from ``'2024'``)."""
    return f"try_cast(nullif(regexp_extract({label}, '^\\\\s*(\\\\d{{4}})', 1), '') AS INT)"


def noon_utc(d: str) -> str:
    """12:00 UTC on date ``d``."""
    return f"make_timestamp(year({d}), month({d}), day({d}), 12, 0, 0, 'UTC')"


def season_first_day(start: str) -> str:
    return f"make_date({start}, {SEASON_FIRST_MONTH}, 1)"


def season_last_day(start: str) -> str:
    return f"make_date({start} + 1, {SEASON_FIRST_MONTH - 1}, 30)"


def micros(ts: str) -> str:
    """Microseconds since the epoch of a timestamp (with or without time zone, read as UTC)."""
    return f"unix_micros(CAST({ts} AS TIMESTAMP))"
