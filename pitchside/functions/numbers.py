"""Tolerant number parsing for text feeds (CSV cells, JSON values that may be strings).

Spark 4 runs in ANSI mode: a bad cast raises.  Every parser here uses ``try_cast`` so that
blank or malformed cells become null (or a default) instead of failing the job.  Helpers take
and return SQL expression text.
"""

from __future__ import annotations

from pitchside.functions.text import strip_ws


def to_double(x: str) -> str:
    """Text or number to double; null when blank, not a number or NaN."""
    v = f"try_cast({strip_ws(f'CAST({x} AS STRING)')} AS DOUBLE)"
    return f"nanvl({v}, CAST(NULL AS DOUBLE))"


def truncated_int(x: str, default: int | None = 0) -> str:
    """Read text as a number and truncate it toward zero ("90.0" -> 90); bad -> default."""
    out = f"try_cast(try_cast({to_double(x)} AS BIGINT) AS INT)"
    return out if default is None else f"coalesce({out}, {default})"


def clamp_int(x: str, low: int | None = None, high: int | None = None) -> str:
    """Bound an integer expression."""
    out = x
    if low is not None:
        out = f"greatest({out}, {low})"
    if high is not None:
        out = f"least({out}, {high})"
    return out


def ratio01(x: str) -> str:
    """Pass accuracy as a 0..1 ratio.

    Text may carry a percent sign ("81.4%"); values above 1 are percents and are divided by
    100; the result is clamped to 0..1; blank or bad text gives 0.
    """
    v = to_double(f"replace(CAST({x} AS STRING), '%', '')")
    return f"coalesce(least(greatest(CASE WHEN {v} > 1 THEN {v} / 100.0 ELSE {v} END, 0.0), 1.0), 0.0)"


def first_number(x: str) -> str:
    """First number in a text with thousands separators and no-break spaces removed."""
    cleaned = f"regexp_replace(CAST({x} AS STRING), '[\\\\x{{00A0}},]', '')"
    token = f"regexp_extract({cleaned}, '-?\\\\d+(?:\\\\.\\\\d+)?', 0)"
    return f"try_cast(nullif({token}, '') AS DOUBLE)"


def first_int(x: str) -> str:
    """First run of digits as an int ("Matchweek 12" -> 12); null when there is none."""
    return f"try_cast(nullif(regexp_extract({x}, '\\\\d+', 0), '') AS INT)"


def is_integer_text(x: str) -> str:
    """True when the trimmed text is an optionally signed integer."""
    return f"coalesce({strip_ws(x)} RLIKE '^[+-]?\\\\d+$', false)"


def per90(total: str, minutes: str) -> str:
    """90 x total / minutes as a double, 0 when there are no minutes; both may be expressions."""
    return f"(CASE WHEN ({minutes}) > 0 THEN ({total}) * 90D / ({minutes}) ELSE 0D END)"


def round_half_up(x: str, digits: int) -> str:
    """Round half away from zero (Spark's ``round``; Python's ``round`` is half-even)."""
    return f"round({x}, {digits})"
