"""Stable integer ids derived from text keys (helpers take and return SQL expression text).

A stable id is the first 12 hexadecimal digits of the SHA-1 of the UTF-8 key, read as an
integer, modulo 2,000,000,000.  It needs no lookup table, so every source that sees the same
key derives the same id on any executor, in batch or streaming.
"""

from __future__ import annotations

from pitchside.functions.text import lit

STABLE_ID_MODULUS = 2_000_000_000


def stable_id(key: str) -> str:
    """Deterministic id of a text key (null key gives null)."""
    return f"(CAST(conv(substring(sha1(encode({key}, 'UTF-8')), 1, 12), 16, 10) AS BIGINT) % {STABLE_ID_MODULUS})"


def prefixed_id(prefix: str, key: str) -> str:
    """Stable id of ``prefix + key``, e.g. ``player::ana costa``."""
    return stable_id(f"concat({lit(prefix)}, {key})")
