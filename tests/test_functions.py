"""Column helpers: name keys, tolerant numbers, kickoff parsing, seasons and stable ids."""

from __future__ import annotations

import hashlib
import unicodedata

from pitchside.functions import dates as D
from pitchside.functions import ids as I
from pitchside.functions import numbers as N
from pitchside.functions import text as T


def evaluate(spark, exprs: dict[str, str], values: dict[str, str | None]):
    cols = ", ".join(f"CAST({('NULL' if v is None else T.lit(v))} AS STRING) AS {k}" for k, v in values.items())
    df = spark.sql(f"SELECT {cols}")
    return df.selectExpr(*[f"{v} AS {k}" for k, v in exprs.items()]).first().asDict()


def python_name_key(text: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return " ".join(folded.lower().split())


def test_name_keys_fold_accents_case_and_spaces(spark):
    # made-up club names with accents, no-break and doubled spaces
    names = ["  Atlético  Ñoño FC ", "Bjørn Åsgård", "Vitória Norburg", "ÉCOLE  sc", "1. FC Loraç "]
    for name in names:
        got = evaluate(spark, {"k": T.name_key("x"), "s": T.strip_ws("x")}, {"x": name})
        assert got["k"] == python_name_key(name)
        assert got["s"] == name.strip()


def test_slug_club_and_alias_keys(spark):
    got = evaluate(
        spark,
        {"slug": T.slug_key("x"), "club": T.club_key("x"), "alias": T.alias_key("x"), "last": T.last_token("n")},
        {"x": " FC Atlético-Norte CD ", "n": "va VAL"},
    )
    assert got["slug"] == "fc_atletico_norte_cd"
    assert got["club"] == "atletico-norte cd"
    assert got["alias"] == "atletico-norte"
    assert got["last"] == "VAL"


def test_blank_and_null_text(spark):
    got = evaluate(spark, {"a": T.blank_to_null("x"), "b": T.is_blank("x"), "c": T.is_blank("y")}, {"x": "   ", "y": None})
    assert got == {"a": None, "b": True, "c": True}


def test_tolerant_numbers(spark):
    cases = {"90": 90, " 90.0 ": 90, "89.9": 89, "": 0, "abc": 0, "-3": -3, "NaN": 0}
    for text, expected in cases.items():
        assert evaluate(spark, {"v": N.truncated_int("x")}, {"x": text})["v"] == expected
    assert evaluate(spark, {"v": N.truncated_int("x", None)}, {"x": "bad"})["v"] is None
    ratios = {"81.4%": 0.814, "0.75": 0.75, "140": 1.0, "-2": 0.0, "": 0.0, "oops": 0.0}
    for text, expected in ratios.items():
        assert abs(evaluate(spark, {"v": N.ratio01("x")}, {"x": text})["v"] - expected) < 1e-12
    assert evaluate(spark, {"v": N.first_number("x")}, {"x": "1,234"})["v"] == 1234.0
    assert evaluate(spark, {"v": N.first_number("x")}, {"x": "12 345 min"})["v"] == 12345.0
    assert evaluate(spark, {"v": N.first_int("x")}, {"x": "Matchweek 12"})["v"] == 12
    assert evaluate(spark, {"v": N.first_int("x")}, {"x": "Round of 16"})["v"] == 16
    assert evaluate(spark, {"v": N.first_int("x")}, {"x": "Final"})["v"] is None


def test_kickoff_parsing_and_seasons(spark):
    import datetime as dt

    expected = dt.datetime(2024, 8, 16, 19, 45)
    for text in ("2024-08-16T19:45:00Z", "2024-08-16T19:45:00+00:00", "2024-08-16T19:45:00", " 2024-08-16T19:45:00Z "):
        assert evaluate(spark, {"v": D.parse_utc("x")}, {"x": text})["v"] == expected
    for text in ("", "TBD", None, "2024-13-45T10:00:00Z"):
        assert evaluate(spark, {"v": D.parse_utc("x")}, {"x": text})["v"] is None
    got = evaluate(
        spark,
        {
            "june": D.season_start_of("DATE'2024-06-30'"),
            "july": D.season_start_of("DATE'2024-07-01'"),
            "label": D.season_label("2024"),
            "bad": D.parse_date("x"),
        },
        {"x": "2024-02-30"},
    )
    assert got == {"june": 2023, "july": 2024, "label": "2024-2025", "bad": None}


def test_stable_id_matches_python_sha1(spark):
    for key in ("player::ana costa", "team::ac gorbriville", "2022|2022-08-10|as kelnorez|real fala", "é"):
        expected = int(hashlib.sha1(key.encode("utf-8")).hexdigest()[:12], 16) % 2_000_000_000
        assert evaluate(spark, {"v": I.stable_id("x")}, {"x": key})["v"] == expected
