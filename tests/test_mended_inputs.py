"""Wide files, long ids, rates of sums and emptied scopes, on rows made up for the tests."""

from __future__ import annotations

import tempfile

from pitchside.functions.numbers import per90
from pitchside.functions.text import name_key
from pitchside.operators.zones import league_zones
from pitchside.sinks.tables import read_scoped, replace_scopes


def test_rate_of_a_sum_is_a_double(spark):
    row = spark.sql(f"SELECT {per90('g + a', 'm')} AS rate, {per90('g', 'm - m')} AS none FROM VALUES (2, 1, 45) AS t(g, a, m)")
    assert dict(row.dtypes) == {"rate": "double", "none": "double"}
    assert row.first() == (6.0, 0.0)


def test_names_lose_accents_of_all_latin_blocks(spark):
    assert spark.sql(f"SELECT {name_key('n')} AS k FROM VALUES ('  Nguyễn  Văn Ạnh') AS t(n)").first().k == "nguyen van anh"


def test_touched_scope_without_rows_is_emptied(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "scope int, id int, name string")
    replace_scopes(rows, path, ["scope"])
    replace_scopes(rows.where("id > 99"), path, ["scope"], spark.createDataFrame([(1,)], "scope int"))
    assert [tuple(r) for r in read_scoped(spark, path, ["scope", "id", "name"], {"scope": "int"}).collect()] == [(2, 20, "b")]


def test_zones_by_rule_or_by_place(spark):
    table = spark.createDataFrame(
        [(c, t, f"club {t}", t) for c in (1, 2) for t in range(1, 9)], "competition_id int, team_id long, team_name string, position int"
    )
    names = spark.createDataFrame([(1, "Ruled"), (2, "Free")], "competition_id int, name string")
    rules = spark.createDataFrame([(1, 1, "UCL"), (1, 1, "UEL"), (1, 8, "DANGER")], "competition_id int, position int, zone string")
    zones = {(r.competition_id, r.position): r.zones for r in league_zones(table, names, rules).collect()}
    assert zones[1, 1] == ["UCL", "UEL"] and zones[1, 2] == [] and zones[1, 8] == ["DANGER"]
    assert [zones[2, p] for p in (4, 5, 6, 7, 8)] == [["UCL"], ["UEL"], ["UECL"], ["RELEGATION"], ["RELEGATION"]]
