"""Head-to-head, neighbours and global ordinals against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from pitchside.operators.sequence import dense_ids, global_row_number
from pitchside.operators.sides import team_match_sides
from tests.test_standings import match


def random_matches(seed: int, n: int = 160):
    rng = random.Random(seed)
    rows = []
    for mid in range(1, n + 1):
        home, away = rng.sample(range(1, 7), 2)
        status = rng.choice(["FINISHED", "FINISHED", "FINISHED", "SCHEDULED"])
        hs = rng.randint(0, 3) if status == "FINISHED" else None
        a = rng.randint(0, 3) if status == "FINISHED" else None
        r = list(match(mid, rng.choice([1, 2]), 2023, rng.randint(1, 20), home, away, hs, a, status))
        # equal kickoffs on purpose: several matches share a day and hour
        r[5] = dt.datetime(2023, 8, 1, 18) + dt.timedelta(days=rng.randint(0, 40))
        r[4] = r[5].date()
        if mid % 37 == 0:
            r[5] = None  # no kickoff: never a query or a meeting
        rows.append(tuple(r))
    return rows


def test_global_row_number_and_dense_ids(spark):
    rng = random.Random(11)
    data = [(i, rng.choice(["a", "b", "c", "d", None]), rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(data, "id int, k string, v int").repartition(7)
    ranked = global_row_number(df, ["v", "id"], "rn").collect()
    expected = {row[0]: n for n, row in enumerate(sorted(data, key=lambda r: (r[2], r[0])), 1)}
    assert {r.id: r.rn for r in ranked} == expected
    ids = dense_ids(df, "k", "kid").collect()
    keys = sorted({r[1] for r in data if r[1] is not None})
    for r in ids:
        assert r.kid == (keys.index(r.k) + 1 if r.k is not None else None)
