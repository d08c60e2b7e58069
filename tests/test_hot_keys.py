"""Joins with very frequent auctions on the right side equal the plain joins."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from adweave.operators import hot_keys
from tests.frames import ts


@pytest.mark.parametrize("part_rows", [3, 50, 10_000])
def test_equals_a_nested_loop(spark, part_rows):
    draw = random.Random(5)
    base = ts("2025-03-03 00:00:00")

    def moment():
        return base + dt.timedelta(minutes=draw.randint(0, 8))

    left = [(n, draw.choice(["a", "b", "c", "d"]), moment()) for n in range(40)]
    right = [("a", base + dt.timedelta(minutes=5), "copy")] * 200
    right += [(draw.choice("aabc"), moment(), draw.choice(["x", "y", None])) for _ in range(120)]
    got = hot_keys.spread_left_join(
        spark.createDataFrame(left, "n int, k string, t timestamp"),
        spark.createDataFrame(right, "r string, e timestamp, v string"),
        ["a", "b"], left_key="k", right_key="r", left_ts="t", right_ts="e", tolerance="2 minutes", part_rows=part_rows,
    )
    want = Counter()
    for n, k, t in left:
        found = [v for r, e, v in right if r == k and e <= t + dt.timedelta(minutes=2)]
        want.update([(n, v, True) for v in found] or [(n, None, False)])
    assert Counter((r.n, r.v, r.r is not None) for r in got.collect()) == want


def test_frequent_values(spark):
    rows = [("hot",)] * 500 + [(None,)] * 500 + [(f"k{n}",) for n in range(2_000)]
    df = spark.createDataFrame(rows, "k string")
    assert hot_keys.frequent_values(df, "k", 100) == ["hot"]
    assert hot_keys.frequent_values(df.limit(0), "k", 100) == []
