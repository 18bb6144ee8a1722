"""Counts of smaller values within a group, on made-up rows."""

import random

from tidewater.operators.ranks import with_rows_below


def test_rows_below_with_ties_nulls_and_single_rows(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 0.5, -3.2, 7.0, rng.random() * 40])) for _ in range(400)] + [("c", None), ("d", 1.0)]
    got = with_rows_below(spark.createDataFrame(rows, "kind string, size double"), ["kind"], "size").collect()
    order = lambda size: (size is None, size or 0)
    want = [(k, s, sum(k == j and order(t) < order(s) for j, t in rows), sum(k == j for j, _ in rows)) for k, s in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
