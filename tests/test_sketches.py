"""Heavy hitters meet their error bounds on skewed made-up data."""

from __future__ import annotations

import random
from collections import Counter

from tallyframe.operators.sketches import heavy_hitters


def test_heavy_hitter_bounds(spark):
    rnd = random.Random(11)
    items = [f"i{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(40000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(5)
    got = {r["item"]: r["est_lines"] for r in heavy_hitters(df, "item", 0.001, 0.0005).collect()}
    exact = Counter(items)
    m = len(items)
    for item, n in exact.items():
        if n >= 0.001 * m:
            assert item in got
        if n < 0.0005 * m:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.0005 * m
