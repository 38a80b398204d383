"""Recommended items against plain Python, and how many candidates travel between tasks."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tallyframe.operators import itemsets, learning


def made_up_baskets():
    turn = random.Random(2)
    return [(i, f"t{i}", sorted({turn.choice("abcdefghij") for _ in range(turn.randint(1, 6))})) for i in range(300)]


def by_definition(baskets, least, top_n):
    singles = Counter(x for _, _, items in baskets for x in items)
    pairs = Counter(p for _, _, items in baskets for p in itertools.permutations(items, 2))
    rules = {p: n / singles[p[0]] for p, n in pairs.items() if n >= least}
    out = []
    for line_id, txn, items in baskets:
        scores = {}
        for (x, y), confidence in rules.items():
            if x in items and y not in items:
                scores[y] = max(confidence, scores.get(y, 0))
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:top_n]
        out += [(line_id, txn, y, score, rank) for rank, (y, score) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("few", [10_000, 0])
def test_best_missing_items(spark, monkeypatch, few):
    monkeypatch.setattr(itemsets, "BROADCAST_LEVEL_ROWS", few)
    baskets = made_up_baskets()
    table = spark.createDataFrame(baskets + baskets[:9], "line_id long, txn_id string, items array<string>")
    rows = learning.basket_item_recommender(spark.createDataFrame(baskets, table.schema), 0.1).collect()
    assert sorted(map(tuple, rows)) == sorted(by_definition(baskets, 30, 3))
    repeated = learning.basket_item_recommender(table, 0.1).groupBy("line_id").count().where("count > 3")
    assert repeated.isEmpty()


def test_only_the_best_candidates_leave_a_basket(spark):
    rules = spark.createDataFrame([("a", f"y{i:02d}", 1 / (i + 2)) for i in range(40)], "x string, y string, confidence double")
    basket = spark.createDataFrame([(1, "t", ["a", "b", "y00"]), (2, "t", ["b"])], "line_id long, txn_id string, items array<string>")
    rows = learning._best_in_basket(basket, rules, 3).collect()
    assert [(r.line_id, r.item, r.score) for r in rows] == [(1, "y01", 1 / 3), (1, "y02", 1 / 4), (1, "y03", 1 / 5)]
