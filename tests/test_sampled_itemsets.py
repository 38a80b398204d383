"""Frequent itemsets from a sample: the bounds hold whatever the sample misses."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyframe.operators.itemsets import approx_frequent_itemsets, next_candidates, sample_size
from tests.conftest import rows_of


def made_up_baskets(n):
    turn = random.Random(11)
    groups = [list("abcde"), list("fgh"), ["é", "Z", "a"]]
    return [sorted({*(turn.choice(groups) if turn.random() < 0.4 else []), *(turn.choice("abcdefghijkl") for _ in range(turn.randint(1, 4)))})
            for _ in range(n)]


@pytest.mark.parametrize("sample", [None, 1, 25, 200])
def test_every_sample_gives_the_same_itemsets(spark, sample):
    baskets = made_up_baskets(600)
    counts = Counter(c for b in baskets for k in range(1, len(b) + 1) for c in combinations(b, k))
    table = spark.createDataFrame([(i, f"t{i}", b) for i, b in enumerate(baskets)], "line_id bigint, txn_id string, items array<string>")
    found = approx_frequent_itemsets(table, 0.1, 0.04, sample_baskets=sample)
    assert rows_of(found) == sorted(((c, n) for c, n in counts.items() if n >= 60), key=repr)


def test_candidates_have_only_frequent_subsets(spark):
    frequent = ["a", "b", "c", "d", "ab", "ac", "bc", "bd", "abd"]
    table = spark.createDataFrame([(list(x), 1) for x in frequent], "items array<string>, freq bigint")
    found = {"".join(r["items"]) for r in next_candidates(table).collect()}
    assert found == {"ab", "ac", "ad", "bc", "bd", "cd", "abc"}


def test_larger_errors_need_smaller_samples():
    assert sample_size(0.01, 0.002) == 34_539
    assert sample_size(0.01, 0.005) < sample_size(0.01, 0.002) < sample_size(0.01, 0)
