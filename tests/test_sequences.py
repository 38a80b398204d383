"""Sequences and costly itemsets against a search through everything."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyframe.operators import sequences
from tallyframe.operators.itemsets import high_value_itemsets
from tallyframe.operators.transactions import item_cost
from tests.conftest import rows_of


def sequences_of(items, gap, longest):
    """All sequences of a transaction, found by walking from every row."""
    found, ends = set(), {((x,), i) for i, x in enumerate(items)}
    for _ in range(longest):
        ends = {(s + (items[j],), j) for s, i in ends for j in range(i + 1, min(i + gap, len(items) - 1) + 1)}
        found |= {s for s, _ in ends}
    return found


@pytest.mark.parametrize("gap", [1, 3])
def test_sequences_equal_a_search(spark, monkeypatch, gap):
    monkeypatch.setattr(sequences, "BLOCK_BITS", 3)  # transactions run over many blocks of line ids
    turn = random.Random(4)
    txns = [(turn.choice("tuvwxyz") * turn.randint(1, 6) if i % 5 else "", turn.choice("aabcdE")) for i in range(220)]
    rows = [(i * 3, t, item) for i, (t, item) in enumerate(txns)]
    by_txn = defaultdict(list)
    for _, txn, item in rows:
        by_txn[txn].append(item)
    counts = Counter(s for items in by_txn.values() for s in sequences_of(items, gap, 5))
    least = 0.25 * len(by_txn)
    want = sorted(((s, n) for s, n in counts.items() if n >= least), key=repr)
    assert want and max(len(s) for s, _ in want) < 6
    turn.shuffle(rows)
    found = sequences.purchase_sequences(spark.createDataFrame(rows, "line_id bigint, txn_id string, item string"), 0.25, gap)
    assert rows_of(found) == want


def test_costly_itemsets_equal_a_search(spark):
    turn, names = random.Random(9), ["a", "bb", "a very dear one", "ccc*", "*d", "Ee", "f" * 12, "g", "long but rare thing"]
    baskets = [sorted({x for x in names if turn.random() < (0.05 if x.startswith("long") else 0.4)} or {"g"}) for _ in range(120)]
    table = spark.createDataFrame([(i, "t", b) for i, b in enumerate(baskets)], "line_id bigint, txn_id string, items array<string>")
    tenths = lambda x: (len(x.replace(" ", "")) - 1) * 8 if "*" in x else len(x.replace(" ", "")) * 10
    total = sum(tenths(x) for b in baskets for x in b)
    freq = Counter(c for b in baskets for k in range(1, len(b) + 1) for c in combinations(b, k))
    for percent in (3, 12):
        want = [(c, n, n * sum(map(tenths, c)) / 10) for c, n in freq.items() if 100 * n * sum(map(tenths, c)) >= percent * total]
        assert want and rows_of(high_value_itemsets(table, item_cost, percent / 100)) == sorted(want, key=repr)
    assert high_value_itemsets(table.limit(0), item_cost, 0.5).count() == 0
