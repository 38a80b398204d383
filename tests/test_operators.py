"""Operators against brute-force Python on small inputs the tests build (all made up)."""

from __future__ import annotations

import itertools
import statistics
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators import calls as C
from tallyframe.operators import itemsets as I
from tallyframe.operators import joins as J
from tallyframe.operators import points as P
from tallyframe.operators import stats as S
from tallyframe.operators import transactions as T


def order_rows(spark, pairs):
    return spark.createDataFrame([(i, t, it) for i, (t, it) in enumerate(pairs)],
                                 "line_id bigint, txn_id string, item string")


def test_costs_and_ranking(spark):
    rows = order_rows(spark, [("t1", "ab c"), ("t1", "de*"), ("t2", "**"), ("t2", "ab*"), ("t2", "ab*"),
                              ("t3", "b"), ("t3", "a"), ("t3", "b"), ("t3", "B")])
    cost = {r["txn_id"]: r["cost"] for r in T.txn_cost(rows).collect()}
    assert cost == {"t1": 4.6, "t2": 0.8 + 1.6 + 1.6, "t3": 4.0}
    ranked = {r["txn_id"]: [(s["item"], s["count"]) for s in r["items"]] for r in T.txn_item_ranking(rows).collect()}
    assert ranked["t3"] == [("b", 2), ("B", 1), ("a", 1)]
    summary = {r["txn_id"]: tuple(r)[1:] for r in T.txn_summary(rows).collect()}
    assert summary["t2"] == (3, 2, 3, 4.0)


def test_repeated_item_index_and_top_items(spark):
    rows = order_rows(spark, [("t1", "x"), ("t1", "x"), ("t2", "x"), ("t1", "y"), ("t1", "y"), ("t10", "x")])
    idx = {r["item"]: r["txn_ids"] for r in T.repeated_item_index(rows).collect()}
    assert idx == {"x": ["t1", "t10", "t2"]}
    top = [tuple(r) for r in T.top_items(rows, 2).collect()]
    assert top == [(1, "x", 4), (2, "y", 2)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", "G1"]),
                          st.integers(min_value=-2**31, max_value=2**31 - 1)), min_size=1, max_size=60))
def test_exact_median_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "label string, value int")
    got = {r["label"]: (r["mean"], r["median"]) for r in S.group_mean_median(df).collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g]
        assert got[g][1] == pytest.approx(statistics.median(vals), rel=1e-12, abs=1e-9)
        assert got[g][0] == pytest.approx(sum(vals) / len(vals), rel=1e-12, abs=1e-9)


def test_median_without_overflow_and_across_buckets(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 2147483647), ("b", -70000), ("b", 70000)],
                               "label string, value int")
    got = {r["label"]: r["median"] for r in S.group_mean_median(df).collect()}
    assert got == {"a": 2147483647.0, "b": 0.0}


def test_dense_histogram(spark):
    df = spark.createDataFrame([(v,) for v in [3, 1, 1, -5, 3, 3]], "value int")
    got = sorted(tuple(r) for r in S.dense_histogram(df).collect())
    assert got == [(0, 0), (1, 2), (2, 0), (3, 3)]
    neg = spark.createDataFrame([(-1,)], "value int")
    assert S.dense_histogram(neg).count() == 0
    wide = spark.createDataFrame([(0,), (200000,)], "value int")
    h = S.dense_histogram(wide, block=1000)
    assert h.count() == 200001 and h.agg({"count": "sum"}).first()[0] == 2


def test_nearest_center_ties_and_extremes(spark):
    pts = spark.createDataFrame([(i, f"p{i}", v) for i, v in enumerate([8, 18, -2147483648, 2147483647, 12])],
                                "line_id bigint, label string, value int")
    got = [r["center"] for r in P.nearest_centers(pts).orderBy("line_id").collect()]
    assert got == [4, 12, 4, 24, 12]
    d = [r["distance"] for r in P.point_distances(pts, 10).orderBy("line_id").collect()]
    assert d == [2, 8, 2147483658, 2147483637, 2]
    with pytest.raises(TypeError):
        P.point_distances(pts, 1.5)


def _kmeans(values, centers, max_rounds=100):
    centers = sorted(float(c) for c in centers)
    rounds = 0
    while rounds < max_rounds and centers:
        groups = {}
        for v in values:
            best = min(range(len(centers)), key=lambda i: (abs(v - centers[i]), i))
            groups.setdefault(best, []).append(v)
        new = [sum(groups[i]) / len(groups[i]) for i in sorted(groups)]
        sizes = [len(groups[i]) for i in sorted(groups)]
        rounds += 1
        if new == centers:
            return new, sizes, rounds
        centers = new
    return centers, sizes, rounds


def test_kmeans_converged_matches_python_and_resumes(spark, scratch):
    values = [1, 2, 3, 9, 10, 11, 30, 31, 50, -4, 8, 18]
    pts = spark.createDataFrame([(i, f"p{i}", v) for i, v in enumerate(values)],
                                "line_id bigint, label string, value int")
    state = f"{scratch}/kmeans"
    got = sorted((r["center"], r["n_points"], r["rounds"]) for r in P.kmeans_converged(spark, pts, state).collect())
    centers, sizes, rounds = _kmeans(values, (4, 12, 24))
    assert got == sorted(zip(centers, sizes, [rounds] * len(sizes)))
    again = sorted(tuple(r) for r in P.kmeans_converged(spark, pts, state).collect())
    assert again == got


def test_call_minutes_truncate_toward_zero(spark):
    rows = [(1, "a", "b", "2023-03-12 02:30:00", "2023-03-12 04:00:00", "1"),
            (2, "a", "b", "2023-01-01 00:01:01", "2023-01-01 00:00:00", "1"),
            (3, "a", "b", "2023-01-01 00:00:59", "2023-01-01 00:00:00", "1"),
            (4, "a", "b", "2023-01-01 00:00:00", "2023-01-01 00:00:59", "1"),
            (5, "a", "b", "2023-01-01 00:00:00", "2023-01-01 05:00:00", "0")]
    df = spark.createDataFrame(rows, "line_id bigint, caller string, callee string, s string, e string, flag string") \
        .selectExpr("line_id", "caller", "callee", "cast(s as timestamp_ntz) start_ts",
                    "cast(e as timestamp_ntz) end_ts", "flag")
    mins = dict((r["line_id"], r["minutes"]) for r in C.std_call_minutes(df).collect())
    assert mins == {1: 90, 2: -1, 3: 0, 4: 0}


def test_heavy_callers_threshold_on_global_total(spark):
    rows = []
    for i, (caller, m) in enumerate([("x", 30), ("x", 31), ("y", 60), ("z", 61), ("z", -2)]):
        rows.append((i, caller, "c", "2023-01-01 00:00:00", f"2023-01-01 {m // 60:02d}:{m % 60:02d}:00"
                     if m >= 0 else "2022-12-31 23:58:00", "1"))
    df = spark.createDataFrame(rows, "line_id bigint, caller string, callee string, s string, e string, flag string") \
        .selectExpr("line_id", "caller", "callee", "cast(s as timestamp_ntz) start_ts",
                    "cast(e as timestamp_ntz) end_ts", "flag")
    assert sorted(tuple(r) for r in C.heavy_std_callers(df).collect()) == [("x", 61)]


def food(spark, rows):
    return spark.createDataFrame([(i, t, k, v) for i, (t, k, v) in enumerate(rows, 1)],
                                 "line_id bigint, tag string, key string, value string")


def test_joins_keep_first_and_last_by_line_id(spark):
    rows = food(spark, [("FoodPrice", "A", "1"), ("FoodPrice", "A", "2"), ("FoodQuantity", "A", "5"),
                        ("FoodQuantity", "A", "6"), ("FoodPrice", "B", "3"), ("FoodQuantity", "C", "null"),
                        ("FoodRating", "D", "9"), ("FoodQuantity", "A", "6")])
    full = sorted(tuple(r) for r in J.full_join(rows).collect())
    assert full == [("A", "2", "6"), ("B", "3", None), ("C", None, "null")]
    left = sorted(tuple(r) for r in J.left_join(rows).collect())
    assert left == [("A", "2", "6"), ("B", "3", None)]
    inner = sorted(tuple(r) for r in J.inner_join(rows).collect())
    assert inner == [("A", "2", "6")]
    right = sorted(tuple(r) for r in J.right_join(rows).collect())
    assert right == [("A", "1", "5"), ("A", "1", "6"), ("A", "1", "6"), ("C", None, "null")]
    one = {(r["tag"], r["key"]): tuple(r)[2:] for r in J.one_value_per_key(rows).collect()}
    assert one[("FoodQuantity", "A")] == ("5", "6", 3, 2)


def _brute_itemsets(baskets, m):
    counts = Counter()
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= m}


def basket_df(spark, baskets):
    return spark.createDataFrame([(i, f"t{i}", sorted(set(b))) for i, b in enumerate(baskets)],
                                 "line_id bigint, txn_id string, items array<string>")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from("abcdefg"), min_size=1, max_size=6), min_size=1, max_size=25),
       st.sampled_from([0.1, 0.2, 0.35, 0.5]))
def test_itemsets_equal_brute_force_both_ways(spark, baskets, s):
    df = basket_df(spark, baskets)
    m = I.min_count(s, len(baskets))
    want = _brute_itemsets(baskets, m)
    fp = {tuple(r["items"]): r["freq"] for r in I.frequent_itemsets(df, s).collect()}
    lw = {tuple(r["items"]): r["freq"] for r in I.frequent_itemsets_levelwise(df, s).collect()}
    assert fp == want
    assert lw == want


def test_support_is_exact_and_checked(spark):
    baskets = [["a"]] * 7 + [["b"]] * 93
    df = basket_df(spark, baskets)
    got = {tuple(r["items"]): r["freq"] for r in I.frequent_itemsets(df, 0.07).collect()}
    assert got[("a",)] == 7
    with pytest.raises(ValueError):
        I.frequent_itemsets(df, 1.5)
    with pytest.raises(ValueError):
        I.frequent_itemsets(basket_df(spark, []).where("false"), 0.1)


def test_combinations_pruning_rules_and_maximal(spark):
    baskets = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["c", "d"], ["a", "b", "c", "d"]]
    df = basket_df(spark, baskets)
    combos = sorted((r["line_id"], tuple(r["items"])) for r in I.basket_combinations(df, 2).collect())
    want = sorted((i, c) for i, b in enumerate(baskets) for c in itertools.combinations(sorted(b), 2))
    assert combos == want
    pairs = I.frequent_level(df, 0.4, 2)
    assert {tuple(r["items"]) for r in pairs.collect()} == {("a", "b"), ("a", "c"), ("b", "c"), ("c", "d")}
    cands = sorted((r["line_id"], tuple(r["items"])) for r in I.pruned_candidates(df, pairs, 3).collect())
    assert cands == [(0, ("a", "b", "c")), (1, ("a", "b", "c")), (4, ("a", "b", "c"))]
    found = I.frequent_itemsets(df, 0.4)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"]
             for r in I.association_rules(found, 5, 0.5).collect()}
    assert rules[(("a", "b"), "c")] == pytest.approx(3 / 4)
    assert rules[(("d",), "c")] == 1.0
    maximal = {tuple(r["items"]) for r in I.maximal_itemsets(found).collect()}
    assert maximal == {("a", "b", "c"), ("c", "d")}


def test_approx_aggregates_within_their_bounds(spark):
    import random
    rnd = random.Random(3)
    vals = [rnd.randint(-1000, 1000) for _ in range(5000)]
    df = spark.createDataFrame([("g", v) for v in vals], "label string, value int")
    med = S.approx_group_median(df).first()
    n = len(vals)
    assert sum(v < med["approx_median"] for v in vals) <= 0.51 * n
    assert sum(v > med["approx_median"] for v in vals) <= 0.51 * n
    pct = {r["p"]: r["value"] for r in S.approx_percentiles(df.select("value")).collect()}
    for p, v in pct.items():
        assert sum(x < v for x in vals) <= (p + 0.001) * n
        assert sum(x <= v for x in vals) >= (p - 0.001) * n
