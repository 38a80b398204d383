"""Bounded-error and learned results on the sf0.01 tables, checked against exact Spark counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.plans import landing


def test_flag_classifier_held_out_accuracy(spark, sf001):
    scored = landing.std_flag_classifier(spark, sf001)
    n = scored.count()
    right = scored.where(F.col("flag") == F.col("predicted")).count()
    assert n > 0 and right / n >= 0.9
    assert scored.where(F.pmod("line_id", F.lit(10)) != 0).count() == 0


def test_distinct_callees_within_five_percent(spark, sf001):
    est = landing.approx_distinct_callees(spark, sf001)
    exact = landing.call_records(spark, sf001).groupBy("caller").agg(
        F.countDistinct("callee").alias("exact"), F.count(F.lit(1)).alias("n"))
    both = est.join(exact, "caller").select(
        "approx_callees", "exact", "n_calls", "n",
        (F.abs(F.col("approx_callees") - F.col("exact")) <= 0.05 * F.col("exact")).alias("ok"))
    rows = both.collect()
    assert sum(r["ok"] for r in rows) >= 0.95 * len(rows)
    busiest = max(rows, key=lambda r: r["n"])
    assert busiest["ok"]
    assert all(1 <= r["approx_callees"] <= r["n_calls"] for r in rows)


def test_approx_median_rank_error(spark, sf001):
    est = landing.approx_group_median(spark, sf001)
    rows = landing.group_value_rows(spark, sf001).join(est, "label")
    check = rows.groupBy("label", "n_values").agg(
        F.sum((F.col("value") < F.col("approx_median")).cast("int")).alias("lt"),
        F.sum((F.col("value") > F.col("approx_median")).cast("int")).alias("gt"))
    bad = check.where((F.col("lt") > 0.51 * F.col("n_values")) | (F.col("gt") > 0.51 * F.col("n_values")))
    assert bad.count() == 0


def test_heavy_hitters_on_order_lines(spark, sf001):
    got = {r["item"]: r["est_lines"] for r in landing.approx_item_heavy_hitters(spark, sf001).collect()}
    counts = landing.order_item_rows(spark, sf001).groupBy("item").count().collect()
    m = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.001 * m:
            assert r["item"] in got
        if r["count"] < 0.0005 * m:
            assert r["item"] not in got
        if r["item"] in got:
            assert abs(got[r["item"]] - r["count"]) <= 0.0005 * m


def test_error_bounded_itemsets_contain_the_exact_ones(spark, sf001):
    exact = {tuple(r["items"]): r["freq"] for r in landing.frequent_itemsets(spark, sf001).collect()}
    approx = {tuple(r["items"]): r["est_freq"] for r in landing.approx_frequent_itemsets(spark, sf001).collect()}
    assert set(exact) <= set(approx)
    assert all(abs(approx[k] - exact[k]) == 0 for k in exact)


def test_levelwise_and_fp_growth_agree_on_pairs(spark, sf001):
    pairs = {tuple(r["items"]): r["freq"] for r in landing.frequent_level(spark, sf001).collect()}
    allsets = {tuple(r["items"]): r["freq"] for r in landing.frequent_itemsets(spark, sf001).collect()}
    assert pairs == {k: v for k, v in allsets.items() if len(k) == 2}


def test_recommendations_are_missing_items(spark, sf001):
    recs = landing.basket_item_recommender(spark, sf001)
    baskets = landing.basket_rows(spark, sf001)
    clash = recs.join(baskets, "line_id").where(F.array_contains("items", F.col("item")))
    assert clash.count() == 0
    assert recs.groupBy("line_id").count().where("count > 3").count() == 0


def test_quarantine_and_accepted_cover_every_line(spark, sf001):
    rejected = landing.rejected_lines(spark, sf001)
    readers = {
        "order_item_lines": landing.order_item_rows, "basket_lines": landing.basket_rows,
        "group_value_lines": landing.group_value_rows, "point_lines": landing.point_rows,
        "call_lines": landing.call_records, "food_lines": landing.food_tagged_rows,
    }
    for table, reader in readers.items():
        all_ids = landing.lines(spark, sf001, table).select("line_id").distinct()
        ok = reader(spark, sf001).select("line_id")
        bad = rejected.where(F.col("source") == table).select("line_id")
        assert ok.intersect(bad).count() == 0, table
        assert ok.union(bad).distinct().count() == all_ids.count(), table


def test_kmeans_converged_on_the_table_matches_python(spark, sf001):
    values = [float(r["value"]) for r in landing.point_rows(spark, sf001).collect()]
    centers = [4.0, 12.0, 24.0]
    rounds = 0
    while rounds < 100 and centers:
        groups = {}
        for v in values:
            best = min(range(len(centers)), key=lambda i: (abs(v - centers[i]), i))
            groups.setdefault(best, []).append(v)
        new = [sum(groups[i]) / len(groups[i]) for i in sorted(groups)]
        sizes = [len(groups[i]) for i in sorted(groups)]
        rounds += 1
        if new == centers:
            break
        centers = new
    got = sorted((r["center"], r["n_points"], r["rounds"]) for r in landing.kmeans_converged(spark, sf001).collect())
    want = sorted(zip(centers, sizes))
    assert [g[1] for g in got] == [w[1] for w in want]
    assert all(g[2] == rounds for g in got)
    for (c, _, _), (wc, _) in zip(got, want):
        assert abs(c - wc) <= 1e-9 * max(1.0, abs(wc))


def test_rules_and_maximal_sets_match_python(spark, sf001):
    found = {tuple(r["items"]): r["freq"] for r in landing.frequent_itemsets(spark, sf001).collect()}
    n = landing.basket_total(spark, sf001).first()["total"]
    want_rules = {}
    for s, fs in found.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = fs / found[x]
            if conf >= 0.5:
                want_rules[(x, y)] = (conf, conf / (found[(y,)] / n), fs / n)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
           for r in landing.association_rules(spark, sf001).collect()}
    assert got.keys() == want_rules.keys()
    for k, v in want_rules.items():
        assert all(abs(a - b) <= 1e-12 * max(1.0, abs(b)) for a, b in zip(got[k], v))
    maximal = {s for s in found if not any(len(t) > len(s) and set(s) <= set(t) for t in found)}
    got_max = {tuple(r["items"]) for r in landing.maximal_frequent_itemsets(spark, sf001).collect()}
    assert got_max == maximal
