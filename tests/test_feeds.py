"""Concurrent calls, feed reconciliation and joins of two tables, against plain Python or rows written by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tallyframe.operators.joins import join_tables
from tallyframe.plans import landing
from tallyframe.operators.calls import peak_concurrent_calls
from tests.conftest import rows_of


def test_peaks_carry_calls_over_midnight(spark):
    at = lambda day, *t: dt.datetime(2023, 1, day, *t)
    # Made-up calls: one runs for days, two touch without overlapping, one is delivered twice, one ends first.
    calls = [("a", "b", at(1, 23), at(4, 1), "1"), ("c", "d", at(2, 8), at(2, 9), "0"), ("c", "e", at(2, 9), at(2, 10), "0"),
             ("c", "d", at(2, 8), at(2, 9), "0"), ("x", "y", at(6, 5), at(6, 4), "1")]
    df = spark.createDataFrame(
        calls, "caller string, callee string, start_ts timestamp_ntz, end_ts timestamp_ntz, flag string")
    day = lambda d: dt.date(2023, 1, d)
    assert rows_of(peak_concurrent_calls(df)) == [
        (day(1), 1, at(1, 23)), (day(2), 2, at(2, 8)), (day(3), 1, at(3)), (day(4), 1, at(4))]


def test_reconciliation_matches_plain_sets(spark, sf0001):
    orders = {}
    for r in landing.order_item_rows(spark, sf0001).collect():
        orders.setdefault(r["txn_id"], set()).add(r["item"])
    baskets = landing.basket_rows(spark, sf0001).collect()
    want = [(b["txn_id"], b["line_id"], len(orders[b["txn_id"]]) if b["txn_id"] in orders else None, len(b["items"]),
             len(orders.get(b["txn_id"], set()) & set(b["items"]))) for b in baskets]
    seen = {b["txn_id"] for b in baskets}
    want += [(t, None, len(items), None, 0) for t, items in orders.items() if t not in seen]
    got = landing.txn_feed_reconciliation(spark, sf0001).collect()
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_join_keeps_first_last_or_all_rows_of_a_key(spark):
    left = spark.createDataFrame([(1, "k", "a"), (2, "k", "b"), (3, "m", "c"), (4, None, "d"), (5, None, "e")], "line_id int, id string, v string")
    right = spark.createDataFrame([(1, "k", "x"), (2, "k", "y"), (3, "n", "z")], "line_id int, name string, v string")

    def joined(how, keep_left, keep_right):
        out = join_tables(left, right, ["id"], ["name"], how, keep_left, keep_right)
        return sorted(((r["left"] and r["left"]["v"]) or "-") + ((r["right"] and r["right"]["v"]) or "-") for r in out.collect())

    assert joined("inner", "all", "all") == ["ax", "ay", "bx", "by"]
    assert joined("left", "last", "first") == ["bx", "c-", "d-", "e-"]
    assert joined("right", "first", "all") == ["-z", "ax", "ay"]
    assert joined("full", "last", "last") == ["-z", "by", "c-", "d-", "e-"]
