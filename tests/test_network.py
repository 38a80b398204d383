"""Ranks of numbers against a direct solution of their equations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from tallyframe.operators.network import subscriber_rank
from tallyframe.sources.state import finished_rounds, round_path

SCHEMA = "caller string, callee string, start_ts timestamp_ntz, end_ts timestamp_ntz, flag string"


def made_up_calls(pairs):
    start = dt.datetime(2023, 1, 1)
    return [(a, b, start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + 1), "0") for i, (a, b) in enumerate(pairs)]


def solved(pairs):
    names = sorted({x for p in pairs for x in p})
    at = {x: i for i, x in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b in pairs:
        w[at[b], at[a]] += 1
    calls = w.sum(0)
    w = np.where(calls > 0, w / np.where(calls > 0, calls, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * w, np.full(len(names), 0.15 / len(names)))))


def check(spark, pairs, state):
    calls = made_up_calls(pairs)
    table = spark.createDataFrame(calls + calls[:5], SCHEMA)  # a call delivered twice counts once
    found = {r["number"]: r["rank"] for r in subscriber_rank(spark, table, state).collect()}
    want = solved(pairs)
    assert found.keys() == want.keys()
    assert all(abs(found[x] - want[x]) <= 1e-3 * want[x] for x in want)


def test_ranks_solve_their_equations(spark, scratch):
    turn = random.Random(3)
    number = lambda: f"{int(turn.paretovariate(0.7)) % 60:03d}"
    pairs = [(number(), number()) for _ in range(300)] + [("hub", f"{i:03d}") for i in range(50)] + [("self", "self"), (" pad", "000")]
    check(spark, pairs, f"{scratch}/ranks")
    # A second call with the same folder reads what is there.
    rounds = finished_rounds(spark, f"{scratch}/ranks")
    check(spark, pairs, f"{scratch}/ranks")
    assert finished_rounds(spark, f"{scratch}/ranks") == rounds


def test_ranks_without_calls(spark, scratch):
    assert subscriber_rank(spark, spark.createDataFrame([], SCHEMA), f"{scratch}/none").count() == 0


def test_rounds_hold_only_numbers_that_call(spark, scratch):
    check(spark, [("a", "b"), ("b", "a")] + [("ab"[i % 2], f"{i:03d}") for i in range(40)], f"{scratch}/ranks")
    rounds = finished_rounds(spark, f"{scratch}/ranks")
    assert len(rounds) > 1 and all(spark.read.parquet(round_path(f"{scratch}/ranks", r)).count() == 2 for r in rounds)
