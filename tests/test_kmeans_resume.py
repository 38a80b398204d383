"""K-means that is stopped and resumed ends like an unbroken run."""

from __future__ import annotations

from tallyframe.plans import landing


def test_resumed_rounds_equal_an_unbroken_run(spark, sf0001):
    rounds = landing.kmeans_resume(spark, sf0001, stop_after=2).collect()
    last = max(r["round"] for r in rounds)
    assert last > 2 and all(r["resumed"] == (r["round"] > 2) for r in rounds)
    final = sorted((r["center"], r["n_points"], r["round"]) for r in rounds if r["round"] == last)
    assert final == sorted(tuple(r) for r in landing.kmeans_converged(spark, sf0001).collect())
