"""The flag model is fitted once and then only loaded."""

from __future__ import annotations

from collections import Counter

from tallyframe.operators import learning
from tallyframe.plans import landing
from tests.conftest import rows_of


def test_scoring_uses_the_saved_model(spark, sf0001, scratch, monkeypatch):
    held_out = {r["line_id"]: r["predicted"] for r in landing.std_flag_classifier(spark, sf0001).collect()}

    def fail(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(learning, "fit_flag_model", fail)
    scored = landing.std_flag_scoring(spark, sf0001)
    rows = scored.collect()
    assert len(rows) == landing.call_records(spark, sf0001).count() and {r["predicted"] for r in rows} <= {"0", "1"}
    assert all(held_out.get(r["line_id"], r["predicted"]) == r["predicted"] for r in rows)
    assert rows_of(landing.std_flag_scoring(spark, f"{sf0001}/")) == rows_of(scored)
    unseen = [r for r in rows if r["line_id"] % 10 == 0 and r["flag"] in ("0", "1")]
    right = sum(r["flag"] == r["predicted"] for r in unseen)
    assert right >= 0.9 * len(unseen) and right >= max(Counter(r["flag"] for r in unseen).values())
