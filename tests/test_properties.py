"""Properties: partitioning does not change results, histogram counts add up,
and call arithmetic does not depend on the session time zone."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators import stats as S
from tallyframe.operators import transactions as T
from tallyframe.plans import landing
from tests.conftest import rows_of

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["t1", "t2", "t3", ""]), st.sampled_from(["a", "b*", "c d", "é"])),
                min_size=1, max_size=40),
       st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, pairs, parts):
    rows = spark.createDataFrame([(i, t, it) for i, (t, it) in enumerate(pairs)],
                                 "line_id bigint, txn_id string, item string")
    spread = rows.repartition(parts)
    for op in (T.txn_item_ranking, T.txn_cost, T.repeated_item_index, T.txn_summary):
        assert rows_of(op(rows)) == rows_of(op(spread))


@SETTINGS
@given(st.lists(st.integers(min_value=-50, max_value=300), min_size=0, max_size=80),
       st.integers(min_value=1, max_value=5))
def test_histogram_counts_sum_to_non_negative_cells(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(parts)
    hist = S.dense_histogram(df, block=64).collect()
    non_negative = [v for v in values if v >= 0]
    assert sum(r["count"] for r in hist) == len(non_negative)
    assert len(hist) == (max(non_negative) + 1 if non_negative else 0)


def test_call_results_ignore_the_session_time_zone(spark, sf0001):
    names = ("std_call_minutes", "hourly_call_load", "late_call_lines", "caller_daily_std_minutes")
    before = {n: rows_of(getattr(landing, n)(spark, sf0001)) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = {n: rows_of(getattr(landing, n)(spark, sf0001)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for n in ("std_call_minutes", "hourly_call_load", "caller_daily_std_minutes"):
        assert after[n] == before[n], n
    # Lateness is zone-free too; only how its instant column prints may differ.
    strip = [tuple(r[:3]) + tuple(r[4:]) for r in before["late_call_lines"]]
    assert [tuple(r[:3]) + tuple(r[4:]) for r in after["late_call_lines"]] == strip
