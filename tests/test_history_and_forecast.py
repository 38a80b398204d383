"""Price periods and call forecasts, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.forecast import forecast_calls
from tallyframe.operators.prices import price_history
from tallyframe.plans import landing
from tallyframe.sources.readers import food_int_rows
from tests.conftest import rows_of

PRICES = "line_id bigint, file_name string, landed_at timestamp, key string, value int"
CALLS = "caller string, callee string, start_ts timestamp_ntz, end_ts timestamp_ntz, flag string"
ORIGIN = dt.datetime(2023, 3, 25)


def periods(rows, resends):
    """Walk through the deliveries of each key in order of time."""
    held = defaultdict(dict)
    for line_id, name, at, key, price in sorted(rows, key=lambda r: r[0]):
        if at is not None and name not in resends:
            held[key][at] = price
    want = []
    for key, own in held.items():
        spans = []
        for at in sorted(own):
            if not spans or spans[-1][1] != own[at]:
                spans.append([key, own[at], at, None])
                if len(spans) > 1:
                    spans[-2][3] = at
        want += map(tuple, spans)
    return sorted(want, key=repr)


def test_price_periods_equal_a_walk_through_the_deliveries(spark):
    turn, day = random.Random(3), dt.datetime(2023, 1, 1)
    # Made-up deliveries: f0 and f1 land together, f8 has no time, f9 is a resend.
    landed = {f"f{i}": day + dt.timedelta(days=max(i, 1)) for i in range(10)} | {"f8": None}
    rows = [(i, name, landed[name], turn.choice(("a", "A", "b ", "")), turn.choice((-1, 5, 7)))
            for i, name in enumerate(turn.choice(list(landed)) for _ in range(150))]
    rows += rows[:20]
    found = price_history(spark.createDataFrame(rows, PRICES).repartition(4), spark.createDataFrame([("f9",)], "file_name string"))
    assert rows_of(found) == periods(rows, {"f9"})


def test_price_history_of_the_tables(spark, sf0001):
    rows = food_int_rows(landing.lines(spark, sf0001, "food_lines"), keep=("file_name", "landed_at")).where("tag = 'FoodPrice'")
    utc = rows.select("line_id", "file_name", F.col("landed_at").cast("timestamp_ntz"), "key", "value")
    files = landing.delivered_files(spark, sf0001).where("source = 'food_lines' and file_name != original_file")
    assert rows_of(landing.food_price_history(spark, sf0001)) == periods([tuple(r) for r in utc.collect()], {r.file_name for r in files.collect()})


def call(at, i=0):
    return (f"c{i}", "d", at, at + dt.timedelta(minutes=1), "0")


def test_forecast_follows_hours_weekdays_and_level(spark):
    # Made-up calls without chance: a busy hour a day, twice as busy on one weekday, and doubled in the last four weeks.
    calls = []
    for day in range(-70, 7):
        n = 10 * (1 + (day % 7 == 3)) * (1 + (day >= -28))
        calls += [call(ORIGIN + dt.timedelta(days=day, hours=9, minutes=i), i) for i in range(n)]
    rows = forecast_calls(spark.createDataFrame(calls + calls[:50], CALLS), ORIGIN).orderBy("hour_start").collect()
    assert [r.hour_start for r in rows] == [ORIGIN + dt.timedelta(hours=i) for i in range(168)]
    assert [r.n_calls for r in rows] == [(20 + 20 * (i // 24 == 3)) * (i % 24 == 9) for i in range(168)]
    assert [r.predicted for r in rows] == pytest.approx([r.n_calls for r in rows])


@pytest.mark.parametrize("calls", [[], [call(ORIGIN)], [call(ORIGIN - dt.timedelta(seconds=1))], [call(dt.datetime(1, 1, 1))]])
def test_forecast_from_little_or_nothing(spark, calls):
    rows = forecast_calls(spark.createDataFrame(calls, CALLS), ORIGIN).collect()
    assert len(rows) == 168 and all(0 <= r.predicted < 2 for r in rows)
    assert sum(r.n_calls for r in rows) == sum(c[2] >= ORIGIN for c in calls)


def test_forecast_beats_the_week_before_and_ignores_later_calls(spark, sf001):
    calls = landing.call_records(spark, sf001).select("caller", "callee", "start_ts", "end_ts", "flag").distinct().cache()
    hours = Counter(r.start_ts.replace(minute=0, second=0) for r in calls.select("start_ts").collect())
    for origin in (ORIGIN, dt.datetime(2023, 3, 10, 5)):
        rows = {r.hour_start: r for r in landing.call_load_forecast(spark, sf001, origin).collect()}
        assert {at: r.n_calls for at, r in rows.items()} == {at: hours[at] for at in rows}
        plain = sum(abs(hours[at - dt.timedelta(weeks=1)] - hours[at]) for at in rows)
        assert sum(abs(r.predicted - r.n_calls) for r in rows.values()) <= 0.85 * plain
        past = forecast_calls(calls.where(F.col("start_ts") < F.lit(origin)), origin).collect()
        assert {r.hour_start: r.predicted for r in past} == pytest.approx({at: r.predicted for at, r in rows.items()})
