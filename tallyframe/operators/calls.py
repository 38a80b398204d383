"""Call detail records: long-distance minutes, callers, loads and lateness.

Inputs are typed call records (``line_id, caller, callee, start_ts, end_ts,
flag``). With ``dedupe=True`` the input may still hold reloaded lines (rows
sharing a line_id are exact copies): each operator first filters and keeps
only the columns it needs, then keeps one row per line_id, so the dedupe
shuffle carries a narrow row (no multi-kilobyte callee fields, no local
calls) instead of the full record. Durations come from subtracting the zone-free timestamps and
dividing the interval, which truncates toward zero and never consults a
time zone, so daylight-saving changes cannot shift a call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.stats import dense_histogram
from tallyframe.sources.readers import one_per_line_id

# Flag value that marks a long-distance call, and the heavy-caller threshold.
LONG_DISTANCE_FLAG = "1"
HEAVY_MINUTES = 60


def call_seconds(start: str = "start_ts", end: str = "end_ts") -> Column:
    """Whole seconds from start to end (negative when the call ends first)."""
    return F.expr(f"({end} - {start}) div interval '1' second")


def call_minutes(start: str = "start_ts", end: str = "end_ts") -> Column:
    """Whole minutes from start to end, truncated toward zero (-61 s gives -1)."""
    return F.expr(f"({end} - {start}) div interval '1' minute")


def long_distance(calls: DataFrame, flag_value: str = LONG_DISTANCE_FLAG) -> DataFrame:
    """Calls whose flag is exactly ``flag_value``, with ``minutes`` added."""
    return calls.where(F.col("flag") == flag_value).withColumn("minutes", call_minutes())


def _narrow(calls: DataFrame, columns: list[str], dedupe: bool) -> DataFrame:
    out = calls.select("line_id", *[c for c in columns if c != "line_id"])
    return one_per_line_id(out) if dedupe else out


def std_call_minutes(calls: DataFrame, dedupe: bool = False) -> DataFrame:
    """``line_id, caller, minutes`` of every long-distance call."""
    return _narrow(long_distance(calls), ["caller", "minutes"], dedupe)


def heavy_std_callers(calls: DataFrame, threshold: int = HEAVY_MINUTES, dedupe: bool = False) -> DataFrame:
    """``caller, minutes``: callers whose long-distance minutes total more than ``threshold``.

    The threshold applies to each caller's global total only, after the
    partial and final sums.
    """
    ld = _narrow(long_distance(calls), ["caller", "minutes"], dedupe)
    totals = ld.groupBy("caller").agg(F.sum("minutes").alias("minutes"))
    return totals.where(F.col("minutes") > threshold)


def caller_daily_std_minutes(calls: DataFrame, dedupe: bool = False) -> DataFrame:
    """``caller, call_date, n_calls, minutes``: long-distance minutes per caller per start date."""
    return (
        _narrow(long_distance(calls), ["caller", "start_ts", "minutes"], dedupe)
        .groupBy("caller", F.to_date("start_ts").alias("call_date"))
        .agg(F.count(F.lit(1)).alias("n_calls"), F.sum("minutes").alias("minutes"))
    )


def caller_callee_std_minutes(calls: DataFrame, dedupe: bool = False) -> DataFrame:
    """``caller, callee, n_calls, minutes`` for every long-distance caller/callee pair."""
    return (
        _narrow(long_distance(calls), ["caller", "callee", "minutes"], dedupe)
        .groupBy("caller", "callee")
        .agg(F.count(F.lit(1)).alias("n_calls"), F.sum("minutes").alias("minutes"))
    )


def call_minutes_histogram(calls: DataFrame, dedupe: bool = False) -> DataFrame:
    """``minutes, n_calls``: zero-filled histogram of long-distance call lengths from 0 to the longest."""
    minutes = _narrow(long_distance(calls), ["minutes"], dedupe).select("minutes")
    return dense_histogram(minutes, value="minutes", count_name="n_calls")


def hourly_call_load(calls: DataFrame, dedupe: bool = False) -> DataFrame:
    """``hour, flag, n_calls, seconds``: calls and talk time by start hour and flag."""
    calls = _narrow(calls, ["start_ts", "end_ts", "flag"], dedupe)
    return calls.groupBy(F.hour("start_ts").cast("int").alias("hour"), "flag").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(call_seconds()).alias("seconds"),
    )


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per distinct call (all five fields equal), with ``first_line_id`` and ``n_copies``.

    ``calls`` holds each line_id once, so copies are counted as rows.
    """
    return calls.groupBy("caller", "callee", "start_ts", "end_ts", "flag").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def late_call_lines(calls: DataFrame, max_seconds: int = 86400, dedupe: bool = False) -> DataFrame:
    """``line_id, caller, end_ts, landed_at, lateness_seconds`` for calls landed over a day after they ended.

    ``calls`` must carry ``landed_at``. Call times are read as UTC: both
    sides become epoch seconds without consulting the session time zone.
    """
    end_epoch = F.expr("(end_ts - timestamp_ntz'1970-01-01 00:00:00') div interval '1' second")
    lateness = F.unix_seconds("landed_at") - end_epoch
    calls = _narrow(calls, ["caller", "end_ts", "landed_at"], dedupe)
    return (
        calls.where(F.col("landed_at").isNotNull())
        .select("line_id", "caller", "end_ts", "landed_at", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > max_seconds)
    )


def approx_distinct_callees(calls: DataFrame, rsd: float | None = None, dedupe: bool = False) -> DataFrame:
    """``caller, n_calls, approx_callees``: distinct callees per caller, within 5%.

    By default the count is exact, as a two-level aggregation: calls are
    counted per (caller, callee) pair, shuffled on the pair, so the busiest
    caller is spread over many tasks, then pairs are counted per caller. A per-caller sketch (``rsd`` given, e.g. 0.01
    for HyperLogLog++ at five standard deviations inside the bound) costs
    about 12 KB per caller in every task that sees it, which outgrows the
    distinct pairs once callers are many, so it is only the opt-in choice
    for few, very busy callers. The result is clamped to [1, n_calls].
    """
    calls = _narrow(calls, ["caller", "callee"], dedupe)
    if rsd is None:
        per_pair = calls.groupBy("caller", "callee").agg(F.count(F.lit(1)).alias("n"))
        counted = per_pair.groupBy("caller").agg(F.sum("n").alias("n_calls"), F.count(F.lit(1)).alias("est"))
    else:
        counted = calls.groupBy("caller").agg(
            F.count(F.lit(1)).alias("n_calls"), F.approx_count_distinct("callee", rsd).alias("est"))
    return counted.select(
        "caller", "n_calls",
        F.least(F.greatest(F.col("est"), F.lit(1)), F.col("n_calls")).cast("bigint").alias("approx_callees"),
    )


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """``call_date, peak, peak_at``: the most calls running at once on each day, and when first.

    A call runs from its start up to, not including, its end; copies of a
    call count once, and calls that do not end after they start never run.
    Starts and ends are summed per second first, so a day ranks at most
    86,400 rows; only one row per day is summed in a single task.
    """
    distinct = calls.select("caller", "callee", "start_ts", "end_ts", "flag").distinct().where("end_ts > start_ts")
    events = distinct.select(F.explode(F.array(
        F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("delta")),
        F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("delta")))).alias("e"))
    seconds = events.groupBy("e.at").agg(F.sum("e.delta").alias("delta")).withColumn("call_date", F.to_date("at"))
    by_day = Window.orderBy("call_date")
    days = seconds.groupBy("call_date").agg(F.sum("delta").alias("net")).select(
        "call_date", F.sum("net").over(by_day).alias("after"), F.lead("call_date").over(by_day).alias("next_date"),
        (F.sum("net").over(by_day) - F.col("net")).alias("carried"))
    midnight = F.col("call_date").cast("timestamp_ntz")
    # Calls carried over midnight run from 00:00:00; days without any event repeat the carried number.
    carried = days.select("call_date", midnight.alias("at"), F.col("carried").alias("delta"))
    running = seconds.select("call_date", "at", "delta").unionByName(carried).groupBy("call_date", "at").agg(
        F.sum("delta").alias("delta"))
    w = Window.partitionBy("call_date").orderBy("at")
    busy = running.select("call_date", "at", F.sum("delta").over(w).alias("n"))
    quiet = days.where((F.col("after") > 0) & (F.datediff("next_date", "call_date") > 1)).select(
        F.explode(F.sequence(F.date_add("call_date", 1), F.date_sub("next_date", 1))).alias("call_date"),
        F.col("after").alias("n")).select("call_date", midnight.alias("at"), "n")
    best = busy.unionByName(quiet).groupBy("call_date").agg(
        F.max(F.struct("n", F.expr("(call_date::timestamp_ntz - at) div interval '1' second").alias("early"), "at")).alias("b"))
    return best.where("b.n > 0").select("call_date", F.col("b.n").alias("peak"), F.col("b.at").alias("peak_at"))


def overlapping_calls(calls: DataFrame) -> DataFrame:
    """``line_id, caller, n_overlaps, overlap_seconds``: calls during which the same caller had another call.

    ``calls`` are distinct calls (see :func:`distinct_calls`). A call runs from
    its start up to, not including, its end. Pairs are never formed: the calls
    that overlap one are those that start before its end, less those that end
    by its start; its shared seconds are those at which two or more calls run.
    Both are running sums over the caller's starts and ends, taken day by day
    and carried on, so a busy caller is spread over many tasks.
    """
    event = lambda at, start: F.struct(F.expr(f"({at} - timestamp_ntz'1970-01-01 00:00:00') div interval '1' second").alias("at"),
                                       F.lit(start).alias("starts"), F.lit(1 - start).alias("ends"))
    events = calls.where("end_ts > start_ts").select(
        F.col("first_line_id").alias("line_id"), "caller", F.explode(F.array(event("start_ts", 1), event("end_ts", 0))).alias("e")).select(
        "line_id", "caller", F.expr("e.at div 86400").alias("day"), "e.*")
    by_day = Window.partitionBy("caller").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    days = events.groupBy("caller", "day").agg(
        F.sum("starts").alias("s"), F.sum("ends").alias("e"), F.min("at").alias("first")).select(
        "caller", "day", before("s").alias("starts_before"), before("e").alias("ends_before"), F.lead("first").over(by_day).alias("next_day"))

    inside = Window.partitionBy("caller", "day").orderBy("at")
    until, so_far = inside.rangeBetween(Window.unboundedPreceding, -1), inside.rangeBetween(Window.unboundedPreceding, 0)
    started, ended = F.col("starts_before") + F.sum("starts").over(so_far), F.col("ends_before") + F.sum("ends").over(so_far)
    timed = events.join(days, ["caller", "day"]).select(
        "line_id", "caller", "day", "at", "starts", (started - F.sum("starts").over(inside.rangeBetween(0, 0))).alias("started_before"),
        ended.alias("ended"), F.when(started - ended >= 2, F.coalesce(F.lead("at").over(inside), "next_day") - F.col("at")).otherwise(0).alias("shared"))
    shared_days = timed.groupBy("caller", "day").agg(F.sum("shared").alias("shared")).select(
        "caller", "day", before("shared").alias("shared_before"))
    placed = timed.join(shared_days, ["caller", "day"]).withColumn(
        "shared", F.col("shared_before") + F.coalesce(F.sum("shared").over(until), F.lit(0)))
    at_start, at_end = F.col("starts") == 1, F.col("starts") == 0
    return placed.groupBy("line_id", "caller").agg(
        (F.max(F.when(at_end, F.col("started_before"))) - F.max(F.when(at_start, F.col("ended"))) - 1).alias("n_overlaps"),
        (F.max(F.when(at_end, F.col("shared"))) - F.max(F.when(at_start, F.col("shared")))).alias("overlap_seconds")).where("n_overlaps > 0")
