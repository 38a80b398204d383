"""Forecasts of the hourly number of calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = 168  # hours


def hourly_calls(calls: DataFrame, origin: dt.datetime, weeks: int) -> DataFrame:
    """``at, n``: distinct calls per hour from ``weeks`` before ``origin`` to one after; hour 0 starts at ``origin``."""
    start = F.lit(origin).cast("timestamp_ntz")
    near = calls.where((F.col("start_ts") >= F.lit(origin - dt.timedelta(weeks=weeks)).cast("timestamp_ntz"))
                       & (F.col("start_ts") < F.lit(origin + dt.timedelta(weeks=1)).cast("timestamp_ntz")))
    distinct = near.select("caller", "callee", "start_ts", "end_ts", "flag").distinct()
    seconds = distinct.select(start.alias("origin"), "start_ts").select(
        F.expr("(start_ts - origin) div interval '1' second").alias("s"))
    return seconds.groupBy(F.floor(F.col("s") / 3600).alias("at")).agg(F.count(F.lit(1)).alias("n"))


def forecast_calls(calls: DataFrame, origin: dt.datetime, weeks: int = 12, recent: int = 4) -> DataFrame:
    """``hour_start, n_calls, predicted`` for each of the 168 hours from ``origin`` on, which is a full hour.

    The forecast learns from the last whole weeks before ``origin``, at most
    ``weeks``. An hour's usual number is its hour of day's share times its
    day of week's share. It moves towards what that very hour of the week had
    as far as such hours differ by more than chance (the variance beyond that
    of a Poisson count), and to the level of the last ``recent`` weeks.
    Without earlier calls every prediction is 0.

    Calls are counted per hour first, so what follows handles at most
    ``weeks + 1`` weeks of hours, whatever the number of calls.
    """
    spark = calls.sparkSession
    hours = hourly_calls(calls, origin, weeks).checkpoint()
    first = hours.agg(F.min("at")).first()[0]
    n_weeks = max(1, min(weeks, -(first or 0) // WEEK))
    n_recent = min(recent, n_weeks)

    slot = F.pmod("at", F.lit(WEEK)).alias("slot")
    past = hours.where(F.col("at").between(-WEEK * n_weeks, -1)).groupBy(slot).agg(
        F.sum("n").alias("seen"), F.sum(F.when(F.col("at") >= -WEEK * n_recent, F.col("n"))).alias("lately"))
    cells = (spark.range(WEEK, numPartitions=1).withColumnRenamed("id", "slot").join(past, "slot", "left")
             .join(hours.where("at >= 0").select(F.col("at").alias("slot"), F.col("n").alias("n_calls")), "slot", "left")
             .fillna(0, ["seen", "lately", "n_calls"]))

    week = Window.partitionBy(F.lit(1))
    over = lambda c, w: F.sum(c).over(w)
    usual = over("seen", Window.partitionBy(F.col("slot") % 24)) * over("seen", Window.partitionBy(F.floor(F.col("slot") / 24)))
    cells = cells.withColumn("total", over("seen", week)).withColumn(
        "usual", F.when(F.col("total") > 0, usual / F.col("total")).otherwise(0.0))
    beyond_chance = over(F.pow(F.col("seen") - F.col("usual"), 2) - F.col("usual"), week) / over(F.pow("usual", 2), week)
    own = F.greatest(beyond_chance, F.lit(0.0))
    level = over("lately", week) / F.lit(n_recent) / F.col("total")
    predicted = F.col("usual") * level * (1 + own * F.col("seen")) / (1 + own * F.col("usual"))
    start = F.lit(origin).cast("timestamp_ntz")
    return cells.select((start + F.make_dt_interval(hours=F.col("slot").cast("int"))).alias("hour_start"), "n_calls",
                        F.when(F.col("total") > 0, predicted).otherwise(0.0).alias("predicted"))
