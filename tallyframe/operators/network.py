"""The network that calls form between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.state import finished_rounds, round_path

# Share of a number's rank that comes from the numbers that call it; every number gets an equal part of the rest.
DAMPING = 0.85
TOLERANCE = 5e-4
ROUND_COLUMNS = "id bigint, away double, rank double, last double, step double, lost_rank double, lost_last double, lost double"


def call_network(spark: SparkSession, calls: DataFrame, numbers_path: str) -> DataFrame:
    """``caller_id, callee_id, share`` of the caller's calls, ``calls`` (whether the callee calls too).

    The numbers go to ``numbers_path``: ``id, number``, ``total`` calls and whether the number ``calls`` any other or itself.
    """
    pairs = calls.select("caller", "callee", "start_ts", "end_ts", "flag").distinct().groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    # Numbers may be long texts; from here on they travel as short ids.
    side = lambda number, n, calls: F.struct(F.col(number).alias("number"), n.alias("n"), calls.alias("calls"))
    pairs.select(F.explode(F.array(
        side("caller", F.col("n"), F.col("caller").isNotNull() & F.col("callee").isNotNull()),
        side("callee", F.lit(0).cast("bigint"), F.lit(False)))).alias("x")).groupBy("x.number").agg(
        F.sum("x.n").alias("total"), F.bool_or("x.calls").alias("calls")).withColumn("id", F.monotonically_increasing_id()) \
        .write.mode("overwrite").parquet(numbers_path)
    numbers = spark.read.parquet(numbers_path)
    callers = numbers.where("calls").select(F.col("number").alias("caller"), F.col("id").alias("caller_id"), "total")
    callees = numbers.select(F.col("number").alias("callee"), F.col("id").alias("callee_id"), "calls")
    return pairs.join(callers, "caller").select("caller_id", "callee", (F.col("n") / F.col("total")).alias("share")).join(
        callees, "callee").select("caller_id", "callee_id", "share", "calls")


def subscriber_rank(spark: SparkSession, calls: DataFrame, state_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    """``number, rank``: how much each number is called by numbers that are themselves much called.

    The rank is the chance to be at a number when one follows a random call
    from number to number, and with probability 0.15, or from a number that
    calls nobody, goes on at any number.

    It is summed up step by step: each round passes the last step on along the
    calls. Numbers that call nobody pass on only their sum, so the rounds hold
    the callers and that sum; one last pass over all calls ranks every number.
    As every later step shrinks at least as fast as the slowest of them
    and at most as fast as the fastest one did in this round, what is still to
    come is bounded for each from both sides; the rounds end when that
    leaves every rank exact to ``tolerance``. Rounds are kept under
    ``state_dir``, and a call with the same folder goes on after the last one.
    The network itself is kept there too, so that ids keep their meaning.
    """
    numbers_path, links_path = f"{state_dir}/numbers", round_path(state_dir, 0, "network")
    if not finished_rounds(spark, state_dir, "network"):
        call_network(spark, calls, numbers_path).write.mode("overwrite").parquet(links_path)
    numbers, links = spark.read.parquet(numbers_path), spark.read.parquet(links_path)
    n, silent = numbers.agg(F.count(F.lit(1)), F.count_if(~F.col("calls"))).first()
    if n == silent:
        return numbers.select("number", F.lit(1 / max(n, 1)).alias("rank"))
    done = finished_rounds(spark, state_dir)
    r = done[-1] if done else 0
    first = (1 - DAMPING) / n

    def write_round(callers: DataFrame, lost_rank: float, lost_last: float, lost: float) -> None:
        callers.select("id", "away", "rank", "last", "step", F.lit(lost_rank).alias("lost_rank"), F.lit(lost_last).alias("lost_last"),
                       F.lit(lost).alias("lost")).write.mode("overwrite").parquet(round_path(state_dir, r))

    if not done:
        away = links.groupBy(F.col("caller_id").alias("id")).agg(F.sum(F.when(F.col("calls"), 0.0).otherwise(F.col("share"))).alias("away"))
        write_round(away.select("id", "away", F.lit(first).alias("rank"), F.lit(0.0).alias("last"), F.lit(first).alias("step")),
                    first * silent, 0.0, first * silent)
    # Dealt out by caller once; a round moves only steps.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    inner = links.where("calls").select("caller_id", "callee_id", "share").repartition(parts, "caller_id").sortWithinPartitions("caller_id").persist()
    while True:
        callers = spark.read.schema(ROUND_COLUMNS).parquet(round_path(state_dir, r))
        growth = F.try_divide("step", "last")
        high, low, largest, gone, lost_rank, lost_last, lost = callers.agg(
            F.max(growth), F.min(growth), F.max(F.col("step") / F.col("rank")), F.sum(F.col("step") * F.col("away")),
            F.max("lost_rank"), F.max("lost_last"), F.max("lost")).first()
        if lost_last:
            high, low, largest = max(high, lost / lost_last), min(low, lost / lost_last), max(largest, lost / lost_rank)
        to_come = None
        if high is not None and high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if largest * (most - least) / 2 <= tolerance:
                to_come = (most + least) / 2
        # All steps to come together are worth no more than this, wherever they fall.
        if to_come is None and DAMPING ** (r + 1) <= tolerance * (1 - DAMPING) / n:
            to_come = 0.0
        if to_come is not None:
            break
        passed = inner.join(callers.select(F.col("id").alias("caller_id"), "step"), "caller_id").groupBy(F.col("callee_id").alias("id")).agg(
            F.sum(F.col("step") * F.col("share")).alias("passed"))
        step = DAMPING * (F.coalesce("passed", F.lit(0.0)) + lost / n)
        r += 1
        lost_last, lost = lost, DAMPING * (gone + lost * silent / n)
        write_round(callers.select("id", "away", "rank", "step").join(passed, "id", "left").select(
            "id", "away", (F.col("rank") + step).alias("rank"), F.col("step").alias("last"), step.alias("step")), lost_rank + lost, lost_last, lost)
    inner.unpersist()
    ranks = callers.select(F.col("id").alias("caller_id"), (F.col("rank") + F.col("step") * to_come).alias("rank"))
    called = links.join(ranks, "caller_id").groupBy(F.col("callee_id").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("passed"))
    return numbers.join(called, "id", "left").select(
        "number", (first + DAMPING * (F.coalesce("passed", F.lit(0.0)) + (lost_rank + lost * to_come) / n)).alias("rank"))
