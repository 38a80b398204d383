"""Grouped statistics and histograms.

Exact medians are found by rank, never by holding a group's values in one
buffer: values are first counted per (group, value); then per (group,
bucket of 65,536 values) the cumulative counts locate the bucket holding
each middle rank; only the counts inside those buckets are ranked. Every
window therefore sees at most 65,536 rows per group, however large or
skewed the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16


def _rank_values(counts: DataFrame, keys: list[str], ranks: dict[str, Column]) -> DataFrame:
    """For each group of ``counts`` (keys, value, n), the value at each requested rank.

    ``ranks`` maps an output name to a 1-based rank expression over the
    group's total ``total``. Returns keys, total, vsum and one column per rank.
    """
    bucketed = counts.withColumn("bucket", F.shiftright(F.col("value").cast("bigint"), _BUCKET_BITS))
    per_bucket = bucketed.groupBy(*keys, "bucket").agg(
        F.sum("n").alias("bn"),
        F.sum(F.col("value").cast("decimal(20,0)") * F.col("n")).alias("bsum"),
    )
    wk = Window.partitionBy(*keys)
    wb = wk.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = per_bucket.select(
        *keys, "bucket", "bn",
        (F.sum("bn").over(wb) - F.col("bn")).alias("before"),
        F.sum("bn").over(wk).alias("total"),
        F.sum("bsum").over(wk).alias("vsum"),
    )
    hit = None
    for r in ranks.values():
        cond = (F.col("before") < r) & (r <= F.col("before") + F.col("bn"))
        hit = cond if hit is None else (hit | cond)
    targets = located.where(hit).select(*keys, "bucket", "before", "total", "vsum")
    inside = bucketed.join(targets, [*keys, "bucket"])
    wv = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = inside.withColumn("upto", F.col("before") + F.sum("n").over(wv))
    picks = [
        F.min(F.when((F.col("upto") - F.col("n") < r) & (r <= F.col("upto")), F.col("value"))).alias(name)
        for name, r in ranks.items()
    ]
    return cum.groupBy(*keys).agg(F.first("total").alias("total"), F.first("vsum").alias("vsum"), *picks)


def group_mean_median(rows: DataFrame, group: str = "label", value: str = "value") -> DataFrame:
    """``label, mean, median`` per group, exact and free of 32-bit overflow.

    The median of an even-sized group is the mean of its two middle values.
    """
    # The counts feed both the bucket search and the ranking inside the found
    # buckets. Stating the not-null filters the join would infer keeps both
    # branches identical, so Spark computes the counts once and reuses them.
    bucket = F.shiftright(F.col(value).cast("bigint"), _BUCKET_BITS)
    keyed = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull() & bucket.isNotNull())
    counts = keyed.groupBy(F.col(group).alias("g"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    lo = F.expr("(total + 1) div 2")
    hi = F.expr("total div 2 + 1")
    found = _rank_values(counts, ["g"], {"lo": lo, "hi": hi})
    return found.select(
        F.col("g").alias(group),
        (F.col("vsum").cast("double") / F.col("total")).alias("mean"),
        ((F.col("lo").cast("double") + F.col("hi").cast("double")) / 2).alias("median"),
    )


def approx_group_median(rows: DataFrame, group: str = "label", value: str = "value",
                        accuracy: int = 10000) -> DataFrame:
    """``label, n_values, approx_median`` using a bounded-size quantile sketch per group.

    ``percentile_approx`` with accuracy 10,000 has a rank error of at most
    n / 10,000, well inside one percent of rank; the sketch is merged
    partially, so memory per group stays bounded.
    """
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx(value, 0.5, accuracy).cast("double").alias("approx_median"),
    )


def dense_histogram(values: DataFrame, value: str = "value", count_name: str = "count",
                    block: int = 1 << 16) -> DataFrame:
    """Zero-filled counts for every integer from 0 to the largest non-negative value.

    Negative values are ignored; with no non-negative value there are no
    rows. The dense range is built lazily from the maximum: block numbers are
    exploded first and spread over tasks, then each block is exploded into
    its values, so a large maximum never lands in one task or the driver.
    """
    vals = values.select(F.col(value).alias("v")).where(F.col("v") >= 0)
    # One row per distinct value, read by the maximum and by the fill join;
    # the maximum reads the count too, so both branches are the same plan
    # and Spark reuses one aggregation instead of scanning twice.
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    top = counts.agg(F.max(F.when(F.col("c") > 0, F.col("v").cast("bigint"))).alias("m")).where(
        F.col("m").isNotNull())
    blocks = top.select("m", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("m") / block))).alias("b"))
    dense = blocks.repartition("b").select(
        F.explode(F.sequence(F.col("b") * block, F.least(F.col("b") * block + (block - 1), F.col("m")))).alias("v")
    )
    vtype = values.schema[value].dataType.simpleString()
    return dense.join(counts, "v", "left").select(
        F.col("v").cast(vtype).alias(value),
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias(count_name),
    )


def per_file_histogram(cells: DataFrame) -> DataFrame:
    """``file_name, value, count`` of non-negative cells per file; gaps are not filled."""
    return (
        cells.where(F.col("value") >= 0)
        .groupBy("file_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def approx_percentiles(values: DataFrame, value: str = "value",
                       probabilities: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99),
                       accuracy: int = 10000) -> DataFrame:
    """``p, value``: approximate percentiles of a column, with rank error at most n / accuracy.

    One partially merged sketch over all rows; no rows when there are no values.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    est = values.agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("vals"),
    ).where(F.col("n") > 0)
    vtype = values.schema[value].dataType.simpleString()
    return est.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("vals").alias("v"))).alias("z")).select(
        F.col("z.p").cast("double").alias("p"), F.col("z.v").cast(vtype).alias(value)
    )


def group_outliers(rows: DataFrame, k: float = 5, group: str = "label", value: str = "value") -> DataFrame:
    """``line_id, label, value, median, mad``: rows farther from their group's median than ``k`` times the mad.

    The mad is the exact median of the distances of a group's values from its
    median, repeated values included; where it is 0, every value but the
    median lies out. Distances are kept doubled, as whole numbers, since a
    median may end in one half. Both medians come from counts per value, by
    rank, so no group is gathered or sorted in one task.
    """
    keyed = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    counts = keyed.groupBy(F.col(group).alias("g"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    middle = {"lo": F.expr("(total + 1) div 2"), "hi": F.expr("total div 2 + 1")}
    twice = lambda found: (F.col("lo").cast("bigint") + F.col("hi").cast("bigint")).alias(found)
    medians = _rank_values(counts, ["g"], middle).select("g", twice("median2")).checkpoint()
    distance = F.abs(2 * F.col("value").cast("bigint") - F.col("median2"))
    spread = counts.join(medians, "g").groupBy("g", "median2", distance.alias("value")).agg(F.sum("n").alias("n")).checkpoint()
    limits = _rank_values(spread, ["g", "median2"], middle).select("g", "median2", twice("mad4")).checkpoint()
    return keyed.join(limits, keyed[group] == limits["g"]).where(2 * distance > k * F.col("mad4")).select(
        "line_id", group, value, (F.col("median2") / 2).alias("median"), (F.col("mad4") / 4).alias("mad"))
