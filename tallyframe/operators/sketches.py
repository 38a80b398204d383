"""Bounded-memory frequency sketches.

Heavy hitters use mergeable Misra-Gries summaries: every task keeps at most
``capacity`` counters while it streams its rows in Arrow batches, so
memory does not depend on how many distinct values a task sees. Each
summary undercounts a value by at most (rows seen) / (capacity + 1);
summing the task summaries keeps that bound for the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(rows: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """``<column>, est_lines``: values holding at least ``share`` of all rows, in one pass.

    Every value with at least ``share * M`` rows is reported, none with
    fewer than ``(share - error) * M``, and each estimate is at most
    ``error * M`` below the exact count. Only the row total M comes back to
    the driver.
    """
    if not 0 < error <= share <= 1:
        raise ValueError("need 0 < error <= share <= 1")
    capacity = math.ceil(1 / error)
    dtype = rows.schema[column].dataType.simpleString()

    # Defined here so the task code travels by value with no package import.
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            values = pdf["v"]
            seen += len(values)
            counters = counters.add(values.value_counts(dropna=False), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"v": counters.index.astype(object), "est": counters.values.astype("int64"), "n": 0})
        yield pd.concat([out, pd.DataFrame({"v": [None], "est": [0], "n": [seen]})], ignore_index=True)

    summaries = rows.select(F.col(column).alias("v")).mapInPandas(summarize, f"v {dtype}, est long, n long")
    merged = summaries.groupBy("v").agg(F.sum("est").alias("est"), F.sum("n").alias("n"))
    # The merged summaries (at most capacity rows per task) are written once,
    # so the row total and the report come from the same single pass.
    merged = merged.checkpoint() if rows.sparkSession.sparkContext.getCheckpointDir() else merged.persist()
    total = merged.where(F.col("v").isNull()).agg(F.sum("n")).first()[0] or 0
    floor = (share - error) * total
    return merged.where(F.col("v").isNotNull() & (F.col("est") >= floor) & (F.col("est") > 0)).select(
        F.col("v").alias(column), F.col("est").alias("est_lines"))
