"""How long each price held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_history(prices: DataFrame, resends: DataFrame) -> DataFrame:
    """``key, price, valid_from, valid_to``: every key's periods of unchanged price.

    ``prices`` has ``line_id, file_name, landed_at, key, value``; rows without
    ``landed_at`` cannot be dated and are left out, as are those of the files
    in ``resends`` (``file_name``), which would bring back old prices. Of the
    prices that land together the greatest line_id's counts. ``valid_to`` is
    NULL for the price that still holds.

    Rows shrink to one per key and file inside every task before anything is
    joined or ordered, so a key's history is as long as its deliveries are
    many, however many rows it has.
    """
    def last(value: str, order: str):
        return F.max_by(value, order).alias("value"), F.max(order).alias("line_id")

    dated = prices.where(F.col("landed_at").isNotNull()).groupBy("key", "landed_at", "file_name").agg(*last("value", "line_id"))
    kept = dated.join(resends.select("file_name"), "file_name", "left_anti")
    set_at = kept.groupBy("key", "landed_at").agg(*last("value", "line_id"))
    by_time = Window.partitionBy("key").orderBy("landed_at")
    changes = set_at.withColumn("before", F.lag("value").over(by_time)).where(~F.col("value").eqNullSafe(F.col("before")))
    return changes.select("key", F.col("value").alias("price"), F.col("landed_at").alias("valid_from"),
                          F.lead("landed_at").over(by_time).alias("valid_to"))
