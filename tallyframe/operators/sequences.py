"""Items that follow one another within a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.itemsets import min_count

# Line ids that are numbered together, as a power of two.
BLOCK_BITS = 16


def positions(rows: DataFrame, group: str) -> DataFrame:
    """The rows with their ``position`` in the group by line_id, from 1.

    Blocks of line ids are numbered apart and carried on, so a group may hold any share of the rows.
    """
    blocks = rows.withColumn("block", F.shiftright("line_id", BLOCK_BITS))
    by_block = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy(group, "block").agg(F.count(F.lit(1)).alias("n")).select(
        group, "block", F.coalesce(F.sum("n").over(by_block), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(group, "block").orderBy("line_id"))
    return blocks.join(before, [group, "block"]).withColumn("position", F.col("before") + inside).drop("block", "before")


def purchase_sequences(orders: DataFrame, min_support: float, max_gap: int = 3) -> DataFrame:
    """``items, freq``: sequences of two items or more that at least the support share of transactions contain.

    Each item stands 1 to ``max_gap`` rows of the transaction after the one
    before it. ``freq`` counts transactions, each once. Sequences grow at their
    end: of every frequent one only the places where it ends are kept, and
    those meet the next rows by transaction and place, so a transaction of any
    length is spread over the tasks.
    """
    n = orders.select("txn_id").distinct().count()
    least = min_count(min_support, n)
    rows = positions(orders, "txn_id").select("txn_id", "position", "item")

    def frequent(ends: DataFrame) -> DataFrame:
        return ends.select("items", "txn_id").distinct().groupBy("items").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least)

    ends = rows.select("txn_id", "position", F.array("item").alias("items"))
    kept = frequent(ends).checkpoint()
    # A sequence has only frequent items; the others keep their places but are never looked at again.
    ends = ends.join(kept.select("items"), "items").checkpoint()
    items = ends.select("txn_id", "position", F.col("items")[0].alias("item"))
    found = kept.where(F.size("items") > 1)
    while not kept.isEmpty():
        ahead = ends.select("items", "txn_id", F.explode(F.sequence(F.col("position") + 1, F.col("position") + max_gap)).alias("position"))
        longer = ahead.join(items, ["txn_id", "position"]).select("txn_id", "position", F.concat("items", F.array("item")).alias("items")).distinct().checkpoint()
        kept = frequent(longer).checkpoint()
        ends = longer.join(kept.select("items"), "items")
        found = found.union(kept)
    return found.select("items", "freq")
