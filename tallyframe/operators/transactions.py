"""Transactions of purchased items: counts, rankings, costs and indexes.

Inputs are typed order item rows (``line_id, txn_id, item``) as read by
:func:`tallyframe.sources.readers.order_item_rows`. Grouped counts use
partial (map-side) aggregation, so a transaction or item holding a large
share of all lines is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_tables

# Discount applied to a starred item, and the star that marks it.
DISCOUNT_MARKER = "*"
DISCOUNT_FACTOR = "0.8"


def item_counts(rows: DataFrame) -> DataFrame:
    """``txn_id, item, count``: lines per (transaction, item)."""
    return rows.groupBy("txn_id", "item").agg(F.count(F.lit(1)).alias("count"))


def txn_item_ranking(rows: DataFrame) -> DataFrame:
    """``txn_id, items``: each transaction's distinct items with counts.

    Items are ordered by count descending, then item ascending by UTF-8
    bytes. The sort key is (-count, item) so one ascending array sort does it.
    """
    counted = item_counts(rows)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("neg"), "item", "count")))
    return counted.groupBy("txn_id").agg(
        F.transform(ranked, lambda s: F.struct(s["item"].alias("item"), s["count"].alias("count"))).alias("items")
    )


def item_cost(item: Column | str) -> Column:
    """Exact decimal cost of one item.

    n is the length in code points without spaces (U+0020), stars included.
    A starred item (one star or several) costs (n - 1) * 0.8, others cost n.
    """
    item = F.col(item) if isinstance(item, str) else item
    n = F.char_length(F.replace(item, F.lit(" "), F.lit(""))).cast("decimal(12,0)")
    discounted = (n - F.lit(1)) * F.lit(DISCOUNT_FACTOR).cast("decimal(2,1)")
    return F.when(F.contains(item, F.lit(DISCOUNT_MARKER)), discounted).otherwise(n).cast("decimal(14,1)")


def item_line_costs(rows: DataFrame) -> DataFrame:
    """``line_id, txn_id, item, cost``: each purchased line's cost as a double."""
    return rows.select("line_id", "txn_id", "item", item_cost("item").cast("double").alias("cost"))


def txn_cost(rows: DataFrame) -> DataFrame:
    """``txn_id, cost``: the exact decimal sum of line costs, given as a double."""
    return rows.groupBy("txn_id").agg(F.sum(item_cost("item")).cast("double").alias("cost"))


def txn_summary(rows: DataFrame) -> DataFrame:
    """``txn_id, n_lines, n_items, n_starred, cost`` for every transaction.

    Two levels: per (txn, item) first, shuffled on the pair, then per txn
    with partial sums, so even a transaction holding a large share of all
    lines never has its items deduplicated in one task.
    """
    per_item = rows.groupBy("txn_id", "item").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(item_cost("item")).alias("cost"),
    )
    return per_item.groupBy("txn_id").agg(
        F.sum("lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.when(F.contains("item", F.lit(DISCOUNT_MARKER)), F.col("lines")).otherwise(0)).alias("n_starred"),
        F.sum("cost").cast("double").alias("cost"),
    )


def repeated_item_index(rows: DataFrame, min_txns: int = 2) -> DataFrame:
    """``item, txn_ids``: items bought in at least ``min_txns`` distinct transactions.

    (item, txn) pairs are made distinct first (with map-side reduction), so
    the list holds each transaction once, sorted by UTF-8 bytes.
    """
    pairs = rows.select("item", "txn_id").distinct()
    return (
        pairs.groupBy("item")
        .agg(F.array_sort(F.collect_list("txn_id")).alias("txn_ids"))
        .where(F.size("txn_ids") >= min_txns)
    )


def item_txn_counts(rows: DataFrame) -> DataFrame:
    """``item, n_txns, n_lines``: per item, distinct transactions and lines, without member lists.

    Counted per (item, txn) first, shuffled on the pair, so the most popular
    item's transactions are spread over many tasks before the final count.
    """
    per_txn = rows.groupBy("item", "txn_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_txn.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum("lines").alias("n_lines"),
    )


def top_items(rows: DataFrame, n: int = 20) -> DataFrame:
    """``rank, item, n_lines``: the ``n`` items with the most lines.

    Ties are broken by item ascending. The limit runs as a per-task top-n
    followed by a merge of n rows per task, never a full sort.
    """
    counts = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n_lines"))
    top = counts.orderBy(F.desc("n_lines"), F.asc("item")).limit(n)
    w = Window.orderBy(F.desc("n_lines"), F.asc("item"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "n_lines")


def txn_baskets(rows: DataFrame) -> DataFrame:
    """``txn_id, items``: each transaction as the sorted set of its distinct items."""
    return rows.select("txn_id", "item").distinct().groupBy("txn_id").agg(
        F.array_sort(F.collect_list("item")).alias("items")
    )


def txn_feed_reconciliation(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """``txn_id, basket_line_id, n_order_items, n_basket_items, n_common``: what either feed lacks.

    One row per basket and one per order transaction without a basket. Items
    are matched as (transaction, item) rows, so a huge transaction never has
    to fit in one task.
    """
    pairs = orders.select("txn_id", "item").distinct()
    order_txns = pairs.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n_items"))
    sized = baskets.select("txn_id", "line_id", F.size("items").cast("bigint").alias("n_items"))
    common = baskets.select("txn_id", "line_id", F.explode("items").alias("item")).join(pairs, ["txn_id", "item"]).groupBy(
        "line_id").agg(F.count(F.lit(1)).alias("n_common"))
    # Joined to the baskets first: transactions without one would all share a NULL key.
    both = join_tables(order_txns, sized.join(common, "line_id", "left"), ["txn_id"], ["txn_id"], "full")
    return both.select("txn_id", F.col("right.line_id").alias("basket_line_id"),
                       F.col("left.n_items").alias("n_order_items"), F.col("right.n_items").alias("n_basket_items"),
                       F.coalesce("right.n_common", F.lit(0)).cast("bigint").alias("n_common"))
