"""Keyed joins of the price and quantity sides of tagged food rows.

Rows carry ``line_id, tag, key, value``. With duplicate keys these joins are
not plain SQL joins: a side is first collapsed to one value per key, the
first (least line_id) or last (greatest line_id) one.

The "last on both sides" joins need no join at all: one aggregation over a
single scan collapses both sides at once (``max_by`` over a line_id that
is NULL on the other side's rows), with partial aggregation, so a key that
holds a large share of the rows is reduced inside every task. The left,
inner and full joins are then filters on which sides are present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags that name the two tables sharing the food lines.
PRICE_TAG = "FoodPrice"
QUANTITY_TAG = "FoodQuantity"


def split_tagged(rows: DataFrame, tags: tuple[str, ...] = (PRICE_TAG, QUANTITY_TAG)) -> dict[str, DataFrame]:
    """One ``line_id, key, value`` table per tag (exact, case-sensitive); other tags are ignored.

    Each table is a filter over the same rows, so no data moves.
    """
    return {t: rows.where(F.col("tag") == t).select("line_id", "key", "value") for t in tags}


def _pick(keep: str):
    if keep == "first":
        return F.min_by
    if keep == "last":
        return F.max_by
    raise ValueError("keep must be 'first' or 'last'")


def one_per_key(rows: DataFrame, key: str = "key", value: str = "value", order: str = "line_id",
                keep: str = "last") -> DataFrame:
    """``key, value``: one value per key, the one with the least or greatest ``order``."""
    return rows.groupBy(key).agg(_pick(keep)(value, order).alias(value))


def one_value_per_key(rows: DataFrame, tags: tuple[str, str] = (PRICE_TAG, QUANTITY_TAG)) -> DataFrame:
    """``tag, key, first_value, last_value, n_rows, n_distinct`` per (tag, key) of the two tables.

    Two levels: per (tag, key, value) first, shuffled on all three, then per
    (tag, key), so a key with many conflicting values is spread out first.
    """
    per_value = (
        rows.where(F.col("tag").isin(*tags))
        .groupBy("tag", "key", "value")
        .agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    return per_value.groupBy("tag", "key").agg(
        F.min_by("value", "lo").alias("first_value"),
        F.max_by("value", "hi").alias("last_value"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


def collapse_sides(rows: DataFrame, keep: str = "last", order: str = "line_id") -> DataFrame:
    """``key, price, quantity``: per key, the kept value of each side (NULL when absent).

    ``order`` ranks rows for first/last: ``line_id`` by default, or a text
    scan's ``seq`` (file name, then position).
    """
    pick = _pick(keep)
    lid = F.col(order)
    return (
        rows.where(F.col("tag").isin(PRICE_TAG, QUANTITY_TAG))
        .groupBy("key")
        .agg(
            pick("value", F.when(F.col("tag") == PRICE_TAG, lid)).alias("price"),
            pick("value", F.when(F.col("tag") == QUANTITY_TAG, lid)).alias("quantity"),
        )
    )


def left_join(rows: DataFrame, order: str = "line_id") -> DataFrame:
    """``key, price, quantity`` for every priced key; quantity NULL when the key has none."""
    return collapse_sides(rows, order=order).where(F.col("price").isNotNull())


def inner_join(rows: DataFrame, order: str = "line_id") -> DataFrame:
    """``key, price, quantity`` for keys with both a price and a quantity."""
    return collapse_sides(rows, order=order).where(F.col("price").isNotNull() & F.col("quantity").isNotNull())


def full_join(rows: DataFrame, order: str = "line_id") -> DataFrame:
    """``key, price, quantity`` for keys on either side; a missing side is NULL."""
    return collapse_sides(rows, order=order)


def right_join(rows: DataFrame, order: str = "line_id") -> DataFrame:
    """``key, price, quantity``: every quantity row, with its key's first price or NULL.

    The price side is collapsed to one row per key before the join, so the
    join is many-to-one; a hot key on the quantity side is split by adaptive
    skew-join handling rather than landing whole in one task.
    """
    prices = one_per_key(rows.where(F.col("tag") == PRICE_TAG), order=order, keep="first") \
        .withColumnRenamed("value", "price")
    quantities = rows.where(F.col("tag") == QUANTITY_TAG).select("key", F.col("value").alias("quantity"))
    return quantities.join(prices, "key", "left").select("key", "price", "quantity")


def food_revenue(int_rows: DataFrame) -> DataFrame:
    """``key, price, quantity, revenue`` from integer rows: last price times last quantity, 64-bit."""
    both = inner_join(int_rows)
    return both.select("key", "price", "quantity",
                       (F.col("price").cast("bigint") * F.col("quantity").cast("bigint")).alias("revenue"))


def join_tables(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str], how: str = "inner",
                keep_left: str = "all", keep_right: str = "all", order: str = "line_id") -> DataFrame:
    """Join any two tables: the key columns under their left names, then ``left`` and ``right`` row structs.

    ``how`` is inner, left, right or full; a missing side is a NULL struct.
    ``keep_left`` and ``keep_right`` choose which rows of a repeated key take
    part: all, or the first or last by that side's ``order`` column. NULL
    keys match nothing.
    """
    def side(rows: DataFrame, on: list[str], name: str, keep: str) -> DataFrame:
        keyed = rows.select(*[F.col(c).alias(f"{name}_{i}") for i, c in enumerate(on)], F.struct("*").alias(name))
        if keep == "all":
            return keyed
        keys = [f"{name}_{i}" for i in range(len(on))]
        whole = F.lit(True)
        for k in keys:
            whole &= F.col(k).isNotNull()
        # A NULL key equals no other, so its rows do not repeat it and all stay.
        return keyed.where(whole).groupBy(*keys).agg(
            _pick(keep)(name, F.col(f"{name}.{order}")).alias(name)).unionByName(keyed.where(~whole))

    if len(left_on) != len(right_on) or not left_on:
        raise ValueError("both tables need the same number of key columns, at least one")
    matches = [F.col(f"left_{i}") == F.col(f"right_{i}") for i in range(len(left_on))]
    joined = side(left, left_on, "left", keep_left).join(side(right, right_on, "right", keep_right), matches, how)
    return joined.select(*[F.coalesce(f"left_{i}", f"right_{i}").alias(c) for i, c in enumerate(left_on)], "left", "right")
