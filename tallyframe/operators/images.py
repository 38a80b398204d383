"""Images whose rows are text lines of grey values."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import WHITESPACE_RUN, strict_int, trim_ctrl

WHITE = 255

# Rows and columns of the squares that images are cut into to find regions, and line ids numbered together.
TILE = 1024
LINE_BLOCK = 4096


def image_tokens(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, position, value``: every token of every line that has one; the value is null unless it is a pixel."""
    text = trim_ctrl("line")
    value = strict_int("token")
    return lines.where(text != "").select("line_id", "file_name", F.posexplode(F.split(text, WHITESPACE_RUN)).alias("position", "token")).select(
        "line_id", "file_name", "position", F.when(value >= 0, value).alias("value"))


def equalized_levels(pixels: DataFrame) -> DataFrame:
    """``file_name, value, level``: the new level, 0 to 255, of each value an image has.

    Levels follow the share of pixels that are no brighter, the darkest value
    left out. They are computed in whole numbers, halves rounded up.
    """
    counts = pixels.groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("n"))
    image = Window.partitionBy("file_name")
    summed = counts.select("file_name", "value", F.sum("n").over(image.orderBy("value")).alias("c"), F.sum("n").over(image).alias("n"),
                           F.first("n").over(image.orderBy("value")).alias("m"))
    level = F.when(F.col("n") == F.col("m"), 0).otherwise(F.expr(f"(2 * {WHITE} * (c - m) + (n - m)) div (2 * (n - m))"))
    return summed.select("file_name", "value", level.cast("int").alias("level"))


def equalized_images(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, pixels``: the lines of every image after its histogram was equalized.

    Negative or unreadable tokens become null, so that columns stay in place;
    lines without any token are left out. Pixels meet their new level by
    image and value, so an image of any size is spread over the tasks.
    """
    tokens = image_tokens(lines)
    pixels = tokens.where(F.col("value").isNotNull())
    levels = equalized_levels(pixels).checkpoint()
    changed = pixels.join(levels, ["file_name", "value"]).select("line_id", "file_name", "position", "level").unionByName(
        tokens.where(F.col("value").isNull()).select("line_id", "file_name", "position", F.lit(None).cast("int").alias("level")))
    ordered = F.array_sort(F.collect_list(F.struct("position", "level")))
    return changed.groupBy("line_id", "file_name").agg(F.transform(ordered, lambda p: p["level"]).alias("pixels"))


def _bright_columns(lines: DataFrame, tile: int, block: int) -> DataFrame:
    """``file_name, tile_row, tile_column, row, columns``: where each image row is brighter than its image's mean.

    Rows are numbered and means taken from counts per block of line ids, so
    that no image is sorted or summed in one task.
    """
    text = trim_ctrl("line")
    pixel = lambda token: F.when(strict_int(token) >= 0, strict_int(token))
    values = lines.where(text != "").select("file_name", "line_id", F.expr(f"line_id div {block}").alias("block"),
                                            F.transform(F.split(text, WHITESPACE_RUN), pixel).alias("values"))
    pixels = F.filter("values", lambda v: v.isNotNull())
    blocks = values.groupBy("file_name", "block").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.size(pixels)).alias("n"),
        F.sum(F.aggregate(pixels, F.lit(0).cast("long"), lambda a, v: a + v)).alias("total"))
    image = Window.partitionBy("file_name")
    # A whole number is above the mean exactly if it is above the mean rounded down.
    blocks = blocks.select("file_name", "block", (F.sum("rows").over(image.orderBy("block")) - F.col("rows")).alias("rows_before"),
                           F.expr("sum(total) over (partition by file_name) div nullif(sum(n) over (partition by file_name), 0)").alias("mean"))
    numbered = values.join(blocks, ["file_name", "block"]).withColumn(
        "row", F.col("rows_before") + F.row_number().over(Window.partitionBy("file_name", "block").orderBy("line_id")) - 1)
    cut = numbered.select("file_name", "row", "mean", "values", F.explode(F.sequence(F.lit(0), F.expr(f"(size(values) - 1) div {tile}"))).alias("tile_column"))
    first = F.col("tile_column") * tile
    columns = F.transform(F.slice("values", first + 1, F.lit(tile)), lambda v, i: F.when(v > F.col("mean"), first + i))
    return cut.select("file_name", F.expr(f"row div {tile}").alias("tile_row"), "tile_column", "row",
                      F.filter(columns, lambda c: c.isNotNull()).alias("columns")).where(F.size("columns") > 0)


def _label(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` pixels the first one that the links ``a``-``b`` lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _tile_regions(tile: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The regions of one tile, each named by its first pixel, with its pixels along the tile's edges.

    A pixel's number is its row times 2**32 plus its column. ``edge`` holds the
    pixels in the tile's first row or column, ``outside`` the places below and
    to the right of the tile that the region touches.
    """
    below, right = 1 << 32, 1

    def regions(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        row = np.repeat(rows["row"].to_numpy(), rows["columns"].str.len())
        pixels = np.sort((row << 32) + np.concatenate(rows["columns"].to_numpy()))
        row, column = pixels >> 32, pixels & (below - 1)
        links = []
        for step in (below, right):
            at = np.minimum(np.searchsorted(pixels, pixels + step), len(pixels) - 1)
            touching = np.flatnonzero(pixels[at] == pixels + step)
            links.append((touching, at[touching]))
        label = _label(len(pixels), *(np.concatenate(side) for side in zip(*links)))
        names, region, sizes = np.unique(label, return_inverse=True, return_counts=True)

        def per_region(*parts: tuple[np.ndarray, int]) -> list[np.ndarray]:
            owner = np.concatenate([region[chosen] for chosen, _ in parts])
            places = np.concatenate([pixels[chosen] + step for chosen, step in parts])
            order = np.argsort(owner, kind="stable")
            return np.split(places[order], np.searchsorted(owner[order], np.arange(1, len(names))))

        return pd.DataFrame({
            "file_name": key[0], "region": pixels[names], "n_pixels": sizes,
            "edge": per_region((np.flatnonzero((row % tile == 0) | (column % tile == 0)), 0)),
            "outside": per_region((np.flatnonzero(row % tile == tile - 1), below), (np.flatnonzero(column % tile == tile - 1), right))})

    return regions


def _first_linked(links: DataFrame) -> DataFrame:
    """``file_name, region, first``: the smallest region of the image that ``links`` (a, b) lead to, where it is another.

    In turns, larger neighbours and then smaller ones move to a region's
    smallest neighbour, until every region hangs on its first one alone.
    """
    key = ["file_name", "a"]
    current = links.where("a <> b").select("file_name", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while (state := current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_name", "a", "b"))).first()) != seen:
        seen = state
        around = current.unionByName(current.select("file_name", F.col("b").alias("a"), F.col("a").alias("b")))
        low = around.groupBy(key).agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = around.where("b > a").join(low, key).select("file_name", F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = moved.groupBy(key).agg(F.min("b").alias("low"))
        current = moved.join(low, key).select(
            "file_name", F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")) \
            .where("a <> b").distinct().checkpoint()
    return current.select("file_name", F.col("a").alias("region"), F.col("b").alias("first"))


def image_regions(lines: DataFrame, tile: int = TILE, line_block: int = LINE_BLOCK) -> DataFrame:
    """``file_name, first_row, first_column, n_pixels``: the connected areas of pixels brighter than their image's mean.

    Pixels touch in a row or a column, not diagonally. Unreadable and negative
    tokens and the missing ends of short rows are gaps; lines without a token
    are no rows. Regions are found within square tiles first, so a task holds
    one tile whatever the image's size; those that touch across the edges of
    tiles are then joined.
    """
    found = _bright_columns(lines, tile, line_block).groupBy("file_name", "tile_row", "tile_column").applyInPandas(
        _tile_regions(tile), "file_name string, region long, n_pixels long, edge array<long>, outside array<long>").checkpoint()
    places = lambda column, name: found.select("file_name", F.explode(column).alias("place"), F.col("region").alias(name))
    firsts = _first_linked(places("edge", "a").join(places("outside", "b"), ["file_name", "place"]))
    first = F.coalesce("first", "region")
    return found.select("file_name", "region", "n_pixels").join(firsts, ["file_name", "region"], "left").groupBy(
        "file_name", first.alias("first")).agg(F.sum("n_pixels").alias("n_pixels")).select(
        "file_name", F.shiftright("first", 32).cast("int").alias("first_row"),
        F.col("first").bitwiseAND((1 << 32) - 1).cast("int").alias("first_column"), "n_pixels")
