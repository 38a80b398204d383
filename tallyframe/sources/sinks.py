"""Report and table sinks.

A report is a folder of text part files holding one formatted line per
result row, in key order across the part files (the sort is a range-
partitioned global sort, so no single task orders everything). Tables are
parquet folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

_MODES = {"errorifexists", "error", "overwrite"}


def order_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """The result in key order: numbers numerically, text by UTF-8 bytes (a range-partitioned sort)."""
    return df.orderBy(*keys)


def write_report(df: DataFrame, path: str, line: Column, order_by: list[Column | str],
                 mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``line`` for every row of ``df``, ordered by ``order_by``.

    By default the write fails when ``path`` exists; pass ``mode='overwrite'``
    to replace it. ``single_file`` funnels the sorted rows into one task and
    is meant for small results only.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {sorted(_MODES)}")
    ordered = order_by_key(df, *order_by)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select(line.alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed table as parquet."""
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {sorted(_MODES)}")
    df.write.mode(mode).parquet(path)
