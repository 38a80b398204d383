"""Delivered files, told apart by what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_contents(lines: DataFrame) -> DataFrame:
    """``file_name, n_lines, first_line_id`` and a digest of each file's lines that ignores their order.

    Each line is hashed twice to 64 bits and the hashes are summed exactly, so
    a repeated line counts as often as it stands there and tasks add up their
    shares of a large file. A repeated line_id is one line.
    """
    hashed = lines.select("line_id", "file_name", F.xxhash64("line").alias("a"),
                          F.xxhash64(F.lit("second"), F.reverse("line"), F.length("line")).alias("b")).distinct()
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)"))
    return hashed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("first_line_id"), total("a").alias("a"), total("b").alias("b"))


def delivered_files(tables: dict[str, DataFrame]) -> DataFrame:
    """``source, file_name, original_file, n_lines``: every file, and the first one of its table with the same lines.

    ``tables`` maps a landing table's name to its line table. Files of
    different tables are never compared.
    """
    files = None
    for name, lines in tables.items():
        part = file_contents(lines).select(F.lit(name).alias("source"), "*")
        files = part if files is None else files.unionByName(part)
    content = ["source", "n_lines", "a", "b"]
    # Read twice, so kept; there is one row per file.
    files = files.checkpoint()
    originals = files.groupBy(*content).agg(F.min(F.struct("first_line_id", "file_name"))["file_name"].alias("original_file"))
    return files.join(originals, content).select("source", "file_name", "original_file", "n_lines")
