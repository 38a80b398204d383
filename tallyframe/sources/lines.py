"""Line tables: one row per delivered text line.

A line table has the columns ``line_id bigint, file_name string,
landed_at timestamp, line string``. It comes either from a landing table
already stored as parquet, or from a folder of text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("line_id", "file_name", "landed_at", "line")


def load_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored landing table (parquet) with its four line columns.

    Parsing lines is CPU-bound, so a scan with fewer splits than the
    cluster has cores (a small table stored as one or two row groups) is
    spread round-robin over all cores first. A large table has far more
    splits than cores and is read as it is, without a shuffle.
    """
    df = spark.read.parquet(path).select(*LINE_COLUMNS)
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API (Spark Connect): read as planned
        return df
    return df.repartition(cores) if splits < cores else df


def scan_lines(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """Read a text file, folder or glob as a line table.

    LF, CRLF and CR line ends and a missing final newline are all accepted.
    Files starting with '_' or '.' are skipped. ``line_id`` is unique and
    grows with the position of a line within its file, so within a file
    "greatest line_id" means "later line". Across files it follows the order
    Spark packs file splits into tasks (largest first), which plays the role
    of arrival order; callers needing a fixed cross-file order pass line
    tables with their own ids. ``landed_at`` is the file's modification time.

    ``with_order`` adds ``seq``, a struct (file path, split start, line_id)
    that orders lines by file name and then by position in the file; it can
    serve as the ordering column wherever first/last must not depend on how
    splits were packed.
    """
    raw = spark.read.text(path)
    out = raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    if with_order:
        out = out.withColumn("seq", F.struct("file_name", "block_start", "line_id"))
    return out.drop("block_start")
