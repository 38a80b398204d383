"""Change-set tables written by streaming batches.

A target table is a folder of per-batch change sets, ``batch=<id>/``, each
holding the full new value of every key the batch changed (or, for
additive tables, the batch's deltas). A batch rewrites exactly its own
folder, so replaying a batch after a failure gives the same files and
nothing is counted twice; readers take the newest value per key (or the sum
of deltas). Nothing is rewritten for keys a batch did not touch.

:func:`compact` writes a snapshot ``snapshot=<id>/`` of the table as of
batch ``id``; readers then combine the newest complete snapshot with only
the change sets after it, so reads stop growing with the batch count.
Change sets are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def with_batch(schema: StructType) -> StructType:
    """The schema plus the ``batch`` partition column (a new object; the input is unchanged)."""
    return StructType([*schema.fields, StructField("batch", LongType())])


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch={batch_id:012d}"


def write_changes(changes: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch's change set, replacing any earlier attempt of the same batch."""
    changes.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def _listing(spark: SparkSession, table_dir: str) -> tuple[list[int], list[int]]:
    """Batch ids of complete change sets and of complete snapshots.

    A folder without its success marker is what a failed batch left; the replayed batch replaces it.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return [], []
    batches, snaps = [], []
    for st in fs.listStatus(root):
        kind, _, number = st.getPath().getName().partition("=")
        if kind in ("batch", "snapshot") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            (batches if kind == "batch" else snaps).append(int(number))
    return sorted(batches), sorted(snaps)


def read_changes(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Newest snapshot (as batch = its id) plus every later change set."""
    root = table_dir.rstrip("/")
    batches, snaps = _listing(spark, root)
    snap = snaps[-1] if snaps else -1
    parts = []
    if snap >= 0:
        parts.append(spark.read.schema(schema).parquet(f"{root}/snapshot={snap:012d}")
                     .withColumn("batch", F.lit(snap).cast("bigint")))
    later = [b for b in batches if b > snap]
    if later:
        parts.append(spark.read.option("basePath", root).schema(with_batch(schema))
                     .parquet(*[batch_path(root, b) for b in later]))
    if not parts:
        return spark.createDataFrame([], with_batch(schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_latest(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest value of every key across the snapshot and committed change sets."""
    rows = read_changes(spark, table_dir, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    if not values:
        return rows.select(*keys).distinct()
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_sums(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Per key, the sum of every delta column across the snapshot and committed change sets."""
    rows = read_changes(spark, table_dir, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(schema[c].dataType).alias(c) for c in values])


def compact(spark: SparkSession, table_dir: str, schema: StructType, keys: list[str],
            additive: bool = False) -> int | None:
    """Write the table as of its newest change set as a snapshot; returns that batch id.

    Run it between stream batches or while the stream is stopped; it only
    adds a folder, so a failed compaction leaves the table as it was.
    """
    batches, snaps = _listing(spark, table_dir)
    if not batches or (snaps and snaps[-1] >= batches[-1]):
        return None
    upto = batches[-1]
    current = (read_sums if additive else read_latest)(spark, table_dir, schema, keys)
    current.select(*schema.fieldNames()).write.mode("overwrite").parquet(
        f"{table_dir.rstrip('/')}/snapshot={upto:012d}")
    return upto
