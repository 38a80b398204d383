"""Loading landed files into typed tables.

:func:`write_typed_tables` turns landing line tables into typed tables plus
a quarantine table beside them. :func:`ingest_call_files` loads call files
incrementally: every run takes the files not loaded by an earlier
successful run, and commits its new rows, the names of the files it
loaded and its rejected lines together.

Commit protocol of the incremental target folder::

    runs/run=<id>/rows/       new call rows (line ids not loaded before), partitioned
                              by id_block = line_id div 2^20
    runs/run=<id>/files/      names of the files this run loaded
    runs/run=<id>/rejected/   lines of those files that the reading rejects
    runs/run=<id>/_COMMITTED  written last; a run without it never happened

Readers only see committed runs, so a run that fails part way leaves
nothing visible; the next run loads the same files again under a new id.
The duplicate check of a run reads only the id blocks its new rows fall in
(partition pruning), so its cost follows what it loads, not the table size.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import path_exists
from tallyframe.sources import readers as R
from tallyframe.sources.sinks import write_table

TYPED_READERS = {
    "order_item_lines": ("order_item_rows", R.order_item_rows),
    "basket_lines": ("basket_rows", R.basket_rows),
    "group_value_lines": ("group_value_rows", R.group_value_rows),
    "point_lines": ("point_rows", R.point_rows),
    "pixel_lines": ("pixel_cells", R.pixel_cells),
    "call_lines": ("call_records", R.call_records),
    "food_lines": ("food_tagged_rows", R.food_tagged_rows),
}


def write_typed_tables(tables: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> None:
    """Write each landing table's typed rows to ``out_dir/<typed name>`` and all
    rejected lines to ``out_dir/rejected_lines``."""
    root = out_dir.rstrip("/")
    for name, lines in tables.items():
        typed_name, reader = TYPED_READERS[name]
        write_table(reader(lines), f"{root}/{typed_name}", mode)
    write_table(R.rejected_lines(tables), f"{root}/rejected_lines", mode)


def read_typed_tables(spark: SparkSession, out_dir: str, sources: list[str]) -> DataFrame:
    """All rows of the tables that :func:`write_typed_tables` wrote, in one wide table.

    Each row names its table and source and is null in columns its table lacks; the text values of
    food rows stand in ``text_value``; ``position`` is 0 where a line gives only one row.
    """
    root = out_dir.rstrip("/")
    out = spark.read.parquet(f"{root}/rejected_lines").withColumn("table_name", F.lit("rejected_lines"))
    for source in sources:
        name, _ = TYPED_READERS[source]
        rows = spark.read.parquet(f"{root}/{name}").withColumns({"table_name": F.lit(name), "source": F.lit(source)})
        out = out.unionByName(rows.withColumnRenamed("value", "text_value") if name == "food_tagged_rows" else rows,
                              allowMissingColumns=True)
    columns = ["table_name", "source", "line_id", "position", "txn_id", "item", "items", "label", "value", "file_name", "caller", "callee",
               "start_ts", "end_ts", "flag", "landed_at", "tag", "key", "text_value", "line", "reason"]
    return out.withColumn("position", F.coalesce("position", F.lit(0))).select(*columns)


CALL_ROW_DDL = ("line_id bigint, caller string, callee string, start_ts timestamp_ntz, "
                "end_ts timestamp_ntz, flag string")
CALL_COLUMNS = ["line_id", "caller", "callee", "start_ts", "end_ts", "flag"]
# Width of one id block of the stored rows, and the most blocks a run prunes to.
ID_BLOCK_BITS = 20
MAX_PRUNED_BLOCKS = 10_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_runs(spark: SparkSession, target_dir: str) -> list[str]:
    """Paths of the committed runs under ``target_dir``, oldest id first."""
    runs = f"{target_dir.rstrip('/')}/runs"
    if not path_exists(spark, runs):
        return []
    fs, p, jvm = _fs(spark, runs)
    out = []
    for st in fs.listStatus(p):
        run = st.getPath()
        if run.getName().startswith("run=") and fs.exists(jvm.org.apache.hadoop.fs.Path(run, "_COMMITTED")):
            out.append(run.toString())
    return sorted(out)


def _union_runs(spark: SparkSession, target_dir: str, part: str, ddl: str) -> DataFrame:
    runs = committed_runs(spark, target_dir)
    if not runs:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(*[f"{r}/{part}" for r in runs])


def _stored_rows(spark: SparkSession, target_dir: str, blocks: list[int] | None = None) -> DataFrame:
    runs = committed_runs(spark, target_dir)
    ddl = CALL_ROW_DDL + ", id_block bigint"
    if not runs:
        return spark.createDataFrame([], ddl)
    parts = [spark.read.option("basePath", f"{r}/rows").schema(ddl).parquet(f"{r}/rows") for r in runs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if blocks is not None:
        out = out.where(F.col("id_block").isin(blocks))
    return out


def ingested_calls(spark: SparkSession, target_dir: str) -> DataFrame:
    """The typed call table: every committed run's rows, one per line_id."""
    return _stored_rows(spark, target_dir).select(*CALL_COLUMNS)


def loaded_files(spark: SparkSession, target_dir: str) -> DataFrame:
    return _union_runs(spark, target_dir, "files", "file_name string")


def quarantined_calls(spark: SparkSession, target_dir: str) -> DataFrame:
    return _union_runs(spark, target_dir, "rejected",
                       "source string, line_id bigint, file_name string, line string, reason string")


def ingest_call_files(spark: SparkSession, lines: DataFrame, target_dir: str) -> str | None:
    """Load the call files of ``lines`` that no committed run has loaded yet.

    ``lines`` is the landing line table as it stands now. New rows are
    merged by line_id: one already in the table is left unchanged, so
    rerunning over the same files adds nothing. Returns the committed run's
    path, or None when there was nothing new.
    """
    root = target_dir.rstrip("/")
    done = loaded_files(spark, root)
    fresh = lines.join(done, "file_name", "left_anti")
    files = fresh.select("file_name").distinct().persist()
    if files.isEmpty():
        files.unpersist()
        return None
    run = f"{root}/runs/run={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    block = F.shiftright(F.col("line_id"), ID_BLOCK_BITS)
    new = R.call_records(fresh).withColumn("id_block", block).persist()
    touched = new.select("id_block").distinct()
    blocks = [r["id_block"] for r in touched.limit(MAX_PRUNED_BLOCKS + 1).collect()]
    stored = _stored_rows(spark, root, blocks if len(blocks) <= MAX_PRUNED_BLOCKS else None)
    rows = new.join(stored.select("line_id", "id_block"), ["line_id", "id_block"], "left_anti")
    # Dealt by block first, so each block is one file and not one for every task.
    rows.repartition("id_block").write.partitionBy("id_block").parquet(f"{run}/rows")
    write_table(files, f"{run}/files")
    write_table(R.rejected_lines({"call_lines": fresh}), f"{run}/rejected")
    fs, p, jvm = _fs(spark, f"{run}/_COMMITTED")
    fs.create(p, False).close()
    files.unpersist()
    new.unpersist()
    return run
