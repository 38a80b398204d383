"""Target tables of streams after a batch that died part way."""

import os

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.streaming import tables

SCHEMA = StructType([StructField("caller", StringType()), StructField("minutes", LongType())])


def test_compaction_ignores_an_unfinished_batch_and_keeps_its_replay(spark, scratch):
    target = f"{scratch}/totals"
    rows = lambda *r: spark.createDataFrame(list(r), SCHEMA)
    tables.write_changes(rows(("a", 1)), target, 0)
    tables.write_changes(rows(("a", 7)), target, 1)
    os.remove(f"{tables.batch_path(target, 1)}/_SUCCESS")  # as a crash before the commit leaves it
    assert tables.compact(spark, target, SCHEMA, ["caller"]) == 0
    read = lambda: sorted(map(tuple, tables.read_latest(spark, target, SCHEMA, ["caller"]).collect()))
    assert read() == [("a", 1)]
    tables.write_changes(rows(("a", 7), ("b", 2)), target, 1)
    assert read() == [("a", 7), ("b", 2)]
    assert tables.compact(spark, target, SCHEMA, ["caller"]) == 1
    assert read() == [("a", 7), ("b", 2)]
