"""Numbered rounds of an iterative job, each a finished table in one folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def round_path(state_dir: str, r: int, name: str = "round") -> str:
    return f"{state_dir.rstrip('/')}/{name}={r:05d}"


def finished_rounds(spark: SparkSession, state_dir: str, name: str = "round") -> list[int]:
    """The numbers of all rounds that were written to their end, ascending."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    paths = [entry.getPath() for entry in fs.listStatus(folder)]
    return sorted(int(p.getName().split("=", 1)[1]) for p in paths
                  if p.getName().startswith(f"{name}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))
