"""Session settings and the shared scratch folder.

Jobs that must cut lineage or keep state (checkpoints, model files, stream
progress) write under the folder the cluster names in
``spark.checkpoint.dir``; they never pick a machine-local folder themselves.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings a session for these jobs should carry.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every line id; RocksDB keeps that state on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tallyframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join handling and UTC as session zone."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a fresh private folder, since there every task
    runs on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) for this job")
        root = tempfile.mkdtemp(prefix="tallyframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """Where jobs keep what later sessions read again: the folder that ``spark.checkpoint.dir`` names.

    Spark gives each session a checkpoint folder of its own below it; that one serves where none is named.
    """
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
