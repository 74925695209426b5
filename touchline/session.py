"""Spark session helpers and the shared folders that jobs write to.

Jobs never pick a machine-local scratch folder on a cluster: lineage is cut
and change sets are written under the folder the cluster names in
``spark.checkpoint.dir`` (or ``touchline.output.dir`` when set).  Only a
local-mode session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "touchline.output.dir"
WORK_DIR_CONF = "touchline.work.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "touchline", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE, no UI.

    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode the driver heap is all the memory the executors get.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh one only for local sessions without one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="touchline-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's written tables."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        # The checkpoint folder is a per-application subfolder; keep outputs beside it.
        root = os.path.join(base.rstrip("/"), "touchline-out")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def progress_dir(spark: SparkSession, name: str) -> str:
    """Where a resumable job keeps its progress.

    With ``touchline.work.dir`` set, the same folder on every run, so a
    stopped job goes on where it was; give each input its own.  Otherwise a
    new folder, and every run starts afresh.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    return os.path.join(root, name) if root else new_output_dir(spark, name)


def materialize(df):
    """Compute ``df`` once into a new shared folder and read it back from there.

    Used where a result feeds several actions or writes, so its plan is not
    recomputed for each, and so a lost executor costs a re-read, not a replay.
    The rows are kept as Parquet: columns compress well, and later steps read
    only those they need.
    """
    path = new_output_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
