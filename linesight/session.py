"""Session helpers: sizing defaults and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for; the cluster may override any of them.
# Scan splits and post-shuffle partitions aim at 256 MB, so a task fits in
# executor memory whatever the input size; adaptive execution merges the
# small partitions of aggregated outputs and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(app_name: str = "linesight", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the folder named by ``spark.checkpoint.dir``.

    A session that leaves the setting unset gets a folder inside its own
    warehouse folder, which the driver and the executors share as well.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = checkpoint_dir(spark)
    if not named:
        named = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(named)
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint folder for a job's own outputs."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/linesight/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a frame reading it back.

    The frame is persisted while it is checkpointed, so its plan runs once
    (an eager checkpoint otherwise computes it once to count and again to
    write). The result no longer carries the lineage: recovery after a lost
    executor reads the stored files instead of recomputing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
