"""Session settings the jobs rely on, and where they put intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed shuffle partitions
# (a second line of defence behind the salted joins).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # The match scores cost CPU per row far beyond their bytes; letting AQE keep
    # small shuffle partitions apart keeps that work spread over the cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession, overwrite: bool = False) -> None:
    """Sets the recommended SQL settings that the session has not set yet (all of them with `overwrite`)."""
    for key, value in RECOMMENDED_CONF.items():
        if overwrite or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def limit_text_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hands texts to Python in batches of at most `size`, unless the session sets another limit itself.

    The texts of a batch are held several times over, by the executor and by its
    Python worker, and Spark's own limit of 64 MB adds up over all cores.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A local-mode session without the setting gets a fresh folder under the
    system temporary directory; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="relevo-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Writes a DataFrame as Parquet under the checkpoint folder and reads it back.

    This cuts the lineage before iterative work (model fits, grid searches):
    a lost executor then re-reads the table instead of recomputing the joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
