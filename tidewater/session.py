"""Session settings and shared scratch space.

All times in the inputs are zoneless UTC, so every entry point pins the session
time zone to UTC. Scratch output (stream checkpoints, merge-on-read tables,
lineage cuts) goes under the cluster's shared checkpoint folder, read from the
session; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC clock, adaptive execution)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def prepare_steps(spark: SparkSession) -> SparkSession:
    """Settings of jobs that write tables in several steps.

    The shuffle files of a step go when it ends. Else they stay until the driver happens to
    collect garbage, and the disk has to hold those of all steps at once.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data of this session.

    This is the SparkContext's checkpoint folder, else ``spark.checkpoint.dir``. Where
    neither is set, a folder of its own in the session's warehouse is used, which all
    executors share as well.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints"
        )
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts lineage so that it survives lost executors. Unlike ``checkpoint()`` the
    result has no partitioning that a later join would reuse, so adaptive execution can
    still split that join's hot keys.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of one landed input table (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one landed input table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def spread(df):
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A landed table written as one unsplittable file scans in a single task,
    which would then parse every message alone. Large inputs already scan in
    many partitions and are left untouched (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
