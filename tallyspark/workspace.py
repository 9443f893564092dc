"""Shared storage locations: the checkpoint folder and per-run work folders.

Jobs that must survive lost executors cut lineage with a reliable
``checkpoint()`` or write a table to the shared folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting uses a folder
under its warehouse; on a cluster the setting is needed, as executors do not
share local folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.tallyspark.work.dir"
ROWS_PER_TASK = 250_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``, else for a local session one in the warehouse)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Base folder for tables a job writes for itself (``spark.tallyspark.work.dir``, else the checkpoint folder)."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    return (base or checkpoint_dir(spark)).rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Into how many parts to shuffle ``rows``, so that more rows make more tasks, not larger ones.

    Spark itself sizes tasks by compressed bytes, and keys may take forty times as much when they are sorted.
    """
    return max(min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism), 1 + rows // ROWS_PER_TASK)
