"""Durable working folders for stream checkpoints and intermediate outputs.

Streaming checkpoints and staged tables must live on storage every executor
and a restarted driver can reach.  The cluster names that place in
``spark.checkpoint.dir``; jobs create their own sub-folder under it and never
fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` and, failing that, the folder set with
    ``SparkContext.setCheckpointDir``.  Raises if neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to storage all executors can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{shared_checkpoint_root(spark)}/loginpulse/{job}-{uuid.uuid4().hex[:12]}"


def saved(rows: DataFrame) -> DataFrame:
    """``rows``, written once as Parquet under the shared checkpoint root and read back.

    What follows no longer depends on the tasks that computed them, so a lost
    executor costs no recomputation and repeated use no second pass.
    """
    path = f"{job_folder(rows.sparkSession, 'tables')}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
