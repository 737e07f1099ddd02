"""Intermediate tables on storage that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loginpulse.sources.workspace import job_folder


def saved(df: DataFrame) -> DataFrame:
    """``df``, written once as Parquet under the session's checkpoint root and read back.

    What follows no longer depends on the tasks that computed it, so a lost
    executor costs no recomputation and repeated use no second pass.
    """
    path = f"{job_folder(df.sparkSession, 'tables')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
