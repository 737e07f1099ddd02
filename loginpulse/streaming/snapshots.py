"""Small keyed tables kept as one Parquet snapshot per micro-batch.

Without a transactional table format, a table that a dashboard reads while a
stream updates it is stored as numbered snapshots: micro-batch ``e`` reads the
newest snapshot older than ``e``, applies its rows and writes snapshot ``e``.
Each attempt writes a folder of its own and names it in a one-row marker once
the write is complete.  Readers go by the markers, so they see whole snapshots
only, empty ones too, and a replayed micro-batch replaces its own snapshot, so
nothing counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "version"


def read_snapshot(spark: SparkSession, root: str, before: int | None = None, schema=None) -> DataFrame | None:
    """The newest complete snapshot (older than ``before`` if given), or None."""
    try:
        finished = spark.read.schema(f"folder string, {VERSION} bigint").parquet(f"{root}/finished")
    except AnalysisException:
        return None
    if before is not None:
        finished = finished.where(F.col(VERSION) < before)
    newest = finished.agg(F.max_by("folder", VERSION)).first()[0]
    if newest is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/{newest}")


def write_snapshot(rows: DataFrame, root: str, epoch_id: int) -> None:
    """Write ``rows`` as snapshot ``epoch_id``, then mark it as finished."""
    folder = f"data/{int(epoch_id)}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{root}/{folder}")
    marker = rows.sparkSession.range(1).select(F.lit(folder).alias("folder"))
    marker.write.mode("overwrite").parquet(f"{root}/finished/{VERSION}={int(epoch_id)}")


def upsert_snapshot(batch: DataFrame, epoch_id: int, root: str, key: str, add: tuple[str, ...] = ()) -> None:
    """Merge ``batch`` rows into the table by ``key`` and write snapshot ``epoch_id``.

    Without ``add`` a batch row replaces the stored row with the same key;
    columns named in ``add`` are summed with the stored values instead.
    """
    spark = batch.sparkSession
    prev = read_snapshot(spark, root, before=epoch_id, schema=batch.schema)
    if prev is None:
        merged = batch
    elif not add:
        merged = prev.join(batch.select(key), key, "left_anti").unionByName(batch)
    else:
        both = prev.unionByName(batch)
        others = [c for c in batch.columns if c != key and c not in add]
        merged = both.groupBy(key).agg(*[F.sum(c).alias(c) for c in add], *[F.max(c).alias(c) for c in others])
        merged = merged.select(*batch.columns)
    write_snapshot(merged, root, epoch_id)
