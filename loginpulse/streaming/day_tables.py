"""Tables partitioned by day of which a stream rewrites only the days it touches.

Micro-batch ``e`` writes the new rows of its days to a folder of its own and then
names the folder of each day in a small list of finished batches.  Readers take the
newest finished folder of each day, so they see whole days only.  A replayed batch
starts from what stood before it and replaces its own list, so nothing counts
twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class DayTable:
    """A table under ``root``; ``schema`` (DDL) includes the partition column ``day``."""

    root: str
    schema: str
    day: str

    def _folders(self, spark: SparkSession, before: int | None) -> dict[str, str | None]:
        """The newest finished folder of each day; None if the day has no rows any more."""
        try:
            finished = spark.read.schema("day string, folder string, version bigint").parquet(f"{self.root}/finished")
        except AnalysisException:
            return {}
        if before is not None:
            finished = finished.where(F.col("version") < before)
        newest = finished.groupBy("day").agg(F.max(F.struct("version", "folder")).alias("last")).select("day", "last.folder")
        return {row.day: row.folder for row in newest.collect()}  # one row a day

    def read(self, spark: SparkSession, days: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """Current rows, or those that stood before micro-batch ``before``; of some ``days`` or all."""
        folders = self._folders(spark, before)
        wanted = folders if days is None else set(days) & set(folders)
        paths = [f"{self.root}/{folders[day]}/{self.day}={day}" for day in sorted(wanted) if folders[day]]
        if not paths:
            return spark.createDataFrame([], self.schema)
        columns = spark.createDataFrame([], self.schema).columns
        return spark.read.schema(f"{self.schema}, batch string").option("basePath", self.root).parquet(*paths).select(*columns)

    def write(self, rows: DataFrame, days: Iterable[str], epoch_id: int) -> None:
        """Let ``rows`` replace all rows of ``days`` as of micro-batch ``epoch_id``; other days stay untouched."""
        spark = rows.sparkSession
        folder = f"batch={int(epoch_id)}-{uuid.uuid4().hex[:12]}"
        rows.hint("rebalance", self.day).write.partitionBy(self.day).parquet(f"{self.root}/{folder}")
        written = spark.read.schema(self.schema).parquet(f"{self.root}/{folder}")
        filled = day_names(written, F.col(self.day))
        emptied = set(days) & set(self._folders(spark, epoch_id)) - set(filled)
        listed = [(day, folder) for day in filled] + [(day, None) for day in sorted(emptied)]
        finished = spark.createDataFrame(listed, "day string, folder string").coalesce(1)
        finished.write.mode("overwrite").parquet(f"{self.root}/finished/version={int(epoch_id)}")


def day_names(rows: DataFrame, day: Column) -> list[str]:
    """The distinct days of ``rows`` as text, as they appear in folder names."""
    return [row.day for row in rows.select(day.cast("string").alias("day")).distinct().collect() if row.day is not None]
