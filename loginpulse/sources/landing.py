"""Land a topic dump as a folder of bounded Parquet files for stream replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Column and folder name of the shares of a topic.
SHARE = "share"

#: Files that make another share worth a job of its own.
FILES_PER_SHARE = 10


def land_topic(topic: DataFrame, folder: str, max_records_per_file: int, max_shares: int = 1) -> list[str]:
    """Write envelope rows in (partition, offset) order, at most N rows per file.

    A file stream reading the folder with ``maxFilesPerTrigger=1`` then sees
    micro-batches of at most ``max_records_per_file`` messages, the file-form
    counterpart of Kafka's ``maxOffsetsPerTrigger``.  The rows are
    range-partitioned into about ``count / N`` parts so files come out close
    to N rows, each a contiguous offset range; the sort happens in parallel,
    never on the driver.

    Returns the folders to read: ``folder`` itself, or up to ``max_shares``
    folders in it with an even share of the files each, for jobs that read the
    topic side by side.  A share has about ``FILES_PER_SHARE`` files or more.
    """
    # Range bounds come from a sample, so aim parts at 90 % of the cap; the
    # per-file cap still holds for any part that comes out larger.
    target = max(1, int(max_records_per_file * 0.9))
    files = max(1, -(-topic.count() // target))
    shares = min(max_shares, files // FILES_PER_SHARE)
    order = ["partition", "offset"]
    parts = topic.repartitionByRange(files, *order)
    if shares > 1:
        parts = parts.withColumn(SHARE, F.spark_partition_id() % shares)
        order = [SHARE, *order]
    writer = parts.sortWithinPartitions(*order).write.mode("errorifexists").option("maxRecordsPerFile", int(max_records_per_file))
    if shares <= 1:
        writer.parquet(folder)
        return [folder]
    writer.partitionBy(SHARE).parquet(folder)
    # Parts without rows leave no files, so a share may be missing.
    landed = topic.sparkSession.read.schema(parts.schema).parquet(folder).inputFiles()
    return [f"{folder}/{share}" for share in sorted({file.split("/")[-2] for file in landed})]


def midpoint_offsets(offsets: DataFrame) -> dict[int, int]:
    """``{partition: floor((earliest + next) / 2)}`` from a partition-offsets table.

    Collects one row per topic partition, a list bounded by the topic's
    partition count.
    """
    mid = F.floor((F.col("earliest_offset") + F.col("next_offset")) / 2).cast("long")
    return {int(r["partition"]): int(r["start"]) for r in offsets.select("partition", mid.alias("start")).collect()}


def land_by_arrival(topic: DataFrame, folder: str, batches: int) -> int:
    """Write envelope rows in ``batches`` steps of broker time, as they would have come in.

    Returns the number of files of a step, for ``maxFilesPerTrigger``: a file
    stream takes the oldest files first, so it then sees about that many
    micro-batches in order of arrival.
    """
    at = F.coalesce(F.unix_micros("timestamp"), F.lit(-(2**63)))
    shares = [i / batches for i in range(1, batches)]
    cuts = topic.select(F.percentile_approx(at, shares)).first()[0] or []
    files = max(1, -(-topic.rdd.getNumPartitions() // batches))
    for lower, upper in zip([None, *cuts], [*cuts, None]):
        step = topic if lower is None else topic.where(at >= lower)
        step = step if upper is None else step.where(at < upper)
        step.coalesce(files).write.mode("append").parquet(folder)
    return files
