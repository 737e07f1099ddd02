"""The history of device owners, kept by a stream that corrects it when late logins arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginpulse.operators.history import LOGIN, device_stays, earliest_arrivals, logins_without_repeats, plausible
from loginpulse.sources.topics import TopicSource
from loginpulse.streaming.day_tables import DayTable, day_names
from loginpulse.streaming.jobs import Trigger


@dataclass(frozen=True)
class OwnerTables:
    """The stays of users on devices, and the logins behind them, under ``root``.

    Both are partitioned by a hash of the device.  Choose ``buckets`` once, so that a
    bucket's logins make some hundred files at most; a table can't change it later.
    """

    root: str
    buckets: int = 64

    def bucket(self) -> Column:
        return F.pmod(F.hash("device_id"), F.lit(self.buckets))

    @property
    def stays(self) -> DayTable:
        schema = "device_id string, user_id string, valid_from timestamp, valid_to timestamp, logins bigint, bucket int"
        return DayTable(f"{self.root}/stays", schema, "bucket")

    @property
    def logins(self) -> DayTable:
        schema = "message binary, user_id string, device_id string, locale string, event_time timestamp, arrival timestamp, bucket int"
        return DayTable(f"{self.root}/logins", schema, "bucket")


def merge_owners(topic: DataFrame, tables: OwnerTables, epoch_id: int) -> None:
    """Add the logins of micro-batch ``epoch_id`` to their devices and find those devices' stays anew.

    A late login can split a stay or join two, so the logins themselves are kept,
    without their payloads.  Those with an implausible event time are kept too: a
    repeat of one must not pass for a new login that arrived later.
    """
    spark = topic.sparkSession
    whole = logins_without_repeats(topic).where("event_time is not null and user_id is not null and device_id is not null")
    new = whole.withColumn("bucket", tables.bucket()).persist()
    try:
        buckets = day_names(new, F.col("bucket"))
        if not buckets:
            return
        stored = tables.logins.read(spark, buckets, before=epoch_id)
        merged = earliest_arrivals(stored.select(*LOGIN, "arrival").unionByName(new.select(*LOGIN, "arrival")))
        tables.logins.write(merged.withColumn("bucket", tables.bucket()), buckets, epoch_id)
        current = plausible(tables.logins.read(spark, buckets, before=epoch_id + 1))
        tables.stays.write(device_stays(current).withColumn("bucket", tables.bucket()), buckets, epoch_id)
    finally:
        new.unpersist()


def start_device_owners(
    spark: SparkSession, source: TopicSource, tables: OwnerTables, checkpoint: str, *, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep from a clean topic which user had each device from when until when.

    The tables end up the same however the stream is cut into micro-batches.  Each
    batch rewrites the buckets that its devices fall into.  Large batches touch them
    all, so let a trigger gather logins for minutes, not seconds.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_owners(batch, tables, epoch_id)

    writer = source.read_stream(spark).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return trigger.apply(writer).start()
