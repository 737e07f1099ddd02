"""Daily login counts kept by a stream that corrects days when late logins arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginpulse.functions.times import utc_date
from loginpulse.operators.history import LOGIN, daily_counts, earliest_arrivals, logins_without_repeats
from loginpulse.sources.topics import TopicSource
from loginpulse.streaming.day_tables import DayTable, day_names
from loginpulse.streaming.jobs import Trigger

#: 9999-12-31 in days since 1970.
_LAST_DAY = 2_932_896


def _stored_day(event_time: Column) -> Column:
    """Days since 1970.  Times after the year 9999, which only broken clocks send, share a folder for 366 days."""
    day = F.unix_date(utc_date(event_time))
    return F.when(day > _LAST_DAY, day - F.pmod(day, F.lit(366))).otherwise(day)


@dataclass(frozen=True)
class DailyTables:
    """The daily counts, and the logins behind them, under ``root``."""

    root: str

    @property
    def counts(self) -> DayTable:
        schema = "event_date date, locale string, logins bigint, users bigint, devices bigint, late_logins bigint"
        return DayTable(f"{self.root}/counts", schema, "event_date")

    @property
    def logins(self) -> DayTable:
        schema = (
            "message binary, user_id string, device_id string, locale string, event_time timestamp, arrival timestamp, stored_day int"
        )
        return DayTable(f"{self.root}/logins", schema, "stored_day")


def merge_logins(topic: DataFrame, tables: DailyTables, epoch_id: int) -> None:
    """Add the logins of micro-batch ``epoch_id`` to their days and count those days anew.

    Exact distinct counts, and repeats that come a day later, need the logins
    themselves, so each day's are kept without their payloads.  Those with an
    implausible event time are kept too: a repeat must not pass for a new login
    that arrived later.
    """
    spark = topic.sparkSession
    new = logins_without_repeats(topic).where("event_time is not null").withColumn("stored_day", _stored_day(F.col("event_time")))
    new = new.persist()
    try:
        days = day_names(new, F.col("stored_day"))
        if not days:
            return
        stored = tables.logins.read(spark, days, before=epoch_id)
        merged = earliest_arrivals(stored.select(*LOGIN, "arrival").unionByName(new.select(*LOGIN, "arrival")))
        tables.logins.write(merged.withColumn("stored_day", _stored_day(F.col("event_time"))), days, epoch_id)
        current = tables.logins.read(spark, days, before=epoch_id + 1)
        tables.counts.write(daily_counts(current), day_names(new, utc_date("event_time")), epoch_id)
    finally:
        new.unpersist()


def start_daily_login_rollup(
    spark: SparkSession, source: TopicSource, tables: DailyTables, checkpoint: str, *, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep logins, users and devices per event date and locale from a clean topic.

    The tables end up the same however the stream is cut into micro-batches.
    Each batch reads and writes only the days its logins belong to.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_logins(batch, tables, epoch_id)

    writer = source.read_stream(spark).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return trigger.apply(writer).start()
