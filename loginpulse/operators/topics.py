"""Reports over raw topic envelopes: catalog, offsets, throughput, replay, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginpulse.functions.text import utf8_text
from loginpulse.functions.times import seconds_between, utc_floor


def topic_catalog(topics: DataFrame) -> DataFrame:
    """Topics present, with ``messages`` and distinct ``partitions``."""
    return topics.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").alias("partitions")
    )


def partition_offsets(topics: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, message count, gaps and broker-time range."""
    per = topics.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    gap = F.col("next_offset") - F.col("earliest_offset") - F.col("messages")
    return per.select(
        "topic", "partition", "earliest_offset", "next_offset", "messages", gap.alias("gap_offsets"), "first_time", "last_time"
    )


def topic_throughput(topics: DataFrame) -> DataFrame:
    """Messages, payload bytes and keyed messages per topic and broker minute."""
    return topics.groupBy("topic", utc_floor("timestamp", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
        F.count("key").alias("keyed"),
    )


def display_lines(topic: DataFrame) -> DataFrame:
    """Each message as ``topic:partition:offset: key=K value=V`` (None for null)."""
    key_text, value_text = utf8_text("key"), utf8_text("value")
    line = F.concat(
        F.col("topic"),
        F.lit(":"),
        F.col("partition").cast("string"),
        F.lit(":"),
        F.col("offset").cast("string"),
        F.lit(": key="),
        F.coalesce(key_text, F.lit("None")),
        F.lit(" value="),
        F.coalesce(value_text, F.lit("None")),
    )
    return topic.select("topic", "partition", "offset", key_text.alias("key_text"), value_text.alias("value_text"), line.alias("line"))


def arrival_lag_buckets(rows: DataFrame) -> DataFrame:
    """Per partition, messages by how far arrival trails event time.

    Expects ``partition``, ``broker_time`` and ``event_time``.
    """
    lag = seconds_between("broker_time", "event_time")
    timed = F.col("event_time").isNotNull()
    return rows.groupBy("partition").agg(
        F.count_if(~timed).alias("untimed"),
        F.count_if(timed & (lag < 0)).alias("negative"),
        F.count_if(timed & (lag >= 0) & (lag < 60)).alias("under_60"),
        F.count_if(timed & (lag >= 60) & (lag < 900)).alias("under_900"),
        F.count_if(timed & (lag >= 900)).alias("over_900"),
    )


def arrival_lag_quantiles(rows: DataFrame, group: str = "locale", accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile arrival lag per group.

    ``percentile_approx`` keeps a mergeable sketch per group and task, so a
    hot group is summarised map-side; rank error is at most rows/accuracy.
    """
    lag = seconds_between("broker_time", "timestamp")
    timed = rows.where(F.col("timestamp").isNotNull()).withColumn("_lag", lag)
    q = F.percentile_approx("_lag", [0.5, 0.95, 0.99], accuracy)
    agg = timed.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        group, "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def freshness(events: DataFrame, now=None, ahead: str = "5 minutes") -> DataFrame:
    """Per topic: newest arrival, newest plausible event time and how far behind they are.

    ``events`` holds ``topic``, ``broker_time`` and ``event_time`` (each
    topic's own notion of event time).  Event times more than ``ahead`` past
    their arrival are ignored as implausible.  ``broker_age_seconds`` is the
    time from the topic's newest arrival to ``now`` (a timestamp column or
    literal), by default the newest arrival on any topic, so a stalled stage
    stands out.
    """
    plausible = F.col("event_time") <= F.col("broker_time") + F.expr(f"INTERVAL {ahead}")
    per = events.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("broker_time").alias("last_broker_time"),
        F.max(F.when(plausible, F.col("event_time"))).alias("last_event_time"),
    )
    clock = F.max("last_broker_time").over(Window.partitionBy()) if now is None else now
    return per.select(
        "topic",
        "messages",
        "last_broker_time",
        "last_event_time",
        seconds_between("last_broker_time", "last_event_time").alias("event_lag_seconds"),
        seconds_between(clock, "last_broker_time").alias("broker_age_seconds"),
    )
