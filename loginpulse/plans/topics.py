"""Reports over the raw topic envelopes of all three topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginpulse.functions.times import epoch_to_timestamp
from loginpulse.operators import catalog, quality, topics
from loginpulse.plans import inputs


def topic_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics present with their message and partition counts."""
    return topics.topic_catalog(inputs.all_topics(spark, tables_dir))


def payload_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields found in the payloads of all topics and the login history, with their types."""
    return catalog.payload_catalog(inputs.all_topics(spark, tables_dir, (*inputs.TOPICS, inputs.CLEAN_HISTORY)))


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset and broker-time ranges per topic partition."""
    return topics.partition_offsets(inputs.all_topics(spark, tables_dir))


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes and keyed messages per topic and broker minute."""
    return topics.topic_throughput(inputs.all_topics(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once: same topic, key and value at several offsets."""
    return quality.repeated_messages(inputs.all_topics(spark, tables_dir))


def topic_replay(spark: SparkSession, tables_dir: str, names: Sequence[str] = inputs.TOPICS) -> DataFrame:
    """Display lines of topics, each from its earliest offset; nothing is committed."""
    return topics.display_lines(inputs.all_topics(spark, tables_dir, names))


def topic_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest arrival and newest event time per topic, and how stale each topic is.

    Event time is the epoch time of raw logins, the ISO time of clean logins
    and the window end of stats records.
    """
    keep = inputs.with_broker_time(topic=F.col("topic"))
    raw = inputs.raw_logins(spark, tables_dir, keep=keep, fields=("timestamp",))
    clean = inputs.clean_logins(spark, tables_dir, keep=keep, fields=("timestamp",))
    stats = inputs.stats_records(spark, tables_dir, keep=keep, defaults=False)
    events = (
        raw.select("topic", "broker_time", epoch_to_timestamp("timestamp").alias("event_time"))
        .unionByName(clean.select("topic", "broker_time", F.col("timestamp").alias("event_time")))
        .unionByName(stats.select("topic", "broker_time", F.col("window_end").alias("event_time")))
    )
    return topics.freshness(events)


def login_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of data-quality counts over the raw login topic."""
    topic = inputs.topic(spark, tables_dir, inputs.LOGIN_TOPIC)
    return quality.quality_summary(topic, inputs.states(spark, tables_dir))
