"""Shared readers for the plans: topics and the state dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginpulse.operators.records import clean_login_decode, raw_login_decode, stats_decode, stats_defaults
from loginpulse.sources.tables import read_table

LOGIN_TOPIC = "login_topic"
CLEAN_TOPIC = "clean_topic"
CLEAN_HISTORY = "clean_history"
STATS_TOPIC = "stats_topic"
STATES = "us_states"
TOPICS = (LOGIN_TOPIC, CLEAN_TOPIC, STATS_TOPIC)


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic dump."""
    return read_table(spark, tables_dir, name)


def all_topics(spark: SparkSession, tables_dir: str, names: Sequence[str] = TOPICS) -> DataFrame:
    """The topic dumps, by default all three, as one envelope DataFrame."""
    frames = [topic(spark, tables_dir, name) for name in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-row state dimension: ``locale``, ``state_name``."""
    return read_table(spark, tables_dir, STATES)


def raw_logins(spark, tables_dir, **kw) -> DataFrame:
    return raw_login_decode(topic(spark, tables_dir, LOGIN_TOPIC), **kw)


def clean_logins(spark, tables_dir, **kw) -> DataFrame:
    return clean_login_decode(topic(spark, tables_dir, CLEAN_TOPIC), **kw)


def history_logins(spark, tables_dir, **kw) -> DataFrame:
    return clean_login_decode(topic(spark, tables_dir, CLEAN_HISTORY), **kw)


def stats_records(spark, tables_dir, *, defaults: bool = True, **kw) -> DataFrame:
    rows = stats_decode(topic(spark, tables_dir, STATS_TOPIC), **kw)
    return stats_defaults(rows) if defaults else rows


def with_arrival():
    """``keep`` mapping: message id plus the broker timestamp as ``arrival``."""
    return {"partition": F.col("partition"), "offset": F.col("offset"), "arrival": F.col("timestamp")}


def with_broker_time(**extra):
    """``keep`` mapping: message id plus the broker timestamp as ``broker_time``."""
    keep = {"partition": F.col("partition"), "offset": F.col("offset"), "broker_time": F.col("timestamp")}
    keep.update(extra)
    return keep
