"""Streaming jobs run to completion over a folder of topic tables.

Each function starts the job on the topic tables in ``tables_dir`` (read as
file streams) with a fresh checkpoint and output folder under the session's
shared checkpoint root, drains all available input (``availableNow``) and
returns a batch read of what the job published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginpulse.operators import topics as topic_ops
from loginpulse.operators.records import envelope_decode, stats_decode
from loginpulse.plans import inputs
from loginpulse.plans.dashboard import latest_record
from loginpulse.sources.landing import land_by_arrival, land_topic, midpoint_offsets
from loginpulse.sources.topics import TopicSink, TopicSource
from loginpulse.sources.workspace import job_folder
from loginpulse.streaming import jobs
from loginpulse.streaming.daily import DailyTables, start_daily_login_rollup
from loginpulse.streaming.jobs import DashboardTables, Trigger
from loginpulse.streaming.owners import OwnerTables, start_device_owners
from loginpulse.streaming.snapshots import read_snapshot


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _run_with_a_stop(*starts) -> None:
    """Start jobs side by side, stop each once a micro-batch has committed, and let second starts read the rest.

    The next micro-batch would come an hour later, so the stop interrupts none.
    """
    queries = []
    try:
        for start in starts:
            queries.append(start(Trigger(available_now=False, processing_time="1 hour")))
        for first in queries:
            while first.isActive and not first.recentProgress:
                first.awaitTermination(0.2)
    finally:
        for first in queries:
            first.stop()
    for first in queries:
        if first.exception() is not None:
            raise RuntimeError(f"streaming query failed: {first.exception()}")
    queries = []
    try:
        for start in starts:
            queries.append(start(Trigger()))
        for second in queries:
            _run(second)
    finally:
        for second in queries:
            second.stop()


def _by_arrival(spark: SparkSession, tables_dir: str, name: str, work: str, batches: int = 3) -> TopicSource:
    """A topic table as a stream of several micro-batches in order of arrival."""
    files = land_by_arrival(inputs.topic(spark, tables_dir, name), f"{work}/landed", batches)
    return TopicSource.from_folder(f"{work}/landed", max_files_per_trigger=files)


def published_stats(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Stats rows a stats job published, decoded back from their JSON values."""
    rows = stats_decode(sink.read(spark), keep={}, payload_key=True)
    return rows.select(
        "window_start", "window_end", "locale", "unique_users", "distinct_devices", F.col("payload_key").alias("key")
    )


def clean_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job over the raw login topic; returns the published ``key``, ``value``."""
    work = job_folder(spark, "clean-logins")
    sink = TopicSink(folder=f"{work}/clean", topic="logins.clean")
    source = TopicSource.from_table(tables_dir, inputs.LOGIN_TOPIC)
    _run(jobs.start_clean_logins(spark, source, sink, f"{work}/checkpoint"))
    return envelope_decode(sink.read(spark))


def clean_logins_restart(spark: SparkSession, tables_dir: str, batch_size: int = 10_000) -> DataFrame:
    """Stop the cleaning job after a committed micro-batch, restart it on the same checkpoint.

    The raw topic is landed as files of at most ``batch_size`` messages and
    read one file per micro-batch.  The first run is stopped as soon as a
    batch has committed; the second drains the rest.  The folder sink's
    metadata log guarantees every message is published exactly once.

    Such a micro-batch is one task, so a long topic is shared among as many
    instances of the job as the cluster has cores.  Each has its own
    checkpoint and its own folder in the sink's, and is stopped and restarted.
    """
    work = job_folder(spark, "clean-logins-restart")
    topic = inputs.topic(spark, tables_dir, inputs.LOGIN_TOPIC)
    shares = land_topic(topic, f"{work}/landed", batch_size, max_shares=spark.sparkContext.defaultParallelism)
    sinks = [TopicSink(folder=f"{work}/clean/{i}", topic="logins.clean") for i in range(len(shares))]

    def instance(i: int):
        source = TopicSource.from_folder(shares[i], max_files_per_trigger=1)
        return lambda trigger: jobs.start_clean_logins(spark, source, sinks[i], f"{work}/checkpoints/{i}", trigger=trigger)

    _run_with_a_stop(*map(instance, range(len(shares))))
    return envelope_decode(reduce(DataFrame.unionByName, [sink.read(spark) for sink in sinks]))


def clean_login_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean logins landed as Parquet partitioned by event date and hour."""
    work = job_folder(spark, "clean-login-archive")
    folder = f"{work}/archive"
    source = TopicSource.from_table(tables_dir, inputs.CLEAN_TOPIC)
    _run(jobs.start_clean_login_archive(spark, source, folder, f"{work}/checkpoint"))
    return jobs.read_archive(spark, folder)


def login_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats job over the clean topic; returns the closed windows it published."""
    work = job_folder(spark, "login-stats")
    sink = TopicSink(folder=f"{work}/stats", topic="logins.stats")
    source = TopicSource.from_table(tables_dir, inputs.CLEAN_TOPIC)
    _run(jobs.start_login_stats(spark, source, sink, f"{work}/checkpoint"))
    return published_stats(spark, sink)


def dashboard_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard rollup over the stats topic; returns the map and unmapped rows."""
    work = job_folder(spark, "dashboard-feed")
    tables = DashboardTables(f"{work}/tables")
    source = TopicSource.from_table(tables_dir, inputs.STATS_TOPIC)
    states = inputs.states(spark, tables_dir)
    _run(jobs.start_dashboard_feed(spark, source, states, tables, f"{work}/checkpoint"))
    return tables.feed(spark)


def end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, stats and dashboard stages chained through durable folders.

    Each stage is its own streaming query with its own checkpoint, reading
    what the previous stage published.
    """
    work = job_folder(spark, "end-to-end")
    clean = TopicSink(folder=f"{work}/clean", topic="logins.clean")
    stats = TopicSink(folder=f"{work}/stats", topic="logins.stats")
    tables = DashboardTables(f"{work}/tables")
    raw = TopicSource.from_table(tables_dir, inputs.LOGIN_TOPIC)
    _run(jobs.start_clean_logins(spark, raw, clean, f"{work}/checkpoints/clean"))
    _run(jobs.start_login_stats(spark, TopicSource.from_sink(clean), stats, f"{work}/checkpoints/stats"))
    states = inputs.states(spark, tables_dir)
    _run(jobs.start_dashboard_feed(spark, TopicSource.from_sink(stats), states, tables, f"{work}/checkpoints/dashboard"))
    return tables.feed(spark)


def state_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-locale totals table upserted per micro-batch; returns its final snapshot."""
    work = job_folder(spark, "state-totals")
    table = f"{work}/table"
    source = TopicSource.from_table(tables_dir, inputs.STATS_TOPIC)
    _run(jobs.start_state_totals_upsert(spark, source, table, f"{work}/checkpoint"))
    snapshot = read_snapshot(spark, table)
    if snapshot is None:
        return spark.createDataFrame(
            [], "locale STRING, visits BIGINT, devices BIGINT, messages BIGINT, last_window_end TIMESTAMP"
        )
    return snapshot.select("locale", "visits", "devices", "messages", "last_window_end")


def visits_from_offsets(spark: SparkSession, tables_dir: str, starting_offsets: dict[int, int] | None = None) -> DataFrame:
    """Per-locale visits rebuilt from starting offsets, as after a wiped checkpoint.

    Without ``starting_offsets`` the job starts from the middle of each
    partition's retained range, the drill used to check a partial replay.
    """
    stats_topic = inputs.topic(spark, tables_dir, inputs.STATS_TOPIC)
    if starting_offsets is None:
        starting_offsets = midpoint_offsets(topic_ops.partition_offsets(stats_topic))
    work = job_folder(spark, "visits-from-offsets")
    table = f"{work}/table"
    source = TopicSource.from_table(tables_dir, inputs.STATS_TOPIC)
    query = jobs.start_visits_from_offsets(spark, source, starting_offsets, table, f"{work}/offsets_read", f"{work}/checkpoint")
    _run(query)
    snapshot = read_snapshot(spark, table)
    if snapshot is None:
        return spark.createDataFrame([], "locale STRING, visits BIGINT, devices BIGINT, messages BIGINT")
    return snapshot.select("locale", "visits", "devices", "messages")


def stats_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arrival dedup of the stats topic run as a stream; returns the final table."""
    work = job_folder(spark, "stats-dedup")
    table = f"{work}/table"
    source = TopicSource.from_table(tables_dir, inputs.STATS_TOPIC)
    _run(jobs.start_stats_dedup(spark, source, table, f"{work}/checkpoint"))
    snapshot = read_snapshot(spark, table)
    columns = ["partition", "offset", "window_start", "window_end", "locale", "unique_users", "distinct_devices"]
    if snapshot is None:
        return spark.createDataFrame(
            [], "partition INT, offset BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, locale STRING, unique_users BIGINT, distinct_devices BIGINT"
        )
    return snapshot.select(*columns)


def bounded_login_stats(spark: SparkSession, tables_dir: str, ahead: str = "30 seconds", behind: str = "1 day") -> DataFrame:
    """The stats job without logins whose event time is implausible against their arrival.

    One such login from the far future would otherwise close all windows.  The
    topic comes in order of arrival, and the job is stopped and restarted once.
    """
    work = job_folder(spark, "bounded-login-stats")
    sink = TopicSink(folder=f"{work}/stats", topic="logins.stats")
    source = _by_arrival(spark, tables_dir, inputs.CLEAN_TOPIC, work)
    _run_with_a_stop(lambda trigger: jobs.start_login_stats(
        spark, source, sink, f"{work}/checkpoint", max_ahead=ahead, max_behind=behind, trigger=trigger
    ))
    return published_stats(spark, sink)


def daily_login_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins, users and devices per event date and locale, corrected as late logins arrive."""
    work = job_folder(spark, "daily-login-rollup")
    tables = DailyTables(f"{work}/tables")
    source = _by_arrival(spark, tables_dir, inputs.CLEAN_HISTORY, work)
    _run(start_daily_login_rollup(spark, source, tables, f"{work}/checkpoint"))
    return tables.counts.read(spark)


def device_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which user had each device from when until when, corrected as late logins arrive."""
    work = job_folder(spark, "device-owners")
    tables = OwnerTables(f"{work}/tables")
    source = _by_arrival(spark, tables_dir, inputs.CLEAN_HISTORY, work)
    _run(start_device_owners(spark, source, tables, f"{work}/checkpoint"))
    return tables.stays.read(spark).drop("bucket")


def dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's totals after a stop and restart of its stream: one row."""
    work = job_folder(spark, "dashboard-totals")
    tables = DashboardTables(f"{work}/tables")
    source = _by_arrival(spark, tables_dir, inputs.STATS_TOPIC, work)
    states = inputs.states(spark, tables_dir)
    _run_with_a_stop(lambda trigger: jobs.start_dashboard_feed(spark, source, states, tables, f"{work}/checkpoint", trigger=trigger))
    totals = tables.read(spark, "totals")
    return totals.select(F.col("total_visits").alias("visits"), F.col("total_devices").alias("devices"), "messages")


def dashboard_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record that the dashboard's stream keeps, and whether a batch run finds the same."""
    work = job_folder(spark, "dashboard-latest")
    tables = DashboardTables(f"{work}/tables")
    source = _by_arrival(spark, tables_dir, inputs.STATS_TOPIC, work)
    _run(jobs.start_dashboard_feed(spark, source, inputs.states(spark, tables_dir), tables, f"{work}/checkpoint"))
    kept = tables.read(spark, "latest")
    again = latest_record(spark, tables_dir).withColumn("_found", F.lit(True)).alias("again")
    same = [F.col(f"kept.{column}").eqNullSafe(F.col(f"again.{column}")) for column in kept.columns]
    return kept.alias("kept").join(again, same, "left").select("kept.*", F.coalesce("_found", F.lit(False)).alias("matches"))
