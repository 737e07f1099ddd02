"""The three streaming stages and their variants.

clean:     raw login topic -> decode -> clean -> JSON -> clean topic (stateless)
stats:     clean topic -> decode -> watermark -> sliding windows -> distinct
           counts -> key -> JSON -> stats topic (append mode, checkpointed state)
dashboard: stats topic -> defaults -> per-locale totals (complete mode) ->
           map, unmapped, totals and latest-record tables per micro-batch
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loginpulse.functions.text import utf8_text
from loginpulse.functions.times import utc_date, utc_hour
from loginpulse.operators import rollups
from loginpulse.operators.cleaning import clean_records
from loginpulse.operators.records import (
    check_payload_schema,
    clean_login_decode,
    json_encode,
    raw_login_decode,
    stats_decode,
    stats_defaults,
)
from loginpulse.operators.windows import RSD, SLIDE, WATERMARK, WINDOW, near_arrival, window_stats
from loginpulse.schemas import CLEAN_LOGIN_FILE, RAW_LOGIN_FILE, load_schema
from loginpulse.sources.topics import TopicSink, TopicSource
from loginpulse.streaming.snapshots import read_snapshot, upsert_snapshot, write_snapshot


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: ``available_now`` drains what is there and stops;
    otherwise ``processing_time`` (e.g. '10 seconds') or as fast as possible."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


def _message_columns(df: DataFrame) -> dict:
    """Identity and broker time of a message, or nulls where the source has none."""

    def pick(name, dtype):
        return F.col(name) if name in df.columns else F.lit(None).cast(dtype)

    return {"broker_time": pick("timestamp", "timestamp"), "partition": pick("partition", "int"), "offset": pick("offset", "long")}


def cleaned_stream(raw: DataFrame, schema_location: str = RAW_LOGIN_FILE) -> DataFrame:
    """Raw login envelopes to publishable clean rows (``key``, ``value``)."""
    schema = load_schema(schema_location)
    check_payload_schema(schema)
    decoded = raw_login_decode(raw, keep={}, schema=schema)
    return json_encode(clean_records(decoded))


def start_clean_logins(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSink,
    checkpoint: str,
    *,
    schema_location: str = RAW_LOGIN_FILE,
    trigger: Trigger = Trigger(),
    name: str | None = None,
) -> StreamingQuery:
    """The cleaning job: one clean JSON message per raw message, append mode.

    Stateless: the plan is scan, projection, write, with no shuffle.  The
    checkpoint records the offsets (or files) of each micro-batch, so a restart
    resumes where the last committed batch ended; a folder sink commits each
    batch's files exactly once, a Kafka sink at least once.
    """
    out = sink.publishable(cleaned_stream(source.read_stream(spark), schema_location))
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(sink.attach(writer)).start()


def stats_stream(
    clean: DataFrame,
    *,
    schema_location: str = CLEAN_LOGIN_FILE,
    window: str = WINDOW,
    slide: str = SLIDE,
    watermark: str = WATERMARK,
    rsd: float = RSD,
    max_ahead: str | None = None,
    max_behind: str | None = None,
) -> DataFrame:
    """Clean login envelopes to publishable window statistics rows.

    ``max_ahead`` and ``max_behind`` leave out logins whose event time lies
    further after or before their arrival.  They apply before the watermark,
    which one login from the far future would otherwise move past all others.
    """
    schema = load_schema(schema_location)
    fields = ("user_id", "locale", "device_id", "timestamp")
    if max_ahead or max_behind:
        decoded = clean_login_decode(clean, keep={"arrival": F.col("timestamp")}, schema=schema, fields=fields)
        decoded = decoded.withColumn("timestamp", near_arrival(F.col("timestamp"), F.col("arrival"), max_ahead, max_behind))
    else:
        decoded = clean_login_decode(clean, keep={}, schema=schema, fields=fields)
    stats = window_stats(decoded, window=window, slide=slide, watermark=watermark, rsd=rsd)
    return json_encode(stats.select("window", "locale", "unique_users", "distinct_devices", "key"))


def start_login_stats(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSink,
    checkpoint: str,
    *,
    schema_location: str = CLEAN_LOGIN_FILE,
    window: str = WINDOW,
    slide: str = SLIDE,
    watermark: str = WATERMARK,
    rsd: float = RSD,
    max_ahead: str | None = None,
    max_behind: str | None = None,
    trigger: Trigger = Trigger(),
    name: str | None = None,
) -> StreamingQuery:
    """The stats job: approximate distinct users and devices per closed window.

    Open windows live in the checkpointed state store, partitioned by
    (window, locale); a group is emitted once, in append mode, when the
    watermark (largest event time minus ``watermark``) passes its window end,
    and rows behind the watermark are dropped.  The number of state partitions
    is fixed by ``spark.sql.shuffle.partitions`` at the first start.

    Set ``max_ahead`` (and ``max_behind``) in live use: see :func:`stats_stream`.
    """
    out = stats_stream(
        source.read_stream(spark), schema_location=schema_location, window=window, slide=slide, watermark=watermark,
        rsd=rsd, max_ahead=max_ahead, max_behind=max_behind,
    )
    out = sink.publishable(out)
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(sink.attach(writer)).start()


def locale_rollup_stream(stats_topic: DataFrame) -> DataFrame:
    """Stats envelopes to per-locale totals plus each locale's latest record."""
    decoded = stats_decode(stats_topic, keep={**_message_columns(stats_topic), "value_text": utf8_text("value")})
    rows = stats_defaults(decoded)
    latest = F.struct(
        "window_end", "locale", "broker_time", "partition", "offset", "window_start", "unique_users", "distinct_devices", "value_text"
    )
    return rows.groupBy("locale").agg(
        F.sum("unique_users").alias("visits"),
        F.sum("distinct_devices").alias("devices"),
        F.count(F.lit(1)).alias("messages"),
        F.max(latest).alias("latest"),
    )


@dataclass(frozen=True)
class DashboardTables:
    """Folders of the dashboard's tables, each kept as numbered snapshots.

    Every micro-batch writes a new version of each table; readers take the
    newest complete version (:meth:`read`), so they never see a table half
    rewritten, and a replayed batch rewrites the same version.
    """

    root: str

    @property
    def map(self) -> str:
        return f"{self.root}/state_map"

    @property
    def unmapped(self) -> str:
        return f"{self.root}/unmapped"

    @property
    def totals(self) -> str:
        return f"{self.root}/totals"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The newest version of ``table`` (``map``, ``unmapped``, ``totals`` or ``latest``)."""
        snapshot = read_snapshot(spark, getattr(self, table))
        if snapshot is None:
            raise FileNotFoundError(f"no {table} table written under {self.root} yet")
        return snapshot

    def feed(self, spark: SparkSession) -> DataFrame:
        """Map and unmapped rows as one table: ``locale``, ``mapped``, ``visits``, ``devices``."""
        mapped = self.read(spark, "map").select("locale", F.lit(True).alias("mapped"), "visits", "devices")
        other = self.read(spark, "unmapped").select("locale", F.lit(False).alias("mapped"), "visits", "devices")
        return mapped.unionByName(other)


def write_dashboard(totals: DataFrame, states: DataFrame, tables: DashboardTables, epoch_id: int) -> None:
    """Write version ``epoch_id`` of the four dashboard tables from complete per-locale totals."""
    totals = totals.persist()
    try:
        write_snapshot(rollups.state_map(totals, states), tables.map, epoch_id)
        write_snapshot(rollups.unmapped_locales(totals, states).drop("latest"), tables.unmapped, epoch_id)
        sums = totals.agg(
            F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("total_visits"),
            F.coalesce(F.sum("devices"), F.lit(0)).cast("long").alias("total_devices"),
            F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("messages"),
        )
        write_snapshot(sums, tables.totals, epoch_id)
        best = totals.agg(F.max("latest").alias("_b")).where(F.col("_b").isNotNull()).select("_b.*")
        columns = ["partition", "offset", "window_start", "window_end", "locale", "unique_users", "distinct_devices", "value_text"]
        write_snapshot(best.select(*columns), tables.latest, epoch_id)
    finally:
        totals.unpersist()


def start_dashboard_feed(
    spark: SparkSession,
    source: TopicSource,
    states: DataFrame,
    tables: DashboardTables,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
    name: str | None = None,
) -> StreamingQuery:
    """The dashboard rollup: follow stats messages, keep the map tables current.

    Every message counts, repeats included; unknown locales never stop the
    job, they go to the unmapped table.  Totals live in checkpointed state
    (complete mode, one row per locale text), so they survive a restart, and
    each micro-batch writes a whole new version of every table, so a replayed
    batch leaves them unchanged and readers always see whole tables.
    """
    totals = locale_rollup_stream(source.read_stream(spark))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_dashboard(batch, states, tables, epoch_id)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def start_state_totals_upsert(
    spark: SparkSession,
    source: TopicSource,
    table: str,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Keep per-locale totals as a table upserted after every micro-batch.

    The stream aggregates in update mode, so each micro-batch yields the
    current absolute totals of the locales it touched; those rows replace
    the stored rows by locale.  Replaying a batch replaces them with the same
    values.
    """
    rows = stats_defaults(stats_decode(source.read_stream(spark), keep={}))
    totals = rows.groupBy("locale").agg(
        F.sum("unique_users").alias("visits"),
        F.sum("distinct_devices").alias("devices"),
        F.count(F.lit(1)).alias("messages"),
        F.max("window_end").alias("last_window_end"),
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_snapshot(batch, epoch_id, table, key="locale")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return trigger.apply(writer).start()


def start_visits_from_offsets(
    spark: SparkSession,
    source: TopicSource,
    starting_offsets: dict[int, int],
    table: str,
    offsets_log: str,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Rebuild per-locale visit totals from given starting offsets per partition.

    For a Kafka source pass the offsets to the source itself
    (``kafka_source_options(starting_offsets=...)``); for a folder source
    messages before their partition's start are filtered out, and a partition
    without a start, such as one added later, is read as a whole.  Each
    micro-batch adds its per-locale sums to the totals table and records the
    offset range it read per partition in ``offsets_log``; both are written
    as snapshots keyed by batch, so replays do not double count.
    """
    raw = source.read_stream(spark)
    if starting_offsets and not source.kafka:
        starts = F.create_map(*[x for p, o in sorted(starting_offsets.items()) for x in (F.lit(int(p)), F.lit(int(o)))])
        raw = raw.where(F.col("offset") >= F.coalesce(F.element_at(starts, F.col("partition")), F.lit(0)))
    rows = stats_defaults(stats_decode(raw, keep={"partition": F.col("partition"), "offset": F.col("offset")}))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            sums = rollups.visits_by_locale(batch)
            upsert_snapshot(sums, epoch_id, table, key="locale", add=("visits", "devices", "messages"))
            read = batch.groupBy("partition").agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset"))
            write_snapshot(read.withColumn("batch", F.lit(int(epoch_id))), offsets_log, epoch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return trigger.apply(writer).start()


ARCHIVE_COLUMNS = (
    "partition", "offset", "key", "user_id", "app_version", "device_type", "ip", "locale", "device_id", "timestamp", "event_date", "event_hour",
)
ARCHIVE_SCHEMA = (
    "partition INT, offset BIGINT, key STRING, user_id STRING, app_version STRING, device_type STRING, ip STRING, "
    "locale STRING, device_id STRING, timestamp TIMESTAMP, event_date DATE, event_hour INT"
)


def start_clean_login_archive(
    spark: SparkSession,
    source: TopicSource,
    folder: str,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Land clean logins as typed Parquet partitioned by UTC event date and hour.

    Spark's file sink logs each committed micro-batch, so the folder holds
    every message exactly once across stops and restarts (read it with
    :func:`read_archive`, which honours that log).
    """
    rows = clean_login_decode(source.read_stream(spark))
    rows = rows.withColumns({"event_date": utc_date("timestamp"), "event_hour": utc_hour("timestamp")})
    writer = (
        rows.select(*ARCHIVE_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("event_date", "event_hour")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return trigger.apply(writer).start()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(folder).select(*ARCHIVE_COLUMNS)


def start_stats_dedup(
    spark: SparkSession,
    source: TopicSource,
    table: str,
    checkpoint: str,
    *,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Keep the first-arriving stats record per (window, locale) as a table.

    Each micro-batch reduces its rows to first arrivals, merges them with
    the previous snapshot (the earlier arrival wins) and writes a new
    snapshot, so the final table is the same whatever the batch boundaries and
    a replayed batch changes nothing.  The table is bounded by windows x
    locales, like the stats topic itself.
    """
    keep = {"partition": F.col("partition"), "offset": F.col("offset"), "broker_time": F.col("timestamp")}
    rows = stats_defaults(stats_decode(source.read_stream(spark), keep=keep)).drop("message_key")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        firsts = rollups.first_arrivals(batch)
        prev = read_snapshot(spark, table, before=epoch_id, schema=firsts.schema)
        merged = firsts if prev is None else rollups.first_arrivals(prev.unionByName(firsts)).select(*firsts.columns)
        write_snapshot(merged, table, epoch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return trigger.apply(writer).start()
