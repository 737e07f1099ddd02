"""The dashboard's numbers over the stats topic, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginpulse.functions.keys import window_key
from loginpulse.functions.text import utf8_text
from loginpulse.functions.times import seconds_between
from loginpulse.operators import quality, rollups
from loginpulse.operators.windows import window_stats_with_check, within_tolerance
from loginpulse.plans import inputs
from loginpulse.plans.windows import login_stats_exact
from loginpulse.sources.workspace import job_folder, saved

STATS_COLUMNS = ("partition", "offset", "message_key", "window_start", "window_end", "locale", "unique_users", "distinct_devices")


def stats_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stats messages as typed window, locale and count columns."""
    return inputs.stats_records(spark, tables_dir, defaults=False).select(*STATS_COLUMNS)


def stats_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stats records with missing locale 'UNK' and missing counts 0."""
    return inputs.stats_records(spark, tables_dir).select(*STATS_COLUMNS)


def _stats(spark, tables_dir, **kw):
    return inputs.stats_records(spark, tables_dir, keep=inputs.with_broker_time(), **kw)


def visits_by_locale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits (summed unique users), devices and messages per locale text."""
    return rollups.visits_by_locale(_stats(spark, tables_dir))


def visit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline user-visits figure and the device total."""
    return rollups.visit_totals(_stats(spark, tables_dir))


def state_map_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-row map: visits and devices per state, zero where unseen."""
    states = inputs.states(spark, tables_dir)
    totals = rollups.visits_by_locale(_stats(spark, tables_dir))
    return rollups.state_map(totals, states)


def unmapped_locales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locales that are not state codes, with their visits."""
    states = inputs.states(spark, tables_dir)
    return rollups.unmapped_locales(rollups.visits_by_locale(_stats(spark, tables_dir)), states)


def running_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, running per-locale and global totals in window order.

    Several passes need the messages, so they are decoded once into a table.
    """
    rows = rollups.running_visits(saved(_stats(spark, tables_dir)))
    return rows.select("partition", "offset", "window_end", "locale", "unique_users", "locale_visits", "total_visits", "total_devices")


def latest_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent stats record, as the dashboard's latest-record panel shows it."""
    best = rollups.latest_record(_stats_with_text(spark, tables_dir))
    return best.select("partition", "offset", "window_start", "window_end", "locale", "unique_users", "distinct_devices", "value_text")


def _stats_with_text(spark, tables_dir, defaults=True):
    keep = inputs.with_broker_time(value_text=utf8_text("value"))
    return inputs.stats_records(spark, tables_dir, keep=keep, defaults=defaults)


def stats_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stats record per (window, locale): the first to arrive."""
    rows = _stats(spark, tables_dir).drop("message_key")
    first = rollups.first_arrivals(rows)
    return first.select("partition", "offset", "window_start", "window_end", "locale", "unique_users", "distinct_devices")


def visits_by_locale_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-locale visits after removing repeated stats messages."""
    return rollups.visits_by_locale(stats_dedup(spark, tables_dir))


def visits_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total visits per minute of window end, with the unmapped part."""
    return rollups.visits_timeline(_stats(spark, tables_dir), inputs.states(spark, tables_dir))


def state_window_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense per-state visits for every window step, zero-filled."""
    return rollups.state_window_series(_stats(spark, tables_dir), inputs.states(spark, tables_dir))


def stats_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Split stats messages into rows for the rollup and a quarantine table.

    Under ``out``, ``quarantine`` gets messages with missing fields or impossible
    windows, which are returned, and ``passed`` the decoded rows of the others.
    """
    rows = _stats_with_text(spark, tables_dir, defaults=False)
    passed, failed = quality.split_stats_quarantine(rows, inputs.states(spark, tables_dir))
    out = out or job_folder(spark, "stats-quarantine")
    failed.write.parquet(f"{out}/quarantine")
    passed.write.parquet(f"{out}/passed")
    return spark.read.schema(failed.schema).parquet(f"{out}/quarantine")


def _with_payload_key(spark, tables_dir):
    return inputs.stats_records(spark, tables_dir, defaults=False, payload_key=True)


def stats_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing keys carried by more than one (window, locale)."""
    rows = _with_payload_key(spark, tables_dir).where(F.col("payload_key").isNotNull())
    per_pair = rows.groupBy("payload_key", "window_start", "window_end", "locale").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_pair.groupBy("payload_key").agg(F.count(F.lit(1)).alias("pairs"), F.sum("_n").alias("messages"))
    return per_key.where(F.col("pairs") >= 2)


def stats_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stats message's key against the recomputed key and the message key."""
    rows = _with_payload_key(spark, tables_dir)
    expected = F.when(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull(),
        window_key(F.col("window_start"), F.col("window_end"), F.col("locale")),
    )
    return rows.select(
        "partition",
        "offset",
        "payload_key",
        expected.alias("expected_key"),
        (F.col("payload_key") == expected).alias("matches"),
        (F.col("message_key") == F.col("payload_key").cast("string")).alias("message_key_matches"),
    )


def stats_emission_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from window close to the stats message's arrival on the topic."""
    rows = _stats(spark, tables_dir, defaults=False).where(F.col("window_end").isNotNull())
    delay = seconds_between("broker_time", "window_end")
    return rows.select(delay.alias("d")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("d").alias("min_delay"),
        F.avg("d").alias("mean_delay"),
        F.max("d").alias("max_delay"),
        F.count_if(F.col("d") > 90).alias("over_90"),
    )


def peak_windows_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per locale, the sliding window with the most distinct users (earliest on ties)."""
    stats = login_stats_exact(spark, tables_dir)
    best = stats.groupBy("locale").agg(
        F.min(F.struct((-F.col("unique_users")).alias("neg"), "window_start", "window_end", "unique_users", "distinct_devices")).alias("_b")
    )
    return best.select("locale", "_b.window_start", "_b.window_end", "_b.unique_users", "_b.distinct_devices")


def approx_tolerance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact and approximate counts per window and locale, and whether they agree."""
    rows = inputs.clean_logins(spark, tables_dir, fields=("user_id", "locale", "device_id", "timestamp"))
    return window_stats_with_check(rows).select(
        "window_start", "window_end", "locale", "unique_users", "distinct_devices", "approx_users", "approx_devices", "within"
    )


def stats_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published stats (first arrivals) against an exact recount of the clean logins."""
    keys = ["window_start", "window_end", "locale"]
    published = stats_dedup(spark, tables_dir).where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
    published = published.select(*keys, F.col("unique_users").alias("published_users"), F.col("distinct_devices").alias("published_devices"))
    exact = login_stats_exact(spark, tables_dir).select(
        *[F.col(k).alias(f"_e_{k}") for k in keys], F.col("unique_users").alias("exact_users"), F.col("distinct_devices").alias("exact_devices")
    )
    cond = [published[k].eqNullSafe(exact[f"_e_{k}"]) for k in keys]
    both = published.join(exact, cond, "full_outer")
    status = (
        F.when(F.col("window_start").isNotNull() & F.col("_e_window_start").isNotNull(), "both")
        .when(F.col("window_start").isNotNull(), "published_only")
        .otherwise("exact_only")
    )
    within = F.when(
        status == "both",
        within_tolerance("published_users", "exact_users") & within_tolerance("published_devices", "exact_devices"),
    )
    return both.select(
        *[F.coalesce(F.col(k), F.col(f"_e_{k}")).alias(k) for k in keys],
        "published_users",
        "published_devices",
        "exact_users",
        "exact_devices",
        status.alias("status"),
        within.alias("within"),
    )
