"""User, device and locale reports over the clean login topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginpulse.operators import activity, topics
from loginpulse.plans import inputs


def _logins(spark, tables_dir, fields, keep=None):
    return inputs.clean_logins(spark, tables_dir, fields=fields, keep=keep)


def unique_users_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users and devices and logins per locale text."""
    rows = _logins(spark, tables_dir, ("user_id", "locale", "device_id"))
    return activity.distinct_by(rows, "locale").select("locale", "users", "devices", "logins")


def unique_users_by_state_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`unique_users_by_state` with HyperLogLog++ estimates (5 % RSD)."""
    rows = _logins(spark, tables_dir, ("user_id", "locale", "device_id"))
    return activity.distinct_by(rows, "locale", approx=True).select("locale", "users", "devices", "logins")


def global_unique_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users and devices over the whole clean topic."""
    return activity.global_distinct_approx(_logins(spark, tables_dir, ("user_id", "device_id")))


def device_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins, users and login share per (locale, cleaned device type)."""
    return activity.device_type_mix(_logins(spark, tables_dir, ("user_id", "locale", "device_type")))


def app_version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins, users and share of all users per app version."""
    return activity.app_version_adoption(_logins(spark, tables_dir, ("user_id", "app_version")))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active users with their device and locale spread."""
    return activity.top_users(_logins(spark, tables_dir, ("user_id", "locale", "device_id", "timestamp")))


def multi_device_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users on five or more distinct devices: shared or scripted accounts."""
    rows = _logins(spark, tables_dir, ("user_id", "locale", "device_id"))
    return activity.users_with_many_devices(rows).select("user_id", "devices", "logins", "locales")


def shared_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IP addresses used by three or more distinct users."""
    rows = _logins(spark, tables_dir, ("user_id", "ip", "device_id"))
    return activity.shared_values(rows, "ip", 3, {"devices": "device_id"}).select("ip", "users", "logins", "devices")


def shared_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices used by two or more distinct users."""
    rows = _logins(spark, tables_dir, ("user_id", "device_type", "device_id"))
    out = activity.shared_values(rows, "device_id", 2, {"device_types": "device_type"})
    return out.select("device_id", "users", "logins", "device_types")


def new_users_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-time users per event-time minute and locale of their first login."""
    return activity.new_users_per_minute(_logins(spark, tables_dir, ("user_id", "locale", "timestamp")))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: logins, time range, devices, locales, versions and last locale."""
    rows = _logins(spark, tables_dir, ("user_id", "app_version", "locale", "device_id", "timestamp"))
    return activity.user_activity(rows).select(
        "user_id", "logins", "timed_logins", "first_time", "last_time", "devices", "locales", "versions", "last_locale"
    )


def tumbling_login_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins, users and devices per locale and event-time minute."""
    return activity.tumbling_counts(_logins(spark, tables_dir, ("user_id", "locale", "device_id", "timestamp")))


def unk_locale_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time minute, the share of logins with no state locale."""
    rows = _logins(spark, tables_dir, ("locale", "timestamp"))
    return activity.unmapped_rate(rows, inputs.states(spark, tables_dir))


def late_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean logins that arrived behind the one-minute watermark, in arrival order."""
    rows = _logins(spark, tables_dir, ("locale", "timestamp"), keep=inputs.with_broker_time())
    return activity.late_arrivals(rows)


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 arrival lag per locale."""
    rows = _logins(spark, tables_dir, ("locale", "timestamp"), keep=inputs.with_broker_time())
    return topics.arrival_lag_quantiles(rows)
