"""Reports over small topics whose results can be counted by hand."""

import json

import pytest

from loginpulse.operators.windows import window_stats
from loginpulse.plans import activity, dashboard
from tests.helpers import envelope_df, stats_value

# user, device, device type, address and state of made-up logins
LOGINS = [
    ("ann", "d1", "ios", "10.0.0.1", "CA"), ("bob", "d1", "ios", "10.0.0.1", "CA"), ("bob", "d1", "web", "10.0.0.1", "TX"),
    ("ann", "d2", "ios", "10.0.0.1", "CA"), ("ann", "d2", "ios", "10.0.0.2", "CA"), ("cyd", "d3", "web", "10.0.0.1", "UNK"),
    ("ann", "d4", "web", "10.0.0.2", "NY"), ("ann", "d5", "web", "10.0.0.2", "NY"), ("ann", "d6", "web", "10.0.0.2", "NY"),
    (None, "d7", "web", "10.0.0.3", "NY"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("examples")
    fields = ("user_id", "device_id", "device_type", "ip", "locale")
    logins = [json.dumps({k: v for k, v in zip(fields, row) if v is not None}) for row in LOGINS]
    envelope_df(spark, logins, topic="logins.clean").write.parquet(f"{folder}/clean_topic.parquet")
    stats = [(0, "CA", 7), (10, "CA", 7), (10, "CA", 7), (0, "TX", 8), (0, "TX", 8)]
    values = [stats_value(start, locale, 1, 1, key=key) for start, locale, key in stats]
    envelope_df(spark, values, topic="logins.stats").write.parquet(f"{folder}/stats_topic.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job, expected",
    [
        (activity.shared_devices, [("d1", 2, 3, 2)]),
        (activity.shared_ips, [("10.0.0.1", 3, 5, 3)]),
        (activity.multi_device_users, [("ann", 5, 6, 2)]),
        (activity.unique_users_by_state, [("CA", 2, 2, 4), ("NY", 1, 4, 4), ("TX", 1, 1, 1), ("UNK", 1, 1, 1)]),
        (dashboard.stats_key_collisions, [(7, 2, 3)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report(spark, tables, job, expected):
    assert sorted(map(tuple, job(spark, tables).collect())) == expected


def test_event_times_at_the_ends_of_the_range_fall_in_no_window(spark):
    times = "values (9223372036854775807L), (-9223372036854775807L), (5000000L) as v(t)"
    logins = spark.sql(f"select timestamp_micros(t) as timestamp, 'CA' as locale, 'u' as user_id, 'd' as device_id from {times}")
    assert window_stats(logins, exact=True).count() == 3
