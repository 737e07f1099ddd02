"""Results stay whole and exact when one key holds a third of all rows."""

import random

from pyspark.sql import functions as F
from loginpulse.operators.running import SLICE, ordered_slices, running_aggregate
from loginpulse.operators.windows import flatten_windows, window_stats


def test_hot_window_and_locale(spark):
    rnd = random.Random(11)
    hot = [(f"u{rnd.randint(1, 500)}", f"d{rnd.randint(1, 700)}", "CA", 1000 + rnd.randint(0, 9)) for _ in range(6000)]
    rest = [(f"u{rnd.randint(1, 5000)}", f"d{rnd.randint(1, 5000)}", rnd.choice(["TX", "NY", None]), rnd.randint(0, 5000)) for _ in range(12000)]
    rows = hot + rest
    df = spark.createDataFrame(rows, "user_id string, device_id string, locale string, t long").select(
        "user_id", "device_id", "locale", F.timestamp_seconds("t").alias("timestamp")
    )
    stats = flatten_windows(window_stats(df.repartition(8), exact=True))
    got = {(int(r.window_start.timestamp()), r.locale): (r.unique_users, r.distinct_devices) for r in stats.collect()}
    users, devices = {}, {}
    for u, d, loc, t in rows:
        start = t - t % 10
        for s in (start, start - 10, start - 20):
            users.setdefault((s, loc), set()).add(u)
            devices.setdefault((s, loc), set()).add(d)
    assert got == {k: (len(users[k]), len(devices[k])) for k in users}


def test_running_total_with_a_hot_leading_key(spark):
    rnd = random.Random(5)
    rows = [(0 if i % 3 == 0 else rnd.randint(1, 1000), i, rnd.randint(1, 9)) for i in range(9000)]
    df = spark.createDataFrame(rows, "k long, tie long, v long").repartition(8)
    order = ("k", "tie")
    got = running_aggregate(ordered_slices(df, *order, slices=16), order, {"s": ("v", "sum")})
    result = {r.tie: r.s for r in got.collect()}
    total, expected = 0, {}
    for k, tie, v in sorted(rows):
        total += v
        expected[tie] = total
    assert result == expected


def test_hot_leading_value_is_split_over_slices(spark):
    rows = [(0 if i % 3 else i, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k long, tie long")
    slices = ordered_slices(df, "k", "tie", slices=12)
    assert slices.where("k = 0").select(SLICE).distinct().count() >= 4
    sizes = [r["count"] for r in slices.groupBy(SLICE).count().collect()]
    assert max(sizes) < 2 * len(rows) / 12
