import random
from collections import defaultdict

from pyspark.sql import functions as F

from loginpulse.operators.windows import assign_windows, flatten_windows, window_stats, window_stats_with_check


def _logins(spark, rows):
    return spark.createDataFrame(rows, "user_id string, device_id string, locale string, t long").select(
        "user_id", "device_id", "locale", F.timestamp_seconds("t").alias("timestamp")
    )


def _brute_force(rows, length=30, slide=10):
    users, devices = defaultdict(set), defaultdict(set)
    for u, d, loc, t in rows:
        if t is None:
            continue
        start = t - t % slide
        while start + length > t:
            key = (start, loc)
            users[key]
            devices[key]
            if u is not None:
                users[key].add(u)
            if d is not None:
                devices[key].add(d)
            start -= slide
    return {k: (len(users[k]), len(devices[k])) for k in users}


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append(
            (
                rnd.choice([None, "u1", "u2", "u3", "u4", "u5", "u6"]),
                rnd.choice([None, "d1", "d2", "d3"]),
                rnd.choice([None, "CA", "ca", " TX", "", "UNK"]),
                rnd.choice([None, rnd.randint(-200, 200), rnd.randint(1704067000, 1704067400)]),
            )
        )
    return rows


def test_exact_window_stats_match_brute_force(spark):
    rows = _random_rows(1)
    stats = flatten_windows(window_stats(_logins(spark, rows), exact=True))
    got = {
        (r.s, r.locale): (r.unique_users, r.distinct_devices)
        for r in stats.select((F.unix_micros("window_start") / 1_000_000).cast("long").alias("s"), "locale", "unique_users", "distinct_devices").collect()
    }
    assert got == _brute_force(rows)


def test_assign_windows_matches_spark_window(spark):
    rows = _random_rows(2)
    df = _logins(spark, rows)
    for length, slide in (("30 seconds", "10 seconds"), ("60 seconds", "60 seconds"), ("25 seconds", "10 seconds")):
        ours = assign_windows(df, "timestamp", length, slide).select("user_id", "locale", "window")
        theirs = df.where("timestamp is not null").select("user_id", "locale", F.window("timestamp", length, slide).alias("window"))
        assert ours.exceptAll(theirs).count() == 0 and theirs.exceptAll(ours).count() == 0


def test_approximate_counts_within_tolerance_and_same_groups(spark):
    rnd = random.Random(3)
    rows = [(f"u{rnd.randint(1, 3000)}", f"d{rnd.randint(1, 4000)}", rnd.choice(["CA", "TX"]), 1000 + rnd.randint(0, 59)) for _ in range(20000)]
    checked = window_stats_with_check(_logins(spark, rows)).collect()
    assert checked and all(r.within for r in checked)
    approx = flatten_windows(window_stats(_logins(spark, rows))).select("window_start", "locale", "key")
    exact = flatten_windows(window_stats(_logins(spark, rows), exact=True)).select("window_start", "locale", "key")
    assert approx.exceptAll(exact).count() == 0 and exact.exceptAll(approx).count() == 0


def test_all_null_users_count_zero(spark):
    stats = window_stats(_logins(spark, [(None, None, "CA", 5), (None, None, None, 5)]), exact=False).collect()
    assert len(stats) == 6
    assert all(r.unique_users == 0 and r.distinct_devices == 0 for r in stats)


def test_exact_counts_are_refused_with_a_watermark(spark):
    import pytest

    with pytest.raises(ValueError, match="batch"):
        window_stats(_logins(spark, [("u", "d", "CA", 5)]), exact=True, watermark="1 minute")
