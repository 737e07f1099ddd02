"""Distinct users and devices per event-time window and locale.

Windows are epoch-aligned ``[start, start + length)`` intervals every
``slide``; with the defaults (30 s every 10 s) each login falls in three.
Groups are (window, locale) with the locale compared as exact text; a null
locale is its own group and rows without event time join no window.

Counting is approximate (HyperLogLog++, fixed-size mergeable sketches) or
exact.  Both aggregate partially on every task before the shuffle on
(window, locale), so a hot locale is pre-reduced map-side; exact counting
first de-duplicates (window, locale, value) so one hot group is spread over
many reducers by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginpulse.functions.keys import window_key
from loginpulse.functions.times import MAX_EPOCH_SECONDS, MICROS_PER_SECOND, seconds_between

WINDOW = "30 seconds"
SLIDE = "10 seconds"
WATERMARK = "1 minute"
#: Relative standard deviation of the approximate counts (Spark's default).
RSD = 0.05


def _seconds(duration: str) -> int:
    """Whole seconds of a duration such as '30 seconds', '1 minute' or '2 hours'."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    if unit not in scale:
        raise ValueError(f"unsupported duration unit in {duration!r}")
    return int(amount) * scale[unit]


def windowable(time: Column, window: str, slide: str) -> Column:
    """An event time, or null if one of its windows would end beyond the range of timestamps."""
    margin = _seconds(window) + _seconds(slide)
    return F.when(F.abs(F.unix_micros(time).cast("double")) < (MAX_EPOCH_SECONDS - margin) * 1e6, time)


def near_arrival(time: Column, arrival: Column, ahead: str | None, behind: str | None) -> Column:
    """An event time, or null if it lies further from the arrival than allowed.

    Without an arrival time nothing is held against the event.  Null limits
    allow everything.
    """
    lead = seconds_between(time, arrival)
    far = F.lit(False)
    if ahead:
        far = far | (lead > _seconds(ahead))
    if behind:
        far = far | (lead < -_seconds(behind))
    return F.when(~F.coalesce(far, F.lit(False)), time)


def assign_windows(df: DataFrame, time_col: str, window: str, slide: str) -> DataFrame:
    """One row per (input row, window containing its event time), as ``window``.

    A batch counterpart of ``F.window``: each row is exploded into the
    epoch-aligned windows that contain it, and rows without event time yield
    no row.  Unlike ``F.window`` it needs no not-null filter, which Spark would
    push below the JSON decode and so parse every payload twice.
    """
    length_us = _seconds(window) * MICROS_PER_SECOND
    slide_us = _seconds(slide) * MICROS_PER_SECOND
    micros = F.unix_micros(windowable(F.col(time_col), window, slide))
    last_start = micros - F.pmod(micros, F.lit(slide_us))
    count = -(-length_us // slide_us)
    starts = F.array(*[last_start - F.lit(i * slide_us) for i in range(count)])
    exploded = df.withColumn("_start", F.explode(F.when(micros.isNotNull(), starts)))
    if length_us % slide_us:
        exploded = exploded.where(micros < F.col("_start") + F.lit(length_us))
    window_col = F.struct(
        F.timestamp_micros(F.col("_start")).alias("start"),
        F.timestamp_micros(F.col("_start") + F.lit(length_us)).alias("end"),
    )
    return exploded.withColumn("window", window_col).drop("_start")


def _distinct(col: str, exact: bool, rsd: float):
    return F.count_distinct(F.col(col)) if exact else F.approx_count_distinct(col, rsd)


def window_stats(
    logins: DataFrame,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    exact: bool = False,
    rsd: float = RSD,
    watermark: str | None = None,
    time_col: str = "timestamp",
    locale_col: str = "locale",
) -> DataFrame:
    """Per (window, locale): ``unique_users``, ``distinct_devices`` and ``key``.

    Output columns: ``window`` struct<start, end>, ``locale``,
    ``unique_users``, ``distinct_devices``, ``key``.  With ``watermark`` the
    aggregate is meant for a stream in append mode: a group is emitted once
    its window ends at or before the largest event time seen minus the delay.
    Streams support approximate counts only: exact distinct counts would keep
    every value of every open window in state.
    """
    if watermark and exact:
        raise ValueError("exact distinct counts are for batch replays; streams count approximately")
    if watermark:
        timed = logins.withColumn(time_col, windowable(F.col(time_col), window, slide)).withWatermark(time_col, watermark)
        grouped = timed.groupBy(F.window(time_col, window, slide).alias("window"), F.col(locale_col).alias("locale"))
    else:
        windowed = assign_windows(logins, time_col, window, slide)
        grouped = windowed.groupBy("window", F.col(locale_col).alias("locale"))
    stats = grouped.agg(
        _distinct("user_id", exact, rsd).alias("unique_users"),
        _distinct("device_id", exact, rsd).alias("distinct_devices"),
    )
    return stats.withColumn("key", window_key(F.col("window.start"), F.col("window.end"), F.col("locale")))


def flatten_windows(stats: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end``."""
    rest = [c for c in stats.columns if c != "window"]
    return stats.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def window_stats_with_check(
    logins: DataFrame,
    *,
    window: str = WINDOW,
    slide: str = SLIDE,
    rsd: float = RSD,
    tolerance: float = 0.15,
    floor: int = 2,
) -> DataFrame:
    """Exact and approximate counts side by side in one aggregation pass.

    ``within`` is true when both estimates lie within
    ``max(floor, tolerance * exact)`` of the exact counts.
    """
    windowed = assign_windows(logins, "timestamp", window, slide)
    stats = windowed.groupBy("window", "locale").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("device_id").alias("distinct_devices"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("device_id", rsd).alias("approx_devices"),
    )
    within = within_tolerance("approx_users", "unique_users", tolerance, floor) & within_tolerance(
        "approx_devices", "distinct_devices", tolerance, floor
    )
    return flatten_windows(stats).withColumn("within", within)


def within_tolerance(estimate, exact, tolerance: float = 0.15, floor: int = 2):
    """``|estimate - exact| <= max(floor, tolerance * exact)``."""
    est, ex = F.col(estimate), F.col(exact)
    return F.abs(est - ex) <= F.greatest(F.lit(float(floor)), F.lit(tolerance) * ex)


def compare_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new counts of every window and locale found in either, and how they changed.

    ``change`` is ``added``, ``removed``, ``changed`` or ``unchanged``; the counts of
    a side that lacks the group are null.
    """

    def side(stats: DataFrame, name: str) -> DataFrame:
        counts = F.struct(F.col("unique_users").alias("users"), F.col("distinct_devices").alias("devices"))
        return stats.select("window_start", "window_end", "locale", counts.alias(name))

    both = side(old, "old").unionByName(side(new, "new"), allowMissingColumns=True)
    groups = both.groupBy("window_start", "window_end", "locale").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    return groups.select(
        "window_start", "window_end", "locale", F.col("old.users").alias("old_users"), F.col("old.devices").alias("old_devices"),
        F.col("new.users").alias("new_users"), F.col("new.devices").alias("new_devices"), change.otherwise("unchanged").alias("change"),
    )
