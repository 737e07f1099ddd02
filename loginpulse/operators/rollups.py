"""Dashboard rollups over window statistics records.

Inputs are decoded stats rows with the dashboard defaults applied
(:func:`loginpulse.operators.records.stats_defaults`): ``locale`` is never
null and counts are never null.  "Visits" sum ``unique_users`` over windows,
so they count user-windows: one isolated login adds one per window it falls
in (three with the default 30 s / 10 s windows), not one per person.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginpulse.functions.times import MICROS_PER_SECOND, utc_floor
from loginpulse.operators.running import SLICE, ordered_slices, running_aggregate


def visits_by_locale(stats: DataFrame) -> DataFrame:
    """Per exact locale text: ``visits``, ``devices`` and ``messages``."""
    return stats.groupBy("locale").agg(
        F.sum("unique_users").alias("visits"),
        F.sum("distinct_devices").alias("devices"),
        F.count(F.lit(1)).alias("messages"),
    )


def visit_totals(stats: DataFrame) -> DataFrame:
    """One row, also for empty input: ``total_visits``, ``total_devices``, ``messages``."""
    return stats.agg(
        F.coalesce(F.sum("unique_users"), F.lit(0)).cast("long").alias("total_visits"),
        F.coalesce(F.sum("distinct_devices"), F.lit(0)).cast("long").alias("total_devices"),
        F.count(F.lit(1)).alias("messages"),
    )


def mark_states(df: DataFrame, states: DataFrame, locale: str = "locale", flag: str = "mapped") -> DataFrame:
    """Add ``flag``: true exactly when ``locale`` equals a state code.

    A left join against the small state dimension; the planner broadcasts it
    when its measured size is under the broadcast threshold.
    """
    codes = states.select(F.col("locale").alias("_state_code"), F.lit(True).alias("_state_hit"))
    joined = df.join(codes, df[locale] == codes["_state_code"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_state_hit"), F.lit(False))).drop("_state_code", "_state_hit")


def locale_totals_with_states(stats: DataFrame, states: DataFrame) -> DataFrame:
    """Totals per locale with every state present (zero when unseen) and ``mapped``.

    The 50 state codes enter the same aggregation as zero rows, so one
    shuffle yields seen and unseen states together.
    """
    zeros = states.select(
        "locale",
        F.lit(0).cast("long").alias("unique_users"),
        F.lit(0).cast("long").alias("distinct_devices"),
        F.lit(0).alias("_n"),
    )
    rows = stats.select("locale", "unique_users", "distinct_devices", F.lit(1).alias("_n")).unionByName(zeros)
    totals = rows.groupBy("locale").agg(
        F.sum("unique_users").alias("visits"),
        F.sum("distinct_devices").alias("devices"),
        F.sum("_n").cast("long").alias("messages"),
    )
    return mark_states(totals, states)


def state_map(locale_totals: DataFrame, states: DataFrame) -> DataFrame:
    """The 50-row map table: ``locale``, ``state_name``, ``visits``, ``devices``."""
    t = locale_totals.select("locale", "visits", "devices")
    return states.join(t, "locale", "left").select(
        "locale",
        "state_name",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
    )


def unmapped_locales(locale_totals: DataFrame, states: DataFrame) -> DataFrame:
    """Locales equal to no state code, with their totals."""
    return locale_totals.join(states.select("locale"), "locale", "left_anti")


def latest_record(stats: DataFrame, order=("window_end", "locale", "broker_time", "partition", "offset")) -> DataFrame:
    """The one record ranking highest by ``order`` (nulls lowest); none for empty input.

    A single ``max`` over a struct: every task keeps its own best record and
    only those meet in the final merge.
    """
    rest = [c for c in stats.columns if c not in order]
    best = stats.agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.where(F.col("_best").isNotNull()).select("_best.*")


def first_arrivals(stats: DataFrame, keys=("window_start", "window_end", "locale")) -> DataFrame:
    """Keep the first message to arrive per ``keys`` (nulls equal).

    Arrival order is broker time, then partition, then offset; later copies
    are dropped even when their counts differ.  ``min`` over a struct merges
    partially on every task, so a group repeated many times is pre-reduced
    before the shuffle.
    """
    order = ("broker_time", "partition", "offset")
    rest = [c for c in stats.columns if c not in keys and c not in order]
    first = stats.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select(*keys, "_first.*")


def running_visits(stats: DataFrame) -> DataFrame:
    """Per message, running per-locale and global totals in window order.

    Order: window_end, locale, broker time, partition, offset (nulls first).
    """
    order = ("window_end", "locale", "broker_time", "partition", "offset")
    totals = {"total_visits": ("unique_users", "sum"), "total_devices": ("distinct_devices", "sum")}
    rows = running_aggregate(ordered_slices(stats, *order), order, totals)
    per_locale = running_aggregate(rows, order, {"locale_visits": ("unique_users", "sum")}, partition_by=["locale"])
    return per_locale.drop(SLICE)


def visits_timeline(stats: DataFrame, states: DataFrame) -> DataFrame:
    """Visits per minute of window end, with the part from unmapped locales."""
    rows = mark_states(stats.where(F.col("window_end").isNotNull()), states)
    return rows.groupBy(utc_floor("window_end", 60).alias("minute")).agg(
        F.sum("unique_users").alias("visits"),
        F.sum("distinct_devices").alias("devices"),
        F.coalesce(F.sum(F.when(~F.col("mapped"), F.col("unique_users"))), F.lit(0)).cast("long").alias("unmapped_visits"),
        F.count(F.lit(1)).alias("messages"),
    )


#: Window steps per state that a series may have, some 30 years of 10-second steps.
MAX_STEPS = 100_000_000

#: Steps generated from one row at a time: a day of 10-second steps.
STEPS_PER_ROW = 8640


def state_window_series(
    stats: DataFrame,
    states: DataFrame,
    slide_seconds: int = 10,
    length_seconds: int = 30,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Dense (state, window) visits: every state at every window step, zero-filled.

    Window starts run from the smallest to the largest start among state rows
    in steps of ``slide_seconds``.  ``since`` and ``until`` leave out windows
    that start before or after them; one message from the far future would
    otherwise ask for more than ``MAX_STEPS`` steps, which is an error.  Steps
    are generated day by day (no join of all pairs), then matched to the
    summed visits with an equi-join.
    """
    codes = states.select("locale")
    timed = stats.where(F.col("window_start").isNotNull())
    if since is not None:
        timed = timed.where(F.col("window_start") >= F.lit(since))
    if until is not None:
        timed = timed.where(F.col("window_start") <= F.lit(until))
    state_rows = timed.join(codes, "locale", "left_semi")
    visits = state_rows.groupBy("locale", "window_start").agg(F.sum("unique_users").alias("visits"))
    start = F.unix_micros("window_start")
    slide = slide_seconds * MICROS_PER_SECOND
    bounds = state_rows.select(F.struct(F.min(start).alias("lo"), F.max(start).alias("hi"))).scalar()
    steps = F.floor((bounds["hi"].cast("double") - bounds["lo"].cast("double")) / slide)
    message = "Window starts span too many steps; leave out mistimed windows with since and until"
    last = F.when(steps <= MAX_STEPS, steps).when(steps.isNotNull(), F.raise_error(F.lit(message)).cast("bigint"))
    days = codes.select("locale", bounds["lo"].alias("lo"), last.alias("last")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"), F.lit(STEPS_PER_ROW).cast("bigint"))).alias("first")
    )
    step = F.explode(F.sequence("first", F.least(F.col("first") + STEPS_PER_ROW - 1, F.col("last"))))
    grid = days.select("locale", "lo", step.alias("step")).select(
        "locale", F.timestamp_micros(F.col("lo") + F.col("step") * slide).alias("window_start")
    )
    series = grid.join(visits, ["locale", "window_start"], "left")
    return series.select(
        "locale",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {int(length_seconds)} SECONDS")).alias("window_end"),
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
    )


def visit_map(stats: DataFrame, states: DataFrame) -> DataFrame:
    """Dashboard map rows: every state plus every other locale seen, with ``mapped``.

    Output: ``locale``, ``mapped``, ``visits``, ``devices``; states without
    stats get zeros.
    """
    return locale_totals_with_states(stats, states).select("locale", "mapped", "visits", "devices")
