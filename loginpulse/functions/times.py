"""Event-time helpers that do not depend on the session time zone.

Spark timestamps are instants; only formatting and calendar fields depend on
``spark.sql.session.timeZone``.  Everything here works on microseconds since
the epoch, so minute buckets, dates and hours are the UTC ones whatever zone the
session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds whose microsecond value fits in a signed
# 64-bit integer, the range of Spark's TimestampType.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000
MIN_EPOCH_SECONDS = -MAX_EPOCH_SECONDS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds to a timestamp; null when missing or out of range.

    Unlike formatting the epoch through a local-time string, this is exact in
    every session time zone (no daylight-saving fold).  Values outside the
    microsecond timestamp range give null instead of failing the job, so one
    corrupt event cannot stop a stream.  Millisecond epochs are not guessed at:
    they land some 56,000 years ahead, where range checks can flag them.
    """
    c = _c(col)
    in_range = c.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(c))


def utc_floor(col: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(col: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    hours = F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with fractions, as a double."""
    micros = [F.unix_micros(_c(time)).cast("double") for time in (later, earlier)]
    return (micros[0] - micros[1]) / F.lit(float(MICROS_PER_SECOND))
