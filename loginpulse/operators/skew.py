"""Joins that stay balanced when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many keys are looked up without a shuffle; any other key holds less than a thousandth of the rows.
HOT_KEYS = 1000


def join_to_one(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``lookup``, which has one row for each ``key``.

    A shuffle would send all rows with one key to one task.  Rows with one of the
    ``HOT_KEYS`` most frequent keys therefore stay where they are and get their
    part of the lookup by broadcast, at most ``HOT_KEYS`` rows.  ``rows`` is read
    three times, so save it if it is costly to compute.  ``how`` is ``inner`` or
    ``left``; with ``inner``, rows without a key are left out.
    """
    counted = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = F.broadcast(counted.orderBy(F.desc("count"), key).limit(HOT_KEYS).select(key))
    by_broadcast = rows.join(hot, key, "left_semi").join(F.broadcast(lookup.join(hot, key, "left_semi")), key, how)
    return by_broadcast.unionByName(rows.join(hot, key, "left_anti").join(lookup, key, how))
