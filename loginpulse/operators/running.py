"""Running totals and "the row before" without a single-partition window.

A window function ordered over a whole table, ``sum(x) OVER (ORDER BY t)``,
sends every row to one task, and one partitioned by user sends every login of
a scripted account there.  Here Spark cuts the rows into slices that follow one
another in the whole order, so even one hot user or timestamp is spread over
many slices.  Each slice is scanned on its own, and a small table with one
row per slice carries over what the slices before it hold.  The results equal
those of a single window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginpulse.sources.workspace import saved

#: Number of the slice that a row belongs to.
SLICE = "_slice"

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def ordered_slices(rows: DataFrame, *order: str, slices: int | None = None) -> DataFrame:
    """``rows`` with column ``_slice``: rows of a slice come before those of all later slices.

    ``order`` names the columns to order by, ascending with nulls first; it
    should tell any two rows apart, so that no slice outgrows the others.  By
    default there is a slice for each shuffle partition, whose number is set to
    suit the data's size.  The slices are written to shared storage once, so
    that later steps, and retries of them, see the same cuts.
    """
    count = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(rows.repartitionByRange(count, *order).withColumn(SLICE, F.spark_partition_id()))


def running_aggregate(
    slices: DataFrame,
    order: Sequence[str],
    measures: Mapping[str, tuple[str, str]],
    *,
    partition_by: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates ``{out: (input column, "sum"|"max"|"min")}``.

    ``slices`` comes from :func:`ordered_slices` with the same ``order``.
    ``include_current=False`` aggregates only strictly earlier rows.  Groups
    in ``partition_by`` keep separate totals; nulls form a group.
    """
    groups = list(partition_by)
    inside = Window.partitionBy(SLICE, *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )
    earlier = Window.partitionBy(*groups).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = slices.groupBy(SLICE, *groups).agg(*[_AGGS[fn](column).alias(out) for out, (column, fn) in measures.items()])
    carried = totals.select(
        F.col(SLICE).alias("_of"),
        *[F.col(group).alias(f"_of_{group}") for group in groups],
        *[_AGGS[fn](out).over(earlier).alias(f"_carried_{out}") for out, (_, fn) in measures.items()],
    )
    if not groups:
        carried = F.broadcast(carried)  # one row for each slice
    same = [F.col(SLICE) == F.col("_of")] + [F.col(group).eqNullSafe(F.col(f"_of_{group}")) for group in groups]
    rows = slices.withColumns({f"_in_{out}": _AGGS[fn](column).over(inside) for out, (column, fn) in measures.items()})
    rows = rows.join(carried, same, "left")

    def combined(out: str, fn: str) -> Column:
        here, before = F.col(f"_in_{out}"), F.col(f"_carried_{out}")
        if fn == "sum":
            return F.coalesce(here + before, here, before)
        return (F.greatest if fn == "max" else F.least)(here, before)

    return rows.select(*slices.columns, *[combined(out, fn).alias(out) for out, (_, fn) in measures.items()])


def with_previous(slices: DataFrame, group: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` of the row before in the same group, or null.

    ``slices`` comes from :func:`ordered_slices` by ``group`` and then ``order``.
    Rows without a group have no row before them.
    """
    row = F.struct(group, *columns)
    in_slice = Window.partitionBy(SLICE).orderBy(group, *order)
    last = slices.groupBy(SLICE).agg(F.max_by(row, F.struct(group, *order)).alias("_last"))
    carried = last.select(F.col(SLICE).alias("_of"), F.lag("_last").over(Window.orderBy(SLICE)).alias("_carried"))
    rows = slices.withColumn("_before", F.lag(row).over(in_slice))
    rows = rows.join(F.broadcast(carried), F.col(SLICE) == F.col("_of"), "left")  # one row for each slice
    before = F.coalesce("_before", "_carried")
    same = before[group] == F.col(group)
    return rows.select(*slices.columns, F.when(same, F.struct(*[before[c].alias(c) for c in columns])).alias("previous"))
