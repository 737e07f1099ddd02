"""Mix sources to target weights within a token budget.

The sources form a tree, for example domain, language, source.  Each node's
weight is its share of its parent's budget.  A node that lacks tokens leaves the
rest to its siblings by weight; what they can't use either was never given to
their parent, whose own siblings get it.  Each leaf then takes whole passes over
its documents and, for the rest of its budget, the start of one more pass in a
seeded random order.

The start of a pass is found without sorting a leaf in one task: documents fall
into ranges of their random number, the ranges' totals say in which range the
budget ends, and only that range is summed document by document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginpulse.llm.shared_tables import saved

LEVELS = ("domain", "lang", "source")

#: Sources of web crawls; all others are curated.
CRAWLS = ("src0",)

WEIGHTS = {"crawl": 0.5, "curated": 0.5, "crawl/en": 3, "curated/en": 3}

#: A table of at most so many leaves is sent to all executors; a larger one is joined by shuffle.
BROADCAST_LEAVES = 50_000


def count_tokens(text: Column) -> Column:
    """Words, numbers and single punctuation marks in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]")), F.lit(0)).cast("bigint")


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``domain``: ``crawl`` or ``curated``, by source."""
    return docs.withColumn("domain", F.when(F.col("source").isin(*CRAWLS), "crawl").otherwise("curated"))


def _named(levels: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_l{i}") for i, c in enumerate(levels)]


def _weight(path: Sequence[str], weights: Mapping[str, float]) -> Column:
    """The weight listed for a node, such as ``web/en``, else 1."""
    if not weights:
        return F.lit(1.0)
    listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(listed, F.concat_ws("/", *path)), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[str, float], budget: float, max_epochs: int) -> DataFrame:
    """Share ``budget`` tokens among ``leaves`` (columns ``_l0`` ... and ``tokens``).

    Adds ``budget``: at most ``max_epochs`` times a leaf's tokens.  Level by
    level, children are ordered by how soon they run out; one that can't use its
    share gives the difference to those after it.
    """
    names = [f"_l{i}" for i in range(depth)]
    shared = None
    for level in range(1, depth + 1):
        path, parent = names[:level], names[: level - 1]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("most"))
        nodes = nodes.withColumn("weight", _weight(path, weights))
        if shared is None:
            nodes = nodes.withColumn("given", F.lit(float(budget)))
        else:
            nodes = nodes.join(shared.select(*parent, F.col("budget").alias("given")), parent)
        group = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        before = group.orderBy(F.try_divide("most", "weight").asc_nulls_last(), *path).rowsBetween(
            Window.unboundedPreceding, -1
        )
        left = F.col("given") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
        open_weight = F.sum("weight").over(group) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        nodes = nodes.withColumn("full", (F.col("weight") > 0) & (F.col("most") * open_weight <= F.col("weight") * left))
        spent = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(group)
        rest = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(group)
        shared = nodes.withColumn(
            "budget",
            F.when(F.col("full"), F.col("most")).otherwise(
                F.coalesce(F.try_divide(F.col("weight") * (F.col("given") - spent), rest), F.lit(0.0))
            ),
        )
    return leaves.join(shared.select(*names, "budget"), names)


def mix(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, float],
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` chosen for the mixture, with a column ``epoch``, which replaces one of that name.

    ``levels`` are the tree's columns from the root down; null is a value of its
    own, equal to the empty text.  ``weights`` maps nodes such as ``web`` or
    ``web/en`` to weights; others weigh 1, and a node of weight 0 gives nothing.
    The budget is ``budget_share`` of all tokens.  A document comes up to
    ``max_epochs`` times, with epochs counted from 0.  A leaf never exceeds its
    budget, so up to one document's tokens of it may stay unused.  Empty texts
    cost nothing and come with the rest of their leaf.
    """
    names = [f"_l{i}" for i in range(len(levels))]
    sizes = saved(docs.select(F.col(id_col).alias("_id"), *_named(levels), count_tokens(F.col(text_col)).alias("tokens")))
    leaves = saved(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    found = leaves.agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("leaves")).first()
    total = found["tokens"] or 0

    plan = leaf_budgets(leaves, len(levels), weights, int(total * budget_share), max_epochs)
    passes = F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(max_epochs))
    plan = plan.withColumn("passes", F.least(passes, F.lit(max_epochs)).cast("int")).withColumn(
        "rest", F.floor(F.col("budget") - F.col("passes") * F.col("tokens"))
    )
    small = found["leaves"] <= BROADCAST_LEAVES
    side = (lambda table: F.broadcast(table)) if small else (lambda table: table)
    plan = saved(plan.select(*names, "passes", "rest"))

    def drawn(id_: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("passes"), id_)

    def range_of(draw: Column) -> Column:
        return F.shiftright(draw, 52)

    rows = sizes.join(side(plan), names).where((F.col("passes") < max_epochs) & (F.col("rest") > 0))
    rows = rows.withColumn("_draw", drawn(F.col("_id"))).withColumn("_range", range_of(F.col("_draw")))
    earlier = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy(*names, "_range")
        .agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    )
    last = ranges.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("held") > F.col("rest"))).select(
        *names, F.col("_range").alias("end"), "before"
    )
    in_range = Window.partitionBy(*names).orderBy("_draw", "_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        rows.join(side(last), names)
        .where(F.col("_range") == F.col("end"))
        .withColumn("sum", F.sum("tokens").over(in_range))
        .groupBy(*names, "end")
        .agg(F.max(F.when(F.col("before") + F.col("sum") <= F.col("rest"), F.struct("_draw", "_id"))).alias("stop"))
    )
    chosen = saved(plan.join(ends, names, "left").select(*names, "passes", "rest", "end", "stop"))

    doc = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"), F.col(id_col).alias("_id"), *_named(levels))
    doc = doc.join(side(chosen), names).withColumn("_draw", drawn(F.col("_id")))
    in_last = (range_of(F.col("_draw")) < F.col("end")) | (
        (range_of(F.col("_draw")) == F.col("end")) & F.coalesce(F.struct("_draw", "_id") <= F.col("stop"), F.lit(False))
    )
    # Without an end, the budget covers the whole last pass, or asks for none.
    partial = (F.col("passes") < max_epochs) & (F.col("rest") > 0) & F.coalesce(in_last, F.lit(True))
    copies = F.col("passes") + partial.cast("int")
    return (
        doc.where(copies > 0)
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), copies - 1)))
        .select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c != "epoch"], F.col("_epoch").alias("epoch"))
    )
