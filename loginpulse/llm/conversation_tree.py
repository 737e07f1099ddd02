"""The tree of common beginnings of conversations.

Conversations that start alike share work: a cache of a model's state serves all
of them up to the turn where they part.  Each distinct beginning is a node of a
tree, below the beginning that is one turn shorter.  What a whole subtree can save
is summed by tree contraction, which takes a number of rounds that grows with the
logarithm of the tree's size, however long a conversation is:

* rake: all leaves add their totals to their parents and go;
* compress: of each chain of nodes with one child, nodes that don't touch go, and
  their child moves up, keeping what they held;
* when only the root is left, the nodes come back in reverse order, each chain
  node with the total of the child that had moved up.

No step brings a node's children together: parents know them by count and XOR of
ids, which Spark combines before each shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginpulse.operators.running import SLICE, ordered_slices
from loginpulse.operators.skew import join_to_one
from loginpulse.sources.workspace import saved

#: Amounts that are summed over subtrees.
SUMS = ("n_leaves", "saved_tokens")

_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_id(role: Column, text: Column) -> Column:
    """128 bits that tell turns apart, as a struct of two numbers."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"))


def _xor(x: Column, y: Column) -> Column:
    return F.struct(x["a"].bitwiseXOR(y["a"]).alias("a"), x["b"].bitwiseXOR(y["b"]).alias("b"))


def _all_xor(ids: Column) -> Column:
    return F.struct(F.bit_xor(ids["a"]).alias("a"), F.bit_xor(ids["b"]).alias("b"))


def _root() -> Column:
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def _carried(rows: DataFrame, value: Column, merge) -> DataFrame:
    """What conversations that reach over several slices hold in their earlier slices.

    Rows are ordered by conversation first, so there are fewer of them than slices.
    """
    ends = rows.groupBy(SLICE).agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high"))
    ends = ends.select(SLICE, F.explode(F.array_distinct(F.array("low", "high"))).alias("conv_id"))
    long = ends.groupBy("conv_id").count().where("count > 1").select("conv_id")
    parts = rows.join(F.broadcast(long), "conv_id", "left_semi").groupBy("conv_id", SLICE).agg(merge(value).alias("part"))
    before = Window.partitionBy("conv_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(parts.select("conv_id", SLICE, merge(F.col("part")).over(before).alias("carried")))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with its depth and the ids of the beginnings that end with it and before it."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", turn_id(F.col("role"), F.col("text")).alias("said"), F.length(F.coalesce("text", F.lit(""))).alias("chars")
    )
    rows = ordered_slices(rows, "conv_id", "turn", "said")
    so_far = Window.partitionBy(SLICE, "conv_id").orderBy("turn", "said").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.count(F.lit(1)).over(so_far)
    placed = rows.withColumn("depth", depth).join(_carried(rows, F.lit(1).cast("bigint"), F.sum), ["conv_id", SLICE], "left")
    placed = placed.withColumn("depth", F.col("depth") + F.coalesce("carried", F.lit(0))).drop("carried")
    step = F.struct(F.xxhash64("depth", "said.a").alias("a"), F.xxhash64("depth", "said.b").alias("b"))
    steps = placed.withColumn("step", step)
    here = F.struct(*[F.bit_xor(f"step.{half}").over(so_far).alias(half) for half in "ab"])
    named = steps.withColumn("here", here)
    for half in "ab":
        carried = _carried(steps, F.col(f"step.{half}"), F.bit_xor).withColumnRenamed("carried", half)
        named = named.join(carried, ["conv_id", SLICE], "left")
    node = _xor(F.col("here"), F.struct(*[F.coalesce(half, F.lit(0)).alias(half) for half in "ab"]))
    return named.withColumn("node", node).select("conv_id", "depth", "chars", "node", _xor(F.col("node"), F.col("step")).alias("parent"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversation ids of each node; rows come sorted by node and id."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        ids = pa.array([{"a": node[0], "b": node[1]}], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.RecordBatch.from_arrays([ids, pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    out = []
    for batch in batches:
        a, b, convs = (batch.column(name).to_pylist() for name in ("a", "b", "conv_id"))
        for at in zip(a, b, convs):
            if at[:2] != node:
                if node is not None:
                    out.append(done())
                node, digest = at[:2], hashlib.sha256(str(at[2]).encode())
            else:
                digest.update(f",{at[2]}".encode())
        if out:
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()
            out = []
    if node is not None:
        yield done()


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Sum the columns ``SUMS`` over the subtree of every node by tree contraction.

    ``nodes`` has ``node``, ``parent``, ``n_children``, ``children`` (the XOR of
    the children's ids) and ``SUMS``.
    """
    amounts = F.struct(*[F.col(name).cast("decimal(38,0)").alias(name) for name in SUMS])
    nothing = F.struct(*[F.lit(0).cast("decimal(38,0)").alias(name) for name in SUMS])

    def plus(x: Column, y: Column) -> Column:
        return F.struct(*[(x[name] + F.coalesce(y[name], F.lit(0))).cast("decimal(38,0)").alias(name) for name in SUMS])

    # "own" is what a node and its raked descendants hold, "above" what went between it and its parent.
    live = saved(nodes.select("node", "parent", "n_children", "children", amounts.alias("own"), nothing.alias("above")))
    rounds = []
    while live.where("n_children > 0").take(1):
        leaves = live.where("n_children = 0")
        passed_up = plus(F.col("own"), F.col("above"))
        raked = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("gone"), _all_xor(F.col("node")).alias("gone_ids"),
            F.struct(*[F.sum(passed_up[name]).alias(name) for name in SUMS]).alias("gained"),
        )
        zero = F.coalesce("gone_ids", _root())
        rest = saved(live.where("n_children > 0").join(raked, "node", "left").select(
            "node", "parent", (F.col("n_children") - F.coalesce("gone", F.lit(0))).alias("n_children"),
            _xor(F.col("children"), zero).alias("children"), plus(F.col("own"), F.col("gained")).alias("own"), "above",
        ))
        # A chain node goes if its number in this round is lower than those of its parent and its child.
        number = [F.xxhash64(F.lit(len(rounds)), F.col(name)) for name in ("node", "parent", "children")]
        chain = rest.where((F.col("n_children") == 1) & (F.col("node") != _root()) & (number[0] < number[1]) & (number[0] < number[2]))
        to_child = chain.select(
            F.col("children").alias("node"), F.col("node").alias("skipped"), F.col("parent").alias("new_parent"),
            F.col("own").alias("skipped_own"), plus(F.col("own"), F.col("above")).alias("lifted"),
        )
        swaps = chain.groupBy(F.col("parent").alias("node")).agg(_all_xor(_xor(F.col("node"), F.col("children"))).alias("swap"))
        after = rest.join(chain.select("node"), "node", "left_anti").join(to_child, "node", "left").join(swaps, "node", "left")
        after = saved(after.select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "n_children",
            _xor(F.col("children"), F.coalesce("swap", _root())).alias("children"), "own",
            plus(F.col("above"), F.col("lifted")).alias("above"),
            "skipped", F.when(F.col("skipped").isNotNull(), plus(F.col("skipped_own"), F.col("above"))).alias("skipped_more"),
        ))
        rounds.append((leaves, after))
        live = after.drop("skipped", "skipped_more")

    totals = live.select("node", F.col("own").alias("total"))
    for leaves, after in reversed(rounds):
        skipped = after.where("skipped is not null").select("node", "skipped", "skipped_more")
        both = totals.join(skipped, "node", "left").select(F.explode(F.array(
            F.struct("node", "total"),
            F.when(F.col("skipped").isNotNull(), F.struct(F.col("skipped").alias("node"), plus(F.col("total"), F.col("skipped_more")).alias("total"))),
        )).alias("known"))
        known = both.where("known is not null").select("known.*")
        totals = known.unionByName(leaves.select("node", F.col("own").alias("total")))
    return totals.select("node", *[F.col(f"total.{name}").cast("bigint").alias(name) for name in SUMS])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn`` (anything that can be ordered,
    nulls first), ``role`` and ``text``; other columns are ignored.  Null role or
    text is empty, rows without ``conv_id`` are left out, and turns of the same
    place are put in an order of their own that is the same in every run.
    ``conversations`` may list more ids, of conversations without turns.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in the
    subtree that nothing continues), ``saved_tokens`` (code points in the subtree
    that needn't be read again) and ``ends_sha256`` (hash of the ids of the
    conversations that end here).  Without conversations there are no rows.
    """
    places = saved(_beginnings(turns))
    ids = places.select("conv_id") if conversations is None else places.select("conv_id").unionByName(conversations.select("conv_id"))
    convs = ids.where("conv_id is not null").groupBy("conv_id").agg(F.lit(0).alias("any")).select("conv_id")
    found = places.groupBy("node", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars")
    )
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(_root().alias("node"), F.lit(None).cast(found.schema["parent"].dataType).alias("parent"), "conv_id",
                       F.lit(0).cast("bigint").alias("depth"), "n_convs", F.lit(0).alias("chars"))
    nodes = saved(found.unionByName(root))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), _all_xor(F.col("node")).alias("children")
    )
    tree = nodes.join(children, "node", "left").select(
        "node", "parent", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("children", _root()).alias("children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    sums = _subtree_sums(tree)

    last = places.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = convs.join(last, "conv_id", "left").select(F.coalesce("node", _root()).alias("node"), "conv_id").select("node.a", "node.b", "conv_id")
    hashed = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _hash_ends, "node struct<a:bigint,b:bigint>, ends_sha256 string"
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = join_to_one(nodes.select("node", "parent", "conv_id", "depth", "n_convs"), parents, "parent", "left")
    return (
        named.join(children.select("node", "n_children"), "node", "left").join(sums, "node").join(hashed, "node", "left").select(
            "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
        )
    )
