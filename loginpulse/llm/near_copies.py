"""Documents that share most of their five-word sequences.

The join follows chosen paths.  Each run splits all distinct texts by a sampled
token of their shingle sets, a min-hash, which two texts share with the
probability of their similarity.  Buckets that are still too large are split by
further tokens.  Texts that end up in one bucket are compared all with all, first
by short sketches and then, where these come close, by their whole shingle sets.
A pair at the threshold ends in one bucket of a run with a probability of at
least ``threshold ** DEPTH``, and :func:`runs_for` gives the runs that reach the
wanted recall.

Buckets that no token splits, such as thousands of versions of one page, are cut
into blocks, and each pair of blocks is compared in its own task.  No pairs are
written: a task returns for every text its number of links and the smallest text
it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginpulse.llm.components import components
from loginpulse.llm.shared_tables import saved
from loginpulse.llm.shingles import min_hashes, shingle_sets

THRESHOLD = 0.8

#: Tokens that may split a bucket, one after the other.
DEPTH = 3

#: Texts compared in one task; a larger bucket is split.
BUCKET = 1000

#: Tokens in a sketch, 16 bits of each.
SKETCH = 64


def runs_for(recall: float, threshold: float = THRESHOLD, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met in a bucket with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def _signatures(docs: DataFrame, runs: int) -> DataFrame:
    """One row per document: id, text hash, set key, sketch and the ``DEPTH`` path keys of each run."""
    schema = f"id {docs.schema['id'].dataType.simpleString()}, text_hash bigint, key binary, sketch binary, paths array<bigint>"
    tokens = max(SKETCH, runs * DEPTH)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            keys, sketches, paths = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                mins = min_hashes(shingles, tokens)
                keys.append(xxhash.xxh3_128_digest(shingles))
                sketches.append(mins[:SKETCH].astype("<u2").tobytes())
                # A path's key holds its run and all tokens so far.
                at, steps = np.arange(runs, dtype=np.uint64), []
                for step in range(DEPTH):
                    at = (at + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ mins[step : runs * DEPTH : DEPTH]
                    at ^= at >> np.uint64(29)
                    steps.append(at)
                paths.append(np.stack(steps, 1).ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("text_hash"),
                    pa.array(keys, pa.binary()),
                    pa.array(sketches, pa.binary()),
                    pa.array(paths, pa.list_(pa.int64())),
                ],
                ["id", "text_hash", "key", "sketch", "paths"],
            )

    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(sign, schema)


def _buckets(texts: DataFrame, runs: int) -> DataFrame:
    """Rows of ``key``, ``run``, ``bucket`` and ``size`` for texts that meet others.

    Buckets of different runs that hold the same texts get the same number.
    """
    rows = texts.select("key", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"), "paths").select(
        "key", "run", *[F.get("paths", F.col("run") * DEPTH + step).alias(f"path{step}") for step in range(DEPTH)]
    )
    found = []
    for step in range(DEPTH):
        path = f"path{step}"
        sizes = rows.groupBy(path).agg(
            F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("key")).alias("bucket")
        )
        met = saved(rows.join(sizes.where("size > 1"), path))
        final = step == DEPTH - 1
        found.append(met.where(F.lit(final) | (F.col("size") <= BUCKET)).select("key", "run", "bucket", "size"))
        rows = met.where(F.col("size") > BUCKET).drop("size", "bucket")
        if final or rows.isEmpty():
            break
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    return union


def _cells(buckets: DataFrame) -> DataFrame:
    """Give each text its comparisons: one ``bucket``, and the pair of blocks ``i`` and ``j`` in it."""
    blocks = F.ceil(F.col("size") / BUCKET).cast("int")
    placed = buckets.dropDuplicates(["key", "bucket"]).select(
        "key", "bucket", blocks.alias("blocks"), F.pmod(F.xxhash64("key"), blocks).cast("int").alias("block")
    )
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select(
        "key", "bucket", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )


def _compared_here(i: int, bucket: int, across: bool, met: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Which texts after number ``i`` are compared with it in this cell.

    Two texts that meet in several buckets are compared in the one with the
    smallest number; in a cell of two blocks only texts of different blocks are.
    """
    common = np.where(met[i + 1 :] == met[i], met[i], np.iinfo(np.int64).max).min(1)
    return (common == bucket) & ((blocks[i + 1 :] != blocks[i]) | (not across))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _close_by_sketch(cell: pa.Table, threshold: float) -> pa.Table:
    """The texts of a cell that may have a link here.

    A sketch's share of equal tokens strays from the similarity by a standard
    deviation of at most 0.05 at 0.8; three and a half of them are allowed for.
    """
    n = cell.num_rows
    bucket, across = cell["bucket"][0].as_py(), cell["i"][0].as_py() != cell["j"][0].as_py()
    met, blocks = _matrix(cell["met"], n), cell["block"].to_numpy()
    sketches = np.frombuffer(b"".join(cell["sketch"].to_pylist()), "<u2").reshape(n, SKETCH)
    least = SKETCH * (threshold - 3.5 * math.sqrt(threshold * (1 - threshold) / SKETCH))
    close = np.zeros(n, bool)
    for i in range(n - 1):
        near = ((sketches[i + 1 :] == sketches[i]).sum(1) >= least) & _compared_here(i, bucket, across, met, blocks)
        close[i] |= near.any()
        close[i + 1 :] |= near
    return cell.filter(pa.array(close)).select(["key", "bucket", "i", "j", "block"])


def _links_in(cell: pa.Table, threshold: float) -> pa.Table:
    """Compare whole shingle sets: each text's links in this cell, and the
    smallest text it is connected to."""
    keys, first = np.unique(np.array(cell["key"].to_pylist(), object), return_index=True)
    cell, n = cell.take(pa.array(first)), len(first)
    bucket, across = cell["bucket"][0].as_py(), cell["i"][0].as_py() != cell["j"][0].as_py()
    met, blocks = _matrix(cell["met"], n), cell["block"].to_numpy()
    shingles = cell["shingles"].combine_chunks()
    ends = shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
    sizes = np.diff(ends)
    _, numbers, counts = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # For every shingle, the texts that hold it.
    holders = np.repeat(np.arange(n), sizes)[np.argsort(numbers, kind="stable")]
    begins = np.cumsum(counts) - counts
    links, roots = np.zeros(n, np.int64), np.arange(n)
    for i in range(n - 1):
        held = numbers[ends[i] : ends[i + 1]]
        spread = counts[held]
        stops = np.cumsum(spread)
        places = np.arange(spread.sum()) + np.repeat(begins[held] - (stops - spread), spread)
        shared = np.bincount(holders[places], minlength=n)[i + 1 :]
        alike = shared >= threshold * (sizes[i + 1 :] + sizes[i] - shared) - 1e-9
        found = i + 1 + np.flatnonzero(alike & (shared > 0) & _compared_here(i, bucket, across, met, blocks))
        if len(found):
            links[i] += len(found)
            links[found] += 1
            joined = np.append(roots[found], roots[i])
            roots[np.isin(roots, joined)] = joined.min()
    linked = np.flatnonzero(links)
    return pa.table(
        {
            "key": pa.array(keys[linked].tolist(), pa.binary()),
            "links": pa.array(links[linked]),
            "root": pa.array(keys[roots[linked]].tolist(), pa.binary()),
        }
    )


def _shingled(docs: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` of documents given by ``key`` and ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles.view(np.int64) for shingles in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"]
            )

    return docs.select("key", "text").mapInArrow(cut, "key binary, shingles array<bigint>")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, threshold: float = THRESHOLD, recall: float = 0.999
) -> DataFrame:
    """Find the group of near copies of every document.

    Two texts are linked if the Jaccard similarity of their five-word shingles
    is ``threshold`` or more.  Returns one row per row of ``docs``: the id;
    ``class_id``, the smallest id among all documents connected by links or
    equal shingles; ``n_links``, the number of other distinct shingle sets
    linked to this one; and ``kept``, true for the one text of a class that has
    that id.  Null and empty texts form one class.  ``recall`` is the least
    chance of finding a pair right at the threshold; closer pairs have a better one.
    """
    found = _classes(docs, id_col, text_col, threshold, recall)
    return found.select(F.col("id").alias(id_col), "class_id", "n_links", "kept")


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, threshold: float = THRESHOLD, recall: float = 0.999
) -> DataFrame:
    """The rows of ``docs`` that :func:`near_copies` keeps, with all their columns.

    Rows that repeat both id and text of a kept one stay with it.
    """
    kept = _classes(docs, id_col, text_col, threshold, recall).where("kept").select("id", "text_hash")
    same = docs[id_col].eqNullSafe(kept["id"]) & (
        F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == kept["text_hash"]
    )
    return docs.join(kept, same, "left_semi")


def _classes(docs: DataFrame, id_col: str, text_col: str, threshold: float, recall: float) -> DataFrame:
    """``id``, ``text_hash``, ``class_id``, ``n_links`` and ``kept`` for each row of ``docs``."""
    runs = runs_for(recall, threshold)
    bodies = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = saved(_signatures(bodies, runs))
    first = F.min(F.struct("id", "text_hash", "sketch", "paths")).alias("first")
    texts = saved(signed.groupBy("key").agg(first).select("key", "first.*"))

    buckets = saved(_buckets(texts, runs))
    of_run = [F.max(F.when(F.col("run") == run, F.col("bucket"))) for run in range(runs)]
    # Where a text met no other in a run, a number of its own stands.
    met = buckets.groupBy("key").agg(
        F.array(*[F.coalesce(bucket, F.xxhash64("key", F.lit(run))) for run, bucket in enumerate(of_run)]).alias("met")
    )
    meeting = saved(met.join(texts.select("key", "id", "text_hash", "sketch"), "key"))

    cell = ["bucket", "i", "j"]
    close = saved(
        _cells(buckets)
        .join(meeting.select("key", "met", "sketch"), "key")
        .groupBy(*cell)
        .applyInArrow(lambda rows: _close_by_sketch(rows, threshold), "key binary, bucket bigint, i int, j int, block int")
    )
    wanted = close.select("key").distinct().join(meeting.select("key", "id", "text_hash"), "key")
    same_text = wanted["id"].eqNullSafe(bodies["id"]) & (wanted["text_hash"] == F.xxhash64(bodies["text"]))
    linked = saved(
        close.join(meeting.select("key", "met"), "key")
        .join(_shingled(bodies.join(wanted, same_text)), "key")
        .groupBy(*cell)
        .applyInArrow(lambda rows: _links_in(rows, threshold), "key binary, links bigint, root binary")
    )

    groups = components(linked.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    links = linked.groupBy("key").agg(F.sum("links").alias("n_links"))
    placed = texts.select("key", "id", "text_hash").join(groups.join(links, "key"), "key", "left")
    placed = placed.withColumn("root", F.coalesce("root", "key"))
    stays = placed.groupBy("root").agg(F.min(F.struct("id", "text_hash")).alias("stays"))
    answers = placed.join(stays, "root").select("key", "n_links", "stays")
    return signed.select("key", "id", "text_hash").join(answers, "key").select(
        "id",
        "text_hash",
        F.col("stays.id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.struct("id", "text_hash").eqNullSafe(F.col("stays")).alias("kept"),
    )
