"""Remove long passages that occur more than once anywhere in the corpus.

A passage is a string of 200 bytes.  Sorting every suffix of the corpus would
move many times its size, so suffixes are first thinned out.  Of the 32-byte
strings within a passage, the one with the smallest hash is its anchor; equal
passages have equal anchors.  Neighbouring passages mostly share an anchor and
are handled as one run, of about 85.

Runs whose anchor occurs nowhere else hold nothing that repeats, and everything
in a run that occurs twice as a whole does.  Where the runs of an anchor differ,
as at the edges of shared text, one of each kind is looked at passage by passage:
they meet in one task, where the suffixes that start their passages are sorted
and equal neighbours found.  Anchors with very many kinds of runs, such as a line
found on every page, are instead spread over the cluster passage by passage.

Hashes come from the prefix sums of a polynomial, so that the hash of any part of
a text takes one step.  A binary search over them finds how far two suffixes
agree, which makes each comparison of the mergesort logarithmic.  Neighbours that
seem equal are then compared byte by byte.  Where passages are only counted, they
must agree in two 64-bit hashes, their own and that of their anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginpulse.llm.shared_tables import saved

PASSAGE = 200
ANCHOR = 32

#: Anchors that a passage chooses from.
CHOICES = PASSAGE - ANCHOR + 1

#: Texts are read in parts that begin this many passages.
PART = 1 << 20

#: More different runs of one anchor than this are spread passage by passage.
TASK_RUNS = 20_000

#: Passages compared byte by byte at a time.
CHECKED = 1 << 16

_random = np.random.default_rng(200)
_BYTES = _random.integers(0, 2**63, 256, np.uint64)
_BASE = int(_random.integers(2**62, 2**63, dtype=np.uint64)) | 1
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, PART + PASSAGE), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:count]


class PrefixHashes:
    """Hashes of all parts of some bytes."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._back = _power(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts, lengths) -> np.ndarray:
        """The hash of ``lengths`` bytes from each of ``starts``."""
        values = (self._sums[starts + lengths] - self._sums[starts]) * self._back[starts]
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return values ^ (values >> np.uint64(29))


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each run of ``CHOICES`` neighbouring hashes the place of the smallest,
    of equal ones the last.

    Minima are taken from the start and to the end of fixed blocks; a run
    consists of the end of one block and the start of the next.
    """
    count = len(hashes) - CHOICES + 1
    padded = np.full(-(-len(hashes) // CHOICES) * CHOICES, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(hashes)] = hashes
    blocks = padded.reshape(-1, CHOICES)
    places = np.arange(len(padded)).reshape(blocks.shape)
    head = np.minimum.accumulate(blocks, 1)
    head_at = np.maximum.accumulate(np.where(blocks == head, places, 0), 1).ravel()[CHOICES - 1 :][:count]
    tail = np.minimum.accumulate(blocks[:, ::-1], 1)
    lower = np.ones(blocks.shape, bool)
    lower[:, 1:] = tail[:, 1:] < tail[:, :-1]
    tail_at = np.minimum.accumulate(np.where(lower, places[:, ::-1], len(padded)), 1)[:, ::-1].ravel()[:count]
    head_first = head.ravel()[CHOICES - 1 :][:count] <= tail[:, ::-1].ravel()[:count]
    return np.where(head_first, head_at, tail_at)


def runs(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of passages in a text: anchor hash, content hash, first passage and number of passages."""
    for part in range(0, len(data) - PASSAGE + 1, PART):
        piece = data[part : part + PART + PASSAGE - 1]
        hashes = PrefixHashes(piece)
        anchors = hashes.of(np.arange(len(piece) - ANCHOR + 1), ANCHOR)
        at = _anchors(anchors)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
        counts = np.diff(np.append(starts, len(at)))
        contents = hashes.of(starts, counts + PASSAGE - 1)
        yield anchors[at[starts]], contents, starts + part, counts


def _bytes(text) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch.column("text")):
            for anchor, content, start, count in runs(_bytes(text)):
                same = pa.array(np.full(len(start), row))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(same),
                        batch.column("text_hash").take(same),
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(start),
                        pa.array(count.astype(np.int32)),
                    ],
                    ["id", "text_hash", "anchor", "content", "start", "passages"],
                )


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs; for runs to be spread, the hashes of their passages."""
    for batch in batches:
        columns: list[list] = [[] for _ in range(5)]
        at = []
        for row, text in enumerate(batch.column("text")):
            data = _bytes(text)
            for run in batch.column("runs")[row].as_py():
                start, count = run["start"], run["passages"]
                piece = data[start : start + count + PASSAGE - 1]
                hashes = PrefixHashes(piece).of(np.arange(count), PASSAGE).view(np.int64) if run["spread"] else None
                at.append(row)
                values = run["anchor"], start, count, None if run["spread"] else piece.tobytes(), hashes
                for column, value in zip(columns, values):
                    column.append(value)
        types = pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(at, pa.int64())),
                batch.column("text_hash").take(pa.array(at, pa.int64())),
                *[pa.array(column, type_) for column, type_ in zip(columns, types)],
            ],
            ["id", "text_hash", "anchor", "start", "passages", "bytes", "hashes"],
        )


class Suffixes:
    """Suffixes of some bytes, compared by their first ``PASSAGE`` bytes."""

    def __init__(self, data: np.ndarray):
        self._data = data
        self.hashes = PrefixHashes(data)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), PASSAGE)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.of(a, middle) == self.hashes.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def precede(self, a: np.ndarray, b: np.ndarray, equal: np.ndarray) -> np.ndarray:
        """Whether those at ``a`` sort before those at ``b``; ``equal`` says so for equal ones."""
        common = self.agree(a, b)
        differ = np.minimum(common, PASSAGE - 1)
        return np.where(common == PASSAGE, equal, self._data[a + differ] < self._data[b + differ])

    def sort(self, places: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The order of the suffixes at ``places``, group by group.

        A mergesort from the bottom up.  All merges of a pass run at once: each
        suffix moves on by the number of those in the neighbouring stretch that
        come before it.
        """
        order = np.argsort(groups, kind="stable")
        begin, end = (np.searchsorted(groups[order], groups[order], side) for side in ("left", "right"))
        nth = np.arange(len(order)) - begin
        width = 1
        while width < (end - begin).max(initial=0):
            stretch = nth // width
            first = np.minimum(begin + (stretch ^ 1) * width, end)
            low, high = first.copy(), np.minimum(first + width, end)
            while len(left := np.flatnonzero(low < high)):
                middle = (low[left] + high[left]) // 2
                before = self.precede(places[order[middle]], places[order[left]], stretch[left] % 2 == 1)
                low[left] = np.where(before, middle + 1, low[left])
                high[left] = np.where(before, high[left], middle)
            merged = np.empty_like(order)
            merged[begin + stretch // 2 * 2 * width + nth % width + low - first] = order
            order = merged
            width *= 2
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the passages at ``a`` and ``b`` are the same, byte by byte where their hashes are."""
        same = self.hashes.of(a, PASSAGE) == self.hashes.of(b, PASSAGE)
        passages = np.lib.stride_tricks.sliding_window_view(self._data, PASSAGE) if same.any() else None
        alike = np.flatnonzero(same)
        for start in range(0, len(alike), CHECKED):
            part = alike[start : start + CHECKED]
            same[part] = (passages[a[part]] == passages[b[part]]).all(1)
        return same


def _repeats_among(table: pa.Table) -> pa.RecordBatch:
    """Passages that occur twice or more among whole groups of runs, as stretches of their texts."""
    counts = table["passages"].to_numpy().astype(np.int64)
    suffixes = Suffixes(np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8))
    lengths = counts + PASSAGE - 1
    begins = np.cumsum(lengths) - lengths
    run = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = begins[run] + nth
    # Equal passages hold their anchor at the same place, the last one with its hash.
    anchors = table["anchor"].to_numpy().view(np.uint64)
    held = suffixes.hashes.of(begins[:, None] + np.arange(CHOICES), ANCHOR) == anchors[:, None]
    anchor_at = CHOICES - 1 - held[:, ::-1].argmax(1)
    groups = np.unique(anchors, return_inverse=True)[1][run] * CHOICES + anchor_at[run] - nth
    order = suffixes.sort(places, groups)
    near = np.flatnonzero(groups[order][1:] == groups[order][:-1])
    same = near[suffixes.equal(places[order[near]], places[order[near + 1]])]
    found = np.zeros(len(run), bool)
    found[order[same]] = found[order[same + 1]] = True
    # Neighbouring passages of a run become one stretch.
    first = found & ~(np.append(False, found[:-1]) & (nth > 0))
    last = found & ~(np.append(found[1:], False) & np.append(nth[1:] > 0, False))
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    rows = pa.array(run[starts])
    return pa.RecordBatch.from_arrays(
        [
            table["id"].combine_chunks().take(rows),
            table["text_hash"].combine_chunks().take(rows),
            pa.array(table["start"].to_numpy()[run[starts]] + nth[starts]),
            pa.array((ends - starts + 1).astype(np.int32)),
        ],
        ["id", "text_hash", "start", "passages"],
    )


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare runs sorted by anchor, some thousand at a time, never parting those of one anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) < TASK_RUNS:
            continue
        table = pa.Table.from_batches(held)
        anchors = table["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))
        if whole:
            yield _repeats_among(table.slice(0, whole))
        held = table.slice(whole).to_batches()
    if held:
        yield _repeats_among(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(5)]
        for text, stretches in zip(batch.column("text"), batch.column("stretches")):
            data = _bytes(text)
            change = np.zeros(len(data) + 1, np.int32)
            if stretches.is_valid:
                begins = stretches.values.field("start").to_numpy()
                np.add.at(change, begins, 1)
                np.add.at(change, begins + stretches.values.field("passages").to_numpy() + PASSAGE - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int(np.count_nonzero(gone & ~np.append(False, gone[:-1])))
            values = len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept
            for column, value in zip(columns, values):
                column.append(value)
        types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *[pa.array(column, type_) for column, type_ in zip(columns, types)]],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a passage found again elsewhere, in the same text or another.

    Returns one row per row of ``docs``: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (stretches cut), ``kept_sha256`` and ``kept``, the remaining
    UTF-8 bytes.  All copies of a passage are cut, the first included.  Texts
    shorter than a passage stay whole; null counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    id_type = docs.schema[id_col].dataType.simpleString()
    found = saved(
        texts.mapInArrow(
            _find_runs,
            f"id {id_type}, text_hash bigint, anchor bigint, content bigint, start bigint, passages int",
        )
    )
    kind = ["anchor", "content"]
    one = [F.first(column).alias(column) for column in ("id", "text_hash", "start", "passages")]
    kinds = saved(found.groupBy(*kind).agg(F.count(F.lit(1)).alias("copies"), *one))
    whole = found.join(kinds.where("copies > 1").select(*kind), kind, "left_semi")

    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    open_runs = (
        kinds.join(several, "anchor")
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("start", "passages", "anchor", (F.col("kinds") > TASK_RUNS).alias("spread"))).alias("runs"))
    )

    def with_texts(table: DataFrame, how: str) -> DataFrame:
        side = table.withColumnsRenamed({"id": "_id", "text_hash": "_text_hash"})
        same = texts["id"].eqNullSafe(side["_id"]) & (texts["text_hash"] == side["_text_hash"])
        return texts.join(side, same, how).drop("_id", "_text_hash")

    cut = saved(
        with_texts(open_runs, "inner").mapInArrow(
            _cut_runs,
            f"id {id_type}, text_hash bigint, anchor bigint, start bigint, passages int, bytes binary, hashes array<bigint>",
        )
    )
    stretch = f"id {id_type}, text_hash bigint, start bigint, passages int"
    together = (
        cut.where("bytes is not null").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare_runs, stretch)
    )
    spread = cut.where("hashes is not null").select("id", "text_hash", "anchor", "start", F.posexplode("hashes").alias("nth", "hash"))
    again = spread.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    apart = spread.join(again, ["anchor", "hash"]).select(
        "id", "text_hash", (F.col("start") + F.col("nth")).alias("start"), F.lit(1).alias("passages")
    )
    stretches = (
        whole.select("id", "text_hash", "start", "passages")
        .unionByName(together)
        .unionByName(apart)
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("start", "passages")).alias("stretches"))
    )
    return (
        with_texts(stretches, "left")
        .mapInArrow(
            _remove,
            f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
        )
        .withColumnRenamed("id", id_col)
    )
