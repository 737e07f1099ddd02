"""Best-fit packing of tokenized documents into sequences of fixed length.

Only how many pieces have each length decides how well they pack, and a sequence
of 2,048 tokens knows 2,048 lengths at most.  So pieces of equal length form one
run, as do sequences with equal gaps, and each round of the packing matches a
run of pieces with the smallest gaps that hold it: pieces are ranked within
their run, the first ranks win the gaps, the gaps shrink, and the rest try the
next larger gaps or open new sequences.  The rounds see nothing but run lengths,
whatever the number of documents, while tokenizing, ranking and placing the
pieces is spread over the cluster.

The result is what best-fit decreasing gives when it places piece by piece.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginpulse.llm.shared_tables import saved
from loginpulse.llm.tokens import word_tokens

CAPACITY = 2048

#: Closes every document.
END_ID = 0

#: Documents are tokenized in groups of about so many characters, or one by one if longer.
GROUP_CHARS = 4_000_000


class Placement(NamedTuple):
    """Pieces of one length, from a rank on, laid ``per_sequence`` to a sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def best_fit(pieces: Mapping[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Pack runs of equal pieces (length to number), longest first."""
    placements: list[Placement] = []
    gaps: list[tuple[int, int, int]] = []  # size, first sequence, number of sequences
    opened = 0
    for length in sorted(pieces, reverse=True):
        rank, left = 0, pieces[length]
        while left:
            fit = bisect_left(gaps, (length,))
            if fit < len(gaps):
                gap, first, sequences = gaps.pop(fit)
            else:
                gap, first, sequences = capacity, opened, -(-left // (capacity // length))
                opened += sequences
            per_sequence = min(gap // length, left)
            used = min(sequences, left // per_sequence)
            placements.append(Placement(length, rank, used * per_sequence, first, per_sequence, capacity - gap))
            if gap > per_sequence * length:
                insort(gaps, (gap - per_sequence * length, first, used))
            if used < sequences:
                insort(gaps, (gap, first + used, sequences - used))
            rank += used * per_sequence
            left -= used * per_sequence
    return placements


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of ``texts`` with about ``GROUP_CHARS`` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text.as_buffer() or b"") if text.is_valid else 0
        if i > start and held + size > GROUP_CHARS:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += size
    yield texts.slice(start)


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``capacity``.

    Besides the id: ``piece`` and ``start`` within the document, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, if asked
    for, the ``ids``.  ``task`` and ``nth`` number the pieces of equal length
    that one task made.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = "piece int, start bigint, length int, ids_crc32 bigint, task int, nth bigint"
    schema = f"id {id_type}, {schema}" + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, made = word_tokens(tokenizer_file), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            row = 0
            for texts in _groups(batch.column("text")):
                tokens, ends = encoder.encode(texts)
                columns: dict[str, list] = {name: [] for name in ("at", "piece", "start", "length", "crc", "nth", "ids")}
                begin = 0
                for end in ends.tolist():
                    ids = np.append(tokens[begin:end], np.uint32(END_ID)).astype("<u4")
                    begin = end
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        values = row, piece, start, len(part), zlib.crc32(part), made[len(part)], part
                        for column, value in zip(columns.values(), values):
                            column.append(value)
                        made[len(part)] += 1
                    row += 1
                out = [
                    batch.column("id").take(pa.array(columns["at"], pa.int64())),
                    pa.array(columns["piece"], pa.int32()),
                    pa.array(columns["start"], pa.int64()),
                    pa.array(columns["length"], pa.int32()),
                    pa.array(columns["crc"], pa.int64()),
                    pa.array([task] * len(columns["at"]), pa.int32()),
                    pa.array(columns["nth"], pa.int64()),
                ]
                names = ["id", "piece", "start", "length", "ids_crc32", "task", "nth"]
                if with_ids:
                    offsets = np.cumsum([0] + columns["length"]).astype(np.int32)
                    ids = np.concatenate([np.zeros(0, np.int32), *columns["ids"]]).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def pack(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Place all documents in as few sequences of ``capacity`` tokens as best fit finds.

    Returns one row per piece: the document's id, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` if asked for.  Only documents longer than a sequence are cut.  Null
    and empty texts are a single end token.  Rows that repeat a document are
    packed each.
    """
    pieces = saved(tokenized_pieces(docs, tokenizer_file, capacity, id_col, text_col, with_ids))
    made = saved(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("made")))
    runs = {row.length: row.made for row in made.groupBy("length").agg(F.sum("made").alias("made")).collect()}

    # A rank counts the pieces of equal length in earlier tasks, then those before it in its own.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("length", "task", F.coalesce(F.sum("made").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))

    schema = "length int, first_rank bigint, pieces bigint, first_sequence bigint, per_sequence bigint, first_offset bigint"
    # One row per run of equal pieces and gap: its size depends on the capacity alone.
    plan = F.broadcast(docs.sparkSession.createDataFrame(best_fit(runs, capacity), schema))
    nth = F.col("rank") - F.col("first_rank")
    ids = ["ids"] if with_ids else []
    return (
        ranked.join(plan, "length")
        .where((nth >= 0) & (nth < F.col("pieces")))
        .select(
            F.col("id").alias(id_col),
            "piece",
            "start",
            F.col("length").cast("bigint").alias("length"),
            "ids_crc32",
            (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
            *ids,
        )
    )
