"""How probable texts are to a model learned from other texts of the corpus.

The model is prediction by partial matching.  It guesses each byte from the
``ORDER`` bytes before it, as often as each byte followed them in training.  If the
byte never did, the model pays for an escape and goes on with one byte less of
context, where bytes that the longer context knew are out of the question.

The counts of all contexts form a trie that grows with the corpus, so no task holds
it whole.  Texts are put into blocks.  Each block sends its distinct byte sequences,
with their counts, to the tasks that own the contexts; those add up the counts of
all blocks, and answer with a probability for each sequence asked for.  All contexts
that end with the same two bytes have one owner, which therefore sees all shorter
ones too, down to two bytes; the counts for shorter contexts are a table of 65,536
numbers.  Words travel the same way, for a plain model of word frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginpulse.llm.collocations import Scanner, _mix, text_parts
from loginpulse.sources.workspace import saved

#: Bytes of context.  With the byte they predict and a text's place in its block, they must fit into 64 bits.
ORDER = 5

#: Texts are put together to blocks of this size or more, or of this many texts.
BLOCK_BYTES = 1 << 23
BLOCK_TEXTS = 1 << 16

_WORDS, _BYTES = 0, 1
_KIND = np.full(256, 2, np.uint8)
_KIND[ord(" ")], _KIND[ord("\n")] = 0, 1
_LOWER = bytes(range(256)).lower()
_END = np.uint64(1)  # the token at the end of each text
_ONE = np.uint64(1)
_SCANNER = Scanner(_KIND)
_PLACE_BITS = np.uint64(BLOCK_TEXTS.bit_length() - 1)


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as lower-case words with single spaces, each between line ends, in blocks."""
    first = TaskContext.get().partitionId() << 32
    ids, held, texts, size, made = [], [], [], 0, 0

    def block() -> pa.RecordBatch:
        text = b"".join(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([first + made]), pa.array([ids], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.bool_())),
             pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([pa.compress(text, "zstd", asbytes=True)], pa.binary())],
            ["block", "ids", "held_out", "sizes", "text"],
        )

    for batch in batches:
        ids_, held_ = batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist()
        for doc_id, is_held, text in zip(ids_, held_, batch.column("text").cast(pa.large_binary())):
            words = b" ".join((text.as_py() or b"").translate(_LOWER).split())
            ids.append(doc_id)
            held.append(bool(is_held))
            texts.append(b"\n" * ORDER + words + b"\n")
            size += len(texts[-1])
            if size >= BLOCK_BYTES or len(ids) == BLOCK_TEXTS:
                yield block()
                ids, held, texts, size, made = [], [], [], 0, made + 1
    if ids:
        yield block()


class Block:
    """The tokens and byte sequences of a block's texts as numbers."""

    def __init__(self, row: dict) -> None:
        self.ids, self.held_out = row["ids"], np.array(row["held_out"])
        sizes = np.array(row["sizes"])
        self.sizes, self.ends = sizes, np.cumsum(sizes)
        self.text = pa.decompress(row["text"], int(self.ends[-1]), "zstd", asbytes=True)

    def keys(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Every token or byte sequence, and the place of its text in the block."""
        return self._words() if kind == _WORDS else self._sequences()

    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        found, at = [], 0
        for part in text_parts(self.text):
            hashes, starts, _, _ = _SCANNER.words(part)
            found.append((hashes >> _ONE, np.searchsorted(self.ends, starts + at, "right")))
            at += len(part)
        hashes, word_docs = (np.concatenate(arrays) for arrays in zip(*found))
        docs = np.arange(len(self.sizes), dtype=np.int32)
        return np.concatenate([hashes, np.full(len(docs), _END)]), np.concatenate([word_docs, docs])

    def _sequences(self) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(self.text, np.uint8)
        sequences = np.zeros(len(data) - ORDER, np.uint64)
        for step in range(ORDER + 1):
            sequences <<= np.uint64(8)
            sequences |= data[step : step + len(sequences)]
        scored = np.ones(len(data), bool)
        scored[((self.ends - self.sizes)[:, None] + np.arange(ORDER)).ravel()] = False
        return sequences[scored[ORDER:]], np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes - ORDER)

    def owners(self, kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
        """The part that owns each key: for byte sequences, by the last two bytes of context."""
        owner = _mix(keys if kind == _WORDS else (keys >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(parts)
        return owner.astype(np.uint16) if parts <= 1 << 16 else owner  # small numbers are sorted in linear time


def _questions(parts: int):
    """Distinct keys of each block, with their counts in training texts, for every owner."""

    def asked(row: dict) -> pa.RecordBatch:
        block, out = Block(row), []
        for kind in (_WORDS, _BYTES):
            keys, docs = block.keys(kind)
            marked = keys << _ONE
            marked |= block.held_out[docs]
            del keys, docs
            marked.sort()
            found = marked >> _ONE
            first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
            counts = np.add.reduceat((marked & _ONE == 0).astype(np.uint32), first).astype(np.uint32)
            found = found[first]
            owner = block.owners(kind, found, parts)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(1, parts, dtype=owner.dtype))
            for part, at in enumerate(np.split(order, cuts)):
                out.append((row["block"], kind, part, found[at].tobytes(), counts[at].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], ["block", "kind", "part", "keys", "counts"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield asked(row)  # a function of its own, so that a block is gone before the next one comes

    return ask


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other in the training texts."""

    def of_block(row: dict) -> np.ndarray:
        block = Block(row)
        keys, docs = block.keys(_BYTES)
        return np.bincount((keys & np.uint64(0xFFFF)).astype(np.int32)[~block.held_out[docs]], minlength=1 << 16)

    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            counts += of_block(row)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])


def log_probabilities(sequences: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence's last byte after the bytes before it.

    ``sequences`` are distinct and sorted; with their ``counts`` in training they
    cover every context that ends with the last two bytes of one of them.
    ``pairs`` has the counts of all pairs of bytes.
    """
    result = np.zeros(len(sequences))
    open_ = np.ones(len(sequences), bool)  # the byte hasn't been found yet
    # Of the next longer context: how many bytes it knows, and how often those follow the shorter one.
    longer_size = np.zeros(len(sequences))
    follow = pairs.reshape(256, 256).astype(np.float64)
    totals = follow.sum(0)
    keys, known = sequences[counts > 0], counts[counts > 0].astype(np.float64)
    excluded = np.zeros(len(sequences))
    for order in range(ORDER, -1, -1):
        context = (sequences >> np.uint64(8)) & np.uint64((1 << 8 * order) - 1)
        last = (sequences & np.uint64(0xFF)).astype(np.int64)
        if order >= 2:
            keys, places = np.unique(keys & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            known = np.bincount(places, known, len(keys))
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            mass, size = np.bincount(of, known, len(contexts)), np.bincount(of, minlength=len(contexts)).astype(np.float64)
            if order > 2:
                shorter = keys & np.uint64((1 << 8 * order) - 1)
                values, inverse = np.unique(shorter, return_inverse=True)
                below = np.bincount(inverse, known, len(values))[inverse]
            else:
                below = follow[((keys >> np.uint64(8)) & np.uint64(0xFF)).astype(np.int64), (keys & np.uint64(0xFF)).astype(np.int64)]
            covered = np.bincount(of, below, len(contexts))
            here, found = _lookup(contexts, context, mass, size, covered)
            mine, _ = _lookup(keys, (context << np.uint64(8)) | last.astype(np.uint64), known)
            times = mine[0]
            total, symbols, next_excluded = here
        elif order == 1:
            before = context.astype(np.int64)
            total, symbols, times = follow.sum(1)[before], (follow > 0).sum(1)[before].astype(np.float64), follow[before, last]
            next_excluded = ((follow > 0) * totals).sum(1)[before]
        else:
            total, symbols, times = np.full(len(sequences), totals.sum()), np.full(len(sequences), float((totals > 0).sum())), totals[last]
            next_excluded = np.zeros(len(sequences))
        mass_left, new = total - excluded, symbols - longer_size
        hit = open_ & (times > 0)
        result[hit] += np.log10(times[hit] / (mass_left + new)[hit])
        open_ &= times == 0
        escape = open_ & (new > 0)
        result[escape] += np.log10(new[escape] / (mass_left + new)[escape])
        longer_size, excluded = symbols, next_excluded
    result[open_] -= np.log10(256 - longer_size[open_])
    return result


def _lookup(keys: np.ndarray, wanted: np.ndarray, *columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Values of ``wanted`` in sorted distinct ``keys``; 0 where there is none."""
    if not len(keys):
        return [np.zeros(len(wanted)) for _ in columns], np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[place] == wanted
    return [np.where(found, column[place], 0.0) for column in columns], found


def _answers(pairs):
    """Add up the counts that all blocks sent for one part, and answer each of them."""

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(keys.as_py(), np.uint64) for keys in table.column("keys")]
        counts = np.concatenate([np.frombuffer(part.as_py(), np.uint32) for part in table.column("counts")])
        keys, places = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(places, counts, len(keys)) if len(keys) else np.zeros(0)
        if table.column("kind")[0].as_py() == _WORDS:
            values = np.log10(total + 1)[places]
        else:
            values = log_probabilities(keys, total, pairs.value)[places].astype(np.float32)
        cuts = np.cumsum([len(part) for part in asked])[:-1]
        rows = table.num_rows
        return table.select(["block", "kind", "part"]).append_column(
            "answers", pa.array([part.tobytes() for part in np.split(values, cuts)], pa.binary())
        ).append_column("tokens", pa.array([int(total.sum())] * rows)).append_column("distinct", pa.array([int((total > 0).sum())] * rows))

    return answer


def _scores(parts: int):
    """Sum the answers over the texts of a block."""

    def score(block_table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(block_table.to_pylist()[0])
        docs = len(block.ids)
        sums = {}
        for kind in (_WORDS, _BYTES):
            keys, of = block.keys(kind)
            if kind == _BYTES:
                # Sequences leave room for the text's place, so that sorting brings both in order at once.
                keys <<= _PLACE_BITS
                keys |= of.astype(np.uint64)
                keys.sort()
                of = (keys & np.uint64(BLOCK_TEXTS - 1)).astype(np.int32)
                keys >>= _PLACE_BITS
            else:
                order = np.argsort(keys)
                keys, of = keys[order], of[order]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            times, found = np.diff(first, append=len(keys)), keys[first]
            del keys
            order = np.argsort(block.owners(kind, found, parts), kind="stable")
            mine = sorted((row["part"], row["answers"], row["tokens"], row["distinct"]) for row in answers.to_pylist() if row["kind"] == kind)
            values = np.zeros(len(found))
            values[order] = np.concatenate([np.frombuffer(row[1], np.float64 if kind == _WORDS else np.float32) for row in mine])
            values = np.repeat(values, times)
            sums[kind] = np.bincount(of, values, docs)
            if kind == _WORDS:
                n_tokens, n_known = np.bincount(of, minlength=docs), np.bincount(of[values > 0], minlength=docs)
                tokens, distinct = sum(row[2] for row in mine), sum(row[3] for row in mine)
        return pa.table({
            "doc_id": pa.array(block.ids, pa.int64()), "held_out": pa.array(block.held_out), "n_tokens": n_tokens, "n_known": n_known,
            "train_tokens": pa.array([tokens] * docs, pa.int64()),
            "base_score": sums[_WORDS] - n_tokens * np.log10(tokens + distinct + 1), "score": sums[_BYTES],
        })

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text with models learned from the texts that aren't held out.

    ``docs`` has ``doc_id`` (an integer), ``text`` and ``held_out`` (null: false); other
    columns are ignored.  Null text is empty.  A text counts as its words in lower
    case (A to Z only), parted by single spaces, and an end.  Rows with equal ids are
    scored each.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 of the probability by
    word frequencies, add-one smoothed) and ``score`` (log10 of the probability by
    partial matching).
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = saved(docs.select("doc_id", "text", "held_out").mapInArrow(
        _block_texts, "block bigint, ids array<bigint>, held_out array<boolean>, sizes array<bigint>, text binary"
    ))
    follow = blocks.mapInArrow(_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # 65,536 rows at most
    pairs = np.zeros(1 << 16, np.int64)
    pairs[follow.column("pair").to_numpy()] = follow.column("n").to_numpy()
    shared = spark.sparkContext.broadcast(pairs)

    questions = blocks.mapInArrow(_questions(parts), "block bigint, kind bigint, part bigint, keys binary, counts binary")
    answers = questions.groupBy("kind", "part").applyInArrow(
        _answers(shared), "block bigint, kind bigint, part bigint, answers binary, tokens bigint, distinct bigint"
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(parts),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
