"""Phrases whose words occur together more often than chance would have it.

Almost all word sequences of a corpus are rare, and counting them all would shuffle
many times its size.  So words and pairs are first counted roughly, by one
Misra-Gries summary for each hash partition.  A summary drops counts only as long
as what it has taken from any of them stays below the threshold, so every word and
pair that reaches the threshold survives.  A longer phrase that does consists of
surviving pairs.  The second pass over the texts counts exactly what survived.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginpulse.sources.workspace import saved

#: Phrases have 2 to so many words.
MAX_WORDS = 5

#: Survivors are marked in a table of so many bits, 16 MB for any corpus.  If it fills up, more has to be counted exactly.
BITS = 1 << 27

#: A summary drops counts when it has more than these.  It needs more only if over 100 million pairs of one partition reach it.
CAPACITY = 1 << 20

#: Texts are scanned in parts of about so many bytes, cut where phrases end.
PART_BYTES = 1 << 22

_GAP, _STOP, _WORD = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _GAP
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _STOP
_LOWER = bytes(range(256)).lower()

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MASK = (1 << 64) - 1


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 1 << 64))])
    return powers[:count]


class Scanner:
    """Finds the words of texts as numbers, many at a time; ``kind`` says which bytes part words and phrases."""

    def __init__(self, kind: np.ndarray = _KIND) -> None:
        self._kind = kind
        self._up = _powers(_BASE, 0)
        self._down = self._up

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start, end and phrase limit number of every word."""
        data = np.frombuffer(text, np.uint8)
        if len(self._up) <= len(data):
            self._up = _powers(_BASE, len(data) + 1)
            self._down = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        kind = self._kind[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (kind == _WORD).view(np.int8), [0]))))
        starts, ends = edges[::2], edges[1::2]
        # Sums of byte times power give each word's hash by one subtraction, wherever it stands.
        sums = np.concatenate(([np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)])))
        hashes = _mix((sums[ends] - sums[starts]) * self._down[starts])
        return hashes, starts, ends, np.cumsum(kind == _STOP, dtype=np.int64)[starts]


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Lower-case texts of each language, joined by line ends, in parts of bounded size."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary())):
        texts.setdefault("und" if lang is None else lang, []).append(text.as_py() or b"")
    for lang, parts in texts.items():
        for part in text_parts(b"\n".join(parts).translate(_LOWER)):
            yield lang, part


def text_parts(text: bytes, size: int = PART_BYTES) -> Iterator[bytes]:
    """``text`` in parts that end with a line, of ``size`` bytes at most unless one line is longer."""
    start = 0
    while start < len(text):
        stop = len(text)
        if stop - start > size:
            stop = text.rfind(b"\n", start, start + size) + 1 or text.find(b"\n", start + size) + 1 or stop
        yield text[start:stop]
        start = stop


def _sequence(hashes: np.ndarray, lang: str, words: int) -> np.ndarray:
    """Hashes of all runs of ``words`` words."""
    seed = np.uint64(hash_text(lang))
    keys = hashes[: max(len(hashes) - words + 1, 0)] + seed
    for step in range(1, words):
        keys = _mix(keys) + hashes[step : step + len(keys)]
    return _mix(keys + np.uint64(words))


def hash_text(text: str) -> int:
    """A 64-bit number for a short text that is the same in every process."""
    value = 0
    for byte in text.encode():
        value = (value * _BASE + byte + 1) & _MASK
    return value


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _packed_counts(parts: int):
    """Rough keys of words and pairs, counted within each batch, as one row for each hash partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, found, size = Scanner(), [], 0

        def packed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64(_MASK // parts))
            rows = list(zip(np.split(keys, cuts), np.split(counts.astype(np.uint32), cuts)))
            return pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), *[pa.array([row[i].tobytes() for row in rows], pa.binary()) for i in (0, 1)]],
                ["part", "keys", "counts"],
            )

        for batch in batches:
            for lang, text in _by_language(batch):
                hashes, _, _, limits = scanner.words(text)
                found += [_sequence(hashes, lang, 1), _sequence(hashes, lang, 2)[limits[1:] == limits[:-1]]]
                size += 2 * len(hashes)
                if size > PART_BYTES:
                    yield packed()
                    found, size = [], 0
        if size:
            yield packed()

    return count


class Summary:
    """A Misra-Gries summary: counts of the frequent keys of a stream, short by less than ``threshold``."""

    def __init__(self, threshold: int, capacity: int = CAPACITY) -> None:
        self.threshold, self.capacity, self.taken = threshold, capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge other counts, such as those of another summary."""
        self.keys, self.counts = _summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.taken + cut < self.threshold:
                self.taken += cut
                kept = self.counts > cut
                self.keys, self.counts = self.keys[kept], self.counts[kept] - cut
            else:
                self.capacity *= 2

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        return self.keys[self.counts + self.taken >= self.threshold]


def _survivors(threshold: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, size = Summary(threshold), [], 0

        def merge() -> None:
            keys, counts = (np.concatenate(arrays) for arrays in zip(*waiting))
            summary.add(keys, counts.astype(np.int64))

        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                waiting.append((np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32)))
                size += len(waiting[-1][0])
                if size > CAPACITY:
                    merge()
                    waiting, size = [], 0
        if waiting:
            merge()
        places = np.unique(summary.frequent() % np.uint64(BITS)).astype(np.int64)
        for start in range(0, len(places), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(places[start : start + 10_000])], ["place"])

    return summarize


def _bit_table(survivors: DataFrame) -> np.ndarray:
    """The places of survivors as one table of ``BITS`` bits, put together from words of 64."""
    words = survivors.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    table = np.zeros(BITS // 64, np.int64)
    for batch in words.toArrow().to_batches():  # at most BITS / 64 rows, whatever the corpus
        table[batch.column("word").to_numpy()] = batch.column("bits").to_numpy()
    return table.view(np.uint64)


def _exact_counts(table, max_words: int, parts: int):
    """Counts of surviving words and of phrases made of surviving pairs, with their text.

    Each text part gives one row for each hash partition, with all its phrases.
    """

    def survives(keys: np.ndarray) -> np.ndarray:
        place = keys % np.uint64(BITS)
        return (table.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            for lang, text in _by_language(batch):
                hashes, starts, ends, limits = scanner.words(text)
                # The phrase without words stands for all of them.
                phrases, counts, owners = [b""], [np.array([len(hashes)])], [np.zeros(1, np.int64)]
                paired = survives(_sequence(hashes, lang, 2)) & (limits[1:] == limits[:-1])
                fits = np.ones(len(hashes), bool)
                for words in range(1, max_words + 1):
                    if words > 1:
                        fits = fits[: max(len(hashes) - words + 1, 0)] & paired[words - 2 :]
                    at = np.flatnonzero(survives(_sequence(hashes, lang, 1)) if words == 1 else fits)
                    keys, first, times = np.unique(_sequence(hashes, lang, words)[at], return_index=True, return_counts=True)
                    at = at[first]
                    phrases += [b" ".join(text[s:e].split()) for s, e in zip(starts[at].tolist(), ends[at + words - 1].tolist())]
                    counts.append(times)
                    owners.append((keys % np.uint64(parts)).astype(np.int64))
                counts, owner = np.concatenate(counts), np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                rows = [
                    (int(owner[at[0]]), b"\n".join([phrases[i] for i in at.tolist()]), counts[at].astype(np.int64).tobytes())
                    for at in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)
                ]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), *columns], ["lang", "part", "phrases", "counts"])

    return count


def _added_up(threshold: int):
    """The phrases of one hash partition that reach the threshold, over all texts of a language."""

    def add(table: pa.Table) -> pa.Table:
        phrases = [phrase for row in table.column("phrases") for phrase in row.as_py().split(b"\n")]
        counts = np.concatenate([np.frombuffer(row.as_py(), np.int64) for row in table.column("counts")])
        found = pa.table({"phrase": pa.array(phrases, pa.binary()), "n": counts}).group_by("phrase").aggregate([("n", "sum")])
        found = found.filter(pc.or_(pc.greater_equal(found["n_sum"], threshold), pc.equal(found["phrase"], b"")))
        lang = pa.array([table.column("lang")[0].as_py()] * len(found), pa.string())
        text = found["phrase"].cast(pa.string())
        return pa.table({"lang": lang, "phrase": pc.if_else(pc.equal(text, ""), None, text), "n": found["n_sum"]})

    return add


def phrase_counts(docs: DataFrame, threshold: int, max_words: int = MAX_WORDS) -> DataFrame:
    """Exact counts, per language, of all words and phrases that occur ``threshold`` times or more.

    Returns ``lang``, ``phrase`` (words joined by spaces) and ``n``.  The row without
    ``phrase`` counts all words of the language.
    """
    texts = docs.select("lang", "text")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(_packed_counts(parts), "part int, keys binary, counts binary")
    survivors = packed.repartition(parts, "part").mapInArrow(_survivors(threshold), "place bigint")
    table = spark.sparkContext.broadcast(_bit_table(survivors))
    counted = texts.mapInArrow(_exact_counts(table, max_words, parts), "lang string, part int, phrases binary, counts binary")
    return counted.groupBy("lang", "part").applyInArrow(_added_up(threshold), "lang string, phrase string, n bigint")


def collocations(docs: DataFrame, threshold: int = 100, top: int = 2000, max_words: int = MAX_WORDS) -> DataFrame:
    """The phrases of each language whose parts attract each other most.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  Null text is
    empty, and null language is ``und``.  Letters A to Z compare in lower case.
    Words are parted by spaces and tabs; no phrase crosses one of ``.,;:!?`` or a
    line end.

    A phrase of 2 to ``max_words`` words counts if it occurs ``threshold`` times.
    Cut in two, its score is 1000 times how much more often it occurs than its
    parts would meet by chance; the weakest cut counts, and of equal ones the first.
    A phrase that never occurs outside a longer candidate is left out.  Returns the
    ``top`` phrases of each language by score, then frequency, then text: ``lang``,
    ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of its parts),
    ``n`` (words of the language) and ``score``.
    """
    counts = saved(phrase_counts(docs, threshold, max_words))
    known = counts.where("phrase is not null")
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    candidates = known.withColumn("words", words).where(F.size("words") > 1).withColumnRenamed("n", "a")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    by_chance = "(cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    score = F.expr(f"(cast(a as decimal(17,0)) * cast(total as decimal(17,0)) * 1000BD) div {by_chance}")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(1, size(words)), start -> transform(sequence(1, size(words)), length -> "
        "if(length > 1 and length < size(words) and start + length - 1 <= size(words), array_join(slice(words, start, length), ' '), null))))"
    )
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("within"))
    longer = longer.where("phrase is not null").groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    alone = weakest.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
