"""Word shingles of texts as numbers, and min-hashes of shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5

#: Min-hashes of a set are taken over so many shingles at a time.
ROWS = 4096

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words.

    Words are parted by white space and compared in lower case.  A text with
    fewer words is one shingle; one without any, null included, has none.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts.fill_null(""))))
    coded = lists.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()], np.uint64)
    codes = coded.indices.to_numpy()
    hashed = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    joined = hashed[: max(len(hashed) - words + 1, 0)].copy()
    for step in range(1, words):
        joined = joined * _MULTIPLIER + hashed[step : step + len(joined)]
    joined = _mix(joined)
    sets = []
    for text, begin, end in zip(texts, ends[:-1].tolist(), ends[1:].tolist()):
        if end - begin >= words:
            sets.append(np.unique(joined[begin : end - words + 1]))
        elif not text.is_valid or not text.as_py().strip():
            sets.append(np.zeros(0, np.uint64))
        else:
            short = np.zeros(1, np.uint64)
            for word in hashed[begin:end]:
                short = short * _MULTIPLIER + word
            sets.append(_mix(short))
    return sets


def min_hashes(shingles: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """``count`` tokens of a set.  Two sets agree in each with the probability
    of their Jaccard similarity."""
    random = np.random.default_rng(seed)
    factors, terms = random.integers(1, 2**63, (2, count), np.uint64)
    lowest = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), ROWS):
        part = shingles[start : start + ROWS, None] * (factors | np.uint64(1)) + terms
        lowest = np.minimum(lowest, (part >> np.uint64(24)).min(0))
    return lowest
