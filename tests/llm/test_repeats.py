import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from loginpulse.llm import repeats
from loginpulse.llm.repeats import PrefixHashes, Suffixes, remove_repeats
from tests.llm.helpers import documents

RNG = random.Random(3)
BASE = "".join(RNG.choice("abcdefgh é") for _ in range(3000))
TEXTS = [
    None, "", "a" * 1000, "ab" * 300, BASE, BASE[:900] + "X" + BASE[1000:2500], BASE[5:190], BASE[5:190], "zz" + BASE[100:320] + "yy" + BASE[2000:2250],
    "x" * 199, "k" * 201, "q" * 200, BASE[2700:] * 2, "".join(RNG.choice("klmnop") for _ in range(2000)),
]


def cut(texts):
    """Byte by byte: size, bytes cut, stretches and what is left."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + 200] for text in data for i in range(len(text) - 199))
    for text in data:
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        kept = bytes(byte for byte, out in zip(text, gone) if not out)
        yield len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept


@pytest.mark.parametrize("task_runs, part", [(20_000, 1 << 20), (1, 1 << 20), (3, 300)])
def test_equals_a_search_byte_by_byte(spark, monkeypatch, task_runs, part):
    """Also with anchors spread passage by passage, and with texts read in small parts."""
    monkeypatch.setattr(repeats, "TASK_RUNS", task_runs)
    monkeypatch.setattr(repeats, "PART", part)
    got = {row.doc_id: (*tuple(row)[1:5], bytes(row.kept)) for row in remove_repeats(documents(spark, TEXTS)).collect()}
    assert got == dict(enumerate(cut(TEXTS), 1))


def test_repeated_rows_are_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, BASE), (1, BASE), (1, BASE[::-1]), (None, None)], "doc_id long, text string")
    rows = remove_repeats(docs).collect()
    assert sorted((row.n_bytes > 0, row.n_removed == row.n_bytes) for row in rows) == [(False, True), (True, False), (True, True), (True, True)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_hashes_depend_on_content_only():
    data = np.frombuffer(b"xxabcabcabd", np.uint8)
    values = PrefixHashes(data).of(np.array([2, 5, 8]), 3)
    assert values[0] == values[1] != values[2]


def test_suffixes_sort_like_their_bytes():
    data = np.frombuffer(("ab" * 200 + BASE[:400] + "ab" * 200 + BASE[:300] * 2).encode(), np.uint8)
    places = np.random.default_rng(1).permutation(len(data) - 200)
    groups = places % 3
    suffixes = Suffixes(data)
    order = suffixes.sort(places, groups)
    keys = [(groups[i], data[places[i] : places[i] + 200].tobytes()) for i in order]
    assert sorted(order) == list(range(len(places)))
    assert keys == sorted(keys)
    same = suffixes.equal(places[order[:-1]], places[order[1:]])
    assert same.tolist() == [a[1] == b[1] for a, b in zip(keys, keys[1:])]
