import math
import random
import re
from collections import Counter, defaultdict

import pytest

from loginpulse.llm.text_probability import ORDER, score_texts

SCHEMA = "doc_id long, text string, held_out boolean, block string"


def tokens(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def coded(text):
    return b"\n" * ORDER + " ".join(tokens(text)).encode() + b"\n"


def brute_force(rows):
    """Both scores of every row, with one plain trie of counts and the escapes followed byte by byte."""
    words, trie = Counter(), defaultdict(Counter)
    for _, text, held_out, *_ in rows:
        if not held_out:
            words.update(tokens(text) + [None])
            data = coded(text)
            for i in range(ORDER, len(data)):
                for order in range(ORDER + 1):
                    trie[data[i - order : i]][data[i]] += 1
    total, found = sum(words.values()), []
    for doc_id, text, held_out, *_ in rows:
        said, data, score = tokens(text) + [None], coded(text), 0.0
        for i in range(ORDER, len(data)):
            excluded = set()
            for order in range(ORDER, -1, -1):
                left = {byte: n for byte, n in trie.get(data[i - order : i], {}).items() if byte not in excluded}
                room = sum(left.values()) + len(left)
                if data[i] in left:
                    score += math.log10(left[data[i]] / room)
                    break
                if left:
                    score += math.log10(len(left) / room)
                excluded |= set(left)
            else:
                score -= math.log10(256 - len(excluded))
        base = sum(math.log10((words[word] + 1) / (total + len(words) + 1)) for word in said)
        found.append((doc_id, bool(held_out), len(said), sum(word in words for word in said), total, base, score))
    return sorted(found, key=str)


def scored(spark, rows, parts=3):
    return sorted((tuple(row) for row in score_texts(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()), key=str)


@pytest.mark.parametrize("held_out_only", [False, True])
def test_equals_a_plain_trie(spark, held_out_only):
    rnd = random.Random(6)
    rows = [
        (i, "".join(rnd.choice(["a", "b", "The", "é", "re", " ", " ", "\n", "\t", "."]) for _ in range(rnd.randint(0, 120))), held_out_only or i % 7 == 2, "x")
        for i in range(60)
    ]
    rows += [(100, None, False, None), (101, "", None, None), (102, "\x00 日本", True, None), (102, "twice", held_out_only, None)]
    if held_out_only:
        rows = [(i, text, True, block) for i, text, _, block in rows]
    found, expected = scored(spark, rows), brute_force(rows)
    assert [row[:5] for row in sorted(found)] == [row[:5] for row in sorted(expected)]
    for got, want in zip(sorted(found), sorted(expected)):
        assert got[5:] == pytest.approx(want[5:], rel=1e-5, abs=1e-5)
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_held_out_texts_of_the_corpus_are_more_probable_than_shuffled_ones(spark):
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choice(["ka", "lo", "mi", "ne", "tu"]) for _ in range(3)) for _ in range(200)]
    rows = [(i, " ".join(rnd.choices(vocabulary, k=50)), False, None) for i in range(200)]
    text = " ".join(rnd.choices(vocabulary, k=50))
    mixed = "".join(rnd.sample(text, len(text)))
    found = {row[0]: row for row in scored(spark, rows + [(1000, text, True, None), (1001, mixed, True, None)])}
    assert found[1000][6] > found[1001][6] / 3
