import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loginpulse.llm.collocations import Summary, collocations

SCHEMA = "lang string, text string, phrase string"


def brute_force(rows, threshold, top, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        within = {
            long[i:j] for long, a in candidates.items() for i in range(len(long)) for j in range(i + 2, len(long) + 1)
            if j - i < len(long) and a >= candidates[long[i:j]]
        }
        scored = []
        for phrase, a in candidates.items():
            cuts = [(1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in within:
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("threshold, top", [(3, 10_000), (20, 15)])
def test_equals_counting_everything(spark, threshold, top):
    rnd = random.Random(threshold)
    words = ["a", "B", "b", "New", "york", "é", "É", "x y", "\x1f", "city", "of", "light"]
    rows = []
    for i in range(400):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r"]) for _ in range(rnd.randint(0, 60)))
        rows.append((rnd.choice(["en", "en", "en", "fr", None, "und"]), text, "another column"))
    rows += [("en", None, None), ("en", "", None), ("de", "New York City " * 5000, None)]
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), threshold, top).collect()
    assert sorted(tuple(row) for row in found) == brute_force(rows, threshold, top)
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summary_keeps_all_frequent_keys_in_little_room():
    random = np.random.default_rng(1)
    keys = np.concatenate([random.integers(1000, 2**40, 200_000), np.repeat(np.arange(50), 400)]).astype(np.uint64)
    random.shuffle(keys)
    summary = Summary(threshold=300, capacity=2000)
    for part in np.split(keys, 100):
        summary.add(*(array.astype(kind) for array, kind in zip(np.unique(part, return_counts=True), (np.uint64, np.int64))))
        assert len(summary.keys) <= 2000 + len(part)
    assert set(range(50)) == set(summary.frequent().tolist()) and summary.capacity == 2000
