import random

import pytest

from loginpulse.llm import near_copies as module
from loginpulse.llm.components import components
from loginpulse.llm.near_copies import drop_near_copies, near_copies, runs_for
from tests.llm.helpers import documents, prose


def edited(text, seed, edits):
    words, rng = text.split(), random.Random(seed)
    for place in rng.sample(range(len(words)), edits):
        words[place] = f"w{rng.randint(0, 10**9)}"
    return " ".join(words)


BASE = prose(7, 200)
TEXTS = [
    *[edited(BASE, seed, seed % 7) for seed in range(40)],
    *[prose(seed, 150) for seed in range(100, 120)],
    None, "", "two words", "Two  words", "other words", BASE, BASE.upper(), prose(5, 20_000),
]


def expected(texts):
    """Classes and links by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))))
    distinct = set(sets)
    near = {a: {b for b in distinct if a != b and len(a & b) >= 0.8 * len(a | b)} for a in distinct}
    roots = {}
    for first, start in enumerate(sets, 1):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = first
                stack.extend(near[node])
    return {i: (roots[s], len(near[s])) for i, s in enumerate(sets, 1)}


@pytest.mark.parametrize("bucket", [1000, 7])
def test_all_links_are_found(spark, monkeypatch, bucket):
    """Small buckets force further splits and comparisons of blocks."""
    monkeypatch.setattr(module, "BUCKET", bucket)
    want = expected(TEXTS)
    rows = near_copies(documents(spark, TEXTS), recall=0.999999).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in rows} == want
    assert len(rows) == len(TEXTS) and max(links for _, links in want.values()) > 10


def test_one_document_of_each_class_stays(spark):
    docs = documents(spark, TEXTS)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted({root for root, _ in expected(TEXTS).values()})


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, BASE), (1, BASE), (1, prose(9)), (None, BASE)], "doc_id long, text string")
    assert near_copies(docs).count() == 4
    assert near_copies(docs.limit(0)).count() == drop_near_copies(docs.limit(0)).count() == 0


def test_runs_reach_the_recall():
    runs = runs_for(0.999, 0.8, 3)
    assert 1 - (1 - 0.8**3) ** runs >= 0.999 > 1 - (1 - 0.8**3) ** (runs - 1)


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*chain, (7, 3), (3, 9), (5, 5), *[(500, i) for i in range(501, 600)]], "a int, b int")
    got = {row.node: row.root for row in components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 3: 3, 7: 3, 9: 3, **{i: 500 for i in range(500, 600)}}
