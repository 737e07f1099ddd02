"""Documents for tests of the training-text operators."""

import random

DOCS = "doc_id long, text string, lang string, source string, rank string, _id string, key int, epoch string, domain string"


def documents(spark, texts, first_id=1):
    """One document per text, with extra columns named like those that operators use inside."""
    rows = [
        (first_id + i, text, "en" if i % 3 else None, f"src{i % 4}", "r", f"x{i}", i, "e", "d") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words=120):
    """Made-up text of common and rare words, the same for equal seeds."""
    rng = random.Random(seed)
    common = "the of and to in a is that for it with was on are as".split()
    out = [rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("abcdeiknorstu", k=rng.randint(3, 9))) for _ in range(words)]
    return " ".join(out)
