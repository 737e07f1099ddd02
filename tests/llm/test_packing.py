import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loginpulse.llm.jobs import tokenizer_file
from loginpulse.llm.packing import best_fit, pack
from loginpulse.llm.tokens import WordTokens
from tests.llm.helpers import documents, prose

TEXTS = [None, "", "a", "a", prose(1, 30), prose(2, 400), prose(3, 5000), "Don't <|endoftext|> É́ ΣΑΣ. 漢字 1,2...", "x" * 30_000, " \n\t ", "BELEDİYESİ, İ. i̇!"]


def one_by_one(lengths, capacity):
    """Best-fit decreasing, piece by piece."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [gap for gap in gaps if gap >= length]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - length)
        else:
            gaps.append(capacity - length)
    return sorted(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_runs_pack_like_single_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 100])
    lengths = [rng.randint(1, rng.choice([5, capacity])) for _ in range(rng.randint(0, 400))]
    used = Counter()
    for length, _, pieces, first, per_sequence, _ in best_fit(Counter(lengths), capacity):
        for nth in range(pieces):
            used[first + nth // per_sequence] += length
    assert sorted(capacity - n for n in used.values()) == one_by_one(lengths, capacity)


def test_pieces_fill_sequences_without_gaps(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = documents(spark, TEXTS * 2)
    rows = pack(docs, tokenizer_file(), capacity=256, with_ids=True).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        found[row.doc_id].append((row.piece, row.start, row.length, row.ids))
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    for i, text in enumerate(TEXTS * 2, 1):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = range(0, len(ids), 256)
        assert sorted(found[i]) == [(n, at, len(ids[at : at + 256]), ids[at : at + 256]) for n, at in enumerate(cuts)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["a b", "c"]).drop("doc_id").selectExpr("cast(null as long) as doc_id", "*")
    assert pack(docs, tokenizer_file()).count() == 2
    assert pack(docs.limit(0), tokenizer_file()).count() == 0


def test_words_are_forgotten_and_learnt_again(monkeypatch):
    monkeypatch.setattr("loginpulse.llm.tokens.MAX_WORDS", 50)
    words = WordTokens(tokenizer_file())
    texts = pa.array([prose(seed, 40) for seed in range(6)])
    whole = [words.encode(texts.slice(i, 1))[0].tolist() for i in range(6)]
    assert whole == [WordTokens(tokenizer_file()).encode(texts.slice(i, 1))[0].tolist() for i in range(6)]


def test_ids_equal_the_plain_tokenizers_on_random_text():
    rng = random.Random(9)
    marks = list("abZ éÉßİı.,!?|<>&'-_0٣漢\u0301\u200d\n\t") + ["<|endoftext|>", "the ", "don't "]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 30))) for _ in range(3000)]
    ids, ends = WordTokens(tokenizer_file()).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer_file())
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [plain.encode(text, add_special_tokens=False).ids for text in texts]
