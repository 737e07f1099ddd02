"""Token ids of many texts at once.

Texts repeat most of their words, so each batch is cut at spaces, every distinct
word is tokenized once, and the ids of a text are put together from its words.
That is exact for tokenizers that ignore case, drop white space and never join
letters with what a space or a mark parts from them.  The few texts for which it
isn't go through the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A worker forgets its words when it knows more than this, about 100 MB.
MAX_WORDS = 500_000

#: Words that go through the tokenizer as one text.
WORDS_PER_TEXT = 512


class WordTokens:
    """Tokenizes texts word by word and remembers the words."""

    def __init__(self, tokenizer_file: str):
        # Spark runs a worker on each core; more threads in each only wait for one another.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        # These reach beyond words: a special token may hold marks, and a dotted capital I joins the mark after it.
        self._as_one = "|".join(re.escape(part) for part in [*special, "\u0130"])
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        groups = [words[i : i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)]
        encoded = self._tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        ids, sizes = [self._ids], [self._sizes]
        for group, encoding in zip(groups, encoded):
            begins = np.cumsum([0] + [len(word) + 1 for word in group[:-1]])
            at = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding))
            sizes.append(np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(group)))
            ids.append(np.array(encoding.ids, np.uint32))
        first = len(self._known)
        self._known.update(zip(words, range(first, first + len(words))))
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(sizes)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and where each text's ids end in it."""
        texts = texts.fill_null("")
        as_one = pc.match_substring_regex(texts, self._as_one)
        ids, ends = self._by_words(pc.if_else(as_one, "", texts))
        if not pc.any(as_one).as_py():
            return ids, ends
        parts = np.split(ids, ends[:-1])
        for i in np.flatnonzero(as_one.to_numpy(zero_copy_only=False)):
            parts[i] = np.array(self._tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        # A letter never shares a token with the mark after it, and "word," is then known as "word".
        words = pc.split_pattern(pc.replace_substring_regex(texts, r"(\pL)([.,!?*#$%&|;:)])", r"\1 \2"), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) + len(distinct) > MAX_WORDS:
            self._forget()
        new = [word for word in distinct if word not in self._known]
        if new:
            self._learn(new)
        places = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        places = places[coded.indices.to_numpy()]
        sizes = self._sizes[places]
        ends = np.cumsum(sizes)
        taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[places] - (ends - sizes), sizes)
        text_ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        return self._ids[taken], np.concatenate(([0], ends))[text_ends]


@lru_cache(maxsize=2)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The tokenizer of this process for a file; it lives as long as the worker."""
    return WordTokens(tokenizer_file)
