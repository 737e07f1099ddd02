"""Find credentials in documents by way of a trigram index.

A pattern can only match a text that holds certain three-letter sequences:
``password|token`` needs ``pas`` and ``ass`` and ... or ``tok`` and ``oke`` and
``ken``.  These conditions are derived from each rule's expression.  Every batch
of texts is an index segment of its own: one pass over the texts builds the
postings of all their trigrams, those that a rule asks for are looked up and
intersected, and only the texts that remain are searched.  A rule without such a
condition searches all texts.

Letters are folded to lower case in the index, which never loses a text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from re import _constants as ops
from re import _parser as expressions
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A rule's literal parts are spelled out in at most so many ways; beyond that they form no condition.
MAX_SPELLINGS = 64

#: Longer texts are indexed in slices of so many characters, to bound the memory it takes.
SLICE_CHARS = 1_000_000

SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


class Rule(NamedTuple):
    """A kind of secret: its expression, and the length that one group of a match must have."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        group=2,
        min_length=6,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), min_length=20),
    Rule("hex", re.compile(r"[0-9a-f]{24,}")),
)

SERVICE_RULES = (
    Rule("github", re.compile(r"gh[opsru]_[A-Za-z0-9]{36,}")),
    Rule("google", re.compile(r"AIza[A-Za-z0-9_-]{35}")),
    Rule("slack", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}")),
    Rule("jwt", re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")),
    Rule("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----")),
)

RULES = BASE_RULES + SERVICE_RULES

#: One condition: at least one of these sets of trigrams is in the text as a whole.
Clause = frozenset[frozenset[str]]


def _spelled(node) -> set[str] | None:
    """All strings that a part of an expression matches, or None if they are many."""
    op, value = node
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.AT:
        return {""}
    if op is ops.IN:
        if all(kind is ops.LITERAL for kind, _ in value) and len(value) <= 8:
            return {chr(code).lower() for _, code in value}
        return None
    if op is ops.SUBPATTERN:
        return _spelled_run(value[3])
    if op is ops.BRANCH:
        ways = [_spelled_run(branch) for branch in value[1]]
        return None if None in ways else set().union(*ways)
    if op is ops.MAX_REPEAT and value[:2] == (0, 1):
        once = _spelled_run(value[2])
        return None if once is None else once | {""}
    return None


def _spelled_run(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        ways = _spelled(node)
        if ways is None or len(found) * len(ways) > MAX_SPELLINGS:
            return None
        found = {a + b for a in found for b in ways}
    return found


def _clause(spellings: set[str]) -> list[Clause]:
    if min(map(len, spellings)) < 3:
        return []
    ways = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in spellings}
    return [frozenset(way for way in ways if not any(other < way for other in ways))]


def _conditions(nodes) -> list[Clause]:
    clauses: list[Clause] = []
    run = {""}
    for node in nodes:
        ways = _spelled(node)
        if ways is not None and len(run) * len(ways) <= MAX_SPELLINGS:
            run = {a + b for a in run for b in ways}
            continue
        op, value = node
        once = _spelled_run(value[2]) if op is ops.MAX_REPEAT and value[0] > 0 else None
        if once is not None and len(run) * len(once) <= MAX_SPELLINGS:
            run = {a + b for a in run for b in once}
        clauses += _clause(run)
        run = {""} if ways is None else ways
        if op is ops.SUBPATTERN and ways is None:
            clauses += _conditions(value[3])
        elif op is ops.MAX_REPEAT and value[0] > 0:
            clauses += _conditions(value[2])
        elif op is ops.BRANCH and ways is None:
            # One condition of each branch; a text that matches holds one of them.
            branches = [_conditions(branch) for branch in value[1]]
            if all(branches):
                clauses.append(frozenset().union(*[branch[0] for branch in branches]))
    return clauses + _clause(run)


def trigram_query(pattern: re.Pattern) -> list[Clause]:
    """Conditions that every text with a match meets; none if any text may match."""
    return _conditions(expressions.parse(pattern.pattern, pattern.flags & ~re.UNICODE | re.ASCII))


def _trigram_codes(text: str) -> np.ndarray:
    """The distinct trigrams of a text, each as one number of three times 21 bits, in order."""
    found = [np.zeros(0, np.uint64)]
    for start in range(0, len(text) - 2, SLICE_CHARS):
        codes = np.frombuffer(text[start : start + SLICE_CHARS + 2].encode("utf-32-le"), "<u4").astype(np.uint64)
        found.append(np.unique(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]))
    return found[1] if len(found) == 2 else np.unique(np.concatenate(found))


class Segment:
    """A trigram index over a batch of texts.

    ``trigrams`` has every trigram once for each text that holds it, in order, and
    ``holders`` the numbers of these texts.
    """

    def __init__(self, texts: Sequence[str]):
        self.size = len(texts)
        found = [_trigram_codes(text.lower()) for text in texts]
        trigrams = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(trigrams, kind="stable")
        self.trigrams = trigrams[order]
        self.holders = np.repeat(np.arange(self.size, dtype=np.int32), [len(codes) for codes in found])[order]

    def postings(self, trigram: str) -> set[int]:
        """Numbers of the texts that hold a trigram."""
        code = _trigram_codes(trigram)[0]
        first, end = (np.searchsorted(self.trigrams, code, side) for side in ("left", "right"))
        return set(self.holders[first:end].tolist())

    def candidates(self, query: list[Clause]) -> Sequence[int]:
        """Numbers of the texts that meet all conditions, in order."""
        if not query:
            return range(self.size)
        met = [set().union(*[set.intersection(*map(self.postings, way)) for way in clause]) for clause in query]
        return sorted(set.intersection(*met))


def spans_in(texts: Sequence[str], rules: Sequence[Rule], queries: Sequence[list[Clause]]) -> list[list[dict]]:
    """For each text its matches of all rules, by start and then by the rules' order."""
    found: list[list] = [[] for _ in texts]
    segment = Segment(texts)
    for order, (rule, query) in enumerate(zip(rules, queries)):
        for i in segment.candidates(query):
            for match in rule.pattern.finditer(texts[i]):
                if len(match[rule.group]) >= rule.min_length:
                    found[i].append((match.start(), order, match.end()))
    return [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(spans)] for spans in found]


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with a column of the secrets in each text: kind, start, end.

    Positions count characters, and the end is exclusive.  Matches of one rule
    don't overlap; those of different rules may.  Null and empty texts have none.
    The column replaces one of the same name.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(spans_in([text or "" for text in texts.to_pylist()], rules, queries), pa.list_(SPAN_TYPE))

    return docs.withColumn(out_col, spans(F.col(text_col)))
