import re

import pytest

from loginpulse.llm.secrets import BASE_RULES, RULES, Rule, Segment, find_secrets, trigram_query
from tests.llm.helpers import documents, prose

# All credentials below are made up for the test.
TEXTS = [
    None, "", "no secrets here",
    'password: hunter22 and API-KEY api_key="abcdef" apikey=short',
    "secret: token: abcdefgh", "TOKEN = a/b+c=d PASSWD='xx.yy-zz_1'", "paſſword=abcdefgh",
    "AKIA" + "A1B2C3D4" * 2 + " AKIAAKIASHORT", "x" * 3 + "0123456789abcdef" * 2 + "g", "é" * 10 + "deadbeef" * 3,
    "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----", prose(1, 30_000) + " secret=abc123",
]


def all_matches(text, rules):
    found = [
        (m.start(), order, m.end()) for order, rule in enumerate(rules)
        for m in rule.pattern.finditer(text or "") if len(m[rule.group]) >= rule.min_length
    ]
    return [(rules[order].kind, start, end) for start, order, end in sorted(found)]


def test_index_loses_no_match(spark):
    docs = documents(spark, TEXTS)
    got = {row.doc_id: [tuple(span) for span in row.secrets] for row in find_secrets(docs).collect()}
    assert got == {i: all_matches(text, RULES) for i, text in enumerate(TEXTS, 1)}
    kinds = {kind for spans in got.values() for kind, _, _ in spans}
    assert kinds == {"assign", "access", "hex", "github", "private_key"}


def test_spans_count_characters(spark):
    spans = find_secrets(documents(spark, TEXTS)).where("doc_id = 10").first().secrets
    assert [tuple(span) for span in spans] == [("hex", 10, 34)]


@pytest.mark.parametrize(
    "pattern, yes, no",
    [
        ("abcd", ["xabcdx", "ABCD"], ["abc", "bcd"]),
        ("abc|xyz+", ["abc", "xyz"], ["xy"]),
        ("ab?cd", ["acd", "abcd"], ["bcd"]),
        ("(?:foo|[0-9]+bar)baz", ["foobaz", "1barbaz"], ["fooba"]),
        ("[ab]cde", ["acde", "bcde"], ["ccde"]),
        ("(abc){2,}", ["abcabc"], ["ab"]),
    ],
)
def test_trigram_conditions(pattern, yes, no):
    query = trigram_query(re.compile(pattern))
    assert query

    def meets(text):
        return all(any(all(trigram in text.lower() for trigram in way) for way in clause) for clause in query)

    assert all(map(meets, yes)) and not any(map(meets, no))


@pytest.mark.parametrize("slice_chars", [1, 2, 1_000_000])
def test_segment_indexes_every_trigram_of_its_texts(monkeypatch, slice_chars):
    monkeypatch.setattr("loginpulse.llm.secrets.SLICE_CHARS", slice_chars)
    texts = ["abcdabc", "BCDé😀", "ab", ""]
    held = sorted({(text.lower()[i : i + 3], n) for n, text in enumerate(texts) for i in range(len(text) - 2)})
    segment = Segment(texts)
    assert segment.holders.tolist() == [n for _, n in held]
    assert all(segment.postings(trigram) == {n for other, n in held if other == trigram} for trigram, _ in held)
    assert segment.postings("xyz") == set()


def test_rules_without_trigrams_search_everything():
    assert trigram_query(re.compile("[0-9a-f]{24,}")) == trigram_query(re.compile("ab|[0-9]+")) == []


def test_own_rules_and_empty_table(spark):
    docs = documents(spark, ["pin 1234", "pin 12"])
    found = find_secrets(docs, rules=[Rule("pin", re.compile(r"pin (\d+)"), group=1, min_length=4)])
    assert found.columns == [*docs.columns, "secrets"]
    assert [len(row.secrets) for row in found.orderBy("doc_id").collect()] == [1, 0]
    assert find_secrets(docs.limit(0), rules=BASE_RULES).count() == 0
