import pytest

from loginpulse.llm.url_rules import RULES, judge_urls, rule_table

URLS = [
    None, "", "no scheme", "http://", "http://com", "http://com/", "http://Shop.EXAMPLE.com/en/1?q=/fr/#x", "https://example.com/en",
    "http://www.example.com/en/7", "http://a.www.example.com/en/7", "http://notexample.com/en/7", "http://x.net/es/", "http://net/fr/a",
    "http://x.net?es/", "http://x.org/en/", "ftp://a.b.com.:80/x", "x://y://com/", "http://ÄÉ.com/", "http://x.net/es/" + "a" * 50_000,
]


def expected(url, rules=RULES):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("shares", [1, 3])
def test_longest_fitting_rule_decides(spark, shares):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    got = {row.page_id: tuple(row)[1:] for row in judge_urls(pages, rule_table(spark), shares=shares).collect()}
    assert got == {i: expected(url) for i, url in enumerate(URLS)}


def test_nested_paths_and_repeated_rules(spark):
    rules = [("block", "a.com", "/"), ("allow", "a.com", "/x"), ("block", "a.com", "/x/y"), ("allow", "a.com", "/x/y"), ("allow", None, "/")]
    pages = spark.createDataFrame([(i, f"http://b.a.com/{p}") for i, p in enumerate(["", "x", "xa", "x/y/z", "x/z"])], "page_id long, url string")
    got = [row.rule for row in judge_urls(pages, rule_table(spark, rules)).orderBy("page_id").collect()]
    assert got == ["a.com/", "a.com/x", "a.com/x", "a.com/x/y", "a.com/x"]
    assert {row.verdict for row in judge_urls(pages, rule_table(spark, rules)).where("rule = 'a.com/x/y'").collect()} == {"block"}


def test_repeated_rows_each_get_an_answer(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", 0), (1, "http://a.com/", 0), (None, None, 1), (None, None, 1)], "page_id long, url string, level int")
    assert judge_urls(pages, rule_table(spark)).count() == 4
    assert judge_urls(pages.limit(0), rule_table(spark)).count() == 0
    assert {row.verdict for row in judge_urls(pages, rule_table(spark, RULES[:0] or [("allow", "zz", "/")]), default="block").collect()} == {"block"}
