import time

import pytest
from pyspark.sql import functions as F

from loginpulse.llm.page_text import LABELLED, extract, is_main, main_text, text_blocks, train

TREE = train(LABELLED)

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>no";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie-notice">We use cookies on this site.</div>
<article><header><h1>Head &amp; line</h1></header><p>First&nbsp;  part,
 <b>bold</b>er <a href=x>link</a>.<br>Same block<p>Ti.</p><div class="ad">Buy now</div><aside>More</aside>
<blockquote>Quoted &lt;b&gt; &#233;</blockquote><section id="comments"><p>Nice article, thank you so much!</p></section></article>
<form><p>Your name</p><input><select><option>a</select></form><footer>&copy; 2026</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE, TREE) == "Head & line\nFirst part, bolder link. Same block\nTi.\nQuoted <b> é"


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("<p>", ""),
        ("<article>a < b & c</article>", "a < b & c"),
        ("<article><p>open <i>tag", "open tag"),
        ("<article></div></p>stray</article>", "stray"),
        ("<article><!-- <p>no</p> --><p hidden>no</p>yes</article>", "yes"),
        ('<article><p title="a > b">kept</p></article>', "kept"),
        ("<script>never closed <article>x</article>", ""),
    ],
)
def test_odd_markup(page, text):
    assert main_text(page, TREE) == text


LONG = " ".join(["word"] * 60)


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<div class="has-sidebar"><article><p>{LONG}</p></article><div class="sidebar">More</div></div>', LONG),
        (f'<div id="sidebar-page"><div class="widget"><main><p>{LONG}</p></main></div><div class="site-footer">Us</div></div>', LONG),
        (f'<body><form id="aspnet"><h1>Head line</h1><div>{LONG}</div><div>{LONG}</div></form>', f"Head line\n{LONG}\n{LONG}"),
        (f"<html><head><title>T</title><meta name=a><body><article><p>{LONG}</article>", LONG),
        ('<article><h2 id="related-work">Related work</h2><p>text</p><h2 id="social-effects">Effects</h2></article>', "Related work\ntext\nEffects"),
        ("<article><ul><li>one<li class=ad>Buy<li>two</ul><p>three</p></article>", "one\ntwo\nthree"),
        ('<article><p>text</p></article><section id="comments"><article>Nice</article><article class="comment">Yes</article></section>', "text"),
    ],
)
def test_common_layouts(page, text):
    assert main_text(page, TREE) == text


@pytest.mark.parametrize("piece", ["<a ", "<a href='x", '<div class="', "<!", "</script", "<script>a</script ", "< ", "<li>", "<b/"])
def test_broken_markup_takes_time_in_proportion(piece):
    started = time.process_time()
    main_text("<article>" + piece * 100_000, TREE)
    assert time.process_time() - started < 5


def test_pages_without_an_article_element():
    long_text = " ".join(["word"] * 60)
    page = f"<body><div><a>Home</a> <a>News</a></div><div>{long_text}</div><div>{long_text}</div><div><a>Next</a></div></body>"
    assert main_text(page, TREE) == f"{long_text}\n{long_text}"


def test_tree_agrees_with_rows_it_did_not_see():
    """Leave out every fourth row in turn."""
    right = 0
    for part in range(4):
        tree = train([row for i, row in enumerate(LABELLED) if i % 4 != part])
        right += sum(is_main(tree, row) == bool(row[-1]) for i, row in enumerate(LABELLED) if i % 4 == part)
    assert right / len(LABELLED) >= 0.8


def test_column_handles_nulls_and_long_pages(spark):
    long_page = "<article>" + "<p>one two</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, PAGE), (4, long_page)], "page_id int, html string")
    got = {row.page_id: row.text for row in pages.select("page_id", extract(F.col("html")).alias("text")).collect()}
    assert got == {1: "", 2: "", 3: main_text(PAGE, TREE), 4: "\n".join(["one two"] * 20_000)}
    assert pages.limit(0).select(extract(F.col("html"))).count() == 0


def test_words_inside_links_are_counted():
    (block,) = text_blocks("<p>a <a>b c</a> d</p>")
    assert (block.text, block.link_words) == ("a b c d", 2)
