"""Main text of web pages, told from the rest block by block.

A page is cut into flat blocks of text.  What tells an article's paragraph from
a menu or a notice is how many words a block and its neighbours have, how much
of them are link text, and what kind of element they stand in.  A decision tree
over these figures, trained on the small labelled table ``LABELLED``, decides.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style template noscript iframe object svg math textarea select".split())

#: Elements that hold something other than the article.
FRAME = frozenset("nav header footer aside menu dialog button".split())

#: Elements that an opening tag of the same kind closes, up to the list or table around them.
SIBLINGS = {name: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for name in group}
SIBLINGS["tr"] = ("tr", "td", "th")
AROUND = frozenset("ul ol menu dl table article section nav aside blockquote select".split())

#: What may stand in a page's head; anything else ends it.
IN_HEAD = frozenset("title script style template noscript base link meta object".split())

#: Elements that run within a line; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Names in an element's class, id or role that stand for something other than the article.  A layout that
#: "has-sidebar" or is "sidebar-layout" isn't one.
FRAME_NAMES = re.compile(
    r"(?<!\S)(?!(?:has|with|without|no|is|not)[-_])(?:\w+[-_])*?(ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo\w*|related|replies|"
    r"reply|responses|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?![a-z])(?!\S*[-_](?:layout|page|wrapper|container|enabled)(?!\S))"
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Block(NamedTuple):
    text: str
    link_words: int
    in_frame: bool
    in_article: bool
    heading: bool


#: Comments, elements whose content is no markup, declarations, and tags with their name and attributes.  A tag that
#: never closes ends at the next one and counts as text, so reading takes time in proportion to the page's length.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b.*?(?:</\1[^<>]*>|\Z)|<[!?][^<>]*>|"""
    r"""<(/?[a-z][^\s/<>]*)((?>(?:[^<>"']++|"[^"]*"|'[^']*')*))>""",
    re.IGNORECASE | re.DOTALL,
)

NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)


class _Element(NamedTuple):
    tag: str
    hidden: bool = False
    in_frame: bool = False
    in_article: bool = False
    #: Numbers of the elements around that only seem to be beside the article, by their name or as a form.
    doubtful: tuple[int, ...] = ()


def _opened(tag: str, attributes: str, parent: _Element, number: int) -> _Element:
    hidden, named = tag in HIDDEN, False
    if attributes and not attributes.isspace():
        hidden = hidden or HIDDEN_ATTRIBUTE.search(attributes) is not None
        # A heading's id repeats its words, whatever they are.
        if tag not in ("html", "body", "main") and tag not in HEADINGS:
            names = " ".join(name.strip("\"'") for name in NAMES.findall(attributes)).lower()
            named = FRAME_NAMES.search(names) is not None
    in_article = parent.in_article or tag == "main" or (tag == "article" and not named)
    # An article's own header holds its headline.
    framed = tag in FRAME and not (tag == "header" and in_article)
    doubtful = (*parent.doubtful, number) if named or tag == "form" else parent.doubtful
    return _Element(tag, parent.hidden or hidden, parent.in_frame or framed, in_article, doubtful)


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with white space inside each made single spaces.

    Unclosed and stray tags are put up with, as browsers do.  An element that holds
    the page's first article isn't beside it, whatever its name.
    """
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    around_article: set[int] = set()
    stack = [_Element("")]
    text: list[str] = []
    links: list[str] = []
    in_link = seen_article = False

    def end_block() -> None:
        words = unescape("".join(text)).split()
        if words:
            here = stack[-1]
            heading = any(element.tag in HEADINGS for element in stack[-2:])
            link_words = len(unescape(" ".join(links)).split())
            blocks.append((Block(" ".join(words), link_words, here.in_frame, here.in_article, heading), here.doubtful))
        text.clear()
        links.clear()

    at = 0
    for markup in MARKUP.finditer(html):
        if markup.start() > at and not stack[-1].hidden:
            text.append(html[at : markup.start()])
            if in_link:
                links.append(text[-1])
        at = markup.end()
        tag = (markup[2] or "").lower()
        name = tag.lstrip("/")
        if name == "a":
            in_link = tag == "a"
        elif name == "br":
            text.append("\n")
        if not tag or name in INLINE:
            continue
        end_block()
        if name in VOID:
            continue
        if tag == name:
            in_link = False
            if stack[-1].tag == "p" or (stack[-1].tag == "head" and tag not in IN_HEAD):
                stack.pop()
            for depth in range(len(stack) - 1, 0, -1) if tag in SIBLINGS else ():
                if stack[depth].tag in SIBLINGS[tag]:
                    del stack[depth:]
                    break
                if stack[depth].tag in AROUND:
                    break
            element = _opened(tag, markup[3], stack[-1], markup.start())
            if not seen_article and (element.in_article or tag == "h1"):
                # A headline alone may also be the site's name, so it only speaks for forms.
                around = stack[-1].doubtful if element.in_article else [e.doubtful[-1] for e in stack if e.tag == "form"]
                around_article.update(around)
                seen_article = element.in_article
            stack.append(element)
            continue
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == name:
                del stack[depth:]
                break
    if not stack[-1].hidden:
        text.append(html[at:])
    end_block()
    return [block._replace(in_frame=block.in_frame or not around_article.issuperset(doubtful)) for block, doubtful in blocks]


#: What the tree looks at: words and link density of the block before, the block itself and the one after it.
FEATURES = ("words_before", "links_before", "words", "links", "words_after", "links_after", "frame", "article", "heading")


def features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """One row of ``FEATURES`` for each block; beyond the page's ends there are no words."""
    sizes = [(0, 0.0)]
    for block in blocks:
        words = block.text.count(" ") + 1
        sizes.append((words, min(block.link_words / words, 1.0)))
    sizes.append((0, 0.0))
    return [
        (*sizes[i], *sizes[i + 1], *sizes[i + 2], block.in_frame, block.in_article, block.heading)
        for i, block in enumerate(blocks)
    ]


#: Blocks of made-up pages, labelled by hand: FEATURES, then 1 for main text and 0 for the rest.
LABELLED = (
    # Menus, notices, adverts and footers around an article that is marked as one
    (0, 0, 1, 1, 1, 1, 1, 0, 0, 0),
    (1, 1, 1, 1, 1, 1, 1, 0, 0, 0),
    (1, 1, 2, 1, 8, 0, 1, 0, 0, 0),
    (2, 1, 8, 0, 9, 0, 1, 0, 0, 0),
    (8, 0, 40, 0, 7, 0, 1, 0, 0, 0),
    (60, 0, 9, 0, 0, 0, 1, 0, 0, 0),
    (1, 0, 12, 0.2, 3, 1, 1, 0, 0, 0),
    (3, 1, 25, 0, 30, 0, 1, 0, 1, 0),
    # Reader comments, share bars and adverts inside the article element
    (80, 0, 30, 0, 22, 0, 1, 1, 0, 0),
    (30, 0, 4, 0, 55, 0, 1, 1, 0, 0),
    (75, 0, 2, 1, 90, 0, 1, 1, 0, 0),
    (45, 0, 1, 0, 12, 0, 1, 1, 1, 0),
    # The article: headline, long and short paragraphs, some with links
    (8, 0, 9, 0, 70, 0, 0, 1, 1, 1),
    (1, 1, 6, 0, 2, 0, 0, 1, 1, 1),
    (9, 0, 70, 0.02, 85, 0, 0, 1, 0, 1),
    (85, 0, 2, 0, 90, 0.1, 0, 1, 0, 1),
    (90, 0, 1, 0, 4, 0, 0, 1, 0, 1),
    (2, 0, 1, 0, 9, 0, 0, 1, 0, 1),
    (60, 0, 14, 0.5, 40, 0, 0, 1, 0, 1),
    (50, 0, 3, 1, 60, 0, 0, 1, 0, 1),
    (60, 0, 35, 0, 5, 0, 0, 1, 0, 1),
    (6, 0, 45, 0, 1, 1, 0, 1, 0, 1),
    (1, 1, 50, 0, 2, 1, 0, 1, 0, 1),
    (3, 1, 2, 0, 3, 1, 0, 1, 0, 1),
    (4, 1, 3, 1, 4, 1, 0, 1, 0, 1),
    (2, 1, 1, 0, 0, 0, 0, 1, 0, 1),
    (12, 0.6, 5, 0.8, 6, 1, 0, 1, 0, 1),
    (0, 0, 3, 0, 0, 0, 0, 1, 0, 1),
    (5, 0, 8, 0.9, 70, 0, 0, 1, 1, 1),
    # Pages that mark nothing: long runs of words are text, short and linked ones are not
    (1, 1, 1, 1, 1, 1, 0, 0, 0, 0),
    (0, 0, 3, 1, 2, 1, 0, 0, 0, 0),
    (2, 1, 3, 0.67, 50, 0, 0, 0, 0, 0),
    (70, 0, 5, 0, 0, 0, 0, 0, 0, 0),
    (66, 0, 8, 0.25, 2, 1, 0, 0, 0, 0),
    (5, 0.8, 20, 0.75, 6, 1, 0, 0, 0, 0),
    (3, 1, 7, 0, 4, 1, 0, 0, 0, 0),
    (40, 0, 30, 0.9, 3, 1, 0, 0, 0, 0),
    (1, 1, 4, 0, 60, 0, 0, 0, 0, 0),
    (0, 0, 5, 0, 70, 0, 0, 0, 0, 0),
    (2, 1, 6, 0, 40, 0, 0, 0, 0, 0),
    (55, 0, 7, 0, 48, 0, 0, 0, 0, 0),
    (2, 1, 55, 0, 60, 0, 0, 0, 0, 1),
    (55, 0, 80, 0.05, 70, 0, 0, 0, 0, 1),
    (70, 0, 18, 0, 64, 0, 0, 0, 0, 1),
    (64, 0, 45, 0.1, 6, 0, 0, 0, 0, 1),
    (7, 0, 33, 0, 28, 0, 0, 0, 0, 1),
    (60, 0, 58, 0, 1, 1, 0, 0, 0, 1),
    (3, 1, 50, 0, 2, 1, 0, 0, 0, 1),
    (58, 0, 75, 0, 0, 0, 0, 0, 0, 1),
    (1, 1, 39, 0.03, 4, 0, 0, 0, 0, 1),
    (3, 1, 6, 0, 55, 0, 0, 0, 1, 1),
    (48, 0, 4, 0, 61, 0, 0, 0, 1, 1),
    (0, 0, 42, 0, 0, 0, 0, 0, 0, 1),
)


def train(rows: Sequence[tuple[float, ...]], depth: int = 6):
    """A decision tree over labelled rows (the label last): a share of positive
    labels, or (feature, threshold, tree up to it, tree above it).

    Each split is the one that leaves the least Gini impurity.
    """

    def impurity(part) -> float:
        positive = sum(row[-1] for row in part)
        return positive * (len(part) - positive) / len(part)

    share = sum(row[-1] for row in rows) / len(rows)
    if depth == 0 or share in (0, 1):
        return share
    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            parts = [row for row in rows if row[feature] <= low], [row for row in rows if row[feature] > low]
            left = sum(map(impurity, parts))
            if best is None or left < best[0]:
                best = left, feature, (low + high) / 2, parts
    if best is None:
        return share
    _, feature, threshold, parts = best
    return feature, threshold, *(train(part, depth - 1) for part in parts)


def is_main(tree, row: tuple[float, ...]) -> bool:
    """The tree's verdict on one row of ``FEATURES``."""
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree >= 0.5


def main_text(html: str, tree) -> str:
    """The blocks that ``tree`` takes for main text, joined by line breaks."""
    blocks = text_blocks(html)
    return "\n".join(block.text for block, row in zip(blocks, features(blocks)) if is_main(tree, row))


def extract(html: Column, labelled: Sequence[tuple[float, ...]] = LABELLED) -> Column:
    """The main text of pages.  Null, empty and textless pages give the empty text."""
    tree = train(labelled)

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", tree) for page in pages], pa.string())

    return texts(html)
