"""Main text of web pages: the stretch with the highest total score.

A page is read as a row of words and tags. Words score positive, tags negative,
and one linear scan finds the stretch with the greatest sum. What a tag costs is
learned from pages whose authors marked the article. Links, lists, tables and boxes
within an article's text cost nothing, so they never part it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|[^<]+|<""",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ARTICLE = re.compile(r"<(article|main)\b", re.IGNORECASE)

# Tags inside a block of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never belong to an article's text.
ASIDE = frozenset("nav footer aside form button menu dialog head".split())
# Words in class, id and role that name such parts.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu nav navbar navigation newsletter notice popup promo related respond share sharing sidebar "
    "social sponsored subscribe toolbar widget".split())


# First words of names that tell how a wrapper is laid out, as in has-sidebar.
LAYOUT = frozenset("has hide is no not with without".split())
# An element of one of these names is no article even if it is marked as one.
NEVER_ARTICLE = frozenset("ad ads advert adverts comment comments disqus promo related respond sponsored".split())


class Weights(NamedTuple):
    """Cost of each kind of tag, in words, by name and by whether it stands in an aside part;
    ``other`` is that of tags never seen."""

    tags: dict[tuple[str, bool], float]
    other: float = 0.5


class Piece(NamedTuple):
    """A tag (``tag`` set) or a run of text; ``aside``: within a part that isn't article text;
    ``flow``: within a marked article, or after a paragraph or title of the same element."""

    tag: str
    text: str
    aside: bool
    flow: bool


class Element(NamedTuple):
    """An open element; ``holds`` is filled once a paragraph or title stands directly in it."""

    name: str
    aside: bool
    flow: bool
    holds: list[str]
    never: bool = False  # within an aside part that marked articles don't leave


def aside_words(attributes: str) -> set[str]:
    """Words in class, id and role that name a part beside the article."""
    names = [re.split(r"[^a-z]+", name) for v in NAMES.finditer(attributes) for name in v[v.lastindex].lower().split()]
    return {w for words in names if words[0] not in LAYOUT for w in words} & ASIDE_NAMES


def pieces(page: str) -> Iterator[Piece]:
    """The page's tags and texts in order, without comments, scripts, styles and the like."""
    stack = [Element("", False, False, [])]
    articles = 0
    for m in TOKEN.finditer(page):
        name = (m[3] or m[6] or "").lower()
        top = stack[-1]
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                yield Piece("", m[0], top.aside, top.flow or bool(top.holds))
            continue
        if m[2] or m[5]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == name:
                    top = stack[k]
                    del stack[k:]
                    articles -= name == "article"
                    break
            yield Piece("/" + name, "", top.aside, top.flow)
            continue
        words = aside_words(m[4] or m[7] or "") if name not in ("html", "body") else set()
        never = top.never or name in ASIDE or bool(words & NEVER_ARTICLE)
        if name in ("article", "main"):
            aside = never
        else:
            aside = top.aside or never or bool(words) or name == "header" and not articles
        flow = top.flow or bool(top.holds) or name in ("article", "main") and not aside
        # A title directly in the body may be the site's, with menus after it.
        if not aside and (name == "p" or name == "h1" and top.name != "body"):
            top.holds.append(name)
        if name not in VOID:
            stack.append(Element(name, aside, flow, [], never))
            articles += name == "article"
        yield Piece(name, "", aside, flow)


def learn_weights(pages: list[str], scale: float = 2.0) -> Weights:
    """Tag costs from pages with a marked article: the more often a kind of tag stands
    outside the articles rather than inside, the more it costs. Tags of menus and other aside
    parts are counted apart, so that they don't make lists dear. Unmarked pages are ignored."""
    inside, outside = Counter(), Counter()
    for page in pages:
        if not (mark := ARTICLE.search(page)):
            continue
        name, depth = mark[1].lower(), 0
        for p in pieces(page):
            if p.tag in (name, "/" + name):
                depth += 1 if p.tag == name else -1
            elif p.tag:
                (inside if depth > 0 else outside)[p.tag, p.aside] += 1
    return Weights({t: scale * math.log2(1 + (outside[t] / (inside[t] + 0.5))) for t in {*inside, *outside}})


def main_text(page: str, weights: Weights) -> str:
    """Blocks of the best stretch joined by line ends; the first one wins a tie."""
    parts = list(pieces(page))
    # What stands outside a marked article is as far from it as a menu.
    marked = bool(ARTICLE.search(page))
    best = total = 0.0
    start, span = 0, (0, 0)
    for k, p in enumerate(parts):
        if not p.tag and not p.aside:
            total += len(p.text.split())
        elif not p.flow and p.tag.removeprefix("/") not in INLINE:
            total -= weights.tags.get((p.tag, p.aside or marked), weights.other) if p.tag else len(p.text.split())
        if total > best:
            best, span = total, (start, k + 1)
        if total <= 0:
            total, start = 0.0, k + 1
    blocks, block = [], []
    for p in [*parts[slice(*span)], Piece("p", "", False, False)]:
        if not p.tag:
            if not p.aside:
                block.append(p.text)
        elif p.tag == "br":
            block.append(" ")
        elif p.tag.removeprefix("/") not in INLINE:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def labelled_pages(pages: DataFrame, rows: int = 500) -> list[str]:
    """At most ``rows`` pages with a marked article, picked by a hash."""
    order = F.xxhash64("page_id", "html")
    found = pages.where(F.lower("html").rlike("<(article|main)[^a-z]")).select(order.alias("order"), "html")
    # First a hash threshold for about three times as many rows, so that tasks send few pages.
    share = min(1.0, 3 * rows / max(1, found.count()))
    found = found.where(F.pmod("order", F.lit(1_000_000)) < share * 1_000_000)
    return [r["html"] for r in found.orderBy("order", "html").limit(rows).collect()]


def extract_text(page: Column, weights: Weights) -> Column:
    """The main text of a column of whole HTML pages; null and empty pages give an empty text."""
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(v.as_py() or "", weights) for v in column], pa.string())

    return extract(page)
