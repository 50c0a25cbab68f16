"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
characters and tags that belong to links.  The element whose children have the
largest sum of densities holds the main text; other parts of the page count
too if they are as dense as the sparsest element between it and the body
(Sun, Song and Liao, "DOM based content extraction via text density", 2011).
Menus, adverts, comments and the like are taken out before that by what their
tags, classes and roles say.  Inside the article names are weak evidence, as
"related-work" may be a chapter; there, what they mark must consist of links too.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^<>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^<>]*+)>"
    r"|<[!?/][^<>]*+>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
             "s samp small span strike strong sub sup time tt u var wbr".split())
#: What the start of an element ends, if it is open inside the nearest element of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
}
BOILERPLATE_TAGS = set("head nav header footer aside form button select dialog menu".split())
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice notification alert popup modal newsletter subscribe signup login "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar footer masthead "
    "comment comments disqus respond reply replies share sharing social related recommended "
    "complementary contentinfo search".split())
#: Classes and roles, and ids, that mean boilerplate inside the article as well.
SURE_NAMES = set("ad ads advert adverts advertisement adsense sponsored comments disqus newsletter sidebar navbar "
                 "breadcrumb breadcrumbs pagination complementary contentinfo".split())
SURE_IDS = {"comments", "disqus"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE_TAGS = {"article", "main"}


class _Page:
    """Elements in page order, each with its parent, and the text between tags."""

    def __init__(self, source: str):
        self.tags, self.parents, self.dropped = ["body"], [0], [False]
        self.doubtful: dict[int, str] = {}
        """Elements that are dropped for a name that may mean something else, and its attribute."""
        self.pieces: list[tuple[int, str]] = []
        open_elements, at, self.opened = [0], 0, Counter()
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                self.pieces.append((open_elements[-1], references.unescape(source[at:token.start()])))
            at = token.end()
            if not (tag := (token["tag"] or "").lower()):
                continue
            if tag not in INLINE:
                self.pieces.append((open_elements[-1], " "))
            if token["end"]:
                self._close(open_elements, {tag}, ARTICLE_TAGS if tag in INLINE | {"p"} else set())
            elif tag not in ("html", "body"):
                if tag in IMPLIED_ENDS:
                    self._close(open_elements, *IMPLIED_ENDS[tag])
                elif tag not in INLINE and tag not in VOID:
                    self._close(open_elements, {"p"}, {"td", "th", "li", "div", "section", "article", "table"})
                self.tags.append(tag)
                self.parents.append(open_elements[-1])
                sign = _boilerplate_sign(tag, token["attributes"])
                self.dropped.append(bool(sign))
                if sign in ("class", "id"):
                    self.doubtful[len(self.tags) - 1] = sign
                if tag not in VOID:
                    open_elements.append(len(self.tags) - 1)
                    self.opened[tag] += 1
        if at < len(source):
            self.pieces.append((open_elements[-1], references.unescape(source[at:])))

    def _close(self, open_elements: list[int], tags: set[str], within: set[str]) -> None:
        if not any(self.opened[t] for t in tags):
            return
        for depth in range(len(open_elements) - 1, 0, -1):
            tag = self.tags[open_elements[depth]]
            if tag in tags:
                self.opened.subtract(self.tags[i] for i in open_elements[depth:])
                del open_elements[depth:]
                return
            if tag in within:
                return


def _boilerplate_sign(tag: str, attributes: str) -> str:
    """What marks an element as boilerplate: "sure", "class" or "id" for a doubtful name, or nothing."""
    if tag in BOILERPLATE_TAGS:
        return "sure"
    if not attributes or tag in ARTICLE_TAGS:
        return ""
    signs = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return "sure"
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return "sure"
        if name in ("class", "id", "role") and BOILERPLATE_WORDS & set(re.split(r"[^a-z]+", value)):
            if (SURE_IDS if name == "id" else SURE_NAMES) & set(value.split()) and tag not in HEADINGS:
                return "sure"
            signs.add("id" if name == "id" else "class")
    return min(signs, default="")


def _restore_content(page: _Page, articles: set[int], signs: set[str]) -> bool:
    """Whether something in the articles was dropped for its name alone, though it isn't
    made of links.  Headings stay in any case: their names are made from their text."""
    inside = [i in articles for i in range(len(page.tags))]
    for i in range(1, len(inside)):
        inside[i] = inside[i] or inside[page.parents[i]]
    doubtful = [i for i, sign in page.doubtful.items() if inside[i] and sign in signs and page.dropped[i]]
    if not doubtful:
        return False
    in_link, chars, link_chars = ([0] * len(inside) for _ in range(3))
    for i in range(1, len(inside)):
        in_link[i] = page.tags[i] == "a" or in_link[page.parents[i]]
    for i, text in page.pieces:
        chars[i] += len(text.strip())
        link_chars[i] += len(text.strip()) * in_link[i]
    for i in range(len(inside) - 1, 0, -1):
        chars[page.parents[i]] += chars[i]
        link_chars[page.parents[i]] += link_chars[i]
    kept = [i for i in doubtful if page.tags[i] in HEADINGS or 2 * link_chars[i] < chars[i]]
    for i in kept:
        page.dropped[i] = False
    return bool(kept)


def _restore_holders(page: _Page) -> None:
    """What holds the article or its heading isn't boilerplate, whatever its name is."""
    for i, tag in enumerate(page.tags):
        if tag in ARTICLE_TAGS or tag == "h1":
            up = page.parents[i]
            while up and page.tags[up] not in ARTICLE_TAGS | {"nav", "aside", "footer", "form"}:
                if tag != "h1" or page.tags[up] == "header":
                    page.dropped[up] = False
                up = page.parents[up]


def main_text(source: str | None) -> str:
    """The article of a page as plain text; empty if there is none.

    Character references are decoded and white space, also that between
    blocks, becomes one blank.
    """
    if not source:
        return ""
    page = _Page(source)
    _restore_holders(page)
    _restore_content(page, {i for i, tag in enumerate(page.tags) if tag in ARTICLE_TAGS}, {"class", "id"})
    n, parents, dropped = len(page.tags), page.parents, [*page.dropped]
    for i in range(1, n):
        dropped[i] = dropped[i] or dropped[parents[i]]
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = page.tags[i] == "a" or in_link[parents[i]]
    chars, link_chars = [0] * n, [0] * n
    for i, text in page.pieces:
        if not dropped[i]:
            size = len(text.strip())
            chars[i] += size
            link_chars[i] += size * in_link[i]
    tags, link_tags = [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        if not dropped[i]:
            up = parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + in_link[i]
    body_links = link_chars[0] / max(chars[0], 1)

    def density(i: int) -> float:
        if not chars[i]:
            return 0.0
        free = max(chars[i] - link_chars[i], 1)
        base = log(chars[i] / free * link_chars[i] + body_links * chars[i] + e)
        links = chars[i] / max(link_chars[i], 1) * max(tags[i], 1) / max(link_tags[i], 1)
        return chars[i] / max(tags[i], 1) * log(max(links, 1)) / log(max(base, e))

    densities = [0.0 if dropped[i] else density(i) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[parents[i]] += densities[i]
    best = max(range(n), key=lambda i: (sums[i], densities[i]))
    path, up = {best}, best
    threshold, whole = densities[best], best
    while up:
        up = parents[up]
        path.add(up)
        threshold = min(threshold, densities[up])
        if page.tags[up] in ARTICLE_TAGS:
            whole = up
    if page.tags[best] in ARTICLE_TAGS or whole != best:
        dense = {whole}
    else:
        dense = {best} | {i for i in range(1, n) if parents[i] in path and i not in path
                          and densities[i] >= threshold > 0}
    if _restore_content(page, dense - {0}, {"id"}):
        dropped = [*page.dropped]
        for i in range(1, n):
            dropped[i] = dropped[i] or dropped[parents[i]]
    chosen = [i in dense for i in range(n)]
    for i in range(1, n):
        chosen[i] = chosen[i] or chosen[parents[i]]
    return " ".join("".join(t for i, t in page.pieces if chosen[i] and not dropped[i]).split())


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the HTML column.

    One row comes out for each row that goes in; a NULL or empty page has an
    empty text.  A column that is already called ``into`` is replaced.
    """
    return pages.withColumn(into, _main_text(F.col(html))).drop(*{html} - {into})
