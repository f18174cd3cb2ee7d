"""The main text of web pages, by the ratio of text to tags.

A page is read as a stream of parser events and cut into lines, one per block of text. Prose has much
text per tag, menus have little. The ratios are smoothed over neighbouring lines, and lines above a
threshold mark the regions of the page that hold its content. Such a region is kept whole, so short
lines between long ones are not lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others end the line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never part of an article.
NEVER_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer form iframe map menu meter nav noframes "
    "noscript object progress script select style svg template textarea title video".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that hold an article, the surest last.
ARTICLES = {"main": 1, "article": 2}
REGIONS = frozenset(("article", "body", "div", "main", "section", "table", "td"))
#: Words in class, id or role that name something beside the article.
BESIDE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs captcha comment comments "
    "complementary consent contentinfo cookie cookies discussion disqus footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice notification pager pagination paywall popup promo "
    "promotion recommendations recommended related replies respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription toolbar widget".split())
#: A name that starts so tells what a layout has, not what the element is.
LAYOUT = frozenset(("has", "is", "no", "with", "without"))
#: An element with one of these names holds the article, whatever its other names are.
ARTICLE_NAMES = frozenset(("article", "content", "entry", "main", "post", "story"))

#: Weights of a line and its neighbours up to two lines away: a Gaussian of standard deviation 1.
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
KERNEL /= KERNEL.sum()

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """A block of text: its place, its characters outside links, and the tags it took."""

    region: int
    text: str
    plain: int
    tags: int
    heading: bool


class Open(NamedTuple):
    """An open element: the region its text belongs to, and whether that text is dropped."""

    tag: str
    region: int
    dropped: bool


def names_something_beside(attributes: dict[str, str | None]) -> bool:
    """Whether class, id or role say that an element stands beside the article."""
    names = " ".join(filter(None, (attributes.get(k) for k in ("class", "id", "role")))).split()
    if ARTICLE_NAMES.intersection(names):
        return False
    for name in names:
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if words and words[0] not in LAYOUT and BESIDE.intersection(words):
            return True
    return False


def is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


class PageReader(HTMLParser):
    """Collects the lines of one page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.ranks = [0]
        self._open = [Open("", 0, False)]
        self._counts: dict[str, int] = {}
        self._pieces: list[str] = []
        self._plain = self._tags = 0

    def read(self, page: str) -> list[Line]:
        self.feed(page)
        if not re.match("<[a-zA-Z/!?]", self.rawdata) and self.cdata_elem is None:
            self.close()  # what is left over is text, not a tag or comment cut off by the page's end
        self._end_line()
        return self.lines

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            heading = any(self._counts.get(h) for h in HEADINGS)
            self.lines.append(Line(self._open[-1].region, text, self._plain, self._tags, heading))
            self._plain = self._tags = 0
        self._pieces.clear()

    def _close_to(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._counts[element.tag] -= 1
        del self._open[depth:]

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``; an inline one never closes blocks around it."""
        if not self._counts.get(tag):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                return self._close_to(depth)
            if tag in INLINE and self._open[depth].tag not in INLINE:
                return None

    def _starts_region(self, tag: str, within: Open) -> bool:
        rank = self.ranks[within.region]
        return tag in REGIONS and (rank == 0 or ARTICLES.get(tag, 0) > rank)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
        if tag not in INLINE:
            self._end_line()
            if self._open[-1].tag == "title":
                self._close("title")
            self._close("p")
            if tag in ("dd", "dt", "li", "td", "tr") and self._open[-1].tag == tag:
                self._close(tag)  # its end tag may be left out
        if tag in VOID:
            return
        around = self._open[-1]
        region, dropped = around.region, around.dropped
        if self._starts_region(tag, around):
            region = len(self.ranks)
            self.ranks.append(max(ARTICLES.get(tag, 0), self.ranks[around.region]))
        if tag in ARTICLES and self._counts.get("form") and not self._in_boilerplate():
            dropped = False  # some pages wrap everything in one form
        beside = tag == "header" and self.ranks[region] == 0
        if attrs and tag not in ("body", "html"):
            attributes = dict(attrs)
            beside = beside or names_something_beside(attributes) or is_hidden(attributes)
        self._open.append(Open(tag, region, dropped or beside or tag in NEVER_TEXT))
        self._counts[tag] = self._counts.get(tag, 0) + 1

    def _in_boilerplate(self) -> bool:
        first = next((e for e in self._open if e.dropped), None)
        return first is not None and first.tag != "form"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].dropped:
            self._pieces.append(data)
            if not self._counts.get("a"):
                self._plain += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments in HTML."""
        return self.parse_bogus_comment(i)


def content_regions(lines: list[Line], ranks: list[int]) -> set[int]:
    """The regions of a page that hold its content.

    Articles go before other regions that compete. Of these, a region counts if most of its text
    lies in lines whose smoothed ratio reaches the standard deviation of all; the region with the most
    such text always does.
    """
    rank = max((ranks[line.region] for line in lines if line.plain), default=None)
    if rank is None:
        return set()
    ratios = np.array([line.plain / max(line.tags, 1) for line in lines])
    smooth = np.convolve(ratios, KERNEL)[2:-2]
    dense = smooth >= smooth.std()
    total: dict[int, int] = {}
    content: dict[int, int] = {}
    for line, is_dense in zip(lines, dense):
        if ranks[line.region] == rank:
            total[line.region] = total.get(line.region, 0) + len(line.text)
            content[line.region] = content.get(line.region, 0) + line.plain * bool(is_dense)
    best = max(content, key=lambda r: (content[r], total[r]))
    chosen = {r for r in total if r == best or 2 * content[r] > total[r]}
    following = None
    for line in reversed(lines):  # a heading in a box of its own belongs to the text below it
        if line.heading and following in chosen and ranks[line.region] == rank:
            chosen.add(line.region)
        following = line.region
    return chosen


def main_text(page: str | None) -> str:
    """The article of an HTML page: its blocks in order, joined by a space; empty if there is none."""
    if not page:
        return ""
    reader = PageReader()
    lines = reader.read(page)
    chosen = content_regions(lines, reader.ranks)
    return " ".join(line.text for line in lines if line.region in chosen)


def extract_text(pages: DataFrame, html: Column | None = None, into: str = "text") -> DataFrame:
    """``pages`` with the main text of every page, taken from the column ``html`` unless given.

    Null and empty pages, and pages without an article, give an empty text. Pages are read whole and
    one by one, so equal pages give equal texts and an empty table stays empty. A column named like
    ``into`` is replaced, all others pass through.
    """
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(into, text(F.col("html") if html is None else html))
