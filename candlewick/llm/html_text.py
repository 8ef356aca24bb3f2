"""Extract the main text of web pages by comparing their tag paths.

A page's text blocks are grouped by their root-to-leaf tag path. For each path
the text length outside links and the punctuation per block are summed,
smoothed over neighbouring paths and multiplied; paths that come near the best
one carry the content. Headings, short paragraphs and list items belong to the
content if they lie beside such a path, unless they are mostly links. Text in
plain boxes, as adverts use them, must reach the threshold itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus

# Elements that never hold article text, but for an article's own header.
APART = frozenset("""head title script style noscript template svg math iframe object canvas audio video nav header
footer aside button select textarea dialog menu""".split())
# Words in a class, id or role that mark an element as something beside the article.
MARKS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies copyright disqus dropdown footer header login masthead menu menubar modal nav
navbar navigation newsletter notice notices pagination popup promo promoted promotion related respond search share
sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s
samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe".split())  # hold text, no elements
ARTICLE = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements made for running text, and those that only arrange them.
PROSE = HEADINGS | frozenset("""p li td th dt dd pre caption figcaption summary blockquote ul ol dl table thead tbody
tfoot tr figure details header hgroup""".split())
# A new element of the first kind ends an open one of the second without an end tag.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
_NESTS = frozenset("ul ol dl table select".split())

NEAR_BEST = 0.2  # share of the best path's score that content paths reach
MOSTLY_LINKS = 0.67

_MARKUP = re.compile(
    r"<(?:(?P<close>/?)(?P<tag>[a-z][^\s/>]*)|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))", re.I | re.S)
# Quotes count only around a value; one that is never closed is part of the value.
_ATTRIBUTE = re.compile(
    r"""[\s/]*+(?:(?P<name>[^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?P<value>"[^"]*"|'[^']*'|[^\s>]*))?)?""")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}
_WORDS = re.compile(r"[a-z]+")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟।]")


@dataclass(slots=True)
class Element:
    """An open or closed element; ``path`` numbers its tag path without elements inside lines."""

    tag: str
    parent: int  # its place in the page's list of elements
    block: int  # place of the element itself, or of what holds the line that it is in
    path: int
    in_article: bool
    marked: bool  # by its names, as something beside the article
    apart: bool  # it or what it lies in never holds article text
    link: bool = False
    length: int = 0  # of all text in it


@dataclass(slots=True)
class Block:
    element: int
    text: str
    unlinked: int  # characters outside links


def _attributes(page: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes that begin at a place, and where the tag ends."""
    found: dict[str, str] = {}
    while at < len(page) and page[at] != ">":
        part = _ATTRIBUTE.match(page, at)
        at = part.end()
        if part["name"]:
            found.setdefault(part["name"].lower(), (part["value"] or "").strip("\"'"))
    return found, at + 1


def _marked(names: dict[str, str], in_article: bool) -> bool:
    if "hidden" in names or names.get("aria-hidden") == "true" or _UNSEEN.search(names.get("style", "")):
        return True
    found = {w for k in ("class", "id", "role") if k in names for w in _WORDS.findall(names[k].lower())} & MARKS
    return bool(found - {"header"} if in_article else found)


class Page:
    """The elements and text blocks of a page, read in one pass whose work grows with its length alone."""

    def __init__(self, page: str):
        self.paths: dict[tuple[int, str], int] = {(-1, ""): 0}
        self.elements = [Element("", -1, 0, 0, False, False, False)]
        self.blocks: list[Block] = []
        self._stack = [0]
        self._open: Counter[str] = Counter()
        self._scopes: list[Counter[str]] = [Counter()]  # open elements since each open list or table
        self._links = 0
        self._pieces: list[str] = []
        self._unlinked = 0
        self._read(page)

    def _read(self, page: str) -> None:
        at = 0
        while found := _MARKUP.search(page, at):
            self._text(page[at:found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                continue
            names, at = _attributes(page, at)
            if found["close"]:
                self._close(tag)
                continue
            self._begin(tag, names)
            if tag in RAW:
                end = _RAW_END[tag].search(page, at)
                at = end.start() if end else len(page)
        self._text(page[at:])
        self._flush()

    def _text(self, text: str) -> None:
        if text and not self.elements[self._stack[-1]].apart:
            text = html.unescape(text)
            self._pieces.append(text)
            if not self._links:
                self._unlinked += len(text.strip())

    def _flush(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append(Block(self.elements[self._stack[-1]].block, text, self._unlinked))
        self._pieces.clear()
        self._unlinked = 0

    def _leave(self, tags: set[str]) -> None:
        """Close the innermost open element with one of these tags and all in it."""
        depth = len(self._stack) - 1
        while self.elements[self._stack[depth]].tag not in tags:
            depth -= 1
        if any(self.elements[k].tag not in INLINE for k in self._stack[depth:]):
            self._flush()
        for k in reversed(self._stack[depth:]):
            element = self.elements[k]
            if element.tag in _NESTS:
                self._scopes.pop()
            self._open[element.tag] -= 1
            self._scopes[-1][element.tag] -= 1
            self._links -= element.link
        del self._stack[depth:]

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            self._leave({tag})

    def _begin(self, tag: str, names: dict[str, str]) -> None:
        inline = tag in INLINE
        if not inline:
            self._flush()
            ends = _ENDS.get(tag, set()) | {"p"}
            while any(self._scopes[-1][t] > 0 for t in ends):
                self._leave(ends)
        elif tag == "br":
            self._pieces.append(" ")
        if tag in VOID:
            return
        above = self.elements[self._stack[-1]]
        label = "main" if names.get("role") == "main" else tag
        marked = tag == "form" or bool(names) and label not in ("html", "body", "article", "main") and _marked(
            names, above.in_article)
        # What is marked inside a line is left out at once; larger elements may turn out to hold the article.
        apart = above.apart or inline and marked or tag in APART and not (tag == "header" and above.in_article)
        path = above.path if inline else self.paths.setdefault((above.path, label), len(self.paths))
        link = tag == "a" and "href" in names
        block = above.block if inline else len(self.elements)
        self.elements.append(Element(tag, self._stack[-1], block, path, above.in_article or label in ARTICLE,
                                     marked and not inline, apart, link))
        self._stack.append(len(self.elements) - 1)
        self._open[tag] += 1
        self._scopes[-1][tag] += 1
        self._links += link
        if tag in _NESTS:
            self._scopes.append(Counter())

    def candidates(self) -> list[Block]:
        """The blocks that do not lie beside the article: those of article elements, if there are any."""
        for block in self.blocks:
            self.elements[block.element].length += len(block.text)
        for element in reversed(self.elements[1:]):
            self.elements[element.parent].length += element.length
        around = self._around_article()
        whole = self.elements[0].length
        beside = [False] * len(self.elements)
        for k, element in enumerate(self.elements[1:], 1):
            # A marked element around the article that holds most of the text wraps the page.
            wraps = element.length * 2 > whole and (not around or k in around)
            beside[k] = beside[element.parent] or element.marked and not wraps
        found = [b for b in self.blocks if not beside[b.element]]
        return [b for b in found if self.elements[b.element].in_article] or found

    def _around_article(self) -> set[int]:
        """The elements around the largest article element (or else the first main heading) with the fewest marks."""
        marks = [0] * len(self.elements)
        best, around = None, set()
        for k, element in enumerate(self.elements[1:], 1):
            marks[k] = marks[element.parent] + element.marked
            if element.length and (element.tag in ARTICLE or element.tag == "h1"):
                rank = (element.tag == "h1", marks[k], -element.length if element.tag in ARTICLE else k)
                if best is None or rank < best[0]:
                    best = rank, k
        at = best[1] if best else 0
        while at > 0:
            around.add(at)
            at = self.elements[at].parent
        return around


def content_paths(page: Page, found: list[Block]) -> set[int]:
    """The tag paths whose blocks are content, by their fused text and punctuation ratios."""
    paths = [page.elements[b.element].path for b in found]
    order = list(dict.fromkeys(paths))
    number = {p: k for k, p in enumerate(order)}
    index = np.array([number[p] for p in paths])
    count = np.bincount(index)
    unlinked = np.bincount(index, [b.unlinked for b in found])
    links = 1 - unlinked / np.bincount(index, [len(b.text) for b in found])
    marks = np.bincount(index, [len(_PUNCTUATION.findall(b.text)) for b in found]) / count
    weight = np.sqrt(count)  # a path that repeats is more than a single long line
    fused = _smooth(unlinked / count * weight) * (1 + _smooth(marks * weight))
    good = (fused >= NEAR_BEST * fused.max()) & (links < MOSTLY_LINKS)

    tags, holder = [], []  # of every path: its last tag, and the path of the box that its text stands in
    for above, tag in page.paths:
        holder.append(holder[above] if tag in PROSE else len(holder))
        tags.append(tag)
    holders = {holder[order[k]] for k in np.flatnonzero(good)}
    chosen = set()
    for k, path in enumerate(order):
        tag = tags[path]
        beside_content = (tag in PROSE or tag in ARTICLE) and holder[path] in holders
        if good[k] or beside_content and (tag in HEADINGS or links[k] < MOSTLY_LINKS):
            chosen.add(path)
    return chosen or set(order)


def _smooth(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, 1, mode="edge")
    return 0.05 * padded[:-2] + 0.9 * padded[1:-1] + 0.05 * padded[2:]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one line each.

    Character references are decoded and white space inside a block becomes
    one space. Empty for a null or empty page and for one without an article.
    """
    read = Page(page or "")
    found = read.candidates()
    if not found:
        return ""
    chosen = content_paths(read, found)
    return "\n".join(b.text for b in found if read.elements[b.element].path in chosen)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of the main text of every page.

    One row per input row, repeated rows included; a null page gives an empty text.
    """
    def read(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    text = F.pandas_udf(read, "string")
    return (pages.select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract(corpus.table(spark, base_dir, "pages"))
