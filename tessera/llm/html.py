"""Main text of web pages by removal of site templates.

The subtree of every element is hashed by its tag and text. Spark counts, per
host, the different pages on which each subtree occurs; subtrees that recur on
many pages are the site's template and are deleted. Pages are told apart by their
main block, so one article under many addresses is one page, whatever menus and
adverts surround it. Elements that say what they
are (navigation, footers, forms, adverts, reader comments) go on every page, unless
they hold the article. The article itself is never a template: inside it only boxes
such as lists, tables and sections can be one, so a paragraph that many articles
quote stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: Different pages of a host on which a subtree has to occur to count as template.
TEMPLATE_PAGES = 5
#: Share of a host's different pages that it has to occur on besides: what a few pages of a large host quote is no template.
TEMPLATE_SHARE = 0.05
#: Hashes of template subtrees that may be sent to every task (8 bytes each).
BROADCAST_HASHES = 1_000_000

# Possessive throughout: a quote that is never closed must not make the search go back.
_TAG = re.compile(r"""<(?:!--.*?(?:--!?>|$)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|/?[a-zA-Z!?][^>]*+>)""", re.DOTALL)
_CUT_OFF = re.compile(r"<(?:[!?]|/?[a-zA-Z]).*", re.DOTALL)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_BOXES = {"div", "section", "ul", "ol", "dl", "table", "figure", "details", "fieldset", "center"}
_MAIN = {"article", "main"}
_DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "template", "svg", "menu", "dialog", "object", "canvas",
            "audio", "video", "math"} | _RAW
_DROPPED_MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
                  "notice", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "comment", "comments", "share",
                  "social", "newsletter", "subscribe", "popup", "modal", "footer", "complementary", "contentinfo", "search", "header"}
#: Words that may stand beside a mark in a name such as "comment-list" or "site-footer"; "no-sidebar" says something else.
_PLAIN_WORDS = {"", "site", "main", "page", "post", "article", "global", "top", "bottom", "left", "right", "primary", "secondary", "list", "item",
                "box", "block", "container", "wrapper", "inner", "area", "section", "widget", "bar", "panel", "links", "buttons", "slot", "unit"}
#: Marks by which an article or main element is not the page's own.
_FOREIGN = {"comment", "comments", "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo"}
#: Open elements that a start tag ends, by tag; every block ends an open paragraph.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_HOLDS = {"ul", "ol", "dl", "table", "select", "article", "main", "section", "div", "body"}


class Element(NamedTuple):
    """An element and the run of text pieces that its subtree holds."""

    tag: str
    dropped: bool
    inside: bool  # an article or main element stands above it
    first: int
    end: int


@lru_cache(maxsize=10_000)
def _marks(names: str) -> frozenset[str]:
    """What the class names, ids or roles in an attribute say about an element."""
    parts = [set(re.split(r"[^a-z]+", name)) for name in names.lower().split()]
    return frozenset(m for p in parts if p <= _DROPPED_MARKS | _PLAIN_WORDS for m in p & _DROPPED_MARKS)


def _keep_article(pieces: list[str], elements: list[Element]) -> list[Element]:
    """Elements, of which those that hold the article are not dropped.

    The article is the longest article or main element, or else what a form holds
    that wraps most of the page.
    """
    until = [0, *accumulate(map(len, pieces))]
    size = lambda e: until[e.end] - until[e.first]
    own = max((e for e in elements if e.tag in _MAIN and not e.dropped), key=size, default=None)
    holds = lambda e: e.first <= own.first and own.end <= e.end if own else e.tag == "form" and 2 * size(e) > until[-1]
    return [e._replace(dropped=False) if e.dropped and holds(e) else e for e in elements]


def parse(page: str) -> tuple[list[str], list[Element]]:
    """Text pieces of a page in order, with a space at each block border, and its elements."""
    pieces: list[str] = []
    done: list[Element] = []
    open_: list[tuple[str, bool, bool, int]] = []

    def close(depth: int) -> None:
        while len(open_) > depth:
            done.append(Element(*open_.pop(), len(pieces)))

    def find(tags: set[str], stop: set[str]) -> int:
        for k in range(len(open_) - 1, -1, -1):
            if open_[k][0] in tags:
                return k
            if open_[k][0] in stop:
                return -1
        return -1

    at, last = 0, page.rfind(">")  # past the last one only text or a tag that was cut off can follow
    while at <= last and (found := _TAG.search(page, at)):
        if found.start() > at:
            pieces.append(unescape(page[at:found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in _INLINE:
            pieces.append(" ")
        if found[1]:
            depth = find({tag}, _HOLDS - {tag} if tag in _INLINE or tag == "p" else set())
            if depth >= 0:
                close(depth)
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:
            for ended in ({"p"}, _ENDS.get(tag, set())):
                depth = find(ended, _HOLDS)
                if depth >= 0:
                    close(depth)
        marks = {w for m in _MARKS.finditer(found[3]) for w in _marks(m[1] or m[2] or m[3] or "")} if "=" in found[3] else set()
        inside = bool(open_) and (open_[-1][2] or open_[-1][0] in _MAIN)
        if inside or tag in _MAIN:
            marks.discard("header")
        if tag in _MAIN:
            marks &= _FOREIGN
        dropped = tag in _DROPPED or tag not in ("html", "body") and bool(marks) or tag == "header" and not inside
        open_.append((tag, dropped, inside, len(pieces)))
        if tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>|$(?![\s\S])", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            close(len(open_) - 1)
    if at < len(page):
        pieces.append(unescape(_CUT_OFF.sub("", page[at:])))
    close(0)
    return pieces, _keep_article(pieces, done)


def subtrees(pieces: list[str], elements: list[Element]) -> dict[int, list[Element]]:
    """Elements that can be template, by the hash of their tag and text."""
    found: dict[int, list[Element]] = {}
    for e in elements:
        if e.tag in _MAIN or e.tag in ("html", "body", "head") or e.inside and not (e.dropped or e.tag in _BOXES):
            continue
        if text := " ".join("".join(pieces[e.first:e.end]).split()):
            found.setdefault(xxhash.xxh64_intdigest(f"{e.tag} {text}") - 2**63, []).append(e)
    return found


def main_block(pieces: list[str], elements: list[Element]) -> int:
    """Hash of the text of the smallest element that holds over half of a page's text, dropped elements left out."""
    pieces = pieces.copy()
    for e in elements:
        if e.dropped:
            pieces[e.first:e.end] = [" "] * (e.end - e.first)
    until = [0, *accumulate(len("".join(p.split())) for p in pieces)]
    # Inner elements come first, and two that hold over half each lie in one another.
    first, end = next(((e.first, e.end) for e in elements if 2 * (until[e.end] - until[e.first]) > until[-1]), (0, len(pieces)))
    return xxhash.xxh64_intdigest(" ".join("".join(pieces[first:end]).split())) - 2**63


def main_text(page: str | None, template: set[int]) -> str:
    """Text of a page without dropped elements and without subtrees of the given hashes."""
    pieces, elements = parse(page or "")
    gone = [e for e in elements if e.dropped]
    if template:
        gone += [e for h, same in subtrees(pieces, elements).items() if h in template for e in same]
    for e in gone:
        pieces[e.first:e.end] = [" "] * (e.end - e.first)
    return " ".join("".join(pieces).split())


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            parsed = [parse(html or "") for html in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([main_block(*p) for p in parsed], pa.int64()), pa.array([list(subtrees(*p)) for p in parsed], pa.list_(pa.int64()))],
                names=["host", "block", "subtrees"])


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
               template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    A subtree is template if it occurs on ``template_pages`` different pages of
    its host or more, and on at least ``template_share`` of them; pages with the
    same main block count once. Character references are
    decoded and white space becomes single spaces. Null, empty and textless
    pages have an empty text; pages without a readable host share one. A tag that is
    cut off by the end of the page is no text. Pages are only shuffled if the hosts'
    templates are too many to send to every task.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    keyed = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    found = stored(keyed.select("host", "html").mapInArrow(_hashed, "host string, block long, subtrees array<long>"), "subtrees").filter(F.size("subtrees") > 0)
    hosts = found.select("host", "block").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    counted = found.select("host", "block", F.explode("subtrees").alias("subtree")).distinct().groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    # Each of these is on a fair share of its host's pages, so a host has few.
    template = stored(counted.filter(F.col("pages") >= template_pages).join(hosts, "host").filter(F.col("pages") >= template_share * F.col("all_pages"))
                      .groupBy("host").agg(F.collect_list("subtree").alias("template")), "templates")
    hashes = template.agg(F.sum(F.size("template"))).first()[0] or 0
    template = F.broadcast(template) if hashes <= BROADCAST_HASHES else template

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for page, template in batches:
            yield pa.array((main_text(p.as_py(), set(t.as_py() or ())) for p, t in zip(page, template)), pa.string())

    return (keyed.join(template, "host", "left").select("page_id", "url", text("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
