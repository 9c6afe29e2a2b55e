"""Main text of web pages, by removing what a site repeats on its pages.

Every element's subtree is hashed, from the hashes of those inside it, and Spark counts for each host
on how many different pages a subtree occurs. Subtrees that recur across many
pages are the site's template and are deleted, together with elements that say
that they are navigation, notices, adverts, forms and the like. Text blocks of
the article itself are never taken for a template, however often a site
publishes them.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualnet.llm.words import pieces
from qualnet.session import ensure_checkpoint_dir

#: A template subtree is on so many different pages of its host, however large that is.
MIN_PAGES = 5

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
                  r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "svg", "xmp"}
_TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "td", "th", "dt", "dd", "figcaption"}
_BLOCKS = _TEXT_BLOCKS | {
    "address", "article", "aside", "body", "dialog", "div", "dl", "details", "fieldset", "figure", "footer", "form", "head",
    "header", "hr", "html", "main", "nav", "ol", "search", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
_NEVER_MAIN = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "search", "menu"}
#: Words in class, id or role that mark an element as no part of the article, if nothing else but _PLAIN words stands
#: in the same name: "cookie-notice" and "nav-left" do, "no-sidebar" and "share-price" don't.
_MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary",
    "contentinfo", "hidden"}
_PLAIN = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "global", "inner", "item", "items", "left",
    "link", "links", "list", "main", "outer", "page", "primary", "right", "section", "site", "top", "wrap", "wrapper"}
#: Elements that an opening tag can end, and the containers that keep it from doing so.
_ENDABLE = [({"p"}, {"td", "th", "li", "button"}), ({"li"}, {"ul", "ol"}), ({"dt", "dd"}, {"dl"}), ({"tr"}, {"table"}),
            ({"td", "th"}, {"tr", "table"})]
_ENDS = {tag: kind for kind, (tags, _) in enumerate(_ENDABLE) for tag in tags if kind} | {
    tag: 0 for tag in _BLOCKS - {"li", "dt", "dd", "tr", "td", "th"}}


class Page(NamedTuple):
    """Elements as [tag, parent, start, end, names], and texts as (element, block number, source)."""

    elements: list[list]
    texts: list[tuple[int, int, str]]


def parse(html: str) -> Page:
    """Read markup as browsers do in the main: unclosed, stray and cut-off tags are fine."""
    elements, texts, open_ = [["", -1, 0, len(html), frozenset()]], [], [0]
    block = at = 0
    count = {"": 1}
    # For each open element and each kind in _ENDABLE: the depth of the element that a tag would end here, or 0.
    endable = [(0,) * len(_ENDABLE)]

    def close(depth: int, end: int) -> None:
        for element in open_[depth:]:
            elements[element][3] = end
            count[elements[element][0]] -= 1
        del open_[depth:], endable[depth:]

    while True:
        found = _TAG.search(html, at)
        if text := html[at:found.start() if found else len(html)]:
            texts.append((open_[-1], block, text))
        if not found:
            break
        at = found.end()
        if not (tag := (found[2] or "").lower()):
            continue
        block += tag in _BLOCKS
        if found[1]:
            if count.get(tag):
                close(next(d for d in range(len(open_) - 1, 0, -1) if elements[open_[d]][0] == tag), at)
            continue
        if tag == "br":
            texts.append((open_[-1], block, " "))
        if tag in _VOID:
            continue
        if tag in _ENDS and (depth := endable[-1][_ENDS[tag]]):
            close(depth, found.start())
        attributes = " ".join(" ".join(x or "" for x in m.groups()[1:]) if m[1].lower() != "hidden" else "hidden"
                              for m in _ATTRIBUTE.finditer(found[3])) if found[3] else ""
        elements.append([tag, open_[-1], found.start(), len(html), frozenset(attributes.lower().split())])
        if tag in _RAW:
            over = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = elements[-1][3] = over.end() if over else len(html)
        elif not found[3].endswith("/") or tag not in ("path", "use"):
            open_.append(len(elements) - 1)
            count[tag] = count.get(tag, 0) + 1
            endable.append(tuple(len(open_) - 1 if tag in ends else 0 if tag in within else depth
                                 for (ends, within), depth in zip(_ENDABLE, endable[-1])))
    return Page(elements, texts)


def _subtree_names(html: str, elements: list[list]) -> list[int]:
    """A hash for each element's subtree, from its own source and the hashes of the elements in it."""
    inner: list[list[tuple[int, int, bytes]]] = [[] for _ in elements]
    names = [0] * len(elements)
    for k in range(len(elements) - 1, 0, -1):
        _, parent, at, stop, _ = elements[k]
        name = hashlib.blake2b(digest_size=8)
        for start, end, digest in reversed(inner[k]):
            name.update(html[at:start].encode("utf-8", "replace") + b"\0" + digest)
            at = end
        name.update(html[at:stop].encode("utf-8", "replace"))
        inner[k] = []
        inner[parent].append((elements[k][2], stop, name.digest()))
        names[k] = int.from_bytes(name.digest(), "big", signed=True)
    return names


@functools.lru_cache(maxsize=1 << 16)
def _is_mark(name: str) -> bool:
    """Whether a class, id or role says that an element is no part of the article."""
    words = {word for word in re.split(r"[^a-z]+", name) if word}
    return words <= _MARKS | _PLAIN and not words.isdisjoint(_MARKS)


def _homes(elements: list[list]) -> list[str]:
    """Whether each element is in an article or main part, or neither."""
    inside = [""]
    for tag, parent, _, _, names in elements[1:]:
        home = inside[parent] or (tag if tag in ("article", "main") else "main" if "main" in names else "")
        inside.append("article" if tag == "article" else home)
    return inside


def _may_repeat(tag: str, home: str) -> bool:
    """Whether an element can be a template: not an article's text block, nor what holds the whole page."""
    return tag in _BLOCKS and not (home and tag in _TEXT_BLOCKS) and tag not in ("html", "body", "head", "article", "main")


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line, without the given template subtrees."""
    elements, texts = parse(html)
    dropped, inside = [False], _homes(elements)
    subtrees = _subtree_names(html, elements) if template else [0] * len(elements)
    for (tag, parent, _, _, names), home, subtree in zip(elements[1:], inside[1:], subtrees[1:]):
        own = (tag in _NEVER_MAIN or tag not in ("html", "body", "main") and any(map(_is_mark, names))
               or bool(template) and _may_repeat(tag, home) and subtree in template)
        # An article's own header holds its headline; only that is text.
        if tag == "header":
            own = not inside[parent] or own
        elif elements[parent][0] == "header" and tag not in ("h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "div"):
            own = True
        dropped.append(dropped[parent] or own)
    kept = [(element, block, text) for element, block, text in texts if not dropped[element]]
    for home in ("article", "main"):
        if any(inside[element] == home for element, _, _ in kept):
            kept = [x for x in kept if inside[x[0]] == home]
            break
    blocks: dict[int, list[str]] = {}
    for _, block, text in kept:
        blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        names = []
        for html in batch.column("html").to_pylist():
            elements = parse(html).elements
            names.append(list({name for name, element, home in zip(_subtree_names(html, elements), elements, _homes(elements))
                               if _may_repeat(element[0], home)}))
        row = pa.array([row for row, found in enumerate(names) for _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("host").take(row), batch.column("page").take(row),
                                          pa.array([name for found in names for name in found], pa.int64())],
                                         ["host", "page", "subtree"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        texts = [main_text(html, frozenset(template or ())) for html, template in
                 zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns
    one row for each row of pages: page_id, url, text and n_chars. White space
    inside a block becomes one space, and blocks are joined by line breaks.

    A NULL or empty page, or one without main text, gives an empty text. Pages
    with a NULL url count as one host. Pages with the same html count once, so
    copies of an article are no template. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    pages = (pages.select("page_id", "url", F.xxhash64(host).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("page", F.xxhash64("html")))
    # Read twice rather than stored: the subtrees take as much room as the texts.
    subtrees = pages.select("host", "page", "html").mapInArrow(_subtrees, "host long, page long, subtree long")
    repeated = (subtrees.distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_PAGES)
                .select("host", "subtree").checkpoint())
    # Each page gets only the template subtrees that it has itself.
    templates = (subtrees.join(repeated, ["host", "subtree"]).groupBy("host", "page")
                 .agg(F.collect_set("subtree").alias("template")).checkpoint())
    return (pages.join(templates, ["host", "page"], "left").select("page_id", "url", "html", "template")
            .mapInArrow(_texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
