"""Main text of web pages, by merging the pages of each site into a style tree.

Every element of a page has a place in its site's tree: the tags, classes and
ids from the page's root down to it. For each place, the pages of the site
show how much its layout (the sequence of child tags) and its content vary.
Both are measured as an entropy from 0, all pages alike, to 1, all different.
Branches where neither varies are furniture of the site and are removed from
each of its pages. What a page says about itself counts too: navigation,
footers, forms and the like, and classes and ids that name adverts, notices,
sidebars or reader comments.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import save

# A place is judged if this share of its site's different pages has it, and two at least.
LEAST_SHARE = 0.1
LEAST_IMPORTANCE = 0.2
# Places of low importance that may be broadcast, after they were counted.
BROADCAST_PLACES = 100_000

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg|select)\b[^>]*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[A-Za-z][a-z]*")
_HOST = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                    "samp small span strike strong sub sup time tt u var".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dt dd figcaption".split())
# Elements that the start of another one ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MAIN = frozenset(["article", "main"])
_ROOTS = frozenset(["html", "body"])
# Elements that are never part of an article, and words of classes and ids that say the same.
_FURNITURE = frozenset("nav footer aside form button menu dialog head object canvas".split())
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion "
    "banner cookie cookies consent gdpr notice popup modal newsletter subscribe sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer comment comments disqus replies respond share "
    "sharing social related recommended widget pagination login signup search".split())
# Of these, the words that hold for any amount of text.
_COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
_PAGE_HEADER = frozenset(["header", "masthead"])


@dataclass
class Page:
    """A page's elements in page order, and its blocks of text."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: [""])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    place: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Elements and text blocks of a page; missing and stray end tags are tolerated."""
    page, stack, text, at = Page(), [0], [], 0

    def end_block() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            page.blocks.append((stack[-1], " ".join(words)))

    for found in _TAG.finditer(source):
        text.append(source[at: found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in _VOID:
            if tag == "hr":
                end_block()
            elif tag == "br":
                text.append(" ")
            continue
        names = frozenset()
        if found["attributes"] and not found["end"]:
            names = frozenset(w.lower() for m in _NAMES.findall(found["attributes"])
                              for w in _NAME_WORD.findall(" ".join(m)))
        if tag in _INLINE:
            continue
        end_block()
        if found["end"]:
            if any(page.tag[i] == tag for i in stack):
                while page.tag[stack.pop()] != tag:
                    pass
            continue
        if page.tag[stack[-1]] == "p" or page.tag[stack[-1]] in _ENDED_BY.get(tag, ()):
            stack.pop()
        up = stack[-1]
        page.parent.append(up)
        page.tag.append(tag)
        page.names.append(names)
        page.place.append(zlib.crc32(f"{tag} {' '.join(sorted(names))}".encode(), page.place[up]))
        stack.append(len(page.tag) - 1)
    text.append(source[at:])
    end_block()
    return page


def branches(page: Page) -> dict[int, tuple[int, int]]:
    """Layout and content of each place of a page, as checksums."""
    layout, content = {}, {}
    for i in range(1, len(page.tag)):
        up = page.place[page.parent[i]]
        layout[up] = zlib.crc32(page.tag[i].encode(), layout.get(up, 0))
        layout.setdefault(page.place[i], 0)
    for node, text in page.blocks:
        value = zlib.crc32(text.encode("utf-8", "surrogatepass"))
        while node > 0:
            place = page.place[node]
            content[place] = zlib.crc32(value.to_bytes(4, "little"), content.get(place, 0))
            node = page.parent[node]
    return {p: (layout.get(p, 0), c) for p, c in content.items()}


def main_text(page: Page, furniture: frozenset[int] = frozenset()) -> str:
    """The text blocks that belong to the article, one to a line.

    ``furniture`` are places that the site's tree found unimportant. They are
    removed unless they hold the article or are a single text block of it. A
    class such as "share-enabled" doesn't remove an element that has most of
    the article's text.
    """
    size = len(page.tag)
    holds, inside = [False] * size, [False] * size
    for i in range(1, size):
        inside[i] = inside[page.parent[i]] or page.tag[i] in _MAIN
        if page.tag[i] in _MAIN:
            up = page.parent[i]
            while up > 0 and not holds[up]:
                holds[up], up = True, page.parent[up]
    has_main, out = any(inside), [False] * size
    held = [0] * size  # characters of article text in each element
    for node, text in page.blocks:
        if inside[node]:
            held[0] += len(text)
            while node > 0:
                held[node] += len(text)
                node = page.parent[node]
    for i in range(1, size):
        tag, names = page.tag[i], page.names[i]
        telling = _COMMENT_WORDS if 2 * held[i] > held[0] else _FURNITURE_WORDS
        own = tag in _FURNITURE or bool(names & telling)
        own |= not inside[i] and (tag == "header" or bool(names & _PAGE_HEADER))
        own |= page.place[i] in furniture and not (inside[i] and tag in _TEXT_BLOCKS)
        out[i] = out[page.parent[i]] or (own and not holds[i] and tag not in _MAIN | _ROOTS)
    return "\n".join(text for node, text in page.blocks
                     if not out[node] and (inside[node] or not has_main))


def _site(url: str | None) -> str | None:
    found = _HOST.match(url or "")
    return found[1].lower() if found else None


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for url, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            site = _site(url)
            if site and source:
                found = branches(parse(source))
                whole = zlib.crc32(repr(sorted(found.items())).encode())
                rows.extend((site, place, whole, *x) for place, x in found.items())
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], pa.string() if k == 0 else pa.int64())
             for k in range(5)], ["site", "place", "page", "layout", "content"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(parse(source or ""), frozenset(places or ())) for source, places in
                 zip(batch.column("html").to_pylist(), batch.column("places").to_pylist(),
                     strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
            ["id", "url", "text"])


def unimportant_places(pages: DataFrame, least_share: float = LEAST_SHARE,
                       least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """Places of each site's style tree whose layout and content hardly vary.

    ``pages`` has the columns url and html. Pages of a site that are the same
    throughout count once, so copies of an article don't make it furniture.
    """
    seen = save(pages.select("url", "html").mapInArrow(
        _places, "site string, place long, page long, layout long, content long").distinct(),
        "places")

    sites = seen.select("site", "page").distinct().groupBy("site").agg(
        F.count(F.lit(1)).alias("site_pages"))

    def entropy(column: str) -> DataFrame:
        counts = seen.groupBy("site", "place", column).agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy("site", "place").agg(
            F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("spread")
        ).where("pages > 1").select(
            "site", "place", "pages", (1 - F.col("spread") / F.col("pages") / F.log("pages")).alias(column))

    return entropy("layout").join(entropy("content").drop("pages"), ["site", "place"]).join(
        sites, "site").where(F.col("pages") >= least_share * F.col("site_pages")).where(
        1 - (1 - F.col("layout")) * (1 - F.col("content")) < least_importance
    ).select("site", "place")


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """The main text of every page.

    Returns one row per input row: ``id_col``, ``url_col``, ``text`` (blocks in
    page order, one to a line, with single spaces; empty if there is none) and
    ``n_chars``. Null html is an empty page. A page without a host in its url
    is judged by its own markup alone.
    """
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"),
                        pages[html_col].cast("string").alias("html"))
    found = save(unimportant_places(rows), "furniture")
    by_site = found.groupBy("site").agg(F.collect_set("place").alias("places"))
    if found.limit(BROADCAST_PLACES + 1).count() <= BROADCAST_PLACES:
        by_site = F.broadcast(by_site)
    site = F.lower(F.regexp_extract("url", "(?i)" + _HOST.pattern, 1))
    texts = save(rows.join(by_site, site == F.col("site"), "left").select("id", "url", "html", "places")
             .mapInArrow(_extract, f"id {rows.schema['id'].dataType.simpleString()}, "
                         "url string, text string"), "texts")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                        F.char_length("text").cast("long").alias("n_chars"))
