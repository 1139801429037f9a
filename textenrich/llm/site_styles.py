"""Main text of web pages by the style tree of their site.

The elements of all pages of a host are merged by their path of tags and names,
numbers in the names left out.  A node of this tree says how varied the branches
below it are over the pages, in presentation and content together.  A branch that
looks and reads the same on most pages is part of the site's frame, and is removed
from each of them.

Menus, adverts and reader comments carry other words on every page, which no count
of repeats shows, so names count as well and lower a branch's importance.  One that
calls itself a menu or an advert loses all of it.  A name that parts of an article
can have too, such as header, takes away some of it there, so that only a branch
with repeats falls.  And a branch keeps its importance, whatever its name, if it
holds the only article of the page.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.functions.hosts import url_host
from textenrich.llm import words
from textenrich.llm.scratch import Scratch
from textenrich.sources.tables import load_table

LEAST_IMPORTANCE = 0.3

HIDDEN = set("head title script style noscript template iframe object svg canvas audio video".split())
FRAME = HIDDEN | set("nav footer aside form button select textarea dialog menu".split())
# Words in a class, id or role that name a part of the frame.
FRAME_NAMES = set(
    "ad ads adv advert adverts advertisement advertising breadcrumb breadcrumbs comment comments complementary "
    "contentinfo disqus menu nav navbar navigation newsletter pagination promo promoted related reply replies respond "
    "sidebar signup sponsor sponsored subscribe".split()
)
# Words that name a part of the frame, or else a part of an article.
DOUBTFUL_NAMES = set(
    "banner consent cookie cookies footer form header login masthead modal notice notices popup search share sharing "
    "social toolbar widget".split()
)
# What a doubtful name takes from the importance of a branch.
DOUBT = 0.4
# Words that tell a doubtful name to mean a part of an article, as in entry-header.
ARTICLE_NAMES = set("article content entry post story".split())
# Names that begin so say what a page has beside the branch, as in with-sidebar.
LAYOUT_NAMES = {"with", "has", "no", "without"}
MAIN = {"article", "main"}
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul aside".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a following one closes, and the elements that keep them apart.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
PARAGRAPH, NOTHING = {"p"}, frozenset()
SCOPES = {"ul", "ol", "dl", "table", "html"}
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@lru_cache(1 << 14)
def _names(value: str) -> tuple[str, int]:
    """Class, id and role without numbers, and how surely they name a part of the
    frame: 3 for sure, 2 outside of articles only, 1 for a part of an article, 0 for no."""
    kept, doubt = [], 0
    for name in value.lower().split():
        parts = _NAME.findall(name)
        kept.append("-".join(parts))
        if parts and parts[0] not in LAYOUT_NAMES:
            if not FRAME_NAMES.isdisjoint(parts):
                doubt = 3
            elif not DOUBTFUL_NAMES.isdisjoint(parts):
                doubt = max(doubt, 1 if not ARTICLE_NAMES.isdisjoint(parts) else 2)
    return " ".join(kept), doubt


@lru_cache(1 << 16)
def _below(path: int, element: str) -> int:
    """The style path of an element below another one; the page itself has 0."""
    return _digest([str(path), element])


class Element(NamedTuple):
    tag: str
    path: int
    # 0 for outside the frame, 1 for inside by a name, 2 by a tag or by repeats.
    framed: int
    # Whether inside the main element, and inside a copied one.
    main: bool
    copied: bool
    # What the node around holds so far, and whether this element is that node.
    inside: list[str] | None
    recorded: bool
    doubtful: bool
    number: int


class Page(HTMLParser):
    """Text blocks of a page, without the branches that belong to the frame.

    ``frame`` holds the style paths to leave out.  With ``record``, ``nodes`` gives a
    digest of the tags and text below each style path that no name marks as frame,
    and whether its name is doubtful.  Elements whose number is in ``trusted`` are no
    frame by name.
    """

    def __init__(self, html: str, frame: frozenset[int] = frozenset(), record: bool = False, trusted: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.frame, self.trusted = frame, trusted
        self.nodes: dict[tuple[int, bool], list[str]] = {}
        self.open = [Element("", 0, 0, False, False, [] if record else None, record, False, 0)]
        self.counts: dict[str, int] = defaultdict(int)
        self.number = 0
        self.has_main = False
        # The elements around the first main element that stands in a frame by name.
        self.trapped: frozenset[int] = frozenset()
        self.parts: list[str] = []
        self.blocks: list[tuple[bool, str]] = []
        self.feed(html)
        self.close()
        self._close_to(0)
        self._end_block()

    def _end_block(self) -> None:
        if self.parts:
            text = _SPACE.sub(" ", "".join(self.parts)).strip()
            if text:
                self.blocks.append((self.in_main, text))
            self.parts = []

    def _close_to(self, place: int) -> None:
        while len(self.open) > place:
            element = self.open.pop()
            self.counts[element.tag] -= 1
            if self.parts and element.tag in BLOCKS:
                self._end_block()
            if element.recorded:
                # Text counts once, in its own node; the nodes around hold the digest.
                digest = str(_digest(element.inside))
                self.nodes.setdefault((element.path, element.doubtful), []).append(digest)
                if self.open:
                    self.open[-1].inside.append(digest)

    def _close_last(self, tags: set[str], within: set[str]) -> None:
        """Close the last open element of ``tags``, unless one of ``within`` is nearer."""
        for tag in tags:
            if self.counts[tag]:
                break
        else:
            return
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.open[place].tag
            if tag in tags:
                self._close_to(place)
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if tag != "hr":
                self._close_last(PARAGRAPH, BLOCKS)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        if closed := CLOSED_BY.get(tag):
            self._close_last(closed, SCOPES)
        self.number += 1
        self.counts[tag] += 1
        around = self.open[-1]
        if tag in ("html", "body"):
            self.open.append(around._replace(tag=tag, recorded=False, number=self.number))
            return
        framed, main, copied, path, inside = around.framed, around.main, around.copied, around.path, around.inside
        if tag in MAIN and framed == 1 and not self.trapped:
            self.trapped = frozenset(element.number for element in self.open)
        named, doubt = _names(" ".join([v for k, v in attrs if k in ("class", "id", "role") and v])) if attrs else ("", 0)
        if tag in FRAME or (tag == "header" and not main):
            framed = 2
        elif not framed and tag not in MAIN and self.number not in self.trusted:
            framed = int(doubt > (2 if main else 1))
        recorded = False
        if not framed:
            if inside is not None:
                inside.append(f"<{tag} {named}>")
            path = _below(path, f"{tag}.{named}")
            copied = copied or (path in self.frame and tag in MAIN and not main)
            framed = 2 * (path in self.frame and not copied)
            # Emphasis and links without a name are part of their sentence.
            recorded = inside is not None and (tag in BLOCKS or named != "")
        if framed:
            inside = None
        elif recorded:
            inside = []
        main = main or tag in MAIN
        self.has_main |= main and not framed
        self.open.append(Element(tag, path, framed, main, copied, inside, recorded, doubt > 0, self.number))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close_last({tag}, NOTHING)

    def handle_data(self, data: str) -> None:
        around = self.open[-1]
        if around.inside is not None:
            around.inside.append(data)
        if not around.framed:
            self.in_main = around.main
            self.parts.append(data)

    def text(self) -> str:
        """All blocks outside the frame; only those of main elements if these hold
        most of the text."""
        every = [text for _, text in self.blocks]
        main = [text for inside, text in self.blocks if inside]
        return "\n\n".join(main if 2 * sum(map(len, main)) > sum(map(len, every)) else every)


def read_page(html: str | None, frame: frozenset[int] = frozenset(), record: bool = False) -> Page:
    """Read a page; a name that would hide its only main element doesn't count."""
    page = Page(html or "", frame, record)
    if page.trapped and not page.has_main:
        page = Page(html or "", frame, record, page.trapped)
    return page


def _digest(parts: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("host", "path", "doubtful", "seen", "page")
    types = (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
    for part in words.slices(batches, "html", 8 << 20):
        found = set()
        for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
            nodes = {node: _digest(inside) for node, inside in read_page(html, record=True).nodes.items()}
            page = nodes[0, False]
            found.update((host, *node, seen, page) for node, seen in nodes.items())
        columns = zip(*found) if found else [()] * 5
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def site_frames(pages: DataFrame) -> DataFrame:
    """Style paths of each host whose branches are alike on most of its pages.

    ``pages`` has (host, html).  A node's importance is the entropy of all that
    stands below it over the pages, 0 if all are the same and 1 if all differ, less
    ``DOUBT`` for a doubtful name.
    Copies of a page count once.  A branch that only a few of a host's many pages
    have can be alike by chance or by copying, which adds to its importance.
    Returns (host, frame: array of paths) for hosts with two pages or more.
    """
    nodes = pages.mapInArrow(_nodes, "host string, path long, doubtful boolean, seen long, page long").distinct()
    contents = nodes.groupBy("host", "path", "doubtful", "seen").agg(F.count("*").alias("n"))
    spread = contents.groupBy("host", "path", "doubtful").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("logs"))
    importance = 1 - F.col("logs") / (F.col("pages") * F.log("pages")) - F.when(F.col("doubtful"), DOUBT).otherwise(0.0)
    spread = spread.where("pages > 1").withColumn("importance", importance)
    low = spread.where((F.col("path") == 0) | (F.col("importance") < LEAST_IMPORTANCE))
    hosts = low.groupBy("host").agg(F.max("pages").alias("most"), F.collect_list(F.struct("path", "pages", "importance")).alias("nodes"))

    def is_frame(node: Column) -> Column:
        rare = F.log(F.col("most") / node["pages"]) / (2 * node["pages"])
        return (node["path"] != 0) & (node["importance"] + rare < LEAST_IMPORTANCE)

    return hosts.select("host", F.transform(F.filter("nodes", is_frame), lambda node: node["path"]).alias("frame"))


def main_texts(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and drop the html.

    White space within a block becomes one space and blocks are joined by an
    empty line.  A null or empty page gives an empty text.  Pages without a url
    count as one host.
    """
    scratch = Scratch(pages.sparkSession, "site-styles")
    host = F.coalesce(url_host(F.col(url_column)), F.lit(""))
    frames = scratch.table(site_frames(pages.select(host.alias("host"), F.col(html_column).alias("html"))))
    frames = frames.select(F.col("host").alias("host of page"), F.col("frame").alias("frame of host"))
    rest = [c for c in pages.columns if c not in (html_column, "text")]
    joined = pages.select(*rest, F.col(html_column).alias("html of page")).join(frames, host == F.col("host of page"), "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "html of page", 8 << 20):
            html, frame = (part.column(c).to_pylist() for c in ("html of page", "frame of host"))
            texts = [read_page(h, frozenset(f or ())).text() for h, f in zip(html, frame)]
            yield pa.record_batch([*part.columns[: len(rest)], pa.array(texts, pa.string())], [*rest, "text"])

    schema = pages.select(*rest, F.lit("").alias("text")).schema
    return joined.select(*rest, "html of page", "frame of host").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = load_table(spark, base, "pages").select("page_id", "url", "html")
    return main_texts(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
