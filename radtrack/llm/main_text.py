"""Main text of web pages, with the help of a style tree for each site.

Each page is parsed once into text blocks and the elements around them. Elements that say what they are
(menus, forms, adverts, comments and the like) go at once. Class names only do so if they have no other
meaning, and never for an article inside. For the rest, the pages of a host are merged
into one style tree, whose nodes are paths of elements with their classes. Ids and names with digits are left
out of it, since they often name the page instead of the style. A node's presentation is
important if its children vary from page to page, and its content if its texts do; both are entropies
with the number of pages as base. What looks and reads the same on page after page belongs to the site,
not to the article, and such branches are removed from each page. Copies of one page count once, since
they say nothing about what its site repeats. Running text directly in an article
stays even on a site that shows one article many times. So do headings and paragraphs anywhere in an article if
text beside them stays, such as "Ingredients" in each recipe of a site.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.llm.words import slices
from radtrack.session import fresh_path
from radtrack.sources.tables import read_table

#: Pages of a host that must share a branch before its importance counts, and the importance it needs.
FEWEST_PAGES = 5
LEAST_IMPORTANCE = 0.3
#: Weight of content against presentation in a branch's importance.
CONTENT_WEIGHT = 0.9

_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead
    tr ul html head""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that are text of the page even if all of it is links.
_RUNNING = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
_SPACED = frozenset("br td th option img".split())
_DROPPED = frozenset("""nav footer aside form button select textarea script style noscript template iframe svg canvas
    object audio video head title dialog menu""".split())
_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form".split())
#: Words that mark what isn't the article, in class names and ids that consist of them and of _PARTS_OF_SITES.
#: Other names, such as "has-sidebar", may belong to the layout around an article.
_MARKS = frozenset("""ad ads advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar side aside rail widget footer masthead
    topbar toolbar cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login
    paywall share sharing social related recommended recommendations comment comments disqus respond replies reply
    feedback search form skip copyright legal disclaimer""".split())
_HEADER_MARKS = frozenset(["header"])
_PARTS_OF_SITES = frozenset("""site main primary secondary top bottom area bar block box button buttons icons item
    items inner link links list posts section slot unit widgets""".split())
#: Marks of what may hold articles by others or teasers of other articles.
_OTHERS = frozenset("comment comments disqus respond replies reply related recommended recommendations".split())
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")
#: Whether an element's text is left out: no, unless an article inside holds it, or in any case.
_KEPT, _MARKED, _GONE = range(3)
_UNFINISHED = re.compile(r"<(?:[a-zA-Z/!?][^<>]*)?$")


def _marks(names: str) -> set[str]:
    """Words of the class names and ids that can only mean a part of the site."""
    found = set()
    for name in names.split():
        words = {w.lower() for w in _PARTS.findall(name)}
        if words <= _MARKS | _HEADER_MARKS | _PARTS_OF_SITES:
            found |= words
    return found


class Block(NamedTuple):
    """A text block, with its element's node in the style tree and that of the element around it."""

    path: str
    above: str
    text: str
    article: bool
    styled: bool  # an element with a name of its own lies between it and the article
    running: bool


class _Page(HTMLParser):
    """Collects the text blocks of a page that no element marks as something else."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int, bool, bool]] = []  # tag, path, whether left out, in article, styled there
        self.blocks: list[Block] = []
        self.children: dict[str, list[str]] = {"": []}
        self.above = {"": ""}
        self.text: list[str] = []
        self.linked = 0
        self.links = 0
        self.anchors = 0
        self.menu: list[int] = []  # links of each block that has little else and isn't running text, or 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, path, _, article, styled = self._block()
            self.blocks.append(Block(path, self.above[path], text, article, styled, tag in _RUNNING))
            self.menu.append(self.anchors if 2 * self.linked > len(text) and tag not in _RUNNING else 0)
        self.text, self.linked, self.anchors = [], 0, 0

    def _block(self) -> tuple[str, str, int, bool, bool]:
        return next((e for e in reversed(self.open) if e[0] in _BLOCKS), ("", "", _KEPT, False, False))

    def _close(self, tag: str) -> None:
        while self.open:
            name = self.open.pop()[0]
            if name == "a":
                self.links -= 1
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_block()
            for name in ("p", "li" if tag == "li" else "p", tag if tag in ("dt", "dd", "tr") else "p"):
                inner = next((e[0] for e in reversed(self.open) if e[0] in _BLOCKS), "")
                if inner == name:
                    self._close(name)
        if tag in _SPACED:
            self.text.append(" ")
        if tag in _VOID:
            return
        _, above, dropped, article, styled = self.open[-1] if self.open else ("", "", _KEPT, False, False)
        values = {k: v or "" for k, v in attrs}
        names = f"{values.get('class', '')} {values.get('id', '')}".strip()
        marks = _marks(names)
        starts = tag in ("article", "main") or values.get("role") in ("article", "main")
        inside = article or starts
        if (tag in _DROPPED or values.get("role") in _ROLES or "hidden" in values or values.get("aria-hidden") == "true"
                or "display:none" in values.get("style", "").replace(" ", "") or tag == "header" and not inside):
            dropped = _GONE
        elif (article or not starts) and tag != "body" and marks & (_MARKS if inside else _MARKS | _HEADER_MARKS):
            dropped = max(dropped, _GONE if marks & _OTHERS else _MARKED)
        elif starts and dropped == _MARKED:
            dropped = _KEPT
        path = above
        if tag in _BLOCKS:
            style = " ".join([tag, *(n for n in values.get("class", "").split() if not any(map(str.isdigit, n)))])
            path = xxhash.xxh64_hexdigest(f"{above}>{style}")
            self.children.setdefault(above, []).append(style)
            self.above[path] = above
        self.open.append((tag, path, dropped, inside, styled or article and bool(names)))
        self.links += tag == "a"
        self.anchors += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        if any(e[0] == tag for e in self.open):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            if self.links > 0:
                self.linked += len(data.strip())


def parse_page(html: str) -> tuple[list[Block], dict[str, list[str]]]:
    """Text blocks and the child elements at each path.

    If a page marks an article or a main part that holds text, only its blocks count. On other pages, a list
    of links before all other text is a menu. Later lists may be sources, so only the style tree removes them.
    """
    page = _Page()
    page.feed(_UNFINISHED.sub("", html))
    page.close()
    page._end_block()
    inside = [b for b in page.blocks if b.article]
    if inside:
        return inside, page.children
    begin = next((k for k, links in enumerate(page.menu) if not links), 0)
    return page.blocks[begin if sum(page.menu[:begin]) > 1 else 0:], page.children


_BLOCK_TYPE = pa.list_(pa.struct([("path", pa.string()), ("above", pa.string()), ("text", pa.string()), ("article", pa.bool_()),
                                  ("styled", pa.bool_()), ("running", pa.bool_())]))
_NODE_TYPE = pa.list_(pa.struct([("path", pa.string()), ("children", pa.string())]))


def _parse(pages: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "html"):
            blocks, nodes = [], []
            for html in rows.column("html").to_pylist():
                found, children = parse_page(html or "")
                blocks.append([b._asdict() for b in found])
                holders = {b.above for b in found}
                nodes.append([{"path": p, "children": " ".join(children.get(p, ()))} for p in sorted(holders)])
            yield pa.record_batch({"page_id": rows.column("page_id"), "url": rows.column("url"),
                                   "blocks": pa.array(blocks, _BLOCK_TYPE), "nodes": pa.array(nodes, _NODE_TYPE)})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kind}, url string, blocks array<struct<path:string,above:string,text:string,article:boolean,"
             "styled:boolean,running:boolean>>, nodes array<struct<path:string,children:string>>") \
        .withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit("")))


def site_branches(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """(host, path, pages, importance) of every branch with text, from all different pages of its host."""
    path = fresh_path(spark, "different-pages")
    parsed.select("host", F.xxhash64("blocks").alias("copy"), "nodes", F.expr(
        "array_distinct(transform(blocks, b -> struct(b.path AS path, b.above AS above, xxhash64(b.text) AS text)))").alias("texts")) \
        .groupBy("host", "copy").agg(F.first("texts").alias("texts"), F.first("nodes").alias("nodes")) \
        .write.option("compression", "zstd").parquet(path)
    different = spark.read.parquet(path)
    texts = different.select("host", F.inline("texts"))
    # One more row for each page and path counts the pages.
    paths = different.select("host", F.explode(F.expr("array_distinct(texts.path)")).alias("path"))
    pages = paths.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"))
    spread = texts.groupBy("host", "path", "above", "text").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("host", "path", "above").agg(F.avg(F.log("n")).alias("repeat"))
    looks = different.select("host", F.inline("nodes")).groupBy("host", "path", "children").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("host", F.col("path").alias("above")).agg(
            F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("s")) \
        .select("host", "above", F.when(F.col("m") > 1, 1 - F.col("s") / (F.col("m") * F.log("m"))).otherwise(1.0).alias("variety"))
    content = F.when(F.col("pages") > 1, 1 - F.col("repeat") / F.log("pages")).otherwise(1.0)
    return pages.join(spread, ["host", "path"]) \
        .join(looks, ["host", "above"], "left").select("host", "path", "pages", (
            CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * F.coalesce("variety", F.lit(1.0))).alias("importance"))


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of `pages` (page_id, url, html).

    Blocks are joined by an empty line, and white space inside a block is one blank. A null or empty html
    gives an empty text. Pages without a url count as one site. Repeated rows stay; other columns are left out.
    """
    path = fresh_path(spark, "pages")
    _parse(pages).write.option("compression", "zstd").parquet(path)
    parsed = spark.read.parquet(path)
    low = fresh_path(spark, "branches")
    site_branches(spark, parsed).where((F.col("pages") >= FEWEST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE)) \
        .groupBy("host").agg(F.collect_list("path").alias("low")).write.parquet(low)
    own = F.transform("blocks", lambda b: (b["article"] & ~b["styled"]) | ~F.coalesce(F.array_contains("low", b["path"]), F.lit(False)))
    beside = lambda k: F.coalesce(F.get("own", k - 1), F.lit(False)) | F.coalesce(F.get("own", k + 1), F.lit(False))
    kept = F.filter("blocks", lambda b, k: F.get("own", k) | (b["article"] & b["running"] & beside(k)))
    return parsed.select("page_id", "url", "host", "blocks").join(spark.read.parquet(low), "host", "left").withColumn("own", own) \
        .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract_main_text(spark, read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
