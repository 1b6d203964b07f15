"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags.  Each block is described by
its words, its link density, the same of its neighbours, and the kind of
element it stands in.  A decision tree, trained on the small labelled table
``LABELLED_BLOCKS``, tells article text from the rest of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coinledger.llm.tables import read

# Tags that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p "
    "pre section summary table tbody td tfoot th thead title tr ul".split())
# Tags whose content is never read as text.
SILENT_TAGS = frozenset(
    "button canvas head iframe noscript object script select style svg template textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements and words of class, id and role that name parts beside the article.
SIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer form header login menu modal nav navbar navigation newsletter "
    "notice popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split())
ARTICLE_TAGS = frozenset(["article", "main"])
COMMENT_WORDS = frozenset("comment comments disqus".split())
# Those that a section of an article may also be about, as in "social-history" or "search-and-rescue".
TOPIC_WORDS = frozenset("form header login menu navigation promo related search share sharing social widget".split())

# Blocks judged by hand: words, link density, words and link density of the block before
# and of the block after, place (1 inside an article or main element, -1 outside on a page
# that has one, 0 on a page without), side (2 inside a part that lies beside the article,
# 1 inside one whose name may also be a topic), 1 for a main heading, 1 for article text.
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after",
            "place", "side", "heading")
LABELLED_BLOCKS = (
    # Inside the article everything counts, links and single words too.
    (9, 0.0, 6, 0.0, 80, 0.0, 1, 0, 1, 1), (2, 0.0, 6, 0.0, 3, 0.0, 1, 0, 0, 1),
    (80, 0.0, 9, 0.0, 40, 0.0, 1, 0, 0, 1), (3, 0.0, 40, 0.0, 12, 0.0, 1, 0, 0, 1),
    (40, 0.1, 80, 0.0, 12, 0.0, 1, 0, 0, 1), (1, 0.0, 0, 0.0, 0, 0.0, 1, 0, 0, 1),
    (4, 1.0, 60, 0.0, 50, 0.0, 1, 0, 0, 1), (12, 0.6, 60, 0.0, 5, 1.0, 1, 0, 0, 1),
    (5, 0.0, 3, 1.0, 6, 0.0, 1, 0, 0, 1), (2, 1.0, 2, 1.0, 2, 1.0, 1, 0, 0, 1),
    # Comments, asides, footers and notices inside it do not, however long.
    (12, 0.0, 60, 0.0, 30, 0.0, 1, 2, 0, 0), (85, 0.0, 70, 0.0, 90, 0.0, 1, 2, 0, 0),
    (140, 0.02, 60, 0.0, 80, 0.0, 1, 2, 0, 0), (3, 1.0, 50, 0.0, 3, 1.0, 1, 2, 0, 0),
    (40, 0.0, 8, 0.0, 4, 1.0, 1, 2, 0, 0), (6, 0.0, 90, 0.0, 0, 0.0, 1, 2, 1, 0),
    # Long prose in a part with a doubtful name is a section of the article.
    (90, 0.0, 70, 0.0, 80, 0.0, 1, 1, 0, 1), (75, 0.05, 60, 0.0, 90, 0.0, 1, 1, 0, 1),
    (110, 0.0, 8, 0.0, 70, 0.0, 1, 1, 0, 1), (85, 0.0, 90, 0.0, 4, 1.0, 1, 1, 0, 1),
    (30, 0.1, 30, 0.0, 30, 0.0, 1, 1, 0, 0), (8, 0.0, 50, 0.0, 60, 0.0, 1, 1, 0, 0),
    (3, 1.0, 50, 0.0, 3, 1.0, 1, 1, 0, 0), (80, 1.0, 5, 0.0, 70, 0.8, 1, 1, 0, 0),
    (45, 0.0, 3, 0.0, 50, 0.0, 1, 1, 0, 0), (55, 0.1, 4, 0.0, 3, 0.0, 1, 1, 0, 0),
    # Outside the article only its heading counts.
    (40, 0.0, 3, 1.0, 6, 0.0, -1, 0, 0, 0), (90, 0.0, 60, 0.0, 5, 1.0, -1, 0, 0, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0, 0, 0), (5, 0.0, 80, 0.0, 0, 0.0, -1, 0, 0, 0),
    (7, 0.0, 2, 1.0, 70, 0.0, -1, 0, 1, 1), (3, 0.0, 4, 1.0, 12, 0.0, -1, 0, 1, 1),
    (11, 0.0, 0, 0.0, 50, 0.0, -1, 0, 1, 1), (3, 0.0, 0, 0.0, 2, 1.0, -1, 2, 1, 0),
    (60, 0.0, 40, 0.0, 0, 0.0, -1, 2, 0, 0), (120, 0.0, 80, 0.0, 95, 0.0, -1, 1, 0, 0),
    # On pages without one, blocks count unless they are links or lie in a named part.
    (40, 0.0, 45, 0.0, 0, 0.0, 0, 0, 0, 1), (55, 0.0, 60, 0.0, 3, 1.0, 0, 0, 0, 1),
    (70, 0.0, 12, 0.0, 55, 0.0, 0, 0, 0, 1), (12, 0.0, 4, 0.0, 0, 0.0, 0, 0, 0, 1),
    (4, 0.0, 2, 1.0, 12, 0.0, 0, 0, 1, 1), (3, 0.0, 4, 0.0, 3, 0.0, 0, 0, 0, 1),
    (2, 0.0, 3, 0.0, 2, 0.0, 0, 0, 0, 1), (45, 0.3, 50, 0.0, 4, 1.0, 0, 0, 0, 1),
    (5, 0.0, 45, 0.0, 60, 0.0, 0, 0, 0, 1), (1, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 0),
    (1, 0.0, 0, 0.0, 2, 0.0, 0, 0, 1, 1), (1, 0.0, 2, 0.0, 0, 0.0, 0, 0, 0, 1),
    (1, 0.0, 2, 1.0, 50, 0.0, 0, 0, 0, 1), (1, 0.0, 1, 1.0, 4, 0.0, 0, 0, 1, 1),
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0, 0), (3, 1.0, 3, 1.0, 40, 0.0, 0, 0, 0, 0),
    (15, 0.9, 30, 0.0, 12, 0.9, 0, 0, 0, 0), (30, 0.8, 5, 1.0, 20, 0.9, 0, 0, 0, 0),
    (22, 0.7, 60, 0.0, 5, 0.0, 0, 0, 0, 0), (6, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0, 0),
    (25, 0.0, 1, 1.0, 9, 0.0, 0, 2, 0, 0), (95, 0.02, 110, 0.0, 75, 0.0, 0, 1, 0, 0),
    (60, 0.0, 40, 0.0, 0, 0.0, 0, 2, 0, 0), (5, 0.0, 3, 0.0, 0, 0.0, 0, 2, 0, 0))


@dataclass
class Part:
    """An article element, or an element named as beside the article; the whole page is one too."""

    outer: Part | None = None
    side: int = 0  # 2 beside the article, 1 if its name may also be a topic
    fixed: bool = False  # stays a side part whatever it holds
    comment: bool = False
    article: bool = False
    words: int = 0  # outside links
    longest: int = 0  # words of the longest article element inside


@dataclass
class Block:
    """A run of text between block tags, and what is known of its place."""

    in_article: bool
    heading: bool
    part: Part
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    words: int = 0


class BlockParser(HTMLParser):
    """Cuts a page into flat blocks; unclosed and stray tags do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.part = Part()  # the innermost open one
        self.parts = [self.part]
        self.open: list[tuple[str, Part]] = []  # tag, the part around it
        self.counts = {"a": 0, "silent": 0, "article": 0}
        self.block: Block | None = None

    def _count(self, tag: str, step: int) -> None:
        self.counts["a"] += step * (tag == "a")
        self.counts["silent"] += step * (tag in SILENT_TAGS)
        self.counts["article"] += step * (tag in ARTICLE_TAGS)

    def _close(self) -> str:
        tag, self.part = self.open.pop()
        self._count(tag, -1)
        return tag

    def _enter(self, tag: str, attrs: list) -> None:
        """Begin a part if a block element is an article or named as beside it.

        Inline elements are a piece of their paragraph, whatever their names.
        """
        if tag not in BLOCK_TAGS or tag in ("body", "html"):
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        names = set(re.split(r"[^a-z]+", named))
        article = tag in ARTICLE_TAGS
        fixed = tag in SIDE_TAGS and tag != "form"
        if self.counts["article"]:  # headers inside an article hold its title, not the page's banner
            if tag == "header":
                return
            names.discard("header")
        if article or tag in SIDE_TAGS or not SIDE_WORDS.isdisjoint(names):
            comment = "comment" in names if article else not COMMENT_WORDS.isdisjoint(names)
            doubtful = tag not in SIDE_TAGS and names & SIDE_WORDS <= TOPIC_WORDS
            self.part = Part(self.part, 0 if article else 1 if doubtful else 2, fixed, comment, article)
            self.parts.append(self.part)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.block = None
        if tag == "br" and self.block:
            self.block.parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag == "body":  # an unclosed head ends here
            while self.open:
                self._close()
        if tag in ("p", "li", "a", "option") and self.open and self.open[-1][0] == tag:
            self._close()
        self.open.append((tag, self.part))
        self._enter(tag, attrs)
        self._count(tag, 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.block = None
        if any(t == tag for t, _ in self.open):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.counts["silent"]:
            return
        if self.block is None:
            if not data.strip():
                return
            self.block = Block(self.counts["article"] > 0, any(t == "h1" for t, _ in self.open), self.part)
            self.blocks.append(self.block)
        words = len(data.split())
        self.block.parts.append(data)
        self.block.words += words
        self.block.linked += words * (self.counts["a"] > 0)
        self.part.words += words * (self.counts["a"] == 0)

    def close(self) -> None:
        """End the page; parts that turn out to hold its article are no side parts.

        These hold an article element that is not far shorter than the longest
        one, as teasers are, or most of the words of the article or page around
        them.
        """
        super().close()
        page = self.parts[0]
        for part in self.parts:
            part.longest = part.words * (part.article and not part.comment)
        for part in reversed(self.parts[1:]):
            part.outer.words += part.words
            if not part.fixed:
                part.outer.longest = max(part.outer.longest, part.longest)
        for part in self.parts[1:]:
            around = part.outer
            while around.outer and not around.article:
                around = around.outer
            most = 2 * part.words > around.words and not part.comment and (around.article or not page.longest)
            holds = most or 4 * part.longest >= page.longest > 0
            part.side = max(part.outer.side, 0 if holds and not part.fixed else part.side)


def grow(rows: list[tuple], depth: int):
    """A decision tree on labelled rows by Gini impurity: a share, or (feature, cut, low, high)."""
    share = sum(r[-1] for r in rows) / len(rows)
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for k in range(len(FEATURES)):
        values = sorted({r[k] for r in rows})
        for cut in [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]:
            low, high = [r for r in rows if r[k] < cut], [r for r in rows if r[k] >= cut]
            impurity = sum(len(s) * p * (1 - p) for s in (low, high)
                           for p in [sum(r[-1] for r in s) / len(s)])
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, k, cut, low, high)
    if best is None:
        return share
    _, k, cut, low, high = best
    return k, cut, grow(low, depth - 1), grow(high, depth - 1)


@lru_cache(maxsize=1)
def block_tree():
    """The tree of the labelled blocks."""
    return grow(list(LABELLED_BLOCKS), depth=8)


def is_article(row: tuple) -> bool:
    node = block_tree()
    while isinstance(node, tuple):
        node = node[2] if row[node[0]] < node[1] else node[3]
    return node >= 0.5


def main_text(html: str | None) -> str:
    """Article text of one page: its blocks in page order, one a line; empty if it has none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    shape = [(0, 0.0), *[(b.words, b.linked / max(1, b.words)) for b in blocks], (0, 0.0)]
    outside = -1 if parser.parts[0].longest else 0
    kept = [b for k, b in enumerate(blocks)
            if is_article((*shape[k + 1], *shape[k], *shape[k + 2], 1 if b.in_article else outside, b.part.side,
                           int(b.heading)))]
    return "\n".join(t for b in kept if (t := " ".join("".join(b.parts).split())))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``, from its whole ``html``.

    Null and empty pages have empty text, null ids and urls stay null, repeated
    rows give repeated rows, other columns are ignored.  Pages of any length are
    read whole, and an empty table gives an empty result.
    """
    slim = pages.select("page_id", "url", "html")
    id_type = slim.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    return slim.mapInArrow(extract, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    return extract_main_text(read(spark, folder, "pages")).selectExpr(
        "page_id", "url", "text", "CAST(char_length(text) AS BIGINT) AS n_chars")
