"""Main text of web pages by two passes of rules over their blocks.

A page is cut into blocks, runs of text between block-level tags. The first pass decides by
length, link density and stop-word density, after what the markup says outright: text inside
navigation, headers, footers, forms and the like never counts, text inside an article does, also
where only the class name of a part around it speaks against it.
Blocks too short to decide are left open, and the second pass gives them the label of the
nearest decided neighbours: good only if both sides are good.

Stop words say nothing about a language without a list; there, length and links decide. Some sites put
their whole page into a form: an article inside counts all the same, and if a page has no text
elsewhere, the blocks of its forms are judged like any others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.quality import OTHER_LETTER, OTHER_SHARE, STOP_WORDS
from strata.llm.words import slices

WORDS = frozenset(word for line in STOP_WORDS for word in line.split())
OTHER_LETTERS = regex.compile(OTHER_LETTER)

HIDDEN = frozenset("head script style noscript template iframe object svg canvas math video audio map".split())
IN_HEAD = frozenset("html head title base basefont bgsound link meta noframes noscript script style template".split())
BOILERPLATE = frozenset("nav header footer aside form menu dialog button select textarea fieldset".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_PARTS = {"thead", "tbody", "tfoot"}
CLOSED_BY_NEXT = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"} | TABLE_PARTS,
    "td": {"td", "th", "tr"} | TABLE_PARTS,
    "th": {"td", "th", "tr"} | TABLE_PARTS,
    **dict.fromkeys(TABLE_PARTS, TABLE_PARTS),
    "option": {"option", "optgroup"},
    "optgroup": {"optgroup"},
}
#: Tags that do not end while only inline tags inside them are closed.
WALLS = BLOCKS | BOILERPLATE | HIDDEN

#: Parts of class, id and role values that name something other than the article.
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disclaimer|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|teaser|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Those of them that hold readers' comments, which may be articles by their tags.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?=$|[\s_-])", re.IGNORECASE)


@dataclass(frozen=True)
class Limits:
    """Densities are shares: characters in links, and words that are stop words."""

    short: int = 70
    long: int = 200
    link_density: float = 0.3
    few_stop_words: float = 0.15
    many_stop_words: float = 0.25


@dataclass
class Block:
    text: str
    link_chars: int
    inside: str  # what the markup says: "boilerplate", "named" (boilerplate by a class name only), "form", "article" or ""
    heading: bool


class BlockReader(HTMLParser):
    """Collects the blocks of one page; unclosed and misnested tags do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str, str]] = []  # tag, and what the text around it and inside it is
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.walls: list[int] = []
        self.kind = ""
        self.parts: list[str] = []
        self.link_chars = 0
        self.links = 0
        self.heading = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.link_chars, self.kind, self.heading))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag == "body" and self.places["head"]:
            self._close(self.places["head"][-1])
        elif tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            return
        while self.open and tag in CLOSED_BY_NEXT.get(self.open[-1][0], ()):
            self._close(len(self.open) - 1)
        kind = self.kind
        if kind not in ("hidden", "boilerplate"):
            named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
            if tag in HIDDEN or any(name == "hidden" for name, _ in attrs):
                kind = "hidden"
            elif tag == "form" and kind != "article":
                kind = kind or "form"
            elif tag in BOILERPLATE and not (tag == "header" and kind == "article"):
                kind = "boilerplate"
            elif tag in ("article", "main"):
                kind = "article"
            elif named and tag not in ("html", "body") and NAMED.search(named):
                kind = "boilerplate" if COMMENTS.search(named) else "named"
        self.places[tag].append(len(self.open))
        if tag in WALLS:
            self.walls.append(len(self.open))
        self.open.append((tag, self.kind, kind))
        self.kind = kind
        self.links += tag == "a"
        self.heading = tag in HEADINGS or self.heading

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if not self.places[tag]:
            return
        at = self.places[tag][-1]
        _, around, inside = self.open[at]
        if tag not in WALLS and around == inside and self.walls and self.walls[-1] > at:
            # an inline tag ends, the blocks that began inside it do not
            self.places[tag].pop()
            self.links -= tag == "a"
            self.open[at] = ("", around, inside)
        else:
            self._close(at)

    def _end_head(self) -> None:
        """What cannot stand in a head ends it, as its end tag may be left out."""
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def _close(self, at: int) -> None:
        self.kind = self.open[at][1]
        for tag, _, _ in self.open[at:]:
            if tag:
                self.places[tag].pop()
            self.links -= tag == "a"
            self.heading = self.heading and tag not in HEADINGS
        del self.open[at:]
        while self.walls and self.walls[-1] >= at:
            self.walls.pop()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.kind != "hidden":
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def decide(block: Block, limits: Limits) -> str:
    """``good``, ``bad``, or ``open`` for a block too short to tell."""
    size = len(block.text)
    if block.inside in ("boilerplate", "named", "form"):
        return "bad"
    if block.inside == "article":
        return "good"
    if block.link_chars > limits.link_density * size:
        return "bad"
    if size < limits.short:
        return "open"
    if len(OTHER_LETTERS.findall(block.text)) > OTHER_SHARE * size:
        return "good"
    words = block.text.lower().split()
    density = sum(word.strip(".,;:!?\"'()") in WORDS for word in words) / len(words)
    if density >= limits.many_stop_words:
        return "good"
    if density >= limits.few_stop_words:
        return "good" if size >= limits.long else "open"
    return "bad"


def settle(labels: list[str]) -> list[bool]:
    """Open labels take those of the nearest decided neighbours; both must be good, or the only one."""
    before, last = [], ""
    for label in labels:
        before.append(last)
        last = label if label != "open" else last
    after, last = [], ""
    for label in reversed(labels):
        after.append(last)
        last = label if label != "open" else last
    after.reverse()
    return [
        label == "good" or (label == "open" and {a, b} - {""} == {"good"})
        for label, a, b in zip(labels, before, after, strict=True)
    ]


def good_text(blocks: list[Block], limits: Limits) -> str:
    labels = settle([decide(block, limits) for block in blocks])
    return "\n\n".join(block.text for block, good in zip(blocks, labels, strict=True) if good)


def main_text(html: str, limits: Limits | None = None) -> str:
    """The blocks of a page's main text, joined by empty lines; empty if there is none."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    blocks = reader.blocks
    text = good_text(blocks, limits or Limits())
    if not text and any(block.inside == "form" for block in blocks):
        text = good_text([replace(b, inside="") if b.inside == "form" else b for b in blocks], limits or Limits())
    return text


def extract_text(pages: DataFrame, limits: Limits | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every page (page_id, url, html).

    The whole html is read. A null or empty html gives an empty text; equal rows are all returned;
    other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html, limits) for html in part.column("html").to_pylist()]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    schema = "page_id long, url string, text string, n_chars long"
    return pages.selectExpr("cast(page_id AS long) AS page_id", "url", "html").mapInArrow(extract, schema)
