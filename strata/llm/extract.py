"""Main text of web pages, found by scoring the containers of their paragraphs.

Every block of text gives points for its length and its commas to the element
around it, and half as many to the next one out. Links take points away. The
element with the most points is the centre of the article. An article or main
element around it belongs to it whole, short sections and the title included, but
for lists of links; so do further articles next to it and neighbours that score
well or are headings.

Menus, adverts, forms and the like are left out by their tag, role or class before the
scoring. A class says little where a theme merely notes what a page has. So what holds
the longest article stays, whatever its class, and what has most of the text there too.

Each page is worked on alone inside a task, in time that grows with its length. A
null or empty page, or one without text, gives an empty text; repeated pages each give
theirs. Unclosed tags are closed where a browser would close them or at the end of the
page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
#: Elements that never hold article text.
LEFT_OUT = set("head title script style noscript template nav aside footer form button select textarea iframe object "
               "svg canvas audio video dialog menu".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Words in a class or id, or roles, that mark what is not the article.
SIDE_WORDS = set("ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice popup modal "
                 "newsletter subscribe comment comments disqus sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                 "footer share sharing social related recommended banner login search contentinfo complementary".split())
#: Side words that hold however much text there is.
READERS = {"comment", "comments", "disqus"}
#: Words with which a class tells what a page has or how it is laid out, as in has-sidebar or comments-open.
STATES = set("has no with without is open closed off on enabled disabled layout free".split())
HEADINGS = {"h1", "h2", "h3"}
#: Elements that hold a title, which often links to its own page.
TITLES = HEADINGS | {"header"}
#: Elements that a new one of the same kind closes, and those beyond which it closes nothing.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "body": {"head"}}
HOLDERS = set("ul ol dl table".split())
_WORDS = re.compile(r"[a-z]+")


@dataclass
class _Element:
    tag: str
    outer: int
    side: set[str]
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0


@dataclass
class _Block:
    owner: int
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


class _Page(HTMLParser):
    """Collects the blocks of text of a page and the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("html", -1, set())]
        self.open = [0]
        self.open_blocks = [0]  # depths of the open elements that are not inline
        self.how_many = Counter()  # open elements of each tag
        self.left_out = 0  # depth at which the element left out was opened
        self.links = 0
        self.blocks: list[_Block] = []
        self.block: _Block | None = None

    def _is_left_out(self, tag: str, attrs) -> bool:
        if tag in LEFT_OUT or tag == "header" and not self.how_many["article"] + self.how_many["main"]:
            return True
        return any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)

    def _side_words(self, tag: str, attrs) -> set[str]:
        if tag in INLINE or tag in ("html", "body", "main"):
            return set()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
        words = [set(_WORDS.findall(name)) for name in names]
        return set().union(*(w & SIDE_WORDS for w in words if not w & STATES))

    def _close(self, depth: int) -> None:
        """Close all elements from a depth on."""
        for k in self.open[depth:]:
            self.how_many[self.elements[k].tag] -= 1
            self.links -= self.elements[k].tag == "a"
        del self.open[depth:]
        while self.open_blocks[-1] >= depth:
            self.open_blocks.pop()
        if self.left_out >= depth:
            self.left_out = 0

    def _tag_at(self, depth: int) -> str:
        return self.elements[self.open[depth]].tag

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.block = None
            if self._tag_at(self.open_blocks[-1]) == "p":
                self._close(self.open_blocks[-1])
            closes = CLOSED_BY.get(tag, set())
            if any(self.how_many[t] for t in closes):
                for depth in reversed(self.open_blocks[1:]):
                    if self._tag_at(depth) in closes:
                        self._close(depth)
                        break
                    if self._tag_at(depth) in HOLDERS:
                        break
        elif tag == "br" and self.block:
            self.block.parts.append(" ")
        if tag in VOID:
            return
        self.elements.append(_Element(tag, self.open[-1], self._side_words(tag, attrs)))
        self.open.append(len(self.elements) - 1)
        if not self.left_out and self._is_left_out(tag, attrs):
            self.left_out = len(self.open) - 1
        self.how_many[tag] += 1
        self.links += tag == "a"
        if tag not in INLINE:
            self.open_blocks.append(len(self.open) - 1)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag in INLINE:
            if tag == "br" and self.block:
                self.block.parts.append(" ")
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block = None
        if self.how_many[tag]:
            depth = len(self.open) - 1
            while self._tag_at(depth) != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data):
        if self.left_out:
            return
        if self.block is None:
            if not data.strip():
                return
            self.block = _Block(self.open[self.open_blocks[-1]])
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.link_chars += len(data)


def _outwards(element: int, elements: list[_Element]) -> list[int]:
    """An element and all around it."""
    found = []
    while element >= 0:
        found.append(element)
        element = elements[element].outer
    return found


def _measure(blocks: list[tuple[_Block, str]], elements: list[_Element]) -> None:
    """Points, characters and characters of links of each element."""
    for e in elements:
        e.points, e.chars, e.link_chars = 0.0, 0, 0
    for block, text in blocks:
        own = elements[block.owner]
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, block.link_chars / max(1, len(text))))
        # text of a paragraph counts for what holds the paragraph
        holder = elements[own.outer] if own.tag in ("p", "pre", "blockquote", "li", "td", *HEADINGS) and own.outer >= 0 else own
        holder.points += points
        if holder.outer >= 0:
            elements[holder.outer].points += points / 2
        own.chars += len(text)
        own.link_chars += min(len(text), block.link_chars)
    # an element comes after the one around it
    for e in reversed(elements[1:]):
        elements[e.outer].chars += e.chars
        elements[e.outer].link_chars += e.link_chars


def _inside(chosen: set[int], elements: list[_Element]) -> list[bool]:
    """Whether each element is one of the chosen or lies inside one."""
    found = []
    for k, e in enumerate(elements):
        found.append(k in chosen or e.outer >= 0 and found[e.outer])
    return found


def _without_sides(blocks: list[tuple[_Block, str]], elements: list[_Element]) -> list[tuple[_Block, str]]:
    """The blocks that lie in no element with a side word, unless it holds the article."""
    _measure(blocks, elements)
    own_text = lambda k: elements[k].chars - elements[k].link_chars
    kept, heart = set(), 0
    for tag in ("main", "article"):
        if named := [k for k, e in enumerate(elements) if e.tag == tag and not e.side & READERS]:
            heart = max(named, key=own_text)
            kept.update(_outwards(heart, elements))
    in_heart = _inside({heart}, elements)
    sides = {k for k, e in enumerate(elements) if e.side and k not in kept and (
        e.side & READERS or not in_heart[k] or 2 * e.chars <= elements[heart].chars)}
    gone = _inside(sides, elements)
    return [(b, text) for b, text in blocks if not gone[b.owner]] or blocks


def main_text(html: str | None) -> str:
    """The article's blocks in page order, separated by an empty line."""
    page = _Page()
    page.feed(html or "")
    page.close()
    elements = page.elements
    blocks = [(b, " ".join("".join(b.parts).split())) for b in page.blocks]
    blocks = _without_sides([(b, text) for b, text in blocks if text], elements)
    _measure(blocks, elements)
    score = [e.points * (1 - e.link_chars / max(1, e.chars)) for e in elements]
    best = max(range(len(elements)), key=score.__getitem__)
    outer = _outwards(best, elements)
    # up to the innermost article, or else main element
    tags = [elements[k].tag for k in outer]
    whole = next((tags.index(tag) for tag in ("article", "main") if tag in tags), 0)
    around = set(outer[1: whole + 1])
    top = elements[outer[whole]]
    kept = {best}
    for k, element in enumerate(elements):
        few_links = element.link_chars < 0.3 * element.chars
        if element.outer in around and k not in around and (few_links or element.tag in TITLES):
            kept.add(k)
        elif element.outer == top.outer and element is not top and few_links and (
                element.tag in TITLES or element.tag in ("p", "article") or score[k] >= max(3, 0.2 * score[best])):
            kept.add(k)
    inside = _inside(kept, elements)
    return "\n\n".join(text for block, text in blocks if inside[block.owner]
                       or block.owner in around and block.link_chars < 0.3 * len(text))


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the html column by the main text; all other columns stay, but for one with the new name."""
    pages = pages.select([c for c in pages.columns if c == html or c != text])

    def run(batches):
        for batch in batches:
            k = batch.schema.get_field_index(html)
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([main_text(x) for x in part.column(k).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([texts if i == k else c for i, c in enumerate(part.columns)],
                                                 names=[text if i == k else n for i, n in enumerate(part.schema.names)])
    return pages.mapInArrow(run, ", ".join(f"`{text if n == html else n}` {t}" for n, t in pages.dtypes))


def page_texts(spark: SparkSession, table_root: str) -> DataFrame:
    """Main text of each page and its length in characters."""
    pages = spark.read.parquet(f"{table_root}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
