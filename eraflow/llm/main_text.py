"""Main text of web pages, by the ratio of text to tags.

The standard library's parser streams a page's events into lines, one for each
block of text. The text-to-tag ratio of each line, smoothed with a Gaussian, is
high in articles and low in menus and link lists. The lines above the threshold
show which part of the page is the article; all of that part's lines are kept
but those in elements that are never article text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
#: Elements without article text, wherever they stand.
SKIPPED = frozenset(
    "head title script style noscript template svg math canvas object iframe audio video select textarea button form "
    "nav footer aside menu dialog".split()
)
#: Words in class, id or role that mark the same, unless the article lies inside.
SKIPPED_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr "
    "notice popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar footer "
    "complementary contentinfo comment comments respond disqus replies share sharing social related recommended "
    "newsletter subscribe signup login search toolbar skip".split()
)
#: The same, but for headers inside an article.
HEADER_WORDS = frozenset(("header", "masthead"))
#: Words that say where or how a marked element stands. A name with any other word,
#: such as "social-media-impact" or "has-sidebar", is no mark.
LAYOUT_WORDS = frozenset(
    "site page global main primary secondary top bottom left right inner outer sticky fixed mobile desktop wrapper wrap "
    "container content box block bar panel area region section row column col group widget module slot unit list links "
    "items item posts articles stories media buttons icons form input field feed thread count title js id 1 2 3".split()
)
SECTIONS = frozenset("article main section div td body html".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
#: Page-wide marks, such as a menu's state, say nothing about the text in these.
WHOLE_PAGE = ARTICLES | {"html", "body"}
#: Start tags that close an element left open before them.
ENDED_BY_START = {
    "p": ("p",),
    "li": ("p", "li"),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False)
class Mark:
    """An element whose class, id or role has one of ``SKIPPED_WORDS``: the number
    of its start tag, the mark around it, whether such a word is a whole name, and
    the characters of running text in no mark further inside: all of them, and
    those in an article that the element holds."""

    start: int = 0
    outer: Mark | None = None
    whole_name: bool = False
    text: int = 0
    article_text: int = 0


class Element:
    """An open element: whether its tag says to skip its text, the innermost mark
    and section it lies in, whether it is inside an article or a heading, whether
    its text is running text, and whether an article lies between it and its mark."""

    __slots__ = ("article", "depth", "heading", "mark", "marks_article", "parent", "running", "section", "skipped", "tag")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, mark: Mark, marks_article: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.mark, self.marks_article = mark, marks_article
        self.depth = 0 if parent is None else parent.depth + 1
        self.section = self if parent is None or tag in SECTIONS else parent.section
        self.article = tag in ARTICLES or (parent is not None and parent.article)
        self.heading = tag in HEADINGS or (parent is not None and parent.heading)
        self.running = not self.heading and tag != "a" and (parent is None or parent.running)


@dataclass(eq=False)
class Line:
    """One block of text: its innermost element, its pieces, and its tags."""

    element: Element
    tags: int
    pieces: list[str] = field(default_factory=list)
    text: str = ""


class PageLines(HTMLParser):
    """Collects the lines of a page from parser events. Text in marked elements is
    measured only, but for marks at the start tags ``overruled``."""

    def __init__(self, overruled: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.overruled = overruled
        self.unmarked = Mark()
        self.marks: list[Mark] = []
        self.open = [Element("html", None, False, self.unmarked)]
        self.lines: list[Line] = []
        self.fresh = True
        self.starts = self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers of the source are not needed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        self.starts += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID or (tag in ("html", "body") and len(self.open) > 1):
            return
        for ended in ENDED_BY_START.get(tag, ()):
            if self.open[-1].tag == ended:
                self.open.pop()
        parent = self.open[-1]
        skipped = parent.skipped or tag in SKIPPED or (tag == "header" and not parent.article)
        mark, marks_article = parent.mark, parent.marks_article
        if not skipped and tag in ARTICLES:
            marks_article = marks_article or mark is self.unmarked or not marking_names(attrs, False, True)
        elif attrs and not skipped and tag not in WHOLE_PAGE:
            skipped = any(name == "hidden" for name, _ in attrs)
            names = marking_names(attrs, tag in HEADINGS, parent.article)
            if names and self.starts not in self.overruled:
                mark, marks_article = Mark(self.starts, mark, not SKIPPED_WORDS.isdisjoint(names)), False
                self.marks.append(mark)
        self.open.append(Element(tag, parent, skipped, mark, marks_article))
        if tag not in INLINE:
            self.fresh = True

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
        if tag not in INLINE:
            self.fresh = True

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.skipped:
            return
        if element.running:
            length = len(data.strip())
            element.mark.text += length
            if element.marks_article:
                element.mark.article_text += length
        if element.mark is not self.unmarked:
            return
        if self.fresh:
            if data.isspace():
                return
            self.lines.append(Line(element, 0))
            self.fresh = False
        line = self.lines[-1]
        line.tags += self.tags
        self.tags = 0
        line.pieces.append(data)


def marking_names(attrs: list[tuple[str, str | None]], heading: bool, in_article: bool) -> list[str]:
    """The names in class, id and role that mark an element as no article text: one
    of ``SKIPPED_WORDS``, alone or with words of layout. The id of a heading is made
    of its text, so it says nothing."""
    marking = SKIPPED_WORDS if in_article else SKIPPED_WORDS | HEADER_WORDS
    names = []
    for attr, value in attrs:
        if value and (attr in ("class", "role") or (attr == "id" and not heading)):
            for name in value.lower().split():
                words = set(name.replace("-", " ").replace("_", " ").split())
                if not marking.isdisjoint(words) and words <= marking | LAYOUT_WORDS:
                    names.append(name)
    return names


def mark_of_article(page: PageLines) -> Mark | None:
    """The mark that is overruled because the page's article lies in it: a class
    such as "has-sidebar" tells of the layout. It holds the only articles, or most
    of the running text; nearly all of it if a name says just "sidebar". Comments
    have marks of their own, so a long thread does not count as one text."""
    if not page.marks:
        return None
    if not page.unmarked.article_text:
        best = max(page.marks, key=lambda m: (m.article_text > 0, not m.whole_name, m.article_text))
        if best.article_text:
            return best
    best = max(page.marks, key=lambda m: m.text)
    total = page.unmarked.text + sum(m.text for m in page.marks)
    return best if best.text > total * (0.9 if best.whole_name else 0.5) else None


def smoothed_ratios(lengths: np.ndarray, tags: np.ndarray, radius: int = 2) -> np.ndarray:
    """Text-to-tag ratio of each line, smoothed with a Gaussian."""
    ratio = lengths / np.maximum(tags, 1)
    weights = np.exp(-0.5 * np.arange(-radius, radius + 1) ** 2)
    near = slice(radius, radius + len(ratio))
    return np.convolve(ratio, weights)[near] / np.convolve(np.ones(len(ratio)), weights)[near]


def article_lines(lines: list[Line]) -> list[Line]:
    """The lines of the article: those of the innermost article or main element,
    or else section, that holds most of the text in lines of high ratio. Headings and
    sentences right before a section belong to it."""
    lengths = np.array([len(line.text) for line in lines])
    ratios = smoothed_ratios(lengths, np.array([line.tags for line in lines]))
    high = ratios >= min(ratios.std(), ratios.max())
    weight: dict[Element, int] = {}
    for i in np.flatnonzero(high):
        section = lines[i].element.section
        while section:
            weight[section] = weight.get(section, 0) + int(lengths[i])
            section = section.parent and section.parent.section
    total = int(lengths[high].sum())

    marked = [e for e in weight if e.tag in ARTICLES and 2 * weight[e] > total]
    if marked:
        chosen = max(marked, key=lambda e: e.depth)
        return [line for line in lines if inside(line.element, chosen)]
    sections = [e for e in weight if 10 * weight[e] >= 9 * total]
    chosen = max(sections, key=lambda e: e.depth)
    kept = [i for i, line in enumerate(lines) if inside(line.element, chosen)]
    first = kept[0]
    while first and (lines[first - 1].element.heading or is_lead(lines[first - 1], chosen)):
        first -= 1
    return lines[first : kept[-1] + 1]


def is_lead(line: Line, section: Element) -> bool:
    """Whether a line is a sentence of running text in the section's parent."""
    sentence = line.element.running and line.text.endswith((".", "!", "?", "…", "。"))
    return sentence and section.parent is not None and inside(line.element, section.parent)


def inside(e: Element | None, outer: Element) -> bool:
    while e is not None and e is not outer:
        e = e.parent
    return e is outer


def read_page(html: str, overruled: frozenset[int] = frozenset()) -> PageLines:
    page = PageLines(overruled)
    page.feed(html)
    page.close()
    return page


def main_text(html: str | None) -> str:
    """The article text of a whole page: one line for each block, white space
    inside a block as one space; empty if there is none."""
    page = read_page(html or "")
    mark, overruled = mark_of_article(page), set()
    while mark:
        overruled.add(mark.start)
        mark = mark.outer
    if overruled:
        page = read_page(html or "", frozenset(overruled))
    for line in page.lines:
        line.text = " ".join("".join(line.pieces).split())
    lines = [line for line in page.lines if line.text]
    return "\n".join(line.text for line in article_lines(lines)) if lines else ""


def main_texts(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row for each row of ``pages``: the columns ``keep``, ``text`` and its
    number of characters ``n_chars``. A null or empty page has an empty text;
    repeated rows stay; other columns are not read."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[f.name for f in schema.fields],
            )

    wanted = pages.select(*keep, F.col(html_col).alias("_html"))
    schema = wanted.drop("_html").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return wanted.mapInArrow(extract, schema)
