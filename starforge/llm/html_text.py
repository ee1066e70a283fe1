"""Main text of web pages.

A page is cut into flat blocks of text.  A decision tree classifies each
block by its own and its neighbours' word counts and link densities, and by
the part of the page it stands in.  The tree is trained on the small table
of labelled blocks below.
"""

from __future__ import annotations

import re
from collections import Counter, namedtuple
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.pieces import resident

SKIPPED = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "select",
           "textarea", "button", "canvas", "audio", "video", "map"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "meter", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr", "nobr", "output", "picture", "ruby", "rb", "rt", "rp", "rtc",
          "math", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt",
          "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
# Their content is left out, but the text around them goes on.
SKIPPED_INLINE = {"svg", "button", "annotation", "annotation-xml"}
SKIPPED |= SKIPPED_INLINE
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Containers whose end also ends what was left open inside them.
CONTAINERS = {"article", "aside", "body", "div", "fieldset", "figure", "footer", "form", "header", "main", "menu",
              "nav", "ol", "section", "table", "ul", "dialog", "details", *SKIPPED}
# All that can stand in a head.  Anything else ends it, as its end tag may be left out.
HEAD_TAGS = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "style", "script", "noscript",
             "noframes", "template"}
PAGE_FURNITURE = {"aside", "footer", "form", "menu", "nav", "dialog", "fieldset"}
# Words in class, id and role names of containers that hold no main text.
FURNITURE_NAMES = set("""
ad ads adv advert advertisement adsense billboard breadcrumb breadcrumbs byline comment comments consent cookie cookies
disqus gdpr newsletter pager pagination promoted replies reply respond share sharing signup social sponsor sponsored
subscribe subscription
""".split())
# Words that also name layouts ("content-sidebar", "sticky-footer") and parts
# of an article.  They mark furniture only outside articles, and only on
# containers with less than half of the page's running text.
LAYOUT_NAMES = set("""
banner complementary contentinfo dialog disclaimer footer form header login masthead menu modal nav navbar navigation
notice notification overlay paywall popup privacy promo promotion recommended related search sidebar toolbar topbar
""".split())
READER_NAMES = {"comment", "comments", "disqus", "replies", "reply", "respond"}

Block = namedtuple("Block", "text words linked part heading")

# Labelled blocks: words, link density, words before, link density before,
# words after, link density after, part of the page (-1 furniture, 0 not
# known, 1 article), heading, and whether the block is main text.
LABELLED = """
45 0.00 38 0.00 52 0.00  0 0 1
80 0.02 12 0.00 64 0.05  0 0 1
22 0.00 60 0.00 41 0.00  0 0 1
 9 0.00 55 0.00 70 0.00  0 0 1
 4 0.00 48 0.00 66 0.00  0 0 1
30 0.10  5 0.00 44 0.00  0 0 1
64 0.00  3 1.00 58 0.00  0 0 1
51 0.00 40 0.00  2 1.00  0 0 1
35 0.20 60 0.00 20 0.00  0 0 1
 7 0.00  2 1.00 48 0.00  0 1 1
 5 0.00 30 0.00 61 0.00  0 1 1
 9 0.00  1 1.00 33 0.00  0 1 1
18 0.00 25 0.00 19 0.00  0 0 1
16 0.00  8 0.00 40 0.00  0 0 1
22 0.05 21 0.00  2 0.00  0 0 1
20 0.00 19 0.00  3 0.00  0 0 1
30 0.00  2 0.00  5 0.00  0 0 1
18 0.00 24 0.00 10 0.00  0 0 1
26 0.10  3 0.00  1 1.00  0 0 1
19 0.00  2 1.00  2 0.00  0 0 1
 2 0.00 22 0.00 20 0.00  0 0 1
 3 0.00 19 0.00  0 0.00  0 0 1
 1 0.00 21 0.00  4 0.00  0 0 1
 1 1.00  1 1.00  1 1.00  0 0 0
 2 1.00  1 1.00  3 1.00  0 0 0
 4 1.00  2 1.00  2 1.00  0 0 0
 6 0.80  3 1.00  5 1.00  0 0 0
12 0.90 10 0.80 12 0.90  0 0 0
25 0.85  9 1.00 14 0.90  0 0 0
 3 0.00  2 1.00  2 1.00  0 0 0
 5 0.00  0 0.00  1 1.00  0 0 0
 6 0.20  4 1.00  0 0.00  0 0 0
 8 0.00  2 1.00  3 1.00  0 0 0
 2 0.00  1 1.00  4 1.00  0 1 0
 3 0.00  3 0.00  4 1.00  0 1 0
 7 0.50 40 0.00  5 1.00  0 0 0
 9 0.60 70 0.00  0 0.00  0 0 0
 1 1.00  1 1.00 40 0.00  0 0 0
 2 1.00  1 1.00 64 0.00  0 0 0
 3 1.00  2 1.00  9 0.00  0 0 0
 5 1.00 44 0.00 52 0.00  0 0 0
24 0.90 40 0.00 47 0.00  0 0 0
 1 0.00  0 0.00 40 0.00  1 0 1
 4 0.00  2 1.00  0 0.00  1 0 1
 7 0.00  0 0.00 33 0.00  1 1 1
 2 0.00 50 0.00  1 0.00  1 1 1
12 0.00 20 0.00  6 1.00  1 0 1
60 0.05 45 0.00 30 0.00  1 0 1
40 0.40 45 0.00 30 0.00  1 0 1
 3 1.00 45 0.00 30 0.00  1 0 1
10 1.00 12 0.00 50 0.00  1 0 1
 5 0.00 48 0.00  4 1.00  1 0 1
 9 0.00 30 0.00  3 1.00  1 0 1
 2 0.00  2 1.00  1 1.00  1 0 1
 4 0.00 50 0.00  3 1.00  1 1 1
 1 1.00  1 1.00  1 1.00  1 0 0
 2 1.00 40 0.00  2 1.00  1 0 0
 2 1.00  1 1.00 35 0.00  1 0 0
 1 1.00  0 0.00  1 1.00  1 0 0
 3 1.00  2 1.00  0 0.00  1 0 0
 1 1.00  1 1.00  1 1.00 -1 0 0
 5 0.00  8 0.00  4 0.00 -1 0 0
12 0.00  1 1.00  7 0.00 -1 0 0
30 0.00  2 1.00 60 0.00 -1 0 0
55 0.00 48 0.00 52 0.00 -1 0 0
90 0.00 40 0.00 20 0.00 -1 0 0
 6 0.00 70 0.00 22 0.00 -1 1 0
20 0.30 60 0.00  0 0.00 -1 0 0
 3 0.00 44 0.00 50 0.00 -1 0 0
24 0.00 90 0.00  0 0.00 -1 0 0
16 0.00 35 0.00 12 0.00 -1 0 0
40 0.00  6 0.00 38 0.00 -1 0 0
70 0.00 66 0.00 71 0.00 -1 0 0
 9 0.00 50 0.00 45 0.00 -1 1 0
28 0.10 33 0.00 29 0.00 -1 0 0
14 0.00  0 0.00 30 0.00 -1 0 0
33 0.00 14 0.00  8 0.00 -1 0 0
11 0.00 62 0.00 58 0.00 -1 0 0
"""


class BlockParser(HTMLParser):
    """Collects the flat text blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag, part of the page, whether readers write there, and group.
        self.open: list[tuple[str, int, bool, int]] = []
        self.open_tags: Counter[str] = Counter()
        # Where left-out content inside running text starts, and the tags open around it.
        self.inline_from: int | None = None
        self.outer_tags: Counter[str] = Counter()
        # Containers with layout names, and articles: the group around each,
        # and whether it is an article.  The first is the page.
        self.groups: list[tuple[int, bool]] = [(0, False)]
        self.group_of: list[int] = []
        self.text: list[str] = []
        self.linked = self.in_link = self.skipped = 0
        self.heading = False

    @property
    def part(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.blocks.append(Block(" ".join(words), len(words), self.linked, self.part, self.heading))
            self.group_of.append(self.open[-1][3] if self.open else 0)
        self.text, self.linked = [], 0

    def _open(self, tag: str, place: tuple[int, bool, int]) -> None:
        self.open.append((tag, *place))
        self.open_tags[tag] += 1
        self.skipped += tag in SKIPPED

    def _close(self, tag: str) -> None:
        """End the innermost open container of this name and all inside it."""
        closed = None
        while self.open_tags[tag] and closed != tag:
            closed = self.open.pop()[0]
            self.open_tags[closed] -= 1
            self.skipped -= closed in SKIPPED

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like ``<![if ...]>`` have no meaning in pages and read as
        comments, whatever they hold; one that never ends takes the rest."""
        stop = self.parse_bogus_comment(i)
        return stop if stop >= 0 else len(self.rawdata)

    def _enter_inline(self, tag: str) -> None:
        """Leave out an element's content while the text around it goes on."""
        self.inline_from, self.outer_tags, self.open_tags = len(self.open), self.open_tags, Counter()
        self._open(tag, self.open[-1][1:] if self.open else (0, False, 0))

    def _end_inline(self, tag: str) -> bool:
        """Whether an end tag inside such an element is done with; one that
        ends a container around the element is not."""
        outer = not self.open_tags[tag] and self.outer_tags[tag] > 0
        self._close(self.open[self.inline_from][0] if outer else tag)
        if len(self.open) == self.inline_from:
            self.inline_from, self.open_tags = None, self.outer_tags
        return not outer

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or tag not in HEAD_TAGS and self.open and self.open[-1][0] == "head":
            self._close("head")
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = 1
        if tag in INLINE or tag in VOID and tag != "hr":
            return
        if self.inline_from is not None:
            if tag in CONTAINERS:
                self._open(tag, self.open[-1][1:])
            return
        if tag in SKIPPED_INLINE:
            return self._enter_inline(tag)
        self._end_block()
        self.in_link, self.heading = 0, bool(re.fullmatch("h[1-6]", tag))
        if tag in CONTAINERS:
            self._open(tag, self._place_of(tag, attrs))

    def _place_of(self, tag: str, attrs: list) -> tuple[int, bool, int]:
        part, readers, group = self.open[-1][1:] if self.open else (0, False, 0)
        if tag == "body":
            return 0, readers, group
        names = set()
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                for name in value.lower().split():
                    pieces = re.split(r"[-_:]+", name)
                    # "has-sidebar" and "comments-open" tell of the page, not of this container.
                    if pieces[0] not in ("has", "with", "no", "without") and pieces[-1] not in ("open", "closed"):
                        names.update((name, pieces[0], pieces[-1]))
            elif key in ("hidden", "aria-hidden") and value != "false":
                return -1, readers, group
        readers = readers or bool(names & READER_NAMES)
        if readers or tag in PAGE_FURNITURE:
            return -1, readers, group
        if tag in ("article", "main"):
            return 1, readers, self._new_group(group, True)
        in_article = self.groups[group][1]
        if names & FURNITURE_NAMES or tag == "header" and not in_article:
            return -1, readers, group
        if part == -1 or not names & LAYOUT_NAMES:
            return part, readers, group
        if in_article:
            # The header of an article holds its headline; the rest is classified by its words and links.
            return part if names & LAYOUT_NAMES == {"header"} else 0, readers, group
        return part, readers, self._new_group(group, False)

    def _new_group(self, around: int, article: bool) -> int:
        self.groups.append((around, article))
        return len(self.groups) - 1

    def _placed_blocks(self) -> list[Block]:
        """The blocks, with those in small containers of layout names as
        furniture."""
        running = [0] * len(self.groups)
        for block, group in zip(self.blocks, self.group_of):
            if block.part != -1:
                running[group] += max(0, block.words - block.linked)
        for group in range(len(self.groups) - 1, 0, -1):
            running[self.groups[group][0]] += running[group]
        furniture = [False]
        for group, (around, article) in enumerate(self.groups[1:], 1):
            furniture.append(not article and (furniture[around] or 2 * running[group] < running[0]))
        return [b._replace(part=-1) if furniture[g] else b for b, g in zip(self.blocks, self.group_of)]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag in INLINE or self.inline_from is not None and self._end_inline(tag):
            return
        self._end_block()
        self.heading = False
        if tag in CONTAINERS:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.skipped and self.open[-1][0] == "head" and data.strip():
            self._close("head")
        if not self.skipped:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.split())

    @classmethod
    def parse(cls, html: str) -> list[Block]:
        parser = cls()
        parser.feed(html)
        parser.close()
        parser._end_block()
        return parser._placed_blocks()


def features(blocks: list[Block]) -> np.ndarray:
    """A row per block, with the columns of ``LABELLED`` but the last."""
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in blocks], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    rest = np.array([(b.part, b.heading) for b in blocks], dtype=float).reshape(-1, 2)
    return np.hstack([own, np.vstack([none, own])[:-1], np.vstack([own, none])[1:], rest])


def grow_tree(rows: np.ndarray, labels: np.ndarray, smallest: int = 1):
    """A binary decision tree by Gini impurity: ``(column, value, low, high)``
    or the label of a leaf.  Rows up to ``value`` go low."""
    if labels.min() == labels.max() or len(labels) < 2 * smallest:
        return bool(2 * labels.sum() >= len(labels))
    best = (np.inf, None, None)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for value in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= value
            sides = labels[low], labels[~low]
            if min(map(len, sides)) >= smallest:
                impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
                if impurity < best[0] - 1e-12:
                    best = impurity, column, value
    if best[1] is None:
        return bool(2 * labels.sum() >= len(labels))
    low = rows[:, best[1]] <= best[2]
    return (best[1], float(best[2]), grow_tree(rows[low], labels[low], smallest),
            grow_tree(rows[~low], labels[~low], smallest))


def classify(tree, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        column, value, low, high = tree
        tree = low if row[column] <= value else high
    return tree


def trained_tree():
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(html: str) -> str:
    """Main text blocks of a page, in page order, with an empty line between."""
    tree = resident("html_tree", 0, trained_tree)
    blocks = BlockParser.parse(html)
    return "\n\n".join(b.text for b, row in zip(blocks, features(blocks)) if classify(tree, row))


def extract(html: Column | str) -> Column:
    """Main text of a column of pages; empty for a null or empty page."""
    @arrow_function("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())

    return texts(html)
