"""Main text of web pages from flat blocks, classified by a small decision tree.

A page becomes a flat list of text blocks. Each block is described by its own
and its neighbours' word count and link density, and by whether it stands in an
element made for something other than the article. A decision tree, grown from
the labelled blocks below, tells text from boilerplate.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyclock.llm.texts import read_table

#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "title",
          "select", "textarea", "button", "canvas", "audio", "video"}
#: Elements for navigation, forms and the like.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Whole names in class, id or role that mark such content in any other element. Names that only tell of such
#: content elsewhere, like has-sidebar, are none of them.
ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|post|primary|secondary)[_-]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|masthead|menu|nav|navigation|newsletter|notice|"
    r"popup|promos?|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|disqus|widget)"
    r"(?:[_-]?(?:area|banner|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|menu|notice|popup|posts|section|"
    r"thread|widget|wrap|wrapper|\d))*", re.I)
#: Elements that begin and end a block.
BREAKS = {"address", "article", "blockquote", "body", "br", "center", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure",
          "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "li", "main", "ol", "p", "pre", "section", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul", *ASIDE}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand for parts of a page; a form around any of them is there for technical reasons.
PARTS = {"header", "nav", "main", "article", "section", "aside", "footer", "h1"}
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/><]*)|<!--|<[!?]")
_SIGN = re.compile(r"[<>\"']")
_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|post|primary|secondary)[_-]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|masthead|menu|nav|navigation|newsletter|notice|"
    r"popup|promos?|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|disqus|widget)"
    r"(?:[_-]?(?:area|banner|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|menu|notice|popup|posts|section|"
    r"thread|widget|wrap|wrapper|\d))*", re.I)
#: Elements that begin and end a block.
BREAKS = {"address", "article", "blockquote", "body", "br", "center", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure",
          "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "li", "main", "ol", "p", "pre", "section", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul", *ASIDE}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Labelled blocks, made up to show typical cases: words, link density, words and link density of the
#: block before and after, 1 in an element for other content, 1 in an article or main element; 1 if main text.
LABELLED_BLOCKS = [
    (60, 0.0, 45, 0.0, 80, 0.0, 0, 1, 1), (35, 0.1, 50, 0.0, 20, 0.0, 0, 1, 1), (3, 0.0, 0, 0.0, 60, 0.0, 0, 1, 1),
    (2, 0.0, 40, 0.0, 30, 0.0, 0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1), (9, 0.0, 1, 1.0, 70, 0.0, 0, 1, 1),
    (10, 0.0, 70, 0.0, 3, 0.0, 0, 1, 1), (3, 0.0, 9, 0.0, 3, 0.0, 0, 1, 1), (14, 0.0, 4, 0.0, 1, 0.0, 0, 1, 1),
    (120, 0.0, 5, 0.0, 4, 0.0, 0, 0, 1), (40, 0.05, 30, 0.0, 25, 0.1, 0, 0, 1), (25, 0.0, 60, 0.0, 3, 1.0, 0, 0, 1),
    (8, 0.0, 50, 0.0, 45, 0.0, 0, 0, 1), (6, 0.0, 2, 1.0, 55, 0.0, 0, 0, 1), (15, 0.2, 40, 0.0, 35, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 0, 0, 0), (1, 1.0, 2, 1.0, 60, 0.0, 1, 0, 0),
    (12, 0.0, 60, 0.0, 0, 0.0, 1, 0, 0), (9, 0.0, 1, 1.0, 10, 0.0, 1, 0, 0), (50, 0.0, 40, 0.0, 45, 0.0, 1, 1, 0),
    (30, 0.0, 80, 0.0, 30, 0.0, 1, 0, 0), (4, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0), (5, 0.0, 4, 0.0, 3, 0.5, 0, 0, 0),
    (3, 0.0, 6, 0.0, 0, 0.0, 0, 0, 0), (7, 0.8, 50, 0.0, 5, 1.0, 0, 0, 0), (20, 0.9, 4, 1.0, 12, 0.9, 0, 0, 0),
    (6, 1.0, 40, 0.0, 6, 1.0, 0, 1, 0), (5, 0.9, 5, 1.0, 30, 0.0, 0, 1, 0), (70, 0.0, 12, 0.0, 9, 0.0, 1, 1, 0),
    # Pages that end with their article, and short blocks of an article before linked ones.
    (60, 0.0, 45, 0.0, 0, 0.0, 0, 1, 1), (30, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (5, 0.0, 50, 0.0, 0, 0.0, 0, 1, 1),
    (55, 0.0, 40, 0.0, 0, 0.0, 0, 0, 1), (25, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (18, 0.1, 6, 0.0, 0, 0.0, 0, 0, 1),
    (6, 0.0, 1, 1.0, 3, 1.0, 0, 1, 1), (4, 0.0, 0, 0.0, 4, 0.5, 0, 1, 1), (10, 0.0, 60, 0.0, 5, 1.0, 0, 1, 1),
    (8, 0.0, 50, 0.0, 0, 0.0, 0, 0, 0), (7, 0.0, 4, 1.0, 0, 0.0, 0, 0, 0), (13, 0.0, 50, 0.0, 0, 0.0, 0, 0, 1),
    (3, 0.0, 50, 0.0, 45, 0.0, 0, 0, 1), (2, 0.0, 5, 1.0, 60, 0.0, 0, 0, 1), (12, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (5, 0.0, 50, 0.0, 3, 0.0, 0, 0, 1), (2, 0.0, 4, 0.0, 1, 0.0, 0, 0, 1), (16, 0.0, 40, 0.0, 5, 1.0, 0, 0, 1),
    (3, 0.0, 40, 0.0, 6, 1.0, 0, 0, 0), (8, 0.0, 50, 0.0, 12, 0.9, 0, 0, 0), (4, 0.0, 0, 0.0, 60, 0.5, 0, 0, 0),
    (4, 1.0, 60, 0.0, 0, 0.0, 0, 1, 0), (5, 1.0, 30, 0.0, 0, 0.0, 0, 0, 0), (40, 0.0, 50, 0.0, 0, 0.0, 1, 0, 0),
]


@dataclass(eq=False)
class Mark:
    """An open element that is made for content beside the article, with the next such element around it."""

    around: Mark | None
    element: Element
    holds: bool | None = None

    def decide(self) -> bool:
        """Whether this or an element around it holds."""
        open_marks, mark = [], self
        while mark and mark.holds is None:
            open_marks.append(mark)
            mark = mark.around
        holds = mark is not None and mark.holds
        for mark in reversed(open_marks):
            holds = mark.holds = holds or (mark.element.ended and not mark.element.technical)
        return holds


@dataclass(eq=False)
class Element:
    """An open element and what it and those around it say about their text."""

    name: str
    linked: bool = False
    #: Elements for other content, and such by their class inside the innermost article or main element.
    beside: Mark | None = None
    marked: Mark | None = None
    #: Elements with such a class inside the innermost main element, and those of them around the innermost article.
    in_main: Mark | None = None
    doubts: Mark | None = None
    #: The innermost article or main element.
    article: str = ""
    #: Whether it ended before the page did; without an end tag, an element tells nothing about what follows.
    ended: bool = False
    #: Whether it is a form around whole parts of the page.
    technical: bool = False


@dataclass
class Block:
    text: str
    linked: int
    inside: Element
    aside: bool = False

    @property
    def article(self) -> bool:
        return self.inside.article != ""


@dataclass
class Tree:
    """A binary decision tree: rows with `column` at most `limit` go left. Leaves only have a label."""

    label: bool
    column: int = -1
    limit: float = 0.0
    sides: list[Tree] = field(default_factory=list)

    def decide(self, row: tuple[float, ...]) -> bool:
        node = self
        while node.sides:
            node = node.sides[row[node.column] > node.limit]
        return node.label


def grow(rows: np.ndarray, labels: np.ndarray) -> Tree:
    """Split by the lowest Gini impurity until every leaf is pure."""
    node = Tree(bool(labels.mean() >= 0.5))
    best = (np.inf, -1, 0.0)
    for column in range(rows.shape[1]) if 0 < labels.mean() < 1 else ():
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, column] <= limit
            impurity = sum(s.sum() * labels[s].mean() * (1 - labels[s].mean()) for s in (left, ~left))
            best = min(best, (impurity, column, float(limit)))
    if best[1] >= 0:
        node.column, node.limit = best[1:]
        left = rows[:, node.column] <= node.limit
        node.sides = [grow(rows[s], labels[s]) for s in (left, ~left)]
    return node


def block_tree() -> Tree:
    table = np.array(LABELLED_BLOCKS, float)
    return grow(table[:, :-1], table[:, -1])


@dataclass
class Tag:
    start: int
    end: int
    name: str
    closing: bool
    attributes: str

    @property
    def empty(self) -> bool:
        return self.attributes.endswith("/")


def read_tags(page: str) -> list[Tag]:
    """All tags in order, found in one pass; comments and declarations have no name.

    A tag ends at the next `>` outside quotes, or where another begins. Quotes that
    never close are plain characters.
    """
    found, at, open_quotes = [], 0, {}
    while begin := _TAG.search(page, at):
        if not begin[2]:
            sign = "-->" if begin[0] == "<!--" else ">"
            end = page.find(sign, begin.end())
            at = len(page) if end < 0 else end + len(sign)
            found.append(Tag(begin.start(), at, "", False, ""))
            continue
        at = begin.end()
        while sign := _SIGN.search(page, at):
            at = sign.end()
            if sign[0] in "<>":
                break
            if sign[0] not in open_quotes:
                end = page.find(sign[0], at)
                if end < 0:
                    open_quotes[sign[0]] = True
                else:
                    at = end + 1
        stop = sign.start() if sign else len(page)
        at = stop + 1 if sign and sign[0] == ">" else stop
        name = begin[2].lower()
        found.append(Tag(begin.start(), at, name, bool(begin[1]), page[begin.end() : stop]))
        if name in ("script", "style") and not begin[1]:  # what looks like a tag in them is none, and without an end tag they fill the page
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.start() if end else len(page)
            if not end:
                found.append(Tag(at, at, name, True, ""))
    return found


def hidden_ends(tags: list[Tag]) -> dict[int, int]:
    """Numbers of the end tags of hidden elements, by those of their start tags; those without an end tag are left out."""
    ends, begun = {}, {name: [] for name in HIDDEN}
    for i, tag in enumerate(tags):
        if tag.name in HIDDEN:
            if not tag.closing:
                if not (tag.empty and tag.name in ("svg", "math")):
                    begun[tag.name].append(i)
            elif begun[tag.name]:
                ends[begun[tag.name].pop()] = i
    return ends


def opened(tag: Tag, around: Element) -> Element:
    """The element that a start tag opens."""
    name = tag.name
    own = Element(name, around.linked or name == "a", around.beside, around.marked, around.in_main, around.doubts, around.article)
    if name in ("article", "main"):
        own.marked, own.article = None, name  # a class says nothing about an article further in
        own.in_main, own.doubts = (None, None) if name == "main" else (around.in_main, around.in_main)
    elif name in ASIDE and not (name == "header" and around.article == "article"):  # an article's header holds its title
        own.beside = Mark(around.beside, own)
    elif name not in ("html", "head", "body"):
        names = " ".join(x for found in _NAMES.findall(tag.attributes) for x in found).split()
        if any(map(ASIDE_NAMES.fullmatch, names)):
            own.marked, own.in_main = Mark(around.marked, own), Mark(around.in_main, own)
    return own


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space folded, character references decoded."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    stack = [Element("")]
    places: dict[str, list[int]] = {}  # of open elements in the stack, by name
    tags = read_tags(page)
    ends, at, i = hidden_ends(tags), 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(x for x, _ in parts)).split())
        if text:
            linked = len(html.unescape(" ".join(x for x, in_link in parts if in_link)).split())
            found.append(Block(text, linked, stack[-1]))
        parts.clear()

    def leave(depth: int, ended: bool) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.ended = ended
            places[element.name].pop()

    while i < len(tags):
        tag = tags[i]
        if tag.start > at:
            parts.append((page[at : tag.start], stack[-1].linked))
        if tag.name in BREAKS:
            close()
        if tag.closing:
            if places.get(tag.name):
                leave(places[tag.name][-1], tag.name not in ("body", "html"))
        elif tag.name in HIDDEN:
            i = ends.get(i, i)
        elif tag.name not in VOID and not tag.empty and (tag.attributes or tag.name in BREAKS):  # others tell nothing
            if tag.name in ("p", "li", "td", "tr", "dd", "dt") and stack[-1].name == tag.name:
                leave(len(stack) - 1, True)  # its end tag was left out
            if tag.name in PARTS and places.get("form"):
                stack[places["form"][-1]].technical = True
            if tag.name != "form" or not places.get("form"):  # forms can't stand in each other
                places.setdefault(tag.name, []).append(len(stack))
                stack.append(opened(tag, stack[-1]))
        at = tags[i].end
        i += 1
    if at < len(page):
        parts.append((page[at:], stack[-1].linked))
    close()
    leave(1, False)
    certain = False
    for block in found:
        own = block.inside
        block.aside = any([mark.decide() for mark in (own.beside, own.marked) if mark])
        certain |= own.article == "article" and not block.aside and not (own.doubts and own.doubts.decide())
    if certain:  # then the others are comments or teasers, which often are article elements too
        for block in found:
            own = block.inside
            block.aside |= own.article == "article" and own.doubts is not None and own.doubts.decide()
    return found


def main_text(page: str, tree: Tree) -> str:
    """The blocks that the tree takes for main text, one to a line."""
    found = blocks(page)
    sizes = [(0, 0.0), *((n := len(b.text.split()), min(1.0, b.linked / n)) for b in found), (0, 0.0)]
    return "\n".join(
        b.text for i, b in enumerate(found, 1)
        if tree.decide((*sizes[i], *sizes[i - 1], *sizes[i + 1], float(b.aside), float(b.article))))


def extract(pages: DataFrame) -> DataFrame:
    """All columns of pages and `main_text`; null html has empty text. An input column of that name is replaced."""
    tree = block_tree()

    @F.arrow_udf("string")
    def extracted(rows: pa.Array) -> pa.Array:
        return pa.array([main_text(x or "", tree) for x in rows.to_pylist()], pa.string())

    return pages.drop("main_text").withColumn("main_text", extracted("html"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract(read_table(spark, sf_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
