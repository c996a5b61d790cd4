"""Main text of web pages by tree scoring.

Each paragraph gives points for its length and commas, less its share of links,
to the elements around it: all to its parent, half to the next, and so on. The
element with the most points holds the article; siblings that score well too,
and headings and text beside it that are not mostly links, belong to it. Elements that never hold an article are left out from the start;
those that only their class or id marks as something else, and forms, are left
out unless the page's article stands in them. A header within an article element is
part of the article: it holds the headline.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import packed, unpacked

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin a block of their own.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that are no part of an article.
LEFT_OUT = set("aside audio button canvas dialog footer head header iframe input menu nav noscript object script select style svg template textarea video".split())
#: Words in an element's class, id or role that mark it as no part of an article, unless it is a wrapper around one.
MARKS = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
#: Marks of elements that can hold more text than the article itself; "no-comments" or "comments-open" says something about a wrapper.
LONG = re.compile(r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(comments?|disqus|related|replies)(?=$|[\s_-])(?![_-](?:open|closed|off)\b)", re.I)
#: Share of the page's points from which a marked element is a wrapper around the article, and the same for ``LONG`` marks.
WRAPPER, LONG_WRAPPER = 0.5, 0.9
#: Elements that hold sections of a page. Beside an article's container they belong to it from this share of its points.
SECTIONS = set("article center div fieldset form main section table tbody td th tr".split())
SECTION = 0.2
#: Share of letters in links up to which other text beside the container belongs to the article.
LINKED = 0.33
#: Opening one of these ends an open element of the same row.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What a tag or comment begins with.
TAG = re.compile(r"<[A-Za-z/!?]")
#: An open element is not ended from within these.
SCOPES = set("table ul ol dl select body article section div main".split())


class Element:
    __slots__ = ("name", "parent", "children", "out", "points", "chars", "linked", "mark", "article")

    def __init__(self, name: str, parent: Element | None, out: bool):
        self.name, self.parent, self.out = name, parent, out
        self.children: list[Element | str] = []
        self.points = 0.0
        self.chars = self.linked = 0
        self.mark = parent.mark if parent is not None else 0  # number of the nearest marked element around it, 0 for none
        self.article = name in ("article", "main") or (parent is not None and parent.article)  # whether it is, or stands in, such an element


class _Marked:
    """An element that may have to go, or the whole page: the marked element around it, and what stands in it."""

    __slots__ = ("element", "outer", "share", "own", "whole", "article", "articles", "inner")

    def __init__(self, element: Element, outer: int, share: float):
        self.element, self.outer, self.share = element, outer, share
        self.own = self.whole = 0.0  # points outside of further marked elements, and all
        self.article = self.articles = False  # the same for article and main elements
        self.inner: list[int] = []


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Element("html", None, False)
        self.open = [self.root]  # elements from the root to the current one
        self.depths: dict[str, list[int]] = {}  # where in ``open`` elements of each name stand
        self.marked = [_Marked(self.root, 0, 0.0)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self._end_open({"p"}, {"table", "button"})
            if tag in ENDS:
                self._end_open(ENDS[tag], SCOPES - {tag})
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        own_header = "header" if self.depths.get("article") else None  # an article's own header holds its headline
        new = Element(tag, self.here, self.here.out or (tag in LEFT_OUT and tag != own_header) or hidden)
        if tag in ("article", "main"):
            self.marked[new.mark].article |= not new.out
        elif not new.out and (tag == "form" or any(m.lower() != own_header for m in MARKS.findall(marks))):
            self.marked.append(_Marked(new, new.mark, LONG_WRAPPER if LONG.search(marks) else WRAPPER))
            new.mark = len(self.marked) - 1
        self.here.children.append(new)
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(new)
            self.here = new

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID and tag not in ("html", "body"):
            self._end_open({tag}, set() if tag in SCOPES or tag not in INLINE else SCOPES)

    def handle_data(self, data: str) -> None:
        if not self.here.out:
            self.here.children.append(data)

    def _end_open(self, names: set[str], scopes: set[str]) -> None:
        """Close the nearest open element of ``names``, with all inside it, unless one of ``scopes`` is nearer."""
        nearest = max((self.depths[n][-1] for n in names if self.depths.get(n)), default=0)
        if nearest and nearest >= max((self.depths[n][-1] for n in scopes if self.depths.get(n)), default=0):
            while len(self.open) > nearest:
                self.depths[self.open.pop().name].pop()
            self.here = self.open[-1]


def _walk(top: Element) -> Iterator[tuple[Element | str, Element | None]]:
    """Elements and texts of a tree in page order, each with its parent; None after an element's last child."""
    stack: list = [(top, top.parent, False)]
    while stack:
        node, parent, done = stack.pop()
        if done:
            yield node, None
            continue
        if isinstance(node, str) or node.out:
            if isinstance(node, str):
                yield node, parent
            continue
        yield node, parent
        stack.append((node, parent, True))
        stack.extend((c, node, False) for c in reversed(node.children))


def _blocks(top: Element) -> list[tuple[Element, str, int]]:
    """(element, text, letters in links) of each block in page order, white space made single spaces."""
    blocks, text, linked, owner, links = [], [], 0, top, 0

    def end() -> None:
        nonlocal text, linked
        if whole := " ".join("".join(text).split()):
            blocks.append((owner, whole, linked))
        text, linked = [], 0

    for node, parent in _walk(top):
        if isinstance(node, str):
            text.append(node)
            linked += len(node.strip()) if links else 0
        elif node.name == "a":
            links += 1 if parent is not None else -1
        elif node.name == "br":
            text.append(" ")
        elif node.name not in INLINE:
            end()
            owner = node if parent is not None or node is top else node.parent
    end()
    return blocks


def _points(text: str, linked: int) -> float:
    return (min(len(text) / 100, 10) + text.count(",") + 0.1) * (1 - min(1, linked / len(text)))


def _leave_out_marked(marked: list[_Marked], blocks: list[tuple[Element, str, int]]) -> None:
    """Leave out each marked element but those that hold the page's article.

    These are the ones with an article or main element, and those with most of
    the points, next to the text that is kept anyway. If an article stands
    elsewhere, points count only within one, and comments go in any case. Outer
    elements come before inner ones, those with articles and larger ones first.
    """
    for element, text, linked in blocks:
        marked[element.mark].own += _points(text, linked)
    for k in range(len(marked) - 1, -1, -1):
        m = marked[k]
        m.whole, m.articles = m.whole + m.own, m.articles or m.article
        if k:
            outer = marked[m.outer]
            outer.whole, outer.articles = outer.whole + m.whole, outer.articles or m.articles
            outer.inner.append(k)
    kept, found, waiting = 0.0, False, [(False, 0.0, 0)]
    while waiting:
        _, _, k = heapq.heappop(waiting)
        m = marked[k]
        most = m.whole > 0 and m.whole >= m.share * (m.whole + kept) and (m.element.article or not found)
        if k and (not (m.articles or most) or (found and m.share == LONG_WRAPPER)):
            m.element.out = True
            continue
        kept, found = kept + m.own, found or m.article
        for i in m.inner:
            heapq.heappush(waiting, (not marked[i].articles, i if marked[i].articles else -marked[i].whole, i))


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if the page has no text.

    A tag that the page's end cuts off is no text, as in a browser.
    """
    html = html or ""
    cut_off = TAG.search(html, html.rfind(">") + 1)
    tree = _Tree()
    tree.feed(html[: cut_off.start()] if cut_off else html)
    tree.close()
    blocks = _blocks(tree.root)
    if len(tree.marked) > 1:
        _leave_out_marked(tree.marked, blocks)
        blocks = _blocks(tree.root)
    if not blocks:
        return ""
    scored: dict[int, Element] = {}
    for element, text, linked in blocks:
        points = _points(text, linked)
        share, at = 1.0, element.parent if element.name != "html" and element.parent is not None and element.name not in ("article", "main", "section", "div") else element
        while at is not None and share > 0.05:
            at.points += points * share
            scored[id(at)] = at
            share, at = share / 2, at.parent
    best = max(scored.values(), key=lambda e: e.points)
    at = best
    while at is not None:  # an article of many sections is marked as one
        if at.name in ("article", "main"):
            best = at
            break
        at = at.parent
    if best.parent is None:
        return "\n".join(text for _, text, _ in blocks)
    if best.name in ("article", "main"):
        kept = [e for e in best.parent.children if isinstance(e, Element) and (e is best or (e.points >= SECTION * best.points and e.name == best.name))]
        return "\n".join(text for e in kept for _, text, _ in _blocks(e))
    return "\n".join(_with_text_beside(best))


def _with_text_beside(best: Element) -> Iterator[str]:
    """The blocks of ``best`` and of what belongs to it beside it, in page order."""
    around, beside = best.parent, []
    for child in around.children:  # text and elements within a line make blocks together
        if isinstance(child, str) or (child.name in INLINE and child is not best):
            if not beside or beside[-1].name != "span":
                beside.append(Element("span", None, False))
            beside[-1].children.append(child)
        else:
            beside.append(child)
    for e in beside:
        found = _blocks(e)
        if e is best or (e.points >= SECTION * best.points if e.name in SECTIONS else sum(n for _, _, n in found) <= LINKED * sum(len(text) for _, text, _ in found)):
            yield from (text for _, text, _ in found)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` with ``text``, the main text of its whole ``html``, and ``n_chars``, its length.

    A null or empty page, or one of menus alone, gives an empty text. Broken
    markup is read as far as it goes. Repeated rows are read alike; no rows in,
    no rows out.
    """

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_ in parts:
            yield pd.Series([main_text(h) for h in pages_], dtype=object)

    found = packed(pages).withColumn("text", extract(F.col("row.html")))
    return unpacked(found.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars")
