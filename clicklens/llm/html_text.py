"""Main text of web pages by composite text density.

Every element gets the density of its text: characters per tag, lowered where
much of the text is link text. Menus and footers have many tags and links for
little text, an article the reverse. The element whose children's densities
have the largest sum holds the article. Its surroundings join it where they
are as dense as the thinnest element on the way from it up to the body; within
an <article> or <main> around it, thinner ones join too unless they are mostly links.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements that never hold main text, wherever they stand.
SKIPPED = frozenset("script style noscript template head title nav footer aside button select textarea iframe object "
                    "svg canvas audio video menu dialog".split())
ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu".split())
#: Elements that leave a page's head open.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Classes and ids that mark an element as something beside the article, unless it holds most of the page's text.
BESIDE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar "
                   "navigation menu breadcrumb breadcrumbs sidebar footer comment comments disqus respond cookie cookies "
                   "consent notice notices newsletter subscribe share sharing social related popup modal".split())
COMMENTS = frozenset(("comment", "comments"))
#: Words that turn such a name into its opposite, as in ``no-sidebar``.
OPPOSITE = frozenset("no not without with has hide hidden show is".split())
#: Parts of a page's frame, which together with the second kind of words name a layout, as in ``content-sidebar-wrap``.
FRAME = frozenset("sidebar nav navbar navigation menu banner".split())
LAYOUT = frozenset("wrap wrapper layout page content main body".split())
HEADINGS = frozenset("h1 h2".split())
#: Open elements that a new one of the given name ends, and the elements that limit the search for them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
LIMITS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"},
          "option": {"select"}}


class Element:
    """An element with its texts and elements in page order."""

    __slots__ = ("name", "parent", "content", "skipped", "marked", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Element | None, skipped: bool = False, marked: bool = False):
        self.name, self.parent, self.skipped, self.marked = name, parent, skipped, marked
        self.content: list[str | Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body = self.at = Element("body", None)
        self.elements = [self.body]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.at.name == "head" and tag not in IN_HEAD:
            self._end({"head"}, set())
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end({"p"}, {"article", "section", "div", "td", "li", "table", "blockquote"})
        if tag in ENDS:
            self._end(ENDS[tag], LIMITS[tag])
        element = Element(tag, self.at, self.at.skipped or self._beside(tag, dict(attrs)), self._marked(tag, dict(attrs)))
        self.at.content.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.at = element

    def _beside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in SKIPPED or "hidden" in attrs or (attrs.get("role") or "").lower() in ROLES:
            return True
        if tag == "header":  # a page's header, not an article's
            above = self.at
            while above and above.name not in ("article", "main"):
                above = above.parent
            return above is None
        return False

    def _marked(self, tag: str, attrs: dict[str, str | None]) -> bool:
        marks = COMMENTS if tag in ("article", "main") else BESIDE | COMMENTS
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            words = {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
            if words & marks and not words & OPPOSITE and not (words & LAYOUT and words & marks <= FRAME):
                return True
        return tag == "form"

    def _end(self, names: set[str], limits: set[str]) -> None:
        """Close the innermost open element of these names, unless a limit encloses all that is open."""
        above = self.at
        while above.parent and above.name not in names:
            if above.name in limits:
                return
            above = above.parent
        if above.parent:
            self.at = above.parent

    def handle_endtag(self, tag: str) -> None:
        above = self.at
        while above.parent and above.name != tag:
            if tag in INLINE and above.name not in INLINE:
                return
            above = above.parent
        if above.parent:
            self.at = above.parent

    def handle_data(self, data: str) -> None:
        if self.at.name == "head" and data.strip():
            self._end({"head"}, set())
        self.at.content.append(data)


def _skip_marked(elements: list[Element]) -> None:
    """Skip the marked elements, but those that hold most of the page's text."""
    size = dict.fromkeys(map(id, elements), 0)
    for e in reversed(elements):
        if not e.skipped:
            size[id(e)] += sum(len("".join(part.split())) for part in e.content if isinstance(part, str))
            if e.parent:
                size[id(e.parent)] += size[id(e)]
    for e in elements[1:]:
        e.skipped = e.skipped or e.parent.skipped or e.marked and 2 * size[id(e)] <= size[id(elements[0])]


def _measure(elements: list[Element]) -> None:
    """Densities of all elements; children come after their parents, so one pass backwards is enough."""
    for e in reversed(elements):
        if e.skipped:
            continue
        for part in e.content:
            if isinstance(part, str):
                e.chars += len("".join(part.split()))
        if e.name == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent:
            above = e.parent
            above.chars += e.chars
            above.tags += e.tags + 1
            above.link_chars += e.link_chars
            above.link_tags += e.link_tags
    body = elements[0]
    linked = body.link_chars / max(body.chars, 1)
    for e in elements:
        if e.skipped or not e.chars:
            continue
        tags, link_chars, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
        base = math.log(e.chars / max(e.chars - e.link_chars, 1) * e.link_chars + linked * e.chars + math.e)
        e.density = e.chars / tags * max(math.log(max(e.chars / link_chars * tags / link_tags, 1)), 1e-9) / base
        if e.parent:
            e.parent.total += e.density


def _blocks(element: Element, out: list[list[str]]) -> None:
    """Texts of the element's blocks in page order, as lists of pieces; every block's edge starts a new list."""
    todo: list[str | Element | None] = [element]
    while todo:
        part = todo.pop()
        if part is None:
            out.append([])
        elif isinstance(part, str):
            out[-1].append(part)
        elif part.name == "br":
            out[-1].append(" ")
        elif not part.skipped:
            edge = [] if part.name in INLINE else [None]
            todo += [*edge, *reversed(part.content), *edge]


def _headed(element: Element) -> bool:
    """Whether a heading stands directly in the element, so that what follows belongs to one text."""
    return any(isinstance(part, Element) and part.name in HEADINGS and not part.skipped for part in element.content)


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block of text; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    _skip_marked(page.elements)
    _measure(page.elements)
    best = max(page.elements, key=lambda e: e.total)
    if not best.total:
        best = max(page.elements, key=lambda e: e.density)
    path, above = [], best
    while above:
        path.append(above)
        above = above.parent
    least, known = min(e.density for e in path), set(map(id, path))
    within = False
    for element in reversed(path[1:]):
        within = within or element.name in ("article", "main") or _headed(element)
        for part in element.content:
            if isinstance(part, Element) and id(part) not in known and part.density < least:
                # Headings and short blocks are thin as well, so an article keeps all but its lists of links.
                part.skipped = part.skipped or not within or part.name == "article" or 2 * part.link_chars > part.chars
    blocks: list[list[str]] = [[]]
    _blocks(page.body, blocks)
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of its whole HTML, in place of the HTML.

    A NULL or empty page has an empty text. A column of ``pages`` that is
    called ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.record_batch([*batch.columns[:-1], texts], names=[*kept, "text"])

    rows = pages.select(*kept, F.col(html_col).cast("string").alias("text"))
    return rows.mapInArrow(per_batch, rows.schema)
