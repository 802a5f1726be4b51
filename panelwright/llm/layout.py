"""Render web pages as text the way a reader sees them.

A tree builder supplies the end tags that HTML lets authors leave out and drops
what a browser would not show. The tree is then laid out: blocks on lines of their
own, a blank line around paragraphs and headings, list items with their bullet or
number, preformatted text as written, and table cells in aligned columns, also below and
beside cells that span several.

All visible text is kept, menus and footers too. Formulas are written on one line,
with signs for fractions, roots and raised or lowered parts; labels of drawings are
set apart by blanks. A null or empty page, or one
without visible text, gives an empty text. Broken markup never fails: stray end
tags are ignored and open elements end with the page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelwright.config import ship_package
from panelwright.llm.common import table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
_PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
_BLOCK = _PARAGRAPH | frozenset(
    "address article aside body details dialog dd div dt fieldset figcaption footer form header html legend li main "
    "nav option search section summary caption tr".split())
# Parts of drawings and formulas that are not shown in their place.
_UNSEEN = frozenset("defs desc metadata symbol clippath mask annotation annotation-xml".split())
# What stands before each part of a formula's element.
_SIGNS = {"mfrac": ("", "/"), "msup": ("", "^"), "msub": ("", "_"), "msubsup": ("", "_", "^"), "mover": ("", "^"),
          "munder": ("", "_"), "munderover": ("", "_", "^"), "mroot": ("", "^1/"), "msqrt": ("√",)}
_APART = frozenset("text mtr mtd".split())
# Only these may stand in a head; anything else begins the body.
_IN_HEAD = frozenset("title meta link base style script noscript noframes template".split())
# An opening tag ends these open elements, unless one of the limits comes first.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
    **{t: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    **{t: ({"p"}, {"td", "th", "li", "table", "button"}) for t in _BLOCK - {"li", "dt", "dd", "tr", "option", "html", "body"}},
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
# The widest and the highest cell that HTML allows.
_MOST_COLUMNS, _MOST_ROWS = 1000, 65534
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    """A tag with its children: elements and text."""

    __slots__ = ("tag", "hidden", "start", "span", "children")

    def __init__(self, tag: str, hidden: bool = False, start: str | None = None, span: tuple[int, int] = (1, 1)):
        self.tag, self.hidden, self.start, self.span, self.children = tag, hidden, start, span, []


def _span(values: dict[str, str | None]) -> tuple[int, int]:
    """Columns and rows that a cell takes; 0 rows mean all that follow."""
    wide, high = (int(v[:6]) if v.isascii() and v.isdecimal() else 1
                  for v in ((values.get(name) or "").strip() for name in ("colspan", "rowspan")))
    return min(wide or 1, _MOST_COLUMNS), min(high or _MOST_ROWS, _MOST_ROWS)


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, with implied end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._end({"head"}, set())
        ends, limits = _CLOSES.get(tag, (set(), set()))
        if ends:
            self._end(ends, limits)
        values = dict(attrs)
        hidden = (tag in _HIDDEN or "hidden" in values or tag == "input"
                  or bool(_INVISIBLE.search(values.get("style") or ""))
                  or tag in _UNSEEN and any(e.tag in ("svg", "math") for e in self.open))
        if tag == "tspan" and values.keys() & {"x", "y", "dy"}:
            self.open[-1].children.append(" ")
        element = Element(tag, hidden, values.get("start"), _span(values) if tag in ("td", "th") else (1, 1))
        self.open[-1].children.append(element)
        if tag not in _VOID:
            self.open.append(element)

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """Close the outermost open element of ``tags`` inside the limits."""
        found = None
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in limits:
                break
            if self.open[k].tag in tags:
                found = k
        if found:
            del self.open[found:]

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag == "table" and tag != "table":
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not _SPACE.fullmatch(data):
            self._end({"head"}, set())
        self.open[-1].children.append(data)


class _Flow:
    """Lines under construction; collapses white space and blank lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.mark = ""
        self.indent = 0
        self.gap = False

    def text(self, data: str, exact: bool) -> None:
        if exact:
            first, *rest = data.split("\n")
            self.line.append(first)
            for part in rest:
                self.end_line(exact=True)
                self.line.append(part)
            return
        data = _SPACE.sub(" ", data)
        if data.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.line.append(data)

    def end_line(self, exact: bool = False) -> None:
        text = "".join(self.line)
        text = text.rstrip() if exact else text.strip()
        self.line = []
        if not text and not exact:
            return
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.gap = False
        lead = " " * self.indent
        if self.mark and text:
            lead, self.mark = lead[:-len(self.mark)] + self.mark, ""
        self.lines.append((lead + text).rstrip())

    def finish(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def _in_grid(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[int, int, str]]]:
    """Rows of (first column, column after the last, text) for rows of (text, columns,
    rows): a cell takes the first column that no cell from above reaches into."""
    placed, taken = [], {}
    for row in rows:
        column, line, reaching = 0, [], {k: high - 1 for k, high in taken.items() if high > 1}
        for text, wide, high in row:
            while column in taken:
                column += 1
            line.append((column, column + wide, " ".join(text.split())))
            if high > 1:
                reaching.update(dict.fromkeys(range(column, column + wide), high - 1))
            column += wide
        placed.append(line)
        taken = reaching
    return placed


def _aligned(rows: list[list[tuple[str, int, int]]]) -> list[str]:
    """Lines for rows of cells (text, columns, rows), every column as wide as its widest
    cell. A cell over several columns widens the last of them if it must. Rows without
    text give no line."""
    grid = _in_grid(rows)
    columns = sorted({first for row in grid for first, _, _ in row})
    # Columns in which no cell begins take no room.
    grid = [[(bisect_left(columns, first), bisect_left(columns, end), text) for first, end, text in row] for row in grid]
    widths = [0] * len(columns)
    for first, end, text in sorted((cell for row in grid for cell in row), key=lambda cell: cell[1] - cell[0]):
        room = sum(widths[first:end]) + 2 * (end - first - 1)
        widths[end - 1] += max(0, len(text) - room)
    lines = []
    for row in grid:
        line, at = [], 0
        for first, end, text in row:
            line.append(" " * (sum(widths[at:first]) + 2 * (first - at)))
            line.append(text.ljust(sum(widths[first:end]) + 2 * (end - first - 1)) + "  ")
            at = end
        lines.append("".join(line).rstrip())
    return [line for line in lines if line]


def _on_one_line(node: Element) -> list[Element | str]:
    """The parts of a formula's element with the signs between them; a part made of
    several is put in brackets."""
    parts = [c for c in node.children if (c.strip() if isinstance(c, str) else not c.hidden)]
    if node.tag == "msqrt":
        row = Element("mrow")
        row.children, parts = parts, [row]
    line: list[Element | str] = []
    for k, part in enumerate(parts):
        several = isinstance(part, Element) and sum(isinstance(c, Element) for c in part.children) > 1
        line += [*_SIGNS[node.tag][k:k + 1], *(["(", part, ")"] if several else [part])]
    return line


def render(html: str | None) -> str:
    """The visible text of a page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    flows, tables, lists, exact = [_Flow()], [], [], 0
    # Each element is visited twice, before and after its children, on a stack of
    # its own: pages can be nested deeper than Python functions.
    todo: list[tuple[Element | str, bool]] = [(builder.root, False)]
    while todo:
        node, leaving = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            flow.text(node, exact > 0)
            continue
        tag = node.tag
        if not leaving:
            if node.hidden:
                continue
            if tag in _BLOCK:
                flow.end_line()
                flow.gap |= tag in _PARAGRAPH and not (lists and tag in ("ul", "ol"))
            if tag in _APART:
                flow.text(" ", exact > 0)
            if tag == "br":
                flow.end_line(exact=bool(exact))
            elif tag == "pre":
                exact += 1
            elif tag in ("ul", "ol"):
                start = node.start or ""
                lists.append(int(start) if tag == "ol" and start.isdecimal() else 1 if tag == "ol" else None)
            elif tag == "li":
                number = lists[-1] if lists else None
                flow.mark = "- " if number is None else f"{number}. "
                flow.indent += len(flow.mark)
                todo.append((Element(f"/{len(flow.mark)}"), True))
                if number is not None:
                    lists[-1] = number + 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                flows.append(_Flow())
            todo.append((node, True))
            children = _on_one_line(node) if tag in _SIGNS else node.children
            todo.extend((child, False) for child in reversed(children))
            continue
        if tag.startswith("/"):
            flow.indent -= int(tag[1:])
            flow.mark = ""
        elif tag in ("td", "th") and tables:
            cell = flows.pop().finish()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((cell, *node.span))
        elif tag == "table":
            flow.end_line()
            for line in _aligned(tables.pop()):
                flow.line = [line]
                flow.end_line(exact=True)
        elif tag in _BLOCK:
            flow.end_line(exact=exact > 0 and bool(flow.line))
        if tag in _APART:
            flow.text(" ", exact > 0)
        if tag in ("ul", "ol"):
            lists.pop()
        elif tag == "pre":
            exact -= 1
        flow.gap |= tag in _PARAGRAPH and not (lists and tag in ("ul", "ol"))
    return flows[0].finish()


def render_pages(pages: DataFrame) -> DataFrame:
    """Rows (page_id, text) for ``pages`` (page_id, html)."""
    ship_package(pages.sparkSession)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "text": [render(h) for h in batch["html"]]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInPandas(texts, f"page_id {kind}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(table(spark, folder, "pages"))
