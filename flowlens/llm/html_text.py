"""Visible text of HTML pages, laid out as a browser would place it.

A tree builder closes tags that authors leave out, and visibility rules skip what a reader would
not see. Blocks are set apart by line breaks or empty lines, list items keep their markers and
indentation, preformatted text its spaces, and table cells stand in aligned columns.

Null and empty pages give an empty text. Markup is never an error: unknown tags are inline, stray
end tags are ignored and open ones end with the page. Repeated rows give equal texts, other
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowlens.llm.storage import map_batches, table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript datalist object iframe audio video canvas "
             "desc defs metadata annotation".split())
#: Any other tag, or text, ends an open head.
IN_HEAD = set("base link meta title script style template noscript".split())
#: Block elements, with the empty lines around them.
BLOCKS = dict.fromkeys(("address article aside body caption center dd details dialog div dt fieldset figcaption footer "
                        "form header hgroup html legend li main menu nav optgroup option search section summary "
                        "table tbody td tfoot th thead tr").split(), 0)
BLOCKS |= dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre ul".split(), 1)
#: A start tag ends these open elements, unless one of the others stands between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}), "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}
NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(hidden|collapse|visible)\b", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")
#: Columns are padded up to this width; longer cells push the next one to the right.
WIDEST_COLUMN = 40


@dataclass
class Box:
    """Lines of text; ``gap`` is how many empty lines the next one keeps from those before."""

    lines: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    gap: int = 0

    def add(self, text: str) -> None:
        if not self.parts or self.parts[-1].endswith((" ", "\n")):
            text = text.lstrip(" ")
        if text:
            self.parts.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        text, self.parts = "".join(self.parts).rstrip(), []
        if text or keep_empty:
            self.add_lines([text])

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * (self.gap if self.lines else 0) + lines
            self.gap = 0

    def separate(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)


#: Columns and rows that a table cell spans, and its lines.
Cell = tuple[int, int, list[str]]


@dataclass
class Element:
    tag: str
    box: Box  # where its text goes
    hidden: bool
    preformatted: bool
    unseen: bool = False  # by its visibility, which an element inside can change again
    items: int = 0  # of a list: the last item's number; of a cell: the columns it spans
    height: int = 1  # of a cell: the rows it spans
    rows: list[list[Cell]] = field(default_factory=list)  # of a table


def placed(rows: list[list[Cell]]) -> Iterator[list[tuple[int, int, list[str]]]]:
    """For each row its cells as first column, columns and lines; cells from rows above keep their columns."""
    taken: dict[int, int] = {}  # columns that a cell above still fills, and for how many rows
    for row in rows:
        out, column, begun = [], 0, {}
        for span, height, lines in row:
            while column in taken:
                column += 1
            out.append((column, span, lines))
            if height > 1:
                begun |= dict.fromkeys(range(column, column + span), height - 1)
            column += span
        taken = {c: left - 1 for c, left in taken.items() if left > 1} | begun
        yield out


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows as lines, with the cells of a column below each other."""
    widths: list[int] = []
    grid = list(placed(rows))
    for column, span, lines in (cell for row in grid for cell in row):
        widths += [0] * (column + span - len(widths))
        if span == 1:
            widths[column] = min(WIDEST_COLUMN, max(widths[column], *map(len, lines), 0))
    starts = [0]
    for width in widths:
        starts.append(starts[-1] + width + 2)
    out = []
    for row in grid:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line, upto = "", 0
            for column, span, lines in row:
                line += " " * (starts[column] - starts[upto])
                line += (lines[k] if k < len(lines) else "").ljust(starts[column + span] - starts[column] - 2) + "  "
                upto = column + span
            out.append(line.rstrip())
    return out


class Page(HTMLParser):
    """Builds the tree and renders every element as it ends, so nesting may be of any depth."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", Box(), False, False)]
        self.count = Counter[str]()  # open elements of each tag, so that no tag looks through all of them in vain

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _end_open(self, tags: set[str], barriers: set[str]) -> bool:
        for k in range(len(self.open) - 1, 0, -1) if any(self.count[t] for t in tags) else ():
            if self.open[k].tag in tags:
                while len(self.open) > k:
                    self._end_last()
                return True
            if self.open[k].tag in barriers:
                return False
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._end_last()
        if tag in BLOCKS or tag in VOID and tag == "hr":
            if tag not in ("html", "body"):
                self._end_open({"p"}, {"table", "td", "th", "li", "button"})
        if tag in IMPLIED_END:
            self._end_open(*IMPLIED_END[tag])
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", [])
        parent, attributes = self.open[-1], {name: value or "" for name, value in attrs}
        hidden = (parent.hidden or tag in HIDDEN or "hidden" in attributes
                  or bool(NO_DISPLAY.search(attributes.get("style", ""))))
        changed = VISIBILITY.search(attributes.get("style", ""))
        unseen = changed[1].lower() != "visible" if changed else parent.unseen
        if tag in VOID:
            if not hidden and tag == "br":
                parent.box.end_line(keep_empty=True)
            elif not hidden and tag == "hr":
                parent.box.separate(1)
            elif not hidden and not unseen and tag == "img" and attributes.get("alt"):
                parent.box.add(SPACES.sub(" ", attributes["alt"]))
            return
        box = parent.box
        if not hidden and tag in BLOCKS:
            nested = tag in ("ul", "ol") and self.count["li"] > 0
            box.separate(0 if nested else BLOCKS[tag])
            if tag in ("li", "td", "th", "blockquote", "dd", "caption"):
                box = Box()
        element = Element(tag, box, hidden, parent.preformatted or tag in ("pre", "textarea"), unseen)
        number = attributes.get("start" if tag == "ol" else "value", "")
        if re.fullmatch(r"-?\d{1,9}", number):
            element.items = int(number) - (tag == "ol")
        elif tag == "li":
            owner = self._owner({"ol", "ul", "menu"})
            element.items = (owner.items if owner else 0) + 1
        elif tag in ("td", "th"):
            span = attributes.get("colspan", "")
            element.items = min(1000, max(1, int(span))) if re.fullmatch(r"\d{1,9}", span) else 1
            height = attributes.get("rowspan", "")  # 0: all rows that follow
            element.height = (int(height) or 10**9) if re.fullmatch(r"\d{1,9}", height) else 1
        if tag == "tr" and (owner := self._owner({"table"})):
            owner.rows.append([])
        self.open.append(element)
        self.count[tag] += 1

    def _owner(self, tags: set[str]) -> Element | None:
        return next((e for e in reversed(self.open) if e.tag in tags), None) if any(self.count[t] for t in tags) else None

    def _end_last(self) -> None:
        element = self.open.pop()
        self.count[element.tag] -= 1
        if element.hidden:
            return
        tag, parent = element.tag, self.open[-1].box
        if tag not in BLOCKS:
            if tag in ("button", "label", "textarea", "select"):
                parent.add(" ")
            return
        element.box.end_line()
        if tag == "li":
            owner = self._owner({"ol", "ul", "menu"})
            marker = f"{element.items}. " if owner and owner.tag == "ol" else "- "
            if owner:
                owner.items = element.items
            parent.add_lines([(marker if k == 0 else " " * len(marker) if line else "") + line
                              for k, line in enumerate(element.box.lines)])
        elif tag in ("blockquote", "dd"):
            parent.add_lines(["  " + line if line else "" for line in element.box.lines])
        elif tag in ("td", "th") and (owner := self._owner({"table"})):
            if not owner.rows:
                owner.rows.append([])
            owner.rows[-1].append((element.items, element.height, element.box.lines))
        elif element.box is not parent:
            parent.add_lines(element.box.lines)
        if tag == "table":
            parent.separate(1)
            parent.add_lines(aligned(element.rows))
            parent.separate(1)
        elif tag not in ("td", "th"):
            nested = tag in ("ul", "ol") and self.count["li"] > 0
            parent.separate(0 if nested else BLOCKS[tag])

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end_open({tag}, set() if tag == "table" else {"table"} if tag in ("tr", "tbody", "thead", "tfoot", "td", "th")
                           else {"td", "th", "table"})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._end_last()
        element = self.open[-1]
        if element.hidden or element.unseen:
            return
        if element.preformatted:
            first, *others = data.split("\n")
            element.box.parts.append(first)
            for line in others:
                element.box.end_line(keep_empty=True)
                element.box.parts.append(line)
        else:
            element.box.add(SPACES.sub(" ", data))

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._end_last()
        box = self.open[0].box
        box.end_line()
        return "\n".join(box.lines).strip("\n")


def visible_text(html: str | None) -> str:
    page = Page()
    page.feed(html or "")
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and the visible ``text`` of its ``html``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [visible_text(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), pa.array(texts, pa.string())],
                                                 ["page_id", "text"])

    return map_batches(pages.selectExpr("CAST(page_id AS long) AS page_id", "html"), compute,
                       "page_id long, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(table(spark, tables_dir, "pages"))
