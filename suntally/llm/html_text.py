"""Visible text extraction from HTML, with text-browser layout: block spacing, list markers and aligned tables."""

import re
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from suntally.llm.css_selectors import Element
from suntally.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, ROW_GROUPS, Page
from suntally.llm.text import sanitise_text
from suntally.llm.text_tables import Cell, render_table_lines

_PREFORMATTED = frozenset(("listing", "pre", "textarea", "xmp"))
# Number of line feeds around each block element; two produce a blank line.
_MARGINS = dict.fromkeys(
    BLOCKS | CELLS | {"caption", "optgroup", "option", "textarea", "tr"}, 1
) | dict.fromkeys(
    HEADINGS
    | LISTS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"},
    2,
)
_WHITE_SPACE = re.compile(r"[ \t\n\f]+")
# CSS ``display`` values that make any element render as a block.
_BLOCK_DISPLAYS = frozenset(
    ("block", "flex", "flow-root", "grid", "list-item", "table", "table-row")
)
# Maximum ``colspan`` allowed by the HTML standard.
_MAX_COLUMNS = 1000
# Roman numerals in descending order of value.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``title`` and all visible ``text`` per row, including menus and footers, without a shuffle.

    Scripts, comments, and content hidden by attributes or the page's own CSS are excluded. Malformed markup never
    raises, and output size is linear in page size regardless of table spans. A null or empty page yields empty text
    and a null title. Duplicate rows and null ids are rendered normally, and columns other than ``page_id`` and
    ``html`` are ignored. Each page's full tree is held in memory, at about 600 bytes per element.
    """

    @arrow_udf("title string, text string")
    def render_pages(sources: pa.Array) -> pa.Array:
        results = [
            (page.title, render(page.body))
            for page in (Page(source.as_py()) for source in sources)
        ]
        return pa.array(
            results, pa.struct([("title", pa.string()), ("text", pa.string())])
        )

    page = render_pages.asNondeterministic()(sanitise_text("html"))
    return pages.select("page_id", page.alias("page")).select("page_id", "page.*")


def render(block: Element) -> str:
    """Render the contents of ``block`` as plain text."""
    buffer = _TextBuffer(block)
    buffer.add_children(block, block.tag in _PREFORMATTED)
    return "".join(buffer.parts)


class _TextBuffer:
    """Accumulates one block's text. Spaces and line feeds are deferred until more text follows, so they collapse."""

    def __init__(self, block: Element):
        self.parts = []
        self._block = block
        self._line_feeds = 0
        self._space = False
        self._step = -1 if "reversed" in block.attributes else 1
        default_start = (
            1
            if self._step > 0
            else sum(getattr(child, "tag", None) == "li" for child in block.children)
        )
        self._number = _parse_int_attribute(block, "start", default_start)

    def add_children(self, parent: Element, verbatim: bool) -> None:
        for child in parent.children:
            if isinstance(child, str):
                self._add_text(child, verbatim)
            elif child.tag == "br":
                self._line_feeds += 1
            elif child.tag in _MARGINS or child.display in _BLOCK_DISPLAYS:
                is_nested_list = child.tag in LISTS and (
                    self._block.tag == "li" or self._block.tag in LISTS
                )
                margin = 1 if is_nested_list else _MARGINS.get(child.tag, 1)
                self._line_feeds = max(self._line_feeds, margin)
                self._add_block(child, verbatim)
                self._line_feeds = max(self._line_feeds, margin)
            else:
                self.add_children(child, verbatim)

    def _add_text(self, text: str, verbatim: bool) -> None:
        if verbatim:
            self._write(text)
            return
        if "  " in text or not text.isprintable():
            text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _add_block(self, block: Element, verbatim: bool) -> None:
        if verbatim:
            self.add_children(block, verbatim)
        elif block.tag == "table":
            self._write(_render_table(block))
        elif block.tag == "li":
            number = _parse_int_attribute(block, "value", self._number)
            self._number = number + self._step
            marker = (
                f"{_format_list_number(number, self._block.attributes.get('type'))}. "
                if self._block.tag == "ol"
                else "- "
            )
            self._write(_hanging_indent(render(block), marker))
        elif (
            block.tag in ("blockquote", "dd")
            or block.tag in LISTS
            and self._block.tag in LISTS
        ):
            self._write(_hanging_indent(render(block), "  "))
        else:
            self._write(render(block).strip("\n"))

    def _write(self, text: str) -> None:
        if text:
            if self.parts:
                self.parts.append("\n" * self._line_feeds or " " * self._space)
            self.parts.append(text)
            self._line_feeds, self._space = 0, False


def _hanging_indent(text: str, marker: str) -> str:
    """Prefix ``text`` with ``marker`` and indent subsequent lines by the marker's width."""
    return text and marker + re.sub(r"\n(?=.)", "\n" + " " * len(marker), text)


def _format_list_number(number: int, style: str | None) -> str:
    """Format ``number`` as letters (style ``a``) or Roman numerals (``i``) in the style's case, otherwise as digits."""
    formatted, remaining = "", number
    if style in ("a", "A"):
        while remaining > 0:
            remaining, letter_index = divmod(remaining - 1, 26)
            formatted = chr(ord("a") + letter_index) + formatted
    elif style in ("i", "I") and 0 < number < 4000:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, remaining = divmod(remaining, value)
            formatted += numeral * count
    return (formatted.upper() if style in ("A", "I") else formatted) or str(number)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute)
    return int(value) if value and re.fullmatch(r" *-?[0-9]{1,9} *", value) else default


def _render_table(table: Element) -> str:
    """Render a table with aligned columns, preceded by its caption and any text outside its cells."""
    preamble = Element("div", {})

    def split_children(
        parent: Element, tags: frozenset[str] | set[str]
    ) -> list[Element]:
        preamble.children += [
            child
            for child in parent.children
            if getattr(child, "tag", None) not in tags
        ]
        return [
            child for child in parent.children if getattr(child, "tag", None) in tags
        ]

    groups = sorted(
        split_children(table, ROW_GROUPS),
        key=lambda group: ("thead", "tbody", "tfoot").index(group.tag),
    )
    cells = [
        [
            list(map(_parse_cell, split_children(row, CELLS)))
            for row in split_children(group, {"tr"})
        ]
        for group in groups
    ]
    return "\n".join([render(preamble), *render_table_lines(cells)]).strip("\n")


def _parse_cell(cell: Element) -> Cell:
    """Convert a table cell element to a ``Cell``. A ``rowspan`` of zero extends to the end of the row group."""
    colspan = _parse_int_attribute(cell, "colspan", 1)
    rowspan = _parse_int_attribute(cell, "rowspan", 1)
    return Cell(
        render(cell).split("\n"),
        min(max(colspan, 1), _MAX_COLUMNS),
        rowspan or sys.maxsize,
    )
