"""Render tables as column-aligned plain text, using time and memory that scale with the cell content."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

COLUMN_GAP = 2
# All cells but the last in a row wrap at CELL_WIDTH. Rows wider than PAGE_WIDTH continue on additional lines,
# with each column at the same offset in every row.
CELL_WIDTH, PAGE_WIDTH = 80, 400


class Cell(NamedTuple):
    lines: list[str]
    columns: int = 1
    rows: int = 1


def render_table_lines(row_groups: list[list[list[Cell]]]) -> Iterator[str]:
    """Yield the text lines of a table given as row groups. Cells never span beyond their row group."""
    rows = [row for group in row_groups for row in _place_cells(group)]
    offsets = _column_starts([cell for row in rows for cell in row])
    for row in rows:
        texts_by_line = defaultdict(list)
        for start_col, _, lines in row:
            for line_idx, line in enumerate(lines):
                texts_by_line[line_idx].append((offsets[start_col] % PAGE_WIDTH, line))
        yield from map(_align_texts, texts_by_line.values())


def _place_cells(rows: list[list[Cell]]) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's cells as (start column, exclusive end column, lines), shifted right past earlier rowspans."""
    # The sorted boundaries delimit alternating ranges of occupied and free columns.
    boundaries = []
    expiring_by_row = defaultdict(list)

    def toggle_boundaries(*columns: int) -> None:
        for column in columns:
            pos = bisect_left(boundaries, column)
            if boundaries[pos : pos + 1] == [column]:
                del boundaries[pos]
            else:
                boundaries.insert(pos, column)

    for row_idx, cells in enumerate(rows):
        toggle_boundaries(*expiring_by_row.pop(row_idx, ()))
        end_col, row = 0, []
        for cell in cells:
            idx = bisect_right(boundaries, end_col)
            start_col = boundaries[idx] if idx % 2 else end_col
            next_idx = idx + idx % 2
            end_col = min(
                [start_col + cell.columns, *boundaries[next_idx : next_idx + 1]]
            )
            if cell.rows > 1:
                toggle_boundaries(start_col, end_col)
                expiring_by_row[row_idx + cell.rows] += start_col, end_col
            row.append(
                (
                    start_col,
                    end_col,
                    cell.lines if cell is cells[-1] else list(_wrap_lines(cell.lines)),
                )
            )
        yield row


def _wrap_lines(lines: list[str]) -> Iterator[str]:
    """Wrap lines at single spaces. Words and lines that are already column-aligned are never split."""
    for line in lines:
        if _display_width(line) <= CELL_WIDTH or "  " in line.strip():
            yield line
            continue
        words, remaining_width = [], CELL_WIDTH + 1
        for word in re.split(r"(?<=\S) (?=\S)", line):
            if words and _display_width(word) >= remaining_width:
                yield " ".join(words)
                words, remaining_width = [], CELL_WIDTH + 1
            words.append(word)
            remaining_width -= _display_width(word) + 1
        yield " ".join(words)


def _column_starts(cells: list[tuple[int, int, list[str]]]) -> dict[int, int]:
    """Compute each column's start offset from left to right, leaving space for every cell that ends before it."""
    cells_by_end = {start_col: [] for start_col, _, _ in cells}
    for start_col, end_col, lines in cells:
        width = min(max(map(_display_width, lines)), CELL_WIDTH)
        cells_by_end.setdefault(end_col, []).append(
            (start_col, width and width + COLUMN_GAP)
        )
    offsets, cursor = {}, 0
    for col in sorted(cells_by_end):
        offsets[col] = cursor = max(
            [
                cursor,
                *(offsets[start_col] + size for start_col, size in cells_by_end[col]),
            ]
        )
    return offsets


def _align_texts(texts: list[tuple[int, str]]) -> str:
    """Pad each text to its start offset, moving to a new line if the previous text leaves no space for it."""
    parts, cursor = [], 0
    for start, text in texts:
        if not text:
            continue
        if parts and start < cursor + COLUMN_GAP:
            parts.append("\n")
            cursor = 0
        parts.append(" " * (start - cursor) + text)
        cursor = start + _display_width(text)
    return "".join(parts)


def _display_width(text: str) -> int:
    """Return the terminal width of ``text``. Wide East Asian characters count as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
