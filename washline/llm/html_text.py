"""Render the visible content of web pages as plain text, with block spacing, list markers and aligned tables."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame

from washline.llm.frames import sanitize_text
from washline.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    parse_page,
)
from washline.llm.workers import Columns, with_computed_columns

# Longer lines overflow their cell instead of widening the column, to avoid padding all other rows to the same width.
MAX_COLUMN_WIDTH = 60

_COLUMN_GAP = " | "
_SPACES = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and visible ``text`` extracted from each row's ``html``.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks by a line break. List items
    get a ``- `` or numeric marker and a hanging indent; blockquotes and definitions are indented; ``pre`` preserves
    whitespace; and table columns are aligned and delimited by ``|``. Boilerplate is not removed.

    Excludes scripts and other non-rendered elements, closed dialogs and details, and content hidden by the ``hidden``
    attribute or by CSS ``display`` or ``visibility``, set inline or in the page's tag, class or ID rules.

    A null or empty page produces empty text and a null title. Rows are processed independently, without a shuffle,
    so duplicate rows produce identical results.
    """
    return with_computed_columns(
        pages, _render_batch, "title string, text string", sanitize_text("html")
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root, title = parse_page(html)
    return title and " ".join(title.split()), "\n".join(_render_lines(root.children))


class _Cell(NamedTuple):
    column: int
    columns: int
    lines: list[str]


class _LineRenderer:
    """Renders elements and text nodes as lines. Block spacing is emitted only between content, never at either end."""

    def __init__(self, in_item: bool, preformatted: bool) -> None:
        self.lines: list[str] = []
        self._inline: list[str] = []
        self._wants_blank_line = False
        self._in_item = in_item
        self._preformatted = preformatted

    def add(self, nodes: Sequence[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._inline.append(node)
            elif node.tag == "br":
                if self._preformatted:
                    self._inline.append("\n")
                elif not self.end_line():
                    self._wants_blank_line = True
            elif node.tag in BLOCKS or node.tag == "tr":
                needs_blank_line = node.tag in SPACED_BLOCKS and not (
                    self._in_item and node.tag in LISTS
                )
                self._part(needs_blank_line)
                self._add_block(node)
                self._part(needs_blank_line)
            else:
                self.add([*node.children, " "] if node.tag in CELLS else node.children)

    def end_line(self) -> bool:
        """Flush the current line and return whether it contained any text."""
        text, self._inline = "".join(self._inline), []
        if not text or text.isspace():
            return False
        lines = (
            text.strip("\n").split("\n")
            if self._preformatted
            else [_SPACES.sub(" ", text).strip()]
        )
        self._put([line.replace("\xa0", " ").rstrip() for line in lines])
        return True

    def _add_block(self, block: Element) -> None:
        if block.tag in LISTS:
            self._put(list(_render_list(block)))
        elif block.tag == "li":
            self._put(_render_list_item(block, "- "))
        elif block.tag == "table":
            self._put(_render_table(block))
        elif block.tag in PREFORMATTED:
            self._put(_render_lines(block.children, preformatted=True))
        elif block.tag in ("blockquote", "dd"):
            self._put(_indent_lines(_render_lines(block.children), "  "))
        else:
            self.add(block.children)

    def _part(self, needs_blank_line: bool) -> None:
        self.end_line()
        self._wants_blank_line |= needs_blank_line

    def _put(self, lines: list[str]) -> None:
        if lines:
            self.lines += (
                ["", *lines] if self._wants_blank_line and self.lines else lines
            )
            self._wants_blank_line = False


def _render_lines(
    nodes: Sequence[Element | str], in_item: bool = False, preformatted: bool = False
) -> list[str]:
    renderer = _LineRenderer(in_item, preformatted)
    renderer.add(nodes)
    renderer.end_line()
    return renderer.lines


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        (" " * len(marker) if index else marker) + line if line else ""
        for index, line in enumerate(lines)
    ]


def _render_list_item(item: Element, marker: str) -> list[str]:
    return _indent_lines(_render_lines(item.children, in_item=True), marker)


def _render_list(block: Element) -> Iterator[str]:
    items = [child for child in block.children if _has_tag(child, {"li"})]
    step = -1 if "reversed" in block.attributes else 1
    item_number = _get_int_attribute(block, "start", 1 if step > 0 else len(items))
    pending_nodes = []
    for child in block.children:
        if _has_tag(child, {"li"}) or _has_tag(child, LISTS):
            yield from _render_lines(pending_nodes)
            pending_nodes = []
        if _has_tag(child, {"li"}):
            item_number = _get_int_attribute(child, "value", item_number)
            yield from _render_list_item(
                child, f"{item_number}. " if block.tag == "ol" else "- "
            )
            item_number += step
        elif _has_tag(child, LISTS):
            yield from _indent_lines(list(_render_list(child)), "  ")
        else:
            pending_nodes.append(child)
    yield from _render_lines(pending_nodes)


def _render_table(table: Element) -> list[str]:
    """Render a table. As in browsers, the caption and any other content outside the cells precede the rows."""
    non_cell_nodes: list[Element | str] = []
    grid = list(
        _place_cells(
            [
                _collect_table_parts(row, CELLS, non_cell_nodes)
                for row in _collect_table_parts(table, {"tr"}, non_cell_nodes)
            ]
        )
    )
    offsets = _compute_column_offsets([cell for row in grid for cell in row])
    lines = _render_lines(non_cell_nodes)
    for row in grid:
        line_parts = [
            [] for _ in range(max((len(cell.lines) for cell in row), default=0))
        ]
        widths = [0] * len(line_parts)
        for cell in row:
            # Include empty cells on a row's first line so that columns can be counted by their delimiters.
            for line_index, text in enumerate(cell.lines or [""] * bool(line_parts)):
                if cell.column:
                    text = (
                        " "
                        * (offsets[cell.column] - len(_COLUMN_GAP) - widths[line_index])
                        + _COLUMN_GAP
                        + text
                    )
                line_parts[line_index].append(text)
                widths[line_index] += _display_width(text)
        lines += ["".join(parts).rstrip() for parts in line_parts]
    return lines


def _collect_table_parts(
    parent: Element,
    tags: set[str] | frozenset[str],
    non_cell_nodes: list[Element | str],
) -> list[Element]:
    """Collect rows or cells, recursing into row groups and forms. Append other nodes to ``non_cell_nodes``."""
    parts = []
    for child in parent.children:
        if _has_tag(child, tags):
            parts.append(child)
        elif _has_tag(child, ROW_GROUPS | {"form"}):
            parts += _collect_table_parts(child, tags, non_cell_nodes)
        else:
            non_cell_nodes.append(child)
    return parts


def _place_cells(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan from an earlier row."""
    spans_by_column: dict[int, tuple[int, int]] = {}
    for row_index, cells in enumerate(rows):
        placed_cells, column = [], 0
        for cell in cells:
            while (span := spans_by_column.get(column)) and span[0] > row_index:
                column += span[1]
            colspan = max(_get_int_attribute(cell, "colspan", 1), 1)
            spans_by_column[column] = (
                row_index + _get_int_attribute(cell, "rowspan", 1),
                colspan,
            )
            placed_cells.append(_Cell(column, colspan, _render_lines(cell.children)))
            column += colspan
        yield placed_cells


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Compute each column's start offset so that it lies to the right of all cells ending before it."""
    cells_by_end_column = defaultdict(list)
    for cell in cells:
        cells_by_end_column[cell.column + cell.columns].append(cell)
    offsets, position = {0: 0}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = max(
                (
                    width
                    for width in map(_display_width, cell.lines)
                    if width <= MAX_COLUMN_WIDTH
                ),
                default=0,
            )
            position = max(position, offsets[cell.column] + width + len(_COLUMN_GAP))
        offsets[column] = position
    return offsets


def _display_width(text: str) -> int:
    """Return the display width of ``text`` in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(char) else 2 if east_asian_width(char) in "WF" else 1
        for char in text
    )


def _has_tag(node: Element | str, tags: set[str] | frozenset[str]) -> bool:
    return isinstance(node, Element) and node.tag in tags


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_batch(pages: Sequence[bytes]) -> Columns:
    titles, texts = zip(*(render_page(html.decode()) for html in pages))
    return {"title": titles, "text": texts}
