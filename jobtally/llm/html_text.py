"""Extract the visible text of HTML pages, laid out as in a text-mode browser.

Block elements start new lines, paragraphs are separated by blank lines, list items get markers and indentation,
preformatted text keeps its whitespace, and table cells are aligned in columns. Inline styles are applied, as
are simple embedded CSS rules that hide elements. External style sheets and scripts are not evaluated.
"""

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from jobtally.llm.frames import optimization_barrier, sanitize_text
from jobtally.llm.html_styles import apply_style_sheets
from jobtally.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    build_tree,
)

# Tags that a browser's default style sheet hides, gives margins, or renders as preformatted text.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"p", "pre", "xmp", "blockquote", "dl", "figure", "hr", "table"}
)
_PREFORMATTED_TAGS = frozenset(("pre", "xmp", "textarea"))
_BLOCK_LEVEL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option"}

_COLLAPSIBLE_WHITESPACE_RE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_DECLARATION_RE = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
_INDENT = _GUTTER = "  "
# Cap padding and spans so that one huge cell cannot inflate every row. Text is never truncated.
_MAX_COLUMN_WIDTH = 60
_MAX_COLUMN_OFFSET = 240
_MAX_SPAN = 64


def extract_text(pages_df: DataFrame, *, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the visible text of each page. Does not shuffle.

    Null and empty pages produce an empty string. Long, unclosed or deeply nested markup is rendered in full, in
    linear time. Rows are rendered independently, so ids, ties and duplicates do not affect the result. Other
    columns pass through, except that an existing ``text`` column is replaced. Empty input gives empty output.
    """

    @arrow_udf("string")
    def render(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render_visible_text(page.as_py()) for page in html_batch], pa.string()
        )

    return pages_df.withColumn(
        "text", optimization_barrier(render(sanitize_text(html)))
    )


def render_visible_text(page: str) -> str:
    """Return the visible text of a single HTML page."""
    body = build_tree(page.replace("\r\n", "\n").replace("\r", "\n").replace("\0", ""))
    apply_style_sheets(body)
    return "\n".join(
        line.rstrip(" ") for line in _render_lines(body.children, _Style())
    )


class _Style(NamedTuple):
    """Style properties that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    in_item: bool = False


class _TextFlow:
    """Line buffer for one layout box. Margins between blocks collapse into a single blank line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.next_number: int | None = None
        self._pieces: list[str] = []
        self._margin = False

    def write(self, text: str, style: _Style) -> None:
        if style.preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.end_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE_RE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text.replace("\N{NO-BREAK SPACE}", " "))

    def line_break(self) -> None:
        self.end_line(margin=not self._pieces)

    def end_line(self, margin: bool = False) -> None:
        pieces, self._pieces = self._pieces, []
        if pieces and (self.lines or any(pieces)):
            self.add(["".join(pieces)])
        self._margin |= margin

    def add(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * (
                self._margin and bool(self.lines) and bool(lines[0])
            ) + lines
            self._margin = False


def _render_lines(nodes: list[Element | str], style: _Style) -> list[str]:
    flow = _TextFlow()
    _layout_nodes(nodes, flow, style)
    flow.end_line()
    return flow.lines


def _layout_nodes(
    nodes: list[Element | str], flow: _TextFlow, parent_style: _Style
) -> None:
    for node, style, is_block in _iter_visible_nodes(nodes, parent_style):
        if isinstance(node, str):
            flow.write(node, style)
        elif node.tag == "br":
            flow.line_break()
        elif is_block:
            has_margin = node.tag in _MARGIN_TAGS and not (
                node.tag in LIST_TAGS and style.in_item
            )
            flow.end_line(has_margin)
            _layout_block(node, flow, style)
            flow.end_line(has_margin)
        else:
            _layout_nodes(node.children, flow, style)


def _iter_visible_nodes(
    nodes: list[Element | str], parent_style: _Style
) -> Iterator[tuple[Element | str, _Style, bool]]:
    """Yield each rendered node with its computed style and whether it is block-level."""
    for node in nodes:
        if isinstance(node, str):
            if parent_style.visible:
                yield node, parent_style, False
            continue
        declarations = dict(
            _DECLARATION_RE.findall(node.attributes.get("style", "").lower())
        )
        is_hidden = "hidden" in node.attributes or (
            node.tag == "dialog" and "open" not in node.attributes
        )
        display = declarations.get(
            "display",
            (
                "none"
                if is_hidden
                else "block" if node.tag in _BLOCK_LEVEL_TAGS else "inline"
            ),
        )
        if node.tag not in _NON_RENDERED_TAGS and display != "none":
            default_white_space = (
                "pre"
                if parent_style.preformatted or node.tag in _PREFORMATTED_TAGS
                else "normal"
            )
            visibility = declarations.get(
                "visibility", "visible" if parent_style.visible else "hidden"
            )
            is_visible = visibility not in ("hidden", "collapse")
            white_space = declarations.get("white-space", default_white_space)
            style = _Style(
                is_visible, white_space.startswith("pre"), parent_style.in_item
            )
            yield node, style, not display.startswith(("inline", "contents"))


def _layout_block(block: Element, flow: _TextFlow, style: _Style) -> None:
    if block.tag == "table":
        flow.add(_render_table(block, style))
    elif block.tag in LIST_TAGS:
        outer_number, flow.next_number = flow.next_number, (
            _parse_int_attribute(block, "start", 1) if block.tag == "ol" else None
        )
        _layout_nodes(block.children, flow, style)
        flow.next_number = outer_number
    elif block.tag == "li":
        marker = "* "
        if flow.next_number is not None:
            number = _parse_int_attribute(block, "value", flow.next_number)
            marker, flow.next_number = f"{number}. ", number + 1
        flow.add(
            _indent_lines(
                _render_lines(block.children, style._replace(in_item=True)), marker
            )
        )
    elif block.tag in ("blockquote", "dd"):
        flow.add(_indent_lines(_render_lines(block.children, style), _INDENT))
    else:
        _layout_nodes(block.children, flow, style)


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


class _Cell(NamedTuple):
    column: int
    next_column: int
    lines: list[str]


def _render_table(table: Element, style: _Style) -> list[str]:
    """Render the caption and any content outside the cells, followed by the rows."""
    caption_flow = _TextFlow()
    rows = []
    occupied_until_row = {}

    def visit(parent: Element, parent_style: _Style) -> None:
        for node, node_style, _ in _iter_visible_nodes(parent.children, parent_style):
            tag = None if isinstance(node, str) else node.tag
            if tag in CELL_TAGS and parent.tag == "tr":
                column = rows[-1][-1].next_column if rows[-1] else 0
                while occupied_until_row.get(column, 0) > len(rows):
                    column += 1
                colspan, rowspan = (
                    min(max(_parse_int_attribute(node, name, 1), 1), _MAX_SPAN)
                    for name in ("colspan", "rowspan")
                )
                occupied_until_row.update(
                    dict.fromkeys(range(column, column + colspan), len(rows) + rowspan)
                )
                rows[-1].append(
                    _Cell(
                        column,
                        column + colspan,
                        [
                            line.rstrip()
                            for line in _render_lines(node.children, node_style)
                        ],
                    )
                )
            elif tag == "tr" or tag in ROW_GROUP_TAGS:
                rows.extend([[]] if tag == "tr" else [])
                visit(node, node_style)
            else:
                _layout_nodes([node], caption_flow, parent_style)

    visit(table, style)
    caption_flow.end_line()
    offsets = _compute_column_offsets(rows)
    return caption_flow.lines + [
        line for row in rows for line in _render_row(row, offsets)
    ]


def _compute_column_offsets(rows: list[list[_Cell]]) -> dict[int, int]:
    """Compute each column's start offset from the widths of the cells that end before it."""
    offsets, max_offset = {}, 0
    for cell in sorted(chain.from_iterable(rows), key=lambda cell: cell.next_column):
        width = min(
            max(map(_width, cell.lines), default=-len(_GUTTER)), _MAX_COLUMN_WIDTH
        ) + len(_GUTTER)
        max_offset = min(
            max(max_offset, offsets.get(cell.column, 0) + width), _MAX_COLUMN_OFFSET
        )
        offsets[cell.next_column] = max_offset
    return offsets


def _render_row(row: list[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    pieces = [[] for _ in range(height)]
    widths = [0] * height
    for cell in row:
        for line_index, text in enumerate(cell.lines):
            padding = max(
                offsets.get(cell.column, 0) - widths[line_index],
                len(_GUTTER) if widths[line_index] else 0,
            )
            pieces[line_index].append(" " * padding + text)
            widths[line_index] += padding + _width(text)
    return ["".join(line) for line in pieces]


def _width(text: str) -> int:
    """Return the display width of a string in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(char) else 2 if east_asian_width(char) in "WF" else 1
        for char in text
    )
