"""Extract the visible text of HTML pages, laid out as a browser would render it."""

import re
import unicodedata
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from spokecast.llm import frames
from spokecast.llm.arrays import Columns
from spokecast.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    parse_html,
)

COLUMN_GAP = 2
# Cap the padding so that one long cell cannot inflate every row. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400
MAX_SPAN = 100

# Elements whose content a browser does not render as text.
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template"
    " title video".split()
)
_LIST_TAGS = frozenset(("dir", "menu", "ol", "ul"))
_PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))
_INDENTED_TAGS = frozenset(("blockquote", "dd"))
# Line breaks around an element: one for a block, two for a block with margins.
_LINE_BREAKS_BY_TAG = dict.fromkeys(
    BLOCK_TAGS | {"caption", "legend", "option"}, 1
) | dict.fromkeys(
    HEADING_TAGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"},
    2,
)
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]+")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a `text` column using `render_visible_text`. Null or empty pages produce an empty string."""
    return frames.with_arrow_columns(
        pages, {"html": frames.valid_text(html_column)}, _render_pages, "text string"
    )


def _render_pages(pages: pa.Array) -> Columns:
    return {"text": [render_visible_text(page) for page in pages.to_pylist()]}


def render_visible_text(html: str) -> str:
    """Return all visible text in `html`, including navigation and footers.

    Block elements start new lines, and blank lines separate paragraphs and headings. List items get
    bullets or numbers and are indented by level, table cells are aligned in columns, and preformatted
    text keeps its whitespace. Scripts, comments and content hidden by its tag, the `hidden`
    attribute or an inline style are omitted; style sheets are not applied.
    """
    buffer = _TextBuffer()
    source = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .lstrip("\ufeff")
    )
    buffer.render(parse_html(source))
    return "\n".join(buffer.finish())


class _TextBuffer:
    """A buffer of output lines. Spaces and line breaks are deferred until text follows, so they collapse."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._owed_breaks, self._owes_space = 0, False
        # One prefix per indentation level; a list marker is replaced by spaces once written.
        self._margins: list[str] = []
        # The next number and step for each open list, or None for an unordered list.
        self._counters: list[tuple[int, int] | None] = []

    def finish(self) -> list[str]:
        return ["".join(parts).rstrip(" ") for parts in self._lines]

    def render(
        self, element: Element, visible: bool = True, preformatted: bool = False
    ) -> None:
        tag, style = element.tag, _parse_style(element)
        if _is_removed(element, style):
            return
        visible = _resolve_visibility(style, visible)
        preformatted = preformatted or tag in _PREFORMATTED_TAGS
        if "white-space" in style:
            preformatted = style["white-space"].startswith(("pre", "break"))
        line_breaks = (
            1
            if tag in _LIST_TAGS and self._counters
            else _LINE_BREAKS_BY_TAG.get(tag, 0)
        )
        if display := style.get("display"):
            line_breaks = (
                0 if display.startswith(("inline", "contents")) else max(line_breaks, 1)
            )

        self._break(line_breaks)
        if tag == "br":
            self._owed_breaks += 1
        elif tag == "table":
            self._table(element, visible, preformatted)
        elif tag in _LIST_TAGS:
            self._counters.append(
                _list_start_and_step(element) if tag == "ol" else None
            )
            self._children(element.children, visible, preformatted)
            self._counters.pop()
        elif tag == "li" or tag in _INDENTED_TAGS:
            self._margins.append(self._marker(element) if tag == "li" else "  ")
            self._children(element.children, visible, preformatted)
            self._margins.pop()
        elif tag == "details" and "open" not in element.attributes:
            self._children(
                _displayed_children(element, ("summary",))[:1], visible, preformatted
            )
        else:
            self._children(element.children, visible, preformatted)
        self._break(line_breaks)

    def _children(
        self, children: list[Element | str], visible: bool, preformatted: bool
    ) -> None:
        for child in children:
            if not isinstance(child, str):
                self.render(child, visible, preformatted)
            elif not visible:
                self._owes_space = True
            elif preformatted:
                self._verbatim_text(child)
            else:
                self._flowing_text(child)

    def _break(self, line_breaks: int) -> None:
        self._owed_breaks = max(self._owed_breaks, line_breaks)

    def _flowing_text(self, text: str) -> None:
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._owes_space |= text.endswith(" ")

    def _verbatim_text(self, text: str) -> None:
        for index, segment in enumerate(re.split(r"(\n+)", text)):
            if index % 2:
                self._break(len(segment))
            else:
                self._write(segment)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._owed_breaks or not self._lines:
            blank_lines = self._owed_breaks - 1 if self._lines else 0
            self._lines += [*([] for _ in range(blank_lines)), self._margins.copy()]
            self._margins[:] = [" " * len(margin) for margin in self._margins]
        elif self._owes_space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._owed_breaks, self._owes_space = 0, False

    def _marker(self, item: Element) -> str:
        if not self._counters or self._counters[-1] is None:
            return "- "
        next_number, step = self._counters[-1]
        number = _int_attribute(item, "value", next_number)
        self._counters[-1] = (number + step, step)
        return f"{number}. "

    def _table(self, table: Element, visible: bool, preformatted: bool) -> None:
        non_section_nodes = [
            node
            for node in table.children
            if getattr(node, "tag", None) not in TABLE_SECTION_TAGS
        ]
        self._children(non_section_nodes, visible, preformatted)
        grid = _TableGrid()
        for tag in ("thead", "tbody", "tfoot"):
            for section in _displayed_children(table, (tag,)):
                grid.add_section(
                    section,
                    _resolve_visibility(_parse_style(section), visible),
                    preformatted,
                )
        for line in grid.lines():
            self._break(1)
            self._write(line)


class _TableGrid:
    """Table cells grouped by row, each stored as (start column, column span, lines)."""

    def __init__(self):
        self._rows: list[list[tuple[int, int, list[str]]]] = []

    def add_section(self, section: Element, visible: bool, preformatted: bool) -> None:
        rows = _displayed_children(section, ("tr",))
        next_free_row: dict[int, int] = defaultdict(int)
        for row_index, row in enumerate(rows):
            column, cells = 0, []
            for cell in _displayed_children(row, ("td", "th")):
                while column < MAX_TABLE_WIDTH and next_free_row[column] > row_index:
                    column += 1
                span = min(max(_int_attribute(cell, "colspan", 1), 1), MAX_SPAN)
                end_row = row_index + (_int_attribute(cell, "rowspan", 1) or len(rows))
                next_free_row.update(
                    dict.fromkeys(range(column, column + span), end_row)
                )
                buffer = _TextBuffer()
                buffer.render(
                    cell, _resolve_visibility(_parse_style(row), visible), preformatted
                )
                cells.append((column, span, buffer.finish()))
                column += span
            self._rows.append([cell for cell in cells if cell[2]])

    def lines(self) -> list[str]:
        starts, lines = self._column_starts(), []
        for row in self._rows:
            height = max((len(cell_lines) for *_, cell_lines in row), default=0)
            parts, line_widths = [[] for _ in range(height)], [0] * height
            for column, _, cell_lines in row:
                for index, line in enumerate(cell_lines):
                    padding = max(
                        starts[column] - line_widths[index],
                        COLUMN_GAP * bool(line_widths[index]),
                    )
                    parts[index] += [" " * padding, line]
                    line_widths[index] += padding + _width(line)
            lines += ["".join(line_parts).rstrip(" ") for line_parts in parts]
        return lines

    def _column_starts(self) -> list[int]:
        cells = sorted(
            (cell for row in self._rows for cell in row), key=lambda cell: cell[1]
        )
        widths = [0] * max((column + span for column, span, _ in cells), default=0)
        for column, span, lines in cells:
            required_width = min(max(map(_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            widths[column + span - 1] += max(
                required_width - sum(widths[column : column + span]), 0
            )
        return [min(start, MAX_TABLE_WIDTH) for start in accumulate(widths, initial=0)]


def _width(line: str) -> int:
    """Return the monospace display width: wide characters count as two, combining characters as zero."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _parse_style(element: Element) -> dict[str, str]:
    if "style" not in element.attributes:
        return {}
    declarations = (
        part.partition(":") for part in element.attributes["style"].lower().split(";")
    )
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _is_removed(element: Element, style: dict[str, str]) -> bool:
    if element.tag in _INVISIBLE_TAGS:
        return True
    if "display" in style:
        return style["display"] == "none"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    return is_closed_dialog or "hidden" in element.attributes


def _resolve_visibility(style: dict[str, str], inherited: bool) -> bool:
    """Resolve CSS `visibility`. Unlike `display`, it is inherited and descendants can override it."""
    value = style.get("visibility")
    return value == "visible" or (inherited and value not in ("hidden", "collapse"))


def _displayed_children(parent: Element, tags: tuple[str, ...]) -> list[Element]:
    """Return the children matching `tags` that are not removed from the layout."""
    matching = (
        child for child in parent.children if getattr(child, "tag", None) in tags
    )
    return [child for child in matching if not _is_removed(child, _parse_style(child))]


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _list_start_and_step(ordered_list: Element) -> tuple[int, int]:
    if "reversed" in ordered_list.attributes:
        return (
            _int_attribute(
                ordered_list, "start", len(_displayed_children(ordered_list, ("li",)))
            ),
            -1,
        )
    return _int_attribute(ordered_list, "start", 1), 1
