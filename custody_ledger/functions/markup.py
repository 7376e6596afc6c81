"""Extract table cells from HTML pages.

This is the only Python code that the booking jobs run on executors: Spark's XPath functions require
well-formed XML, which captured pages are not. A single regex tokenizes a page into tags and text nodes. Cell
positions depend only on the tags and a site has few templates, so positions are cached per tag sequence.
Most pages contain angle brackets only in simple tags and take a fast path that splits on the brackets, which
is several times faster. Parsing is linear in the page length and never raises on malformed input.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Serialize this module with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTRIBUTES = r"""(?:[^>=/]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|/(?!>))*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?=[\s>]){_ATTRIBUTES}>(.*?)(?=</\1|\Z)    # an element whose text holds no tags
      | (/?[a-z][^\s/>]*+)(?:>|{_ATTRIBUTES}(/)?(?:>|\Z))        # a tag, and the slash if it closes itself
      | !--.*?(?:-->|\Z)                                         # a comment
      | [!?/][^>]*+>?                                            # a declaration
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# _MARKUP.split() returns a repeating sequence of one text node followed by the four capture groups.
_SPLIT_STRIDE = _MARKUP.groups + 1
_RAW_TEXT, _TAG, _SLASH = 2, 3, 4

# Markup that ends at its first closing bracket, regardless of the text that follows.
_SIMPLE_TAGS = re.compile(
    r"""(?:<(?:
        (?!(?:script|style)[\s>])/?[a-z][^\s/>]*+(?:[^>=]++|=\s*+(?:"[^">]*+"|'[^'>]*+'|(?!["'])[^\s>]*+))*+
      | !--[^>]*--
      | (?!!--|/[a-z])[!?/][^>]*+
    )>)*+""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_NON_BRACKET_BYTES = bytes(byte for byte in range(256) if byte not in b"<>")

# HTML elements that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes within the innermost table.
_ROW_CHILD_TAGS = ("td", "th", "caption", "colgroup")
_TABLE_SECTION_TAGS = ("thead", "tbody", "tfoot")
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_ROW_CHILD_TAGS, _ROW_CHILD_TAGS),
    "tr": (*_ROW_CHILD_TAGS, "tr"),
    **dict.fromkeys(
        _TABLE_SECTION_TAGS, (*_ROW_CHILD_TAGS, "tr", *_TABLE_SECTION_TAGS)
    ),
    **dict.fromkeys(("p", "table"), ("p",)),
}
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,9})[0-9]*")

_MAX_CACHED_TEMPLATES = 1_024
_MAX_CACHED_TAGS = 1_000
# A skeleton is a page with its text nodes removed. Unlike a template, it retains tag attributes.
_MAX_CACHED_SKELETONS = 2_048
_MAX_CACHED_CHARS = 16_384

# An element's (start, stop) index range in the page's list of text nodes.
Span = tuple[int, int]


class Element:
    """An HTML element spanning tag indices ``start`` to ``end``; ``number`` is its 1-based index among same-name siblings."""

    __slots__ = ("children", "end", "name", "number", "parent", "start")

    def __init__(self, name: str, parent: Element | None, start: int, end: int):
        self.name = name
        self.parent = parent
        self.start = start
        self.end = end
        self.children: dict[str, list[Element]] = defaultdict(list)
        self.number = 1
        if parent is not None:
            parent.children[name].append(self)
            self.number = len(parent.children[name])

    @property
    def span(self) -> Span:
        return self.start + 1, self.end + 1


def _parse_elements(
    tags: Sequence[str | None], slashes: Sequence[str | None]
) -> list[Element]:
    """Parse tags into elements in document order. An unclosed element ends with its parent."""
    elements = []
    stack = [Element("", None, 0, len(tags))]
    open_depths: dict[str, list[int]] = defaultdict(list)

    def innermost_depth(name: str) -> int:
        return open_depths[name][-1] if open_depths[name] else 0

    def close_element(name: str, index: int) -> None:
        depth = innermost_depth(name)
        if depth and (depth >= innermost_depth("table") or name in ("body", "html")):
            while len(stack) > depth:
                element = stack.pop()
                element.end = index
                open_depths[element.name].pop()

    for index, (tag, slash) in enumerate(zip(tags, slashes)):
        name = (tag or "").lower()
        if name.startswith("/"):
            close_element(name[1:], index)
        elif name and name not in _VOID_TAGS:
            for implied_tag in _IMPLIED_END_TAGS.get(name, ()):
                close_element(implied_tag, index)
            open_depths[name].append(len(stack))
            stack.append(Element(name, stack[-1], index, len(tags)))
            elements.append(stack[-1])
            if slash:
                close_element(name, index)
    return elements


def _split(page: str) -> tuple[list[str], tuple, tuple]:
    """Tokenize a page into text nodes, tags and self-closing slashes.

    Script and style content is prepended to the next text node, escaped so that entity decoding preserves it.
    """
    parts = _MARKUP.split(page)
    if any(scripts := parts[_RAW_TEXT::_SPLIT_STRIDE]):
        trailing = slice(_SPLIT_STRIDE, None, _SPLIT_STRIDE)
        parts[trailing] = [
            (script or "").replace("&", "&amp;") + text
            for script, text in zip(scripts, parts[trailing])
        ]
    return (
        parts[::_SPLIT_STRIDE],
        tuple(parts[_TAG::_SPLIT_STRIDE]),
        tuple(parts[_SLASH::_SPLIT_STRIDE]),
    )


def _unescape_html(text: str) -> str:
    try:
        return unescape(text.replace("&nbsp;", "\xa0"))
    except ValueError:
        return unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))


def _texts(parts: list[str], spans: Iterable[Span]) -> list[str]:
    """Return the concatenated text of each span, with HTML entities decoded."""
    texts = []
    for start, stop in spans:
        text = parts[start] if stop - start == 1 else "".join(parts[start:stop])
        texts.append(
            "".join(map(_unescape_html, parts[start:stop])) if "&" in text else text
        )
    return texts


def _make_page_parser(locate: Callable, extract: Callable) -> Callable[[bytes], object]:
    """Build a parser that maps a body to ``extract(texts, locate(elements))``, caching positions per template."""

    def locate_uncached(tags: tuple, slashes: tuple):
        return locate(_parse_elements(tags, slashes))

    locate_cached = lru_cache(_MAX_CACHED_TEMPLATES)(locate_uncached)

    @lru_cache(_MAX_CACHED_SKELETONS)
    def parse_skeleton(skeleton: str) -> tuple[bool, object]:
        if not _SIMPLE_TAGS.fullmatch(skeleton):
            return False, None
        return True, locate_cached(*_split(skeleton)[1:])

    def parse_page(body: bytes):
        page = body.decode(errors="replace")
        brackets = body.translate(None, _NON_BRACKET_BYTES)
        pair_count = len(brackets) // 2
        if pair_count <= _MAX_CACHED_TAGS and brackets == b"<>" * pair_count:
            tokens = page.replace(">", "<").split("<")
            skeleton = f"<{'><'.join(tokens[1::2])}>"
            is_simple, positions = (
                parse_skeleton(skeleton)
                if len(skeleton) <= _MAX_CACHED_CHARS
                else (False, None)
            )
            if is_simple:
                return extract(tokens[::2], positions)
        texts, tags, slashes = _split(page)
        return extract(
            texts,
            (locate_cached if len(tags) <= _MAX_CACHED_TAGS else locate_uncached)(
                tags, slashes
            ),
        )

    return parse_page


def _parse_pages(
    html: Column,
    kind: str,
    arrow_type: pa.DataType,
    locate: Callable,
    extract: Callable,
) -> Column:
    """Apply ``extract(parts, locate(elements))`` to each page in an Arrow UDF, treating a null body as empty."""

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse_page = _make_page_parser(locate, extract)
        empty_result = parse_page(b"")
        for batch in batches:
            bodies = batch.to_numpy(zero_copy_only=False)
            yield pa.array(
                [parse_page(body) if body else empty_result for body in bodies],
                arrow_type,
            )

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF more than once per row.
    return arrow_udf(parse_batches, kind).asNondeterministic()(html.cast("binary"))


def _row_spans(
    elements: list[Element], rows: Sequence[tuple[int, int, int]]
) -> list[Span] | None:
    cells_by_row = defaultdict(list)
    for cell in elements:
        row = cell.parent
        if cell.name == "td" and row.name == "tr" and row.parent.name == "table":
            cells_by_row[row.parent.number, row.number].append(cell)
    spans = [
        cell.span for table, row, n in rows for cell in cells_by_row[table, row][:n]
    ]
    return spans if len(spans) == sum(n for _, _, n in rows) else None


def row_cells(html: Column, rows: Sequence[tuple[int, int, int]]) -> Column:
    """Extract the untrimmed text of the first ``n`` cells of each ``(table, row, n)``, or null if any is missing.

    Tables are numbered among their siblings, at any depth. Rows and cells must be direct children.
    When several tables have the same number, their cells are concatenated in document order.
    """

    def extract(parts: list, spans: list[Span] | None) -> list[str] | None:
        return spans and _texts(parts, spans)

    return _parse_pages(
        html,
        "array<string>",
        pa.list_(pa.string()),
        lambda elements: _row_spans(elements, rows),
        extract,
    )


def _format_table_shape(elements: list[Element]) -> str:
    return "|".join(
        f"{table.number}:"
        + ",".join(str(len(row.children["td"])) for row in table.children["tr"])
        for table in elements
        if table.name == "table"
    )


def table_shapes(html: Column) -> Column:
    """Return each table's number among its siblings and its cell count per row, e.g. ``1:0,7|2:0,4``."""
    return _parse_pages(
        html, "string", pa.string(), _format_table_shape, lambda parts, shape: shape
    )


def _find_cells_with_headers(elements: list[Element]) -> list[tuple[Span, Span | None]]:
    """Pair each ``td`` with its column header, or with a ``th`` in the same row if there is no header row.

    Cells that contain two levels of nested cells are only used for page layout and are skipped, so that no
    text is read more than twice.
    """
    enclosing_cells: dict[Element | None, Element | None] = {}
    for element in elements:
        parent = element.parent
        enclosing_cells[element] = (
            parent if parent.name in ("td", "th") else enclosing_cells.get(parent)
        )
    cells = [element for element in elements if element.name in ("td", "th")]
    layout_cells = {enclosing_cells.get(enclosing_cells[cell]) for cell in cells}
    header_rows, cells_with_headers = {}, []
    for cell in cells:
        row = cell.parent
        if not row.children["td"]:
            header_rows[row.parent] = row
        elif cell.name == "td" and cell not in layout_cells:
            headers = header_rows.get(row.parent, row).children["th"]
            header = headers[cell.number - 1] if cell.number <= len(headers) else None
            cells_with_headers.append(
                (
                    cell.span,
                    header.span if header and header not in layout_cells else None,
                )
            )
    return cells_with_headers


def extract_all_cells(
    html: Column, rows: Sequence[tuple[int, int, int]] = ()
) -> Column:
    """Extract a page's ``shape``, its untrimmed cell ``texts`` in order and checksums of their ``headings``.

    The returned struct also includes ``row_cells``, computed in the same pass.
    """

    def locate(elements: list[Element]) -> tuple:
        """Return the table shape, the deduplicated spans to read and the indices mapping them to output fields."""
        cells = _find_cells_with_headers(elements)
        row_spans = _row_spans(elements, rows)
        spans = {cell: i for i, (cell, _) in enumerate(cells)}
        header_spans = {}
        row_cell_indices = row_spans and [
            spans.setdefault(span, len(spans)) for span in row_spans
        ]
        header_indices = [
            header_spans.setdefault(th, len(header_spans)) if th else None
            for _, th in cells
        ]
        return (
            _format_table_shape(elements),
            list(spans),
            row_cell_indices,
            list(header_spans),
            header_indices,
        )

    def extract(parts: list, positions: tuple) -> tuple:
        shape, spans, row_cell_indices, header_spans, header_indices = positions
        texts = _texts(parts, spans)
        checksums = [
            crc32(text.strip().lower().encode()) for text in _texts(parts, header_spans)
        ]
        headings = [None if i is None else checksums[i] for i in header_indices]
        return (
            shape,
            texts[: len(headings)],
            headings,
            row_cell_indices and [texts[i] for i in row_cell_indices],
        )

    return_type = "struct<shape: string, texts: array<string>, headings: array<bigint>, row_cells: array<string>>"
    texts_type = pa.list_(pa.string())
    arrow_type = pa.struct(
        {
            "shape": pa.string(),
            "texts": texts_type,
            "headings": pa.list_(pa.int64()),
            "row_cells": texts_type,
        }
    )
    return _parse_pages(html, return_type, arrow_type, locate, extract)
