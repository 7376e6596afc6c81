"""Test cell extraction from well-formed and malformed HTML pages."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from custody_ledger.capture import queries
from custody_ledger.capture.checks import accepted_records, parse_responses
from custody_ledger.capture.pages import DEFAULT_LAYOUT, extract_cells
from custody_ledger.capture.profiles import page_layout_census
from custody_ledger.functions import markup
from custody_ledger.functions.markup import extract_all_cells
from custody_ledger.schemas import CELL_NAMES, POLL, RESPONSES
from tests import brute_force
from tests.builders import CELL_TEXTS, page, build_page_tables, record, response
from tests.support import assert_rows_equal, collect_dicts, create_df, read_rows

FIRST, SECOND, THIRD = TABLES = build_page_tables()
MENU_HTML = "<div><table><tr><td>Menu</td></tr><tr><td>Home</td></tr></table></div>"

EQUIVALENT_PAGES = {
    "upper-case tags": page().replace("td>", "TD>").replace("<table", "<TABLE"),
    "unclosed cells and rows": page()
    .replace("</td>", "")
    .replace("</th>", "")
    .replace("</tr>", ""),
    "unclosed inline tags": page().replace("<td>", "<td><font><b>"),
    "stray end tags": page().replace("<td>", "<td></div></span>"),
    "extra cells": page().replace("</td></tr>", "</td><td>extra</td></tr>"),
    "heading cells among the values": page().replace("<tr><td>", "<tr><th>*</th><td>"),
    "a fourth table": FIRST + SECOND + THIRD + FIRST,
    "a menu after the tables": page() + MENU_HTML,
    "a table around everything": f"<table><tr><td>{''.join(TABLES)}</td></tr></table>",
    "open paragraphs between the tables": "<p>Note".join(TABLES),
    "commented rows": page().replace(
        "<tr><td>", "<!-- <tr><td>old</td></tr> --><tr><td>"
    ),
    "a table in a script": f"<script>var t = '{MENU_HTML}';</SCRIPT>" + page(),
    "angle brackets in attributes": page().replace(
        "<td>", "<td title=\"a > b\" lang='<td>' class=a/>"
    ),
    "captions": page().replace("<table>", "<table><caption>Details"),
    "no end": page().partition("Main Street")[0] + "Main Street</t",
}
INCOMPLETE_PAGES = {
    "no body": None,
    "an empty body": "",
    "a notice": "<html><body><p>Try again later.</p></body></html>",
    "no third table": FIRST + SECOND,
    "six identity cells": page().replace("<td>180</td>", ""),
    "rows in a tbody": page().replace("<table>", "<table><tbody>"),
    "a wrapper per table": "".join(f"<div>{table}</div>" for table in TABLES),
}


def extract_page_cells(spark, bodies, **options) -> list[dict]:
    responses_df = create_df(
        spark,
        RESPONSES,
        [response(poll_id, html=body) for poll_id, body in enumerate(bodies)],
    )
    return collect_dicts(
        extract_cells(responses_df, **options).orderBy("poll_id").drop("poll_id")
    )


def test_parses_page_into_typed_record(spark):
    parsed_df = parse_responses(create_df(spark, RESPONSES, [response(1)]))
    assert collect_dicts(accepted_records(parsed_df)) == [record(1)]


def test_equivalent_markup_yields_same_cells(spark):
    actual = dict(
        zip(EQUIVALENT_PAGES, extract_page_cells(spark, EQUIVALENT_PAGES.values()))
    )
    assert actual == dict.fromkeys(EQUIVALENT_PAGES, {"complete": True, **CELL_TEXTS})


def test_incomplete_page_yields_all_null_cells(spark):
    actual = dict(
        zip(INCOMPLETE_PAGES, extract_page_cells(spark, INCOMPLETE_PAGES.values()))
    )
    assert actual == dict.fromkeys(
        INCOMPLETE_PAGES, {"complete": False, **dict.fromkeys(CELL_NAMES)}
    )


def test_cell_value_includes_all_nested_text(spark):
    cases = {
        "A<br>B<br/>C": "ABC",
        "<b>A</b>,<!-- no --> B": "A, B",
        "&nbsp;&Ntilde;&#39;&#x2013;&amp;nbsp;&lt;b&gt;\u2003": "Ñ'–&nbsp;<b>",
        "&am<i>p;": "&amp;",
        "1 < 2 & 3": "1 < 2 & 3",
        "A\r\n  B": "A\r\n  B",
        "A<table><tr><td>B</td></tr></table>C": "ABC",
        "A<script>&lt;</td></script>B": "A&lt;</td>B",
    }
    assert [
        row["name"]
        for row in extract_page_cells(spark, [page(name=cell) for cell in cases])
    ] == list(cases.values())


def test_cells_of_tables_with_same_index_are_in_document_order(spark):
    (row,) = extract_page_cells(spark, [MENU_HTML + page()])
    assert (row["inmate_id"], row["name"], row["bail"]) == (
        "Home",
        CELL_TEXTS["inmate_id"],
        CELL_TEXTS["bail"],
    )


def test_cell_positions_are_configurable(spark):
    custom_layout = {
        **DEFAULT_LAYOUT,
        "race": (1, 2, 5),
        "sex": (1, 2, 4),
        "charges": (4, 2, 2),
    }
    (row,) = extract_page_cells(
        spark, [FIRST + SECOND + THIRD + FIRST], layout=custom_layout
    )
    assert (row["race"], row["sex"], row["charges"]) == ("X", "R", CELL_TEXTS["name"])
    with pytest.raises(ValueError, match="a layout gives"):
        extract_page_cells(spark, [page()], layout={"name": (1, 2, 2)})


def test_pathological_markup_does_not_crash_or_hang_job(spark):
    # Synthetic markup that would crash or hang a recursive or backtracking parser.
    size = 60_000
    suffixes = [
        "<div>" * size + "</span>" * size,
        "<table><tr><td>x" * size,
        "<a b='" * size,
        '<a b="' + "<a " * size,
        "<!--" * size,
        "<script " * size,
        "<" * size,
    ]
    bodies = [
        *(page() + suffix for suffix in suffixes),
        page(name=f"A&#{'9' * size};B"),
    ]
    names = [row["name"] for row in extract_page_cells(spark, bodies)]
    assert names == [CELL_TEXTS["name"]] * len(suffixes) + ["A\ufffdB"]
    responses_df = create_df(
        spark,
        RESPONSES,
        [response(poll_id, html=body) for poll_id, body in enumerate(bodies)],
    )
    assert page_layout_census(responses_df).agg(F.sum("pages")).first()[0] == len(
        bodies
    )
    assert (
        responses_df.select(F.size(extract_all_cells(col("html")).texts).alias("cells"))
        .filter("cells < 14")
        .isEmpty()
    )


def test_pages_with_same_template_are_tokenized_once(monkeypatch):
    monkeypatch.setattr(markup, "_split", split_spy := Mock(wraps=markup._split))
    parse_page = markup._make_page_parser(
        lambda elements: markup._row_spans(elements, [(1, 2, 2)]), markup._texts
    )
    names = [f"NAME {k}" for k in range(50)]
    assert [parse_page(page(name=name).encode())[1] for name in names] == names
    assert split_spy.call_count == 1


def test_splitting_on_angle_brackets_matches_full_tokenization():
    # Synthetic markup in which an angle bracket does not always open or close a tag.
    fragments = """<td>|</td>|<TR>|<td/>|<td a="1">|<td a=">|<td a='>|</td a=">|<td a = b/>|<td/a=">|<a=">|<!-->|<!--->
        |<!---->|<!-- a>|<b -->|<!a>|<?a>|</>|<>|< a>|<1>|<script>|</script>|<STYLE a>|<script/>|"|'|&amp;|é|<|>"""

    def get_element_spans(elements):
        return [(element.name, element.span) for element in elements]

    rng = Random(1)
    parse_page = markup._make_page_parser(get_element_spans, lambda *args: args)
    for _ in range(30_000):
        body = "".join(rng.choices(fragments.split("|"), k=rng.randint(0, 7)))
        texts, tags, slashes = markup._split(body)
        assert parse_page(body.encode()) == (
            texts,
            get_element_spans(markup._parse_elements(tags, slashes)),
        ), body


def test_invalid_utf8_bytes_are_replaced(spark):
    responses_df = create_df(spark, RESPONSES, [response(1, html=page(name="A~B"))])
    corrupted_df = responses_df.withColumn(
        "html", expr("replace(html, '~', CAST(X'FF' AS string))")
    )
    assert extract_cells(corrupted_df).first()["name"] == "A\ufffdB"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def capture(request, data_root, awkward):
    """Return a data folder and its deduplicated, sorted responses."""
    folder = awkward if request.param == "awkward" else str(data_root / "sf0.01")
    return folder, brute_force.deduplicate_and_sort(read_rows(folder, RESPONSES))


def test_cells_match_brute_force(spark, capture):
    folder, responses = capture
    parsed_pages = (
        (row["poll_id"], brute_force.parse_cells(row["html"]))
        for row in filter(brute_force.is_present, responses)
    )
    expected = [
        (poll_id, bool(cells), *(cells or dict.fromkeys(CELL_NAMES)).values())
        for poll_id, cells in parsed_pages
    ]
    assert_rows_equal(queries.extract_cells(spark, folder), expected)


def test_layout_census_matches_brute_force(spark, capture):
    folder, responses = capture
    timestamps_by_layout = defaultdict(list)
    for row in filter(brute_force.is_present, responses):
        timestamps_by_layout[brute_force.get_layout_signature(row["html"])].append(
            row["checked"]
        )
    assert {"", "1:0,7|2:0,4,0,1|3:0,2"} < set(timestamps_by_layout)
    expected = [
        (layout, len(timestamps), min(timestamps), max(timestamps))
        for layout, timestamps in timestamps_by_layout.items()
    ]
    assert_rows_equal(queries.page_layout_census(spark, folder), expected)


def test_poll_log_matches_brute_force(spark, capture):
    folder, responses = capture
    assert_rows_equal(
        queries.poll_log(spark, folder), brute_force.load(responses)[POLL]
    )


def test_rejected_pages_match_brute_force(spark, capture, sliced):
    folder, responses = capture
    expected, next_valid_poll_ids = [], {}
    for row in reversed(responses):
        if row["origin"] in ("intake", "recheck") and row["http_status"] != 500:
            record_or_reason = (
                brute_force.parse_record(row) if brute_force.is_present(row) else "http"
            )
            if isinstance(record_or_reason, str):
                recovery_poll_id = next_valid_poll_ids.get(row["inmate_id"])
                expected.append(
                    (
                        row["poll_id"],
                        row["inmate_id"],
                        row["origin"],
                        record_or_reason,
                        recovery_poll_id,
                    )
                )
            else:
                next_valid_poll_ids[row["inmate_id"]] = row["poll_id"]
    assert_rows_equal(queries.rejected_pages(spark, folder), expected)
