"""Tests that layout relearning recovers known field values from pages rendered in changed layouts."""

from __future__ import annotations

from custody_ledger.capture import queries
from custody_ledger.capture.relearning import RECOVERED_RECORDS, relearn_layouts
from custody_ledger.loading import ingest
from custody_ledger.loading.queries import recovered_record_load
from custody_ledger.schemas import CELL_NAMES, RESPONSES, STORE_TABLES
from tests import brute_force
from tests.builders import RECORD_VALUES, page, build_page_tables, response
from tests.support import assert_rows_equal, collect_dicts, create_df, write_tables

REORDERED_CELLS = ("inmate_id", "dob", "name", "sex", "race", *CELL_NAMES[5:])

LAYOUTS = {
    "tbody": lambda **cells: page(**cells).replace("<table>", "<table><tbody>"),
    "wrapped": lambda **cells: "".join(
        f"<div>{table}</div>" for table in build_page_tables(**cells)
    ),
    "menu": lambda **cells: "<div><table><tr><td>Menu<tr><td>Home</table></div>"
    + page(**cells),
    "reordered": lambda **cells: "".join(build_page_tables(REORDERED_CELLS, **cells)),
}


def get_recovered_records(store, responses) -> dict[int, dict]:
    relearn_layouts(store, create_df(store.spark, RESPONSES, responses))
    return {row["poll_id"]: row for row in collect_dicts(store.read(RECOVERED_RECORDS))}


def values(row: dict) -> dict:
    return {name: row[name] for name in RECORD_VALUES}


def test_headers_locate_fields_for_booking_with_no_parsed_page(store):
    changed_responses = [
        response(
            10 + i, inmate_id=name, html=render(inmate_id=name, housing_location=name)
        )
        for i, (name, render) in enumerate(LAYOUTS.items())
    ]
    rows = get_recovered_records(
        store, [response(1), *changed_responses, changed_responses[0]]
    )
    assert [values(row) for _, row in sorted(rows.items())] == [
        {**RECORD_VALUES, "inmate_id": name, "housing_location": name}
        for name in LAYOUTS
    ]


def test_known_values_locate_fields_when_headers_change(store, sliced):
    def render_with_new_headers(**cells):
        return LAYOUTS["reordered"](**cells).replace("<th>", "<th>New ")

    responses = [
        response(1),
        *(response(poll_id, html=render_with_new_headers()) for poll_id in (2, 3)),
        response(4, html=render_with_new_headers(bail="7")),
    ]
    rows = get_recovered_records(store, responses)
    assert values(rows[2]) == RECORD_VALUES
    assert values(rows[4]) == {**RECORD_VALUES, "bail_amount": 7}


def test_missing_fields_are_not_imputed(store):
    bodies = [
        page(),
        "".join(build_page_tables()[:2]),
        page(dob="unknown"),
        "<p>Try again later.</p>",
        None,
    ]
    rows = get_recovered_records(
        store, [response(poll_id, html=body) for poll_id, body in enumerate(bodies)]
    )
    assert values(rows[1]) == {
        **RECORD_VALUES,
        "next_court_date": None,
        "courthouse_location": "",
    }
    assert {
        poll_id: (row["recovered"], row["fields_located"])
        for poll_id, row in rows.items()
    } == {
        1: (True, 12),
        2: (False, 14),
        3: (False, 0),
        4: (False, 0),
    }


def test_most_sample_pages_with_missing_cells_are_recovered_with_requested_id(
    spark, data_root
):
    rows = collect_dicts(
        queries.layout_relearning(spark, str(data_root / "sf0.01")).filter(
            "reason = 'cells'"
        )
    )
    recovered_rows = [row for row in rows if row["recovered"]]
    assert len(recovered_rows) > 0.7 * len(rows)
    assert sum(
        row["inmate_id"] == row["requested_id"] for row in recovered_rows
    ) > 0.95 * len(recovered_rows)


def test_loading_recovered_records_matches_loading_parseable_pages(
    spark, store, tmp_path
):
    def build_responses(render):
        rendered_responses = [
            response(1, "intake", html=render(weight="170")),
            response(3, html=render(housing_location="B")),
        ]
        return [
            *rendered_responses,
            response(2, "intake"),
            response(4),
            response(5, html=page(dob="")),
        ]

    responses = build_responses(LAYOUTS["tbody"])
    ingest.load_responses(store, create_df(spark, RESPONSES, responses))
    get_recovered_records(store, responses)
    ingest.load_recovered(store)
    for table, expected_rows in brute_force.load(build_responses(page)).items():
        assert_rows_equal(store.read(table), expected_rows)

    added_df = recovered_record_load(
        spark, write_tables(tmp_path / "data", {RESPONSES: responses})
    )
    housing_rows = [("inmate_housing", 3), ("inmate_housing", 4)]
    assert_rows_equal(
        added_df.drop("inmate_id"),
        [(table.name, 1) for table in STORE_TABLES] + housing_rows,
    )
