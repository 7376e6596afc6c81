"""Test the change detection rules of the five history tables against hand-computed cases."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from custody_ledger import schemas
from custody_ledger.history import export, queries, upkeep
from custody_ledger.history.changes import compute_new_entries
from custody_ledger.history.entries import COURT, HOUSING, read_history_entries
from custody_ledger.schemas import BOOKING_RECORDS, INMATE, POLL
from custody_ledger.sources.tables import open_tables
from tests.builders import BOOKING_ID, START_TIME, record
from tests.support import assert_rows_equal, create_df, to_sorted_tuples, write_tables

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
LOW = (Decimal(5000), None)
HIGH = (Decimal(7500), None)
ZERO = (Decimal(0), None)
DENIED = (None, "*NO BOND*")


def records(spark, columns: str, values: list, first: int = 1):
    rows = (
        dict(zip(columns.split(), value if isinstance(value, tuple) else [value]))
        for value in values
    )
    return create_df(
        spark,
        BOOKING_RECORDS,
        [record(poll_id, **row) for poll_id, row in enumerate(rows, first)],
    )


def kept(entries_df, history: str) -> list[int]:
    return [
        poll_id
        for (poll_id,) in to_sorted_tuples(
            entries_df.filter(f"history = '{history}'").select("poll_id")
        )
    ]


@pytest.mark.parametrize(
    ("history", "columns", "values", "expected"),
    [
        (
            "charges",
            "statute description",
            [("A", "a"), ("A", "b"), (None, None), ("B", "c"), ("A", "a")],
            [1, 4, 5],
        ),
        (
            "bond",
            "bail_amount bail_status",
            [LOW, LOW, DENIED, DENIED, LOW, ZERO, LOW, HIGH],
            [1, 3, 5, 8],
        ),
        (
            "housing",
            "housing_location",
            ["A", "A", "", "A", "B", "A", "a"],
            [1, 5, 6, 7],
        ),
        (
            "visitation",
            "visiting_information",
            ["Sun", "Call for Visit Info x", "Sun", "", "", "call for visit info"],
            [1, 4, 6],
        ),
        (
            "court",
            "next_court_date courthouse_location",
            [
                (MONDAY, "X"),
                (TUESDAY, "X"),
                (MONDAY, "X"),
                (None, "X"),
                (MONDAY, ""),
                (MONDAY, ""),
            ],
            [1, 2, 5],
        ),
    ],
)
def test_change_detection_for_each_history(spark, history, columns, values, expected):
    assert (
        kept(compute_new_entries(records(spark, columns, values)), history) == expected
    )


@pytest.mark.parametrize(
    ("first", "places", "expected"), [(6, "A", []), (6, "BA", [6, 7]), (4, "BBAC", [7])]
)
def test_change_detection_resumes_from_latest_stored_row(
    spark, first, places, expected
):
    stored_df = HOUSING.entries(
        create_df(spark, schemas.HOUSING, [(2, BOOKING_ID, "B"), (5, BOOKING_ID, "A")])
    )
    assert (
        kept(
            compute_new_entries(
                records(spark, "housing_location", list(places), first), stored_df
            ),
            "housing",
        )
        == expected
    )


def test_court_history_deduplicates_against_all_stored_rows_but_not_skipped_records(
    spark,
):
    stored_df = COURT.entries(
        create_df(
            spark,
            schemas.COURT,
            [(1, BOOKING_ID, MONDAY, "X"), (3, BOOKING_ID, MONDAY, "Y")],
        )
    )
    assert kept(
        compute_new_entries(
            records(spark, "courthouse_location", list("ZZXY"), first=3), stored_df
        ),
        "court",
    ) == [4]


@pytest.mark.parametrize(
    ("last_place", "expected"),
    [
        ("A", [(2, "insert", True), (3, "insert", False)]),
        ("B", [(2, "insert", True), (3, "delete", False)]),
    ],
)
def test_late_arriving_record_can_insert_or_delete_a_later_change(
    spark, last_place, expected
):
    on_time_records = [
        record(1, housing_location="A"),
        record(3, housing_location=last_place),
    ]
    records_df = create_df(
        spark,
        BOOKING_RECORDS,
        [*on_time_records, record(2, housing_location="B", batch_no=2)],
    )
    assert (
        to_sorted_tuples(
            upkeep.late_record_repair(records_df).select("poll_id", "action", "is_late")
        )
        == expected
    )


def test_compaction_is_idempotent(spark, store, awkward):
    upkeep.compact_histories(open_tables(spark, awkward), store)
    recompacted_df = upkeep.compact_entries(read_history_entries(store))
    assert_rows_equal(
        recompacted_df,
        [(*entry, 1) for entry in to_sorted_tuples(read_history_entries(store))],
    )


def test_roster_ignores_data_after_as_of_timestamp(spark, tmp_path):
    timestamps = [START_TIME + timedelta(hours=hour) for hour in range(3)]
    poll_rows = [
        (1, BOOKING_ID, 200, timestamps[0]),
        (2, BOOKING_ID, 200, timestamps[1]),
        (3, BOOKING_ID, 500, timestamps[2]),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            POLL: poll_rows,
            schemas.HOUSING: [(1, BOOKING_ID, "A"), (2, BOOKING_ID, "B")],
        },
    )
    rosters = [
        to_sorted_tuples(queries.roster_as_of(spark, data_dir, as_of).select("housing"))
        for as_of in timestamps
    ]
    assert rosters == [[("A",)], [("B",)], []]
    with pytest.raises(ValueError, match="time zone"):
        queries.roster_as_of(spark, data_dir, datetime(2024, 3, 9))


def test_long_timeline_exports_as_one_json_line_and_rerun_overwrites_output(
    spark, store, awkward, tmp_path
):
    housing_rows = [
        (poll_id, BOOKING_ID, f"U{poll_id % 2}") for poll_id in range(1, 60_001)
    ]
    poll_rows = [
        (0, BOOKING_ID, 200, START_TIME),
        (60_001, BOOKING_ID, 500, START_TIME),
    ]
    long_stay_dir = write_tables(
        tmp_path / "in",
        {INMATE: [(BOOKING_ID,)], POLL: poll_rows, schemas.HOUSING: housing_rows},
    )
    for tables in (open_tables(spark, awkward), open_tables(spark, long_stay_dir)):
        input_dfs = tables.read(INMATE), tables.read(POLL), read_history_entries(tables)
        export.export_timelines(store, *input_dfs)
    with pytest.raises(export.DocumentTooLarge, match=BOOKING_ID):
        export.export_timelines(store, *input_dfs, max_events=60_001)

    (output_dir,) = store.folders(export.TIMELINES.name)
    (document,) = (
        json.loads(line)
        for file in Path(output_dir).glob("*.json")
        for line in file.read_text().splitlines()
    )
    assert [event["poll_id"] for event in document["events"]] == list(range(60_002))
    assert document["events"][-2] == {
        "poll_id": 60_000,
        "kind": "housing",
        "value": "U0",
    }
    assert document["events"][-1]["kind"] == "departure"
