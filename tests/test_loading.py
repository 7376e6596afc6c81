"""Test the load jobs against a brute-force reference, including reruns, interruptions and late-arriving batches."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import cache
from pathlib import Path
from unittest.mock import Mock

import pytest

from custody_ledger.capture.pages import DEFAULT_LAYOUT, EXTRA_CELL_LAYOUT
from custody_ledger.catalog import load_sql_queries
from custody_ledger.loading import (
    creation,
    current_state,
    cycle,
    ingest,
    landing,
    queries,
    records,
)
from custody_ledger.plans.sweep import WORKLIST
from custody_ledger.schemas import (
    BOND,
    BOOKING_RECORDS,
    CELL_NAMES,
    HOUSING,
    INMATE,
    POLL,
    RESPONSES,
    STORE_TABLES,
)
from custody_ledger.sources.files import Folder
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import open_tables
from tests import brute_force
from tests.builders import (
    BOOKING_ID,
    CELL_TEXTS,
    START_TIME,
    page,
    build_page_tables,
    record,
    response,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    to_sorted_tuples,
    read_rows,
    run_sql,
    utc,
    write_tables,
)


def read_sorted_tables(store: Store, tables=STORE_TABLES) -> dict[str, list[tuple]]:
    return {table.name: to_sorted_tuples(store.read(table)) for table in tables}


def get_sorted_rows_by_table(rows_by_table: dict) -> dict[str, list[tuple]]:
    return {table.name: to_sorted_tuples(rows) for table, rows in rows_by_table.items()}


@cache
def given_and_added(folder: str, origins=("intake", "recheck")) -> tuple[dict, dict]:
    existing = {
        table: to_sorted_tuples(read_rows(folder, table)) for table in STORE_TABLES
    }
    return existing, brute_force.load(
        [row for row in read_rows(folder, RESPONSES) if row["origin"] in origins],
        existing,
    )


def summarize_history_by_poll(added: dict) -> dict[int, tuple]:
    """Map each poll ID to the inmate ID and comma-separated labels of the history rows it added."""
    summary = {}
    for table, label in brute_force.HISTORY_LABELS.items():
        for poll_id, inmate_id, *_ in added[table]:
            summary[poll_id] = inmate_id, (
                f"{summary[poll_id][1]},{label}" if poll_id in summary else label
            )
    return summary


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward) -> str:
    return awkward if request.param == "awkward" else str(data_root / "sf0.001")


def test_intake_load(spark, folder):
    existing, added = given_and_added(folder, ("intake",))
    bookings = {row[0]: (row[1], row[6]) for row in existing[INMATE] + added[INMATE]}
    unregistered_ids = {row[0] for row in added[INMATE]}
    history_by_poll = summarize_history_by_poll(added)
    expected = []
    for poll_id, inmate_id, _, checked in added[POLL]:
        histories = history_by_poll.get(poll_id, (None, ""))[1]
        expected.append(
            (
                poll_id,
                inmate_id,
                checked,
                inmate_id in unregistered_ids,
                *bookings[inmate_id],
                histories,
            )
        )
        unregistered_ids.discard(inmate_id)
    assert_rows_equal(queries.intake_load(spark, folder), expected)


def test_recheck_load(spark, folder):
    _, added = given_and_added(folder, ("recheck",))
    history_by_poll = summarize_history_by_poll(added)
    assert_rows_equal(
        queries.recheck_load(spark, folder),
        [(*row, *history_by_poll.get(row[0], (None, ""))) for row in added[POLL]],
    )


def test_rebuild_from_archive(spark, folder):
    added = brute_force.load(read_rows(folder, RESPONSES))
    expected = [
        (label, *row[:2])
        for table, label in brute_force.HISTORY_LABELS.items()
        for row in added[table]
    ]
    assert_rows_equal(
        queries.rebuild_from_archive(spark, folder).select(
            "history", "poll_id", "inmate_id"
        ),
        expected,
    )


def test_incremental_ingest(spark, data_root):
    folder = str(data_root / "sf0.001")
    _, added = given_and_added(folder)
    first_intake_poll_ids = {
        row[1]: row[0]
        for row in reversed(given_and_added(folder, ("intake",))[1][POLL])
    }
    expected = [
        (table.name, *row[:2]) for table in STORE_TABLES[1:] for row in added[table]
    ]
    expected += [
        (INMATE.name, first_intake_poll_ids[row[0]], row[0]) for row in added[INMATE]
    ]
    assert_rows_equal(queries.incremental_ingest(spark, folder), expected)


def test_load_and_plan_cycle(spark, folder, tmp_path):
    existing, added = given_and_added(folder)
    loaded_folder = write_tables(
        tmp_path, {table: existing[table] + added[table] for table in (POLL, BOND)}
    )
    worklist = to_sorted_tuples(
        run_sql(loaded_folder, load_sql_queries()["recheck_worklist"])
    )
    tier_and_slot_by_id = {
        inmate_id: (tier, slot) for slot, inmate_id, tier in reversed(worklist)
    }
    prior_status = {row[1]: "active" for row in existing[POLL]} | {
        row[1]: "gone" for row in existing[POLL] if row[2] != 200
    }
    poll_counts = Counter(row[1] for row in added[POLL])
    expected = []
    for inmate_id in {*prior_status, *poll_counts}:
        tier, slot = tier_and_slot_by_id.get(inmate_id, ("gone", None))
        expected.append(
            (
                inmate_id,
                prior_status.get(inmate_id, "new"),
                tier,
                poll_counts[inmate_id],
                slot,
            )
        )
    assert_rows_equal(queries.load_and_plan_cycle(spark, folder), expected)


def test_routes_each_response_type_to_expected_tables(spark, store):
    def build_response(poll_id, origin, status=200, **cells):
        return response(
            poll_id,
            origin,
            status,
            inmate_id="asked",
            html=page(inmate_id=f"shown {poll_id}", **cells),
        )

    responses = [
        *(
            build_response(1, "intake"),
            build_response(2, "intake", dob=""),
            build_response(3, "intake", weight="UNK"),
            build_response(4, "intake", 500),
        ),
        *(
            build_response(5, "recheck", weight="UNK"),
            build_response(6, "recheck", bail="$5"),
            build_response(7, "recheck", 500),
        ),
        *(
            build_response(8, "recheck", 404),
            build_response(9, "recheck", None),
            build_response(10, "manual"),
        ),
    ]
    ingest.load_responses(store, create_df(spark, RESPONSES, responses))
    expected_polls = [
        (1, "shown 1", 200),
        (5, "asked", 200),
        (6, "asked", 200),
        (7, "asked", 500),
    ]
    assert to_sorted_tuples(store.read(POLL).drop("checked")) == expected_polls
    assert to_sorted_tuples(store.read(INMATE).select("inmate_id")) == [("shown 1",)]
    assert to_sorted_tuples(store.read(HOUSING).drop("location")) == [
        (1, "shown 1"),
        (5, "shown 5"),
    ]
    reasons = {2: "dob", 3: "weight", 6: "bail", 8: "http", 9: "http", 10: "origin"}
    expected_quarantine = [
        (poll_id, responses[poll_id - 1]["html"], reason)
        for poll_id, reason in reasons.items()
    ]
    assert (
        to_sorted_tuples(
            store.read(ingest.QUARANTINE).select("poll_id", "html", "reason")
        )
        == expected_quarantine
    )


def test_out_of_order_batches_match_single_load_after_each_batch(
    spark, store, awkward, sliced
):
    tables = open_tables(spark, awkward)
    creation.create_store(store, tables)
    existing = {table: to_sorted_tuples(store.read(table)) for table in STORE_TABLES}
    loaded_responses = []
    for batch_no in (3, 1, 4, 2):
        ingest.load_delivery(store, tables.read(RESPONSES), batch_no)
        loaded_responses += [
            row for row in read_rows(awkward, RESPONSES) if row["batch_no"] == batch_no
        ]
        added = brute_force.load(loaded_responses, existing)
        assert read_sorted_tables(store) == get_sorted_rows_by_table(
            {table: existing[table] + added[table] for table in STORE_TABLES}
        )
    assert not store.read(ingest.QUARANTINE).filter("reason = 'stale'").isEmpty()


def test_batch_load_prunes_unrelated_booking_month_partitions(spark, store, tmp_path):
    other_ids = [
        f"2019-0{month}01{serial:03d}" for month in (1, 2) for serial in range(50)
    ] + ["", "malformed"]
    existing = {
        INMATE: [(inmate_id,) for inmate_id in other_ids],
        HOUSING: [
            (-index, inmate_id, "U01-A-1")
            for index, inmate_id in enumerate([BOOKING_ID, *other_ids])
        ],
    }
    creation.create_store(
        store, open_tables(spark, write_tables(tmp_path / "in", existing))
    )
    current_state.init_current_state(store, store)
    ingest.load_responses(store, create_df(spark, RESPONSES, []))

    # Corrupt the files in the other months' partitions so that any job that reads one fails.
    unrelated_files = [
        file
        for file in Path(store.root).glob("**/booking_month=*/*.parquet")
        if "2024-03" not in str(file)
    ]
    assert {file.parent.name.partition("=")[2] for file in unrelated_files} == {
        "2019-01",
        "2019-02",
        "other",
    }
    for file in unrelated_files:
        file.write_text("not Parquet")
    batch_df = create_df(
        spark,
        RESPONSES,
        [response(1, "intake"), response(2, html=page(housing_location="B"))],
    )
    ingest.load_responses(store, batch_df)
    current_state.merge_deliveries(store, store.read(BOOKING_RECORDS))
    assert to_sorted_tuples(store.about(batch_df).read(HOUSING)) == [
        (0, BOOKING_ID, "U01-A-1"),
        (2, BOOKING_ID, "B"),
    ]
    assert to_sorted_tuples(
        store.about(batch_df).read(current_state.CURRENT_STATE).select("housing")
    ) == [("B",)]


def test_rechecks_do_not_write_to_inmate_table(spark, store):
    ingest.load_responses(store, create_df(spark, RESPONSES, [response(1, "intake")]))
    folders = store.folders(INMATE.name)
    ingest.load_responses(store, create_df(spark, RESPONSES, [response(2)]))
    assert store.folders(INMATE.name) == folders


def test_late_arriving_response_can_restore_superseded_history_row(spark, store):
    for poll_ids, locations, expected in (
        ((1, 4), "AB", [1, 4]),
        ((2,), "B", [1, 2]),
        ((3,), "C", [1, 2, 3, 4]),
    ):
        responses = [
            response(poll_id, html=page(housing_location=location))
            for poll_id, location in zip(poll_ids, locations)
        ]
        ingest.load_responses(store, create_df(spark, RESPONSES, responses))
        assert [row[0] for row in to_sorted_tuples(store.read(HOUSING))] == expected


def test_interrupted_batch_resumes_without_data_loss_or_duplicates(
    spark, store, monkeypatch
):
    rows = [
        response(2, "intake"),
        response(1, "intake", html=page(weight="170"), batch_no=2),
    ]
    responses_df = create_df(spark, RESPONSES, rows)
    ingest.load_delivery(store, responses_df, 1)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", raise_interrupted)
        ingest.load_deliveries(store, responses_df)
    restarted_store = Store(spark, store.root)
    assert read_sorted_tables(restarted_store) == get_sorted_rows_by_table(
        brute_force.load(rows[:1])
    )
    for _ in range(2):
        ingest.load_deliveries(restarted_store, responses_df)
    assert (
        read_sorted_tables(restarted_store)
        == get_sorted_rows_by_table(brute_force.load(rows))
        and restarted_store.version == 2
    )


def test_rerun_is_idempotent_and_rebuild_overwrites_store(spark, store, awkward):
    responses_df = open_tables(spark, awkward).read(RESPONSES)
    all_tables = (*STORE_TABLES, ingest.QUARANTINE, WORKLIST)
    cycle.load_and_plan(store, responses_df)
    first_snapshot = read_sorted_tables(store, all_tables)
    cycle.load_and_plan(store, responses_df)
    assert read_sorted_tables(store, all_tables) == first_snapshot

    ingest.rebuild_store(store, responses_df.filter("batch_no = 2"))
    second_batch = [
        row for row in read_rows(awkward, RESPONSES) if row["batch_no"] == 2
    ]
    assert read_sorted_tables(store) == get_sorted_rows_by_table(
        brute_force.load(second_batch)
    )


def test_quarantined_pages_are_backfilled_after_layout_fix(spark, store):
    reordered_html = "".join(
        build_page_tables(
            ("inmate_id", "dob", "name", *CELL_NAMES[3:]), housing_location="B"
        )
    )
    ingest.load_responses(
        store,
        create_df(
            spark,
            RESPONSES,
            [response(1), response(2, html=reordered_html), response(3)],
        ),
    )
    assert store.read(HOUSING).count() == 1
    ingest.reload_quarantine(
        store, {**DEFAULT_LAYOUT, "dob": (1, 2, 2), "name": (1, 2, 3)}
    )
    valid_responses = [
        response(1),
        response(2, html=page(housing_location="B")),
        response(3),
    ]
    assert read_sorted_tables(store) == get_sorted_rows_by_table(
        brute_force.load(valid_responses)
    )
    with pytest.raises(ValueError, match="loaded from responses"):
        records.append_histories(store, create_df(spark, BOOKING_RECORDS, [record(4)]))


def test_quarantine_reload_regroups_only_stored_rows_of_reloaded_polls(
    spark, store, monkeypatch
):
    extra_cell_html = page().replace("<td>", "<td>Photo</td><td>", 1)
    ingest.rebuild_store(
        store,
        create_df(
            spark,
            RESPONSES,
            [response(1, html=extra_cell_html), *map(response, range(2, 30))],
        ),
    )
    monkeypatch.setattr(
        ingest, "_flag_loaded", flag_spy := Mock(wraps=ingest._flag_loaded)
    )
    ingest.reload_quarantine(store, EXTRA_CELL_LAYOUT)
    regrouped = {
        table: to_sorted_tuples(df.select("poll_id"))
        for table, df in flag_spy.call_args.args[1].items()
    }
    assert regrouped == {POLL: [(1,)], BOOKING_RECORDS: [], ingest.QUARANTINE: [(1,)]}
    assert read_sorted_tables(store) == get_sorted_rows_by_table(
        brute_force.load([response(poll_id) for poll_id in range(1, 30)])
    )


def test_quarantine_reload_releases_recovered_pages_and_reports_changes(
    spark, store, tmp_path
):
    cells = {**CELL_TEXTS, "housing_location": "B"}
    charges = cells.pop("charges")
    single_row_html = (
        f"<table><tr><tr><td>{'<td>'.join(cells.values())}<tr><tr><td>{charges}</table>"
    )
    extra_cell_html = page().replace("<td>", "<td>Photo</td><td>", 1)
    bodies = [
        page(),
        single_row_html,
        page(housing_location="B"),
        extra_cell_html,
        "<table><tr><td",
    ]
    rows = [
        response(poll_id, "intake" if poll_id == 4 else "recheck", html=body)
        for poll_id, body in enumerate(bodies, 1)
    ]
    changes_df = queries.quarantine_reload(
        spark, write_tables(tmp_path / "in", {RESPONSES: rows})
    )
    assert to_sorted_tuples(
        changes_df.select("table_name", "poll_id", "action", "value", "recovered")
    ) == [
        ("inmate", 4, "insert", None, True),
        ("inmate_housing", 2, "insert", "B", True),
        ("inmate_housing", 3, "delete", "B", False),
        ("inmate_housing", 4, "insert", "U01-A-1", True),
        ("poll", 4, "insert", None, True),
    ]
    for _ in range(2):
        ingest.load_responses(store, create_df(spark, RESPONSES, rows[3:]))
        assert store.read(ingest.QUARANTINE).count() == 2 - store.read(INMATE).count()
        ingest.reload_quarantine(store, EXTRA_CELL_LAYOUT)
        assert to_sorted_tuples(
            store.read(ingest.QUARANTINE).select("poll_id", "html", "reason")
        ) == [(5, bodies[4], "cells")]
    assert read_sorted_tables(store) == get_sorted_rows_by_table(
        brute_force.load([response(4, "intake"), rows[4]])
    )


def test_create_store_preserves_existing_tables(spark, store, awkward):
    store.commit(
        append={POLL: create_df(spark, POLL, [(1, BOOKING_ID, 200, START_TIME)])}
    )
    for _ in range(2):
        creation.create_store(store, open_tables(spark, awkward))
    assert store.version == 2 and store.read(POLL).count() == 1
    assert_rows_equal(
        store.read(HOUSING), set(to_sorted_tuples(read_rows(awkward, HOUSING)))
    )


def test_create_store_deduplicates_rows_and_rejects_key_conflicts(
    spark, store, tmp_path
):
    poll_row = (1, BOOKING_ID, 200, START_TIME)
    conflicting_folder = write_tables(
        tmp_path / "clash", {POLL: [poll_row, (1, BOOKING_ID, 500, START_TIME)]}
    )
    with pytest.raises(creation.DuplicateKeyError, match="poll_id"):
        creation.create_store(store, open_tables(spark, conflicting_folder))
    assert store.version == 0
    creation.create_store(
        store,
        open_tables(
            spark, write_tables(tmp_path / "repeat", {POLL: [poll_row, poll_row]})
        ),
    )
    assert to_sorted_tuples(store.read(POLL)) == [poll_row]


def test_landing_deduplicates_and_classifies_responses(spark, store, tmp_path):
    rows = [
        response(1, checked=utc("2024-03-10 05:59:59")),
        response(2, "intake", 500, html=None, checked=utc("2024-03-11 05:00")),
        response(3, http_status=None),
        response(4, "Intake", inmate_id="", html=""),
        response(5, inmate_id="2024-0230001", html=""),
        response(6, http_status=304, html=None),
    ]
    folder = write_tables(tmp_path / "in", {RESPONSES: [*rows, rows[0], rows[5]]})
    day = date(2024, 3, 9)
    assert to_sorted_tuples(
        queries.land_responses(spark, folder).drop("inmate_id", "origin")
    ) == [
        (1, "present", day, None, 2),
        (2, "absent", date(2024, 3, 11), None, 1),
        (3, "error", day, None, 1),
        (4, "present", day, "origin", 1),
        (5, "present", day, "inmate_id", 1),
        (6, "present", day, "body", 2),
    ]
    for batch in (rows[::2], rows, rows):
        landing.land_responses(store, create_df(spark, RESPONSES, batch))
    assert_rows_equal(
        landing.landed_responses(store).select(*RESPONSES.columns),
        create_df(spark, RESPONSES, rows),
    )
    partitions = {path.name for path in Path(store.root).rglob("local_day=*")}
    assert partitions == {"local_day=2024-03-09", "local_day=2024-03-11"}


def test_landing_counts_duplicates_of_hot_key(spark, store, sliced):
    landing.land_responses(
        store, create_df(spark, RESPONSES, [response(2), *[response(1)] * 300])
    )
    assert to_sorted_tuples(
        landing.landed_responses(store).select("poll_id", "copies")
    ) == [(1, 300), (2, 1)]


def test_only_first_intake_registers_booking_and_replay_is_idempotent(spark, store):
    rows = [
        record(1, weight=170),
        record(2, origin="intake", weight=None),
        record(3, origin="intake", weight=190),
    ]
    for _ in range(2):
        records.register_bookings(store, create_df(spark, BOOKING_RECORDS, rows))
        records.append_histories(store, create_df(spark, BOOKING_RECORDS, rows))
    assert to_sorted_tuples(store.read(INMATE).select("weight", "_created_at")) == [
        (None, rows[1]["checked"])
    ]
    assert not any(read_sorted_tables(store.since(2)).values())


def test_current_state_resumes_and_merges_out_of_order_batches(spark, store, awkward):
    tables = open_tables(spark, awkward)
    for batch_filter in ("batch_no > 2", "true", "true"):
        resumed_store = Store(spark, store.root)
        current_state.init_current_state(resumed_store, tables)
        current_state.merge_deliveries(
            resumed_store, tables.read(BOOKING_RECORDS).filter(batch_filter)
        )
    state_df = resumed_store.read(current_state.CURRENT_STATE).select(
        *current_state.CURRENT_VALUES
    )
    assert_rows_equal(
        state_df, run_sql(awkward, load_sql_queries()["current_state_upsert"])
    )
    assert resumed_store.version == 5


def test_upsert_prefers_incoming_record_on_poll_id_tie(spark, tmp_path):
    tables = {
        HOUSING: [(5, BOOKING_ID, "Z")],
        BOOKING_RECORDS: [record(5), record(6, housing_location="")],
    }
    state_df = queries.current_state_upsert(spark, write_tables(tmp_path, tables))
    assert to_sorted_tuples(state_df.select("housing", "last_poll_id")) == [
        ("U01-A-1", 6)
    ]
