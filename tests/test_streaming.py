"""Tests that streaming jobs match their batch counterparts, including after crashes around a commit."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from custody_ledger.catalog import load_sql_queries
from custody_ledger.loading.creation import create_store
from custody_ledger.schemas import (
    BOND,
    BOOKING_RECORDS,
    HISTORY_TABLES,
    INMATE,
    POLL,
    RESPONSES,
    SCAN_CURSOR,
)
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import open_tables
from custody_ledger.streaming import health, loads, monitors, queries, replay
from custody_ledger.streaming.sink import drain
from tests import brute_force
from tests.builders import START_TIME, record, response
from tests.support import (
    to_arrow_table,
    assert_rows_equal,
    to_sorted_tuples,
    read_rows,
    run_sql,
)


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes rows to a new file in a table's source directory and returns that directory."""

    def write_source_file(table, rows=()) -> str:
        source_dir = tmp_path / table.name
        source_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                to_arrow_table(table, rows),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        return str(source_dir)

    return write_source_file


def run_stream_and_read(writer, store: Store, table):
    drain(writer)
    store.refresh()
    return store.read(table)


def test_streaming_ingest_matches_batch_load(spark, awkward):
    loaded = brute_force.load(read_rows(awkward, RESPONSES))
    registered = {row[0]: row[-1] for row in loaded[INMATE]}
    row_sets = [
        loaded[POLL],
        [row for row in loaded[POLL] if row[2] == 500],
        *(loaded[table] for table in HISTORY_TABLES),
    ]
    counters = [Counter(row[1] for row in rows) for rows in row_sets]
    last_change = {
        inmate_id: poll_id
        for poll_id, inmate_id in sorted(
            row[:2] for table in HISTORY_TABLES for row in loaded[table]
        )
    }
    expected = [
        (
            inmate_id,
            registered.get(inmate_id),
            *(counter[inmate_id] for counter in counters),
            last_change.get(inmate_id),
        )
        for inmate_id in set(registered).union(*counters)
    ]
    assert_rows_equal(queries.stream_ingest(spark, awkward), expected)


STREAM_CASES = [
    ("stream_changes", loads.change_stream, [BOOKING_RECORDS], loads.CHANGE_FEED),
    ("stream_cursor", loads.cursor_stream, [RESPONSES], loads.SCAN_PASSES),
    (
        "stream_new_bookings",
        loads.new_booking_stream,
        [BOOKING_RECORDS],
        loads.ANNOUNCEMENTS,
    ),
]


@pytest.fixture
def stops(spark, store, awkward, monkeypatch):
    """Initialize the scan cursor, then inject a crash just before the second commit and just after its retry.

    Return the list of pending crash points, which is empty once all of them have been reached.
    """
    create_store(store, open_tables(spark, awkward), [SCAN_CURSOR])
    original_commit = Store.commit
    crash_points = [None, "before", "after"]

    def flaky_commit(self, **writes):
        crash_point = crash_points.pop(0) if crash_points else None
        if crash_point != "before":
            original_commit(self, **writes)
        if crash_point:
            raise InterruptedError("power cut")

    monkeypatch.setattr(Store, "commit", flaky_commit)
    return crash_points


def drain_until_done(writer):
    try:
        drain(writer)
    except StreamingQueryException as error:
        assert "power cut" in str(error)
        drain_until_done(writer)


@pytest.mark.parametrize(("name", "job", "sources", "result"), STREAM_CASES)
def test_backlog_is_processed_batch_by_batch_across_restarts(
    spark, store, awkward, arrive, stops, tmp_path, name, job, sources, result
):
    if job is loads.new_booking_stream:
        job = partial(job, inmate=open_tables(spark, awkward).read(INMATE))
    backlog_dir = arrive(*sources, read_rows(awkward, *sources))
    drain_until_done(job(spark, backlog_dir, store.root, str(tmp_path / "checkpoint")))
    store.refresh()
    assert not stops
    assert_rows_equal(store.read(result), run_sql(awkward, load_sql_queries()[name]))


def test_later_batch_does_not_fill_scan_gap_in_earlier_batch(
    spark, store, arrive, tmp_path
):
    probes = [
        response(1, "intake", inmate_id="2024-0309030"),
        response(2, "intake", inmate_id="2024-0309015", batch_no=2),
    ]
    writer = loads.cursor_stream(
        spark, arrive(RESPONSES, probes), store.root, str(tmp_path / "checkpoint")
    )
    passes_df = run_stream_and_read(writer, store, loads.SCAN_PASSES).select(
        "batch_no", "from_seq", "to_seq"
    )
    assert to_sorted_tuples(passes_df) == [(1, 0, 0), (2, 0, 15)]


@pytest.mark.parametrize(
    "query", [queries.stream_cursor, queries.stream_capture_health]
)
def test_replay_input_excludes_unused_html_column(spark, awkward, monkeypatch, query):
    replayed_columns = []
    monkeypatch.setattr(
        queries, "replay", lambda job, df, **_: replayed_columns.extend(df.columns)
    )
    query(spark, awkward)
    assert "poll_id" in replayed_columns and "html" not in replayed_columns


@pytest.mark.parametrize(
    ("name", "job", "sources", "result"),
    [
        *STREAM_CASES,
        ("stream_active", monitors.active_stream, [POLL], monitors.ACTIVE_SET),
        (
            "stream_priority",
            monitors.priority_stream,
            [POLL, BOND],
            monitors.PRIORITY_SET,
        ),
        (
            "stream_capture_health",
            health.capture_health_stream,
            [RESPONSES],
            health.CAPTURE_HEALTH,
        ),
    ],
)
def test_crash_before_or_after_commit_does_not_change_result(
    spark, store, awkward, stops, monkeypatch, name, job, sources, result
):
    tables = open_tables(spark, awkward)
    monkeypatch.setattr(replay, "drain", drain_until_done)
    if job is loads.new_booking_stream:
        job = partial(job, inmate=tables.read(INMATE))
    batch_expr = (
        replay.SHUFFLED_BATCH_EXPR if POLL in sources else replay.IN_ORDER_BATCH_EXPR
    )
    replay.replay(job, *map(tables.read, sources), delivery=batch_expr, store=store)
    assert not stops
    assert_rows_equal(store.read(result), run_sql(awkward, load_sql_queries()[name]))


def test_late_records_are_quarantined_and_state_never_expires(
    spark, store, arrive, tmp_path
):
    writer = loads.change_stream(
        spark, arrive(BOOKING_RECORDS), store.root, str(tmp_path / "checkpoint")
    )
    arrive(BOOKING_RECORDS, [record(3), record(1)])
    drain(writer)
    arrive(
        BOOKING_RECORDS, [record(2, housing_location="B"), record(3), record(1_000_000)]
    )
    assert set(
        to_sorted_tuples(
            run_stream_and_read(writer, store, loads.CHANGE_FEED).select("poll_id")
        )
    ) == {(1,)}
    assert to_sorted_tuples(store.read(loads.LATE_RECORDS).select("poll_id")) == [(2,)]


def test_priority_expires_when_other_bookings_advance_event_time(
    spark, store, arrive, tmp_path
):
    bond_dir = arrive(BOND, [(1, "a", None, "*NO BOND*")])
    writer = monitors.priority_stream(
        spark, arrive(POLL), bond_dir, store.root, str(tmp_path / "checkpoint")
    )
    states = []
    for polls in (
        [],
        [(1, "a", 200, START_TIME)],
        [(2, "b", 200, START_TIME + timedelta(days=1))],
        [(0, "a", 500, START_TIME)],
    ):
        arrive(POLL, polls)
        states.append(
            to_sorted_tuples(
                run_stream_and_read(writer, store, monitors.PRIORITY_SET).select(
                    "state"
                )
            )
        )
    assert states == [[], [("priority",)], [("expired",)], [("gone",)]]


def test_redelivered_response_is_deduplicated(spark, store, arrive, tmp_path):
    writer = health.capture_health_stream(
        spark, arrive(RESPONSES), store.root, str(tmp_path / "checkpoint")
    )
    arrive(RESPONSES, [response(1), response(10_000)])
    drain(writer)
    arrive(RESPONSES, [response(1), response(2, http_status=None)])
    windows_df = run_stream_and_read(writer, store, health.CAPTURE_HEALTH).select(
        "requests", "failures"
    )
    assert to_sorted_tuples(windows_df) == [(1, 0)] * 4 + [(2, 1)] * 4


def test_long_running_stream_compacts_upserts(
    spark, store, arrive, tmp_path, monkeypatch
):
    monkeypatch.setattr("custody_ledger.streaming.sink.MAX_PATCHES", 1)
    writer = monitors.active_stream(
        spark, arrive(POLL), store.root, str(tmp_path / "checkpoint")
    )
    for poll in (
        (1, "a", 200, START_TIME),
        (2, "b", 200, START_TIME),
        (3, "a", 500, START_TIME),
    ):
        arrive(POLL, [poll])
        drain(writer)
    store.refresh()
    compacted_df = spark.read.parquet(*store.folders(monitors.ACTIVE_SET.name))
    assert to_sorted_tuples(compacted_df.select("inmate_id", "active", "checks")) == [
        ("a", False, 2),
        ("b", True, 1),
    ]
