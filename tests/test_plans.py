"""Tests for recheck sweeps, discovery scans and adaptive schedules, using hand-computed cases."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from custody_ledger.history.entries import read_history_entries
from custody_ledger.history.presence import instant
from custody_ledger.plans import adaptive, discovery, queries, sweep
from custody_ledger.schemas import BOND, HOUSING, POLL, RESPONSES, SCAN_CURSOR
from custody_ledger.sources.tables import open_tables
from tests.builders import START_TIME, response
from tests.support import (
    collect_dicts,
    create_df,
    to_sorted_tuples,
    read_rows,
    write_tables,
)

PLAN_DATE = date(2024, 3, 9)
DENIED = (None, "*NO BOND*")
SET = (Decimal(5000), None)


def hours_ago(hours: float):
    return START_TIME - timedelta(hours=hours)


def build_probe_responses(
    spark, statuses: list[tuple[int, int | None]], *extra_rows: dict
):
    rows = (
        response(poll_id, "intake", status, inmate_id=f"2024-0309{seq:03d}")
        for poll_id, (seq, status) in enumerate(statuses)
    )
    return create_df(spark, RESPONSES, [*rows, *extra_rows])


def test_priority_tier_requires_continuous_presence_no_bond_and_age_under_one_day(
    spark,
):
    polls = [
        ("a", 200, 23),
        ("a", 200, 0),
        ("b", 200, 24),
        ("c", 200, 3),
        ("c", 500, 2),
        ("c", 200, 1),
    ]
    polls += [("d", 200, 3), ("e", 200, 3)]
    poll_df = create_df(
        spark,
        POLL,
        [
            (poll_id, inmate_id, status, hours_ago(age))
            for poll_id, (inmate_id, status, age) in enumerate(polls)
        ],
    )
    bonds = [("a", DENIED), ("b", DENIED), ("c", DENIED), ("d", SET), ("d", DENIED)]
    bond_df = create_df(
        spark,
        BOND,
        [
            (poll_id, inmate_id, *bond)
            for poll_id, (inmate_id, bond) in enumerate(bonds)
        ],
    )
    tiers = dict(to_sorted_tuples(sweep.assign_sweep_tiers(poll_df, bond_df)))
    assert tiers == {"a": "priority", "b": "routine", "d": "routine", "e": "routine"}


def test_worklist_ignores_polls_and_bonds_after_as_of_time(spark, tmp_path):
    polls = [
        (1, "a", 200, hours_ago(3)),
        (2, "a", 200, hours_ago(2)),
        (3, "a", 500, hours_ago(1)),
    ]
    data_dir = write_tables(
        tmp_path, {POLL: polls, BOND: [(1, "a", *DENIED), (2, "a", *SET)]}
    )
    worklists = [
        to_sorted_tuples(queries.recheck_worklist(spark, data_dir, hours_ago(age)))
        for age in (3, 2, 1)
    ]
    assert worklists == [[(0, "a", "priority")], [(0, "a", "routine")], []]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
@pytest.mark.parametrize(
    ("priority", "routine", "expected"),
    [
        ("ba", "zxy", "axbyaz"),
        ("abc", "x", "ax"),
        ("", "xy", "xy"),
        ("ab", "", "a"),
        ("", "", ""),
    ],
)
def test_worklist_interleaves_priority_and_routine_ids(
    spark, monkeypatch, priority, routine, expected, broadcast_limit
):
    monkeypatch.setattr(sweep, "MAX_BROADCAST_ROWS", broadcast_limit)
    tiers_df = create_df(
        spark,
        sweep.TIERS,
        [(inmate_id, "priority") for inmate_id in priority]
        + [(inmate_id, "routine") for inmate_id in routine],
    )
    assert to_sorted_tuples(sweep.worklist(tiers_df).drop("tier")) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("start", "hits", "failures", "expected"),
    [
        (0, [1, 2, 22, 43, 44], [], ["reached"] * 3 + ["past_gap"] * 2),
        (0, [20], [], ["reached"]),
        (0, [21], [], ["past_gap"]),
        (5, [3, 5, 25, 46], [4], ["behind", "behind", "reached", "past_gap"]),
        (0, [1, 2, 4], [2, 3], ["reached", "reached", "past_failure"]),
        (0, [30], [20], ["past_failure"]),
        (0, [30], [21], ["past_gap"]),
    ],
)
def test_scan_tolerates_nineteen_misses_but_stops_at_failure(
    spark, start, hits, failures, expected
):
    responses_df = build_probe_responses(
        spark,
        [(seq, 200) for seq in hits] + [(seq, None) for seq in failures] + [(10, 500)],
    )
    states_df = discovery.gap_bounded_scan(
        responses_df, create_df(spark, SCAN_CURSOR, [(PLAN_DATE, start)])
    )
    assert to_sorted_tuples(states_df.select("seq", "state")) == list(
        zip(hits, expected)
    )


def test_scan_resumes_from_saved_cursor(spark, store):
    responses_df = build_probe_responses(
        spark,
        [(1, 200), (5, 200), (999, 200)],
        response(9, "intake", inmate_id="2024-0309007A"),
    )
    scan_results = []
    for miss_limit in (3, 3, 4, 1000):
        discovery.run_discovery_scan(store, responses_df, miss_limit)
        scan_results += to_sorted_tuples(store.read(discovery.LAST_SCAN).drop("day"))
    assert scan_results == [
        (0, 1, 1, 2, "2024-0309002"),
        (1, 1, 0, 2, "2024-0309002"),
        (1, 5, 1, 1, "2024-0309006"),
        (5, 999, 1, 0, "2024-03091000"),
    ]
    assert to_sorted_tuples(store.read(SCAN_CURSOR)) == [(PLAN_DATE, 999)]
    assert to_sorted_tuples(
        store.read(discovery.MALFORMED_PROBES).select("inmate_id")
    ) == [("2024-0309007A",)]


def test_schedule_allocates_budget_to_active_bookings_by_change_rate(spark, tmp_path):
    bookings = ("restless", "settled", "gone")
    polls = [
        (3 * day + i, inmate_id, 200, hours_ago(2400 - 24 * day))
        for day in range(100)
        for i, inmate_id in enumerate(bookings)
    ]
    housing_rows = [
        (poll_id, inmate_id, f"U-{poll_id}")
        for poll_id, inmate_id, *_ in polls
        if inmate_id == "restless" or poll_id < 3
    ]
    polls += [(900, "gone", 500, START_TIME), (901, "new", 200, START_TIME)]
    schedule_df = queries.adaptive_recheck_schedule(
        spark, write_tables(tmp_path, {POLL: polls, HOUSING: housing_rows * 2})
    )
    rates = dict(to_sorted_tuples(schedule_df.select("inmate_id", "checks_per_minute")))
    assert set(rates) == {"restless", "settled", "new"}
    assert sum(rates.values()) == pytest.approx(adaptive.CHECKS_PER_MINUTE)
    assert rates["restless"] > 2 * rates["settled"] > 0


def test_schedule_detects_next_day_changes_sooner_than_uniform_sweep(spark, data_root):
    data_dir = data_root / "sf0.1"
    tables = open_tables(spark, str(data_dir))
    polls = read_rows(data_dir, POLL)
    cutoff = max(poll["checked"] for poll in polls) - timedelta(days=4)
    past_polls_df = tables.read(POLL).filter(col("checked") <= instant(cutoff))
    schedule_df = adaptive.adaptive_recheck_schedule(
        past_polls_df,
        read_history_entries(tables).join(past_polls_df, "poll_id", "semi"),
    )
    intervals = {
        row["inmate_id"]: row["interval_seconds"] for row in collect_dicts(schedule_df)
    }

    change_poll_ids = {
        poll_id
        for (poll_id,) in to_sorted_tuples(
            read_history_entries(tables).select("poll_id")
        )
    }
    next_day_polls = (
        poll for poll in polls if cutoff < poll["checked"] <= cutoff + timedelta(days=1)
    )
    changed_ids = [
        poll["inmate_id"]
        for poll in next_day_polls
        if poll["poll_id"] in change_poll_ids and poll["inmate_id"] in intervals
    ]
    assert len(changed_ids) > 100
    assert (
        fmean(intervals[inmate_id] for inmate_id in changed_ids)
        < 0.95 * 60 * len(intervals) / adaptive.CHECKS_PER_MINUTE
    )
