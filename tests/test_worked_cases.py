"""Edge-case tests that run each query on a small dataset and compare it with hand-calculated results.

All people, charges and locations are synthetic.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from custody_ledger.catalog import discover_queries
from custody_ledger.schemas import (
    BOND,
    BOOKING_RECORDS,
    CHARGES,
    COURT,
    HOUSING,
    INMATE,
    POLL,
    VISITATION,
)
from tests.builders import BOOKING_ID, START_TIME, record
from tests.support import assert_rows_equal, utc, write_tables

NO_BOND = "*NO BOND*"
LOW = Decimal(1000)
MID = Decimal(5000)
HIGH = Decimal(9000)
BIRTH_DATE = date(1990, 1, 2)


class Case(NamedTuple):
    query: str
    tables: dict
    expected: list[tuple]
    where: str = "true"


def at_minute(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def hour(hours: float) -> datetime:
    return at_minute(60 * hours)


def march_date(day: int) -> date:
    return date(2024, 3, day)


def local_noon(day: int) -> datetime:
    return utc(f"2024-03-{day:02d} 18:00")


def records(columns: str, *values) -> dict:
    """Build booking records numbered from 1, reversed and duplicated to simulate out-of-order redelivery."""
    rows = [
        record(i, **dict(zip(columns.split(), v if isinstance(v, tuple) else [v])))
        for i, v in enumerate(values, 1)
    ]
    return {BOOKING_RECORDS: rows[::-1] * 2}


def log(*rows: tuple) -> list[tuple]:
    return [(poll_id, *row) for poll_id, row in enumerate(rows, 1)]


def make_probe_row(
    day: int, seq: int, id_suffix: str, kind: str, run_length: int
) -> tuple:
    inmate_id = f"2024-030{day}{id_suffix}"
    return (
        march_date(day),
        seq,
        inmate_id,
        f"https://bookings.example/details?id={inmate_id}",
        kind,
        run_length,
    )


CHANGE_CASES = [
    Case(
        "charge_changes",
        records(
            "statute description",
            ("A", "a"),
            ("A", "b"),
            (None, None),
            ("A", "c"),
            ("a", None),
            ("A", "d"),
        ),
        [
            (1, BOOKING_ID, at_minute(1), "A", "a", None),
            (5, BOOKING_ID, at_minute(5), "a", None, "A"),
            (6, BOOKING_ID, at_minute(6), "A", "d", "a"),
        ],
    ),
    Case(
        "bond_changes",
        records(
            "bail_amount bail_status",
            (MID, None),
            (0, None),
            (None, ""),
            (MID, NO_BOND),
            (0, NO_BOND),
            (MID, None),
        ),
        [
            (1, BOOKING_ID, at_minute(1), MID, None, None, None),
            (5, BOOKING_ID, at_minute(5), None, NO_BOND, MID, None),
            (6, BOOKING_ID, at_minute(6), MID, None, None, NO_BOND),
        ],
    ),
    Case(
        "housing_changes",
        records("housing_location", "", "A", "", "A", "A ", "A"),
        [
            (2, BOOKING_ID, at_minute(2), "A", None, 2, 4),
            (5, BOOKING_ID, at_minute(5), "A ", "A", 1, 5),
            (6, BOOKING_ID, at_minute(6), "A", "A ", 1, 6),
        ],
    ),
    Case(
        "visitation_changes",
        records(
            "visiting_information",
            "Sun",
            "Call for Visit Info now",
            "Sun",
            "",
            " Call for Visit Info",
        ),
        [
            (1, BOOKING_ID, at_minute(1), "Sun", None),
            (4, BOOKING_ID, at_minute(4), "", "Sun"),
            (5, BOOKING_ID, at_minute(5), " Call for Visit Info", ""),
        ],
    ),
    Case(
        "court_dates",
        records(
            "next_court_date courthouse_location",
            (march_date(1), "X"),
            (march_date(1), ""),
            (None, "X"),
            (march_date(1), "X"),
        ),
        [
            (BOOKING_ID, march_date(1), "X", 1, at_minute(1), 4, 2),
            (BOOKING_ID, march_date(1), "", 2, at_minute(2), 2, 1),
        ],
    ),
    Case(
        "change_windows",
        records("housing_location", "", "A", "A", "", "B"),
        [
            ("inmate_housing", 2, BOOKING_ID, None, at_minute(2), None),
            ("inmate_housing", 5, BOOKING_ID, at_minute(3), at_minute(5), 120),
        ],
        where="table_name = 'inmate_housing'",
    ),
    Case(
        "change_windows",
        records(
            "next_court_date",
            march_date(20),
            march_date(21),
            march_date(20),
            None,
            march_date(22),
        ),
        [
            ("court_date", 1, BOOKING_ID, None, at_minute(1), None),
            ("court_date", 2, BOOKING_ID, at_minute(1), at_minute(2), 60),
            ("court_date", 5, BOOKING_ID, at_minute(3), at_minute(5), 120),
        ],
        where="table_name = 'court_date'",
    ),
    Case(
        "history_intervals",
        {
            POLL: log(("a", 200, hour(2)), ("other", 200, hour(1))),
            HOUSING: log(("a", "A"), ("a", "A"), ("a", "B")) * 2,
        },
        [
            ("inmate_housing", 1, "a", 1, "A", None, 2, hour(2), hour(1)),
            ("inmate_housing", 2, "a", 2, "A", None, 3, hour(1), None),
            ("inmate_housing", 3, "a", 3, "B", None, None, None, None),
        ],
    ),
    Case(
        "state_at_each_check",
        {
            POLL: [
                (1, "a", 200, START_TIME),
                (3, "a", 200, START_TIME),
                (4, "a", 500, START_TIME),
                (5, "a", 200, START_TIME),
            ],
            BOND: [(2, "a", MID, None), (5, "a", None, NO_BOND)],
            VISITATION: [(3, "a", ""), (4, "b", "Sun")],
        },
        [
            (1, "a", *[None] * 6),
            (3, "a", MID, None, None, None, None, ""),
            (5, "a", None, NO_BOND, None, None, None, ""),
        ],
    ),
    Case(
        "store_integrity_audit",
        {
            INMATE: [("a",)],
            POLL: log(("a", 200, START_TIME), ("b", 500, START_TIME)),
            BOND: [
                (1, "a", MID, None),
                (1, "a", MID, None),
                (2, "a", MID, None),
                (3, "a", None, None),
            ],
        },
        [
            ("poll", 2, "unregistered", "b"),
            *(
                ("inmate_bond", poll_id, finding, "a")
                for poll_id, finding in (
                    (1, "repeated"),
                    (2, "absent_check"),
                    (2, "other_id"),
                )
            ),
            *(
                ("inmate_bond", 3, finding, "a")
                for finding in ("no_check", "bond_shape")
            ),
        ],
    ),
    Case(
        "identity_drift",
        {
            INMATE: [
                (BOOKING_ID, "EXAMPLE, PERSON", None, "R", "X", 70, 150, march_date(9))
            ],
            **records("height weight", (70, 160), (72, 160), (71, 160), (72, None)),
        },
        [
            (BOOKING_ID, "date_of_birth", None, "1990-01-02", 1),
            (BOOKING_ID, "height", "70", "72", 2),
        ],
    ),
]

PLAN_CASES = [
    Case(
        "poll_bond_summary",
        {
            POLL: log(
                ("a", 200, hour(1)),
                ("a", 500, hour(0)),
                ("b", 200, START_TIME),
                ("no bond row", 200, START_TIME),
            ),
            BOND: log(
                ("a", None, NO_BOND),
                ("b", None, NO_BOND),
                ("b", MID, None),
                ("never checked", MID, None),
            )
            * 2,
        },
        [("a", 2, 1, START_TIME, False, True), ("b", 1, 2, START_TIME, True, False)],
    ),
    # DST makes 10 March 23 hours long, so a booking first polled at the start of that day still counts as new
    # at the end of it. 11 March has the usual 24 hours.
    Case(
        "priority_bookings",
        {
            POLL: log(
                ("short day", 200, utc("2024-03-10 06:00")),
                ("full day", 200, utc("2024-03-11 05:00")),
                ("bonded", 200, utc("2024-03-10 06:00")),
                ("other", 200, utc("2024-03-11 05:00")),
                ("short day", 500, utc("2024-03-12 05:00")),
            ),
            BOND: log(
                *(
                    (inmate_id, None, NO_BOND)
                    for inmate_id in ("short day", "full day", "bonded")
                ),
                ("bonded", MID, None),
            ),
        },
        [
            (utc("2024-03-10 06:00"), "short day", utc("2024-03-10 06:00")),
            (utc("2024-03-10 06:00"), "bonded", utc("2024-03-10 06:00")),
            (utc("2024-03-11 05:00"), "short day", utc("2024-03-10 06:00")),
            (utc("2024-03-11 05:00"), "full day", utc("2024-03-11 05:00")),
        ],
    ),
    Case(
        "priority_period_tradeoff",
        {
            POLL: log(
                ("a", 200, START_TIME),
                ("a", 200, hour(12)),
                ("b", 200, START_TIME),
                ("c", 200, START_TIME),
                ("b", 500, hour(3)),
            ),
            BOND: log(
                ("a", None, NO_BOND),
                ("a", MID, None),
                ("b", None, NO_BOND),
                ("c", MID, None),
            ),
        },
        [(6, 0, 1, 9.0), (12, 0, 1, 15.0), (18, 1, 0, 15.0)],
        where="period_hours <= 18",
    ),
    Case(
        "backfill_probe_list",
        {
            INMATE: [
                ("2024-0301003",),
                ("2024-03010003",),
                ("2024-0302000",),
                ("2024-0303999",),
                ("2024-0230001",),
            ]
        },
        [
            make_probe_row(1, 2, "002", "hole", 2),
            make_probe_row(1, 23, "023", "tail", 20),
            make_probe_row(2, 2, "002", "tail", 20),
            make_probe_row(2, 3, "003", "tail", 20),
            *(
                make_probe_row(3, seq, f"{seq:03d}", "hole", 998)
                for seq in (2, 3, 23, 24)
            ),
            make_probe_row(3, 1000, "1000", "tail", 20),
        ],
        where="seq IN (0, 2, 3, 23, 24, 1000, 1020)",
    ),
    Case(
        "miss_limit_tradeoff",
        {INMATE: [("2024-0301000",)]},
        [(limit, 0, 0, 0, 0) for limit in range(1, 51)],
    ),
    Case(
        "miss_limit_tradeoff",
        {INMATE: [("2024-0301000",), ("2024-0302001",), ("2024-0302004",)]},
        [(1, 1, 1, 1, 1), (2, 1, 1, 2, 1), (3, 2, 0, 5, 0)],
        where="miss_limit <= 3",
    ),
]

REPORT_CASES = [
    Case(
        "repeat_bookings",
        {
            INMATE: [
                (inmate_id, name, BIRTH_DATE, None, None, None, None, march_date(day))
                for inmate_id, name, day in zip(
                    "zbcde",
                    ("A, É", " a,  é", "A, É", *["UNKNOWN, UNKNOWN"] * 2),
                    (1, 3, 3, 1, 2),
                )
            ],
            POLL: log(("z", 500, utc("2024-03-05 05:59"))),
        },
        [("b", 2, "z", "z", -1), ("c", 3, "z", "b", None)],
    ),
    Case(
        "custody_stays",
        {
            POLL: log(
                ("a", 200, hour(3)),
                ("a", 500, hour(2)),
                ("a", 200, hour(1)),
                ("a", 200, START_TIME),
                ("b", 500, START_TIME),
            )
        },
        [
            ("a", START_TIME, hour(1), hour(2), 3_600, 7_200),
            ("b", START_TIME, None, START_TIME, 0, 0),
        ],
    ),
    Case(
        "daily_population",
        {
            POLL: log(
                ("a", 200, utc("2024-03-02 05:59")),
                ("b", 200, local_noon(1)),
                ("a", 500, local_noon(3)),
                ("a", 200, local_noon(4)),
            )
        },
        [
            (march_date(1), 2, 2, 0, 2, 2.0),
            (march_date(2), 0, 0, 0, 2, 2.0),
            (march_date(3), 1, 0, 1, 1, 5 / 3),
            (march_date(4), 1, 0, 0, 1, 1.5),
        ],
    ),
    Case(
        "stay_survival_curve",
        {
            POLL: log(
                *((inmate_id, 200, START_TIME) for inmate_id in "abcd"),
                ("a", 500, hour(23)),
                ("c", 500, hour(24)),
                ("d", 200, hour(72)),
            )
        },
        [
            ("none", 0, 4, 1, 1, 0.75),
            ("none", 1, 2, 1, 0, 0.375),
            ("none", 3, 1, 0, 1, 0.375),
        ],
    ),
    Case(
        "bond_trajectories",
        {
            BOND: log(
                *(("a", amount, None) for amount in (None, MID, MID, LOW, HIGH, None)),
                ("b", None, NO_BOND),
            )
            * 2
        },
        [("a", MID, HIGH, 1, 1, 1, 1, True), ("b", None, None, 0, 0, 0, 0, True)],
    ),
    Case(
        "bond_by_statute",
        {
            CHARGES: log(
                ("a", "S", None), ("a", "T", None), ("b", "S", None), ("c", "s", None)
            ),
            BOND: log(
                ("a", None, NO_BOND),
                ("a", LOW, None),
                ("a", MID, None),
                ("b", HIGH, None),
            ),
        },
        [
            ("S", 2, 1, 2, LOW + HIGH, 3000.0, 5000.0, 7000.0),
            ("s", 1, 0, 0, None, None, None, None),
        ],
    ),
    Case(
        "bond_disparity",
        {
            INMATE: [
                ("a", None, None, "R", "F"),
                ("b", None, None, "", None),
                ("c", None, None, "R", "M"),
                ("d",),
            ],
            CHARGES: log(*((inmate_id, "S", None) for inmate_id in "abcd")),
            BOND: log(
                ("a", Decimal(0), None),
                ("a", LOW, None),
                ("b", HIGH, None),
                ("c", None, NO_BOND),
            ),
        },
        [
            ("R", "F", 1, 0, 1 / 3, 1, 1 / 3, None, None),
            ("R", "M", 1, 1, 1 / 3, 0, None, None, None),
            ("unknown", "unknown", 1, 0, 1 / 3, 1, 3.0, None, None),
        ],
    ),
    Case(
        "held_on_low_bond",
        {
            POLL: log(
                *((inmate_id, 200, START_TIME) for inmate_id in "bacd"),
                ("a", 200, hour(47)),
                ("d", 500, START_TIME),
            ),
            BOND: log(
                ("a", HIGH, None),
                ("a", MID, None),
                ("b", LOW, None),
                ("c", Decimal("5000.01"), None),
                ("d", LOW, None),
            ),
        },
        [("a", None, 1, MID, 1, 2), ("b", None, 2, LOW, 0, 2)],
    ),
    Case(
        "charge_amendments",
        {
            CHARGES: log(
                ("a", "S", None),
                ("a", "S", None),
                ("a", "T", None),
                ("a", "S", None),
                ("a", "T", None),
            ),
            BOND: [(1, "a", MID, None), (3, "a", LOW, None), (5, "a", None, NO_BOND)],
        },
        [("S", "T", 2, 1, 1, 0), ("T", "S", 1, 1, 0, 0)],
    ),
    Case(
        "court_continuances",
        {
            COURT: log(
                ("a", march_date(5), "X"),
                ("a", march_date(20), "X"),
                ("a", march_date(5), "X"),
                ("a", march_date(9), ""),
                ("b", march_date(1), ""),
            )
        },
        [
            ("a", 3, march_date(5), march_date(20), 1, 1, 1, 11),
            ("b", 1, march_date(1), march_date(1), 0, 0, 0, None),
        ],
    ),
    Case(
        "upcoming_docket",
        {
            POLL: log(
                ("a", 200, utc("2024-03-06 05:59")),
                ("b", 200, local_noon(1)),
                ("gone", 500, local_noon(1)),
            ),
            COURT: log(
                ("a", march_date(4), "X"),
                *(
                    (inmate_id, march_date(5), courthouse)
                    for inmate_id in ("a", "b", "gone")
                    for courthouse in ("X", "")
                ),
            ),
            BOND: log(("a", MID, None), ("a", None, NO_BOND)),
        },
        [(march_date(5), "", 2, 1, 0)],
    ),
    Case(
        "departures_after_court",
        {
            POLL: log(
                ("a", 200, local_noon(2)),
                ("a", 500, local_noon(6)),
                ("b", 200, local_noon(1)),
                ("b", 200, local_noon(10)),
            ),
            COURT: log(
                *(("a", march_date(day), "X") for day in (1, 2, 3, 6, 7)),
                ("b", march_date(7), "X"),
                ("b", march_date(8), "Y"),
            ),
        },
        [("X", 4, 2, 0.5)],
    ),
    Case(
        "false_departures",
        {
            POLL: log(
                *(
                    ("a", status, START_TIME)
                    for status in (200, 500, 500, 200, 200, 500, 200, 500)
                ),
                ("b", 500, START_TIME),
            )
        },
        [("a", 2, 4, 3, 2, False)],
    ),
    Case(
        "overdue_checks",
        {
            POLL: log(
                ("gap", 200, START_TIME),
                ("gap", 200, hour(73)),
                ("idle", 200, START_TIME),
                ("just", 200, hour(1)),
                ("gone", 500, START_TIME),
            )
        },
        [("gap", 0, 73 * 3_600, 1, False), ("idle", 73 * 3_600, None, 0, True)],
    ),
    Case(
        "discovery_lag",
        {
            INMATE: [
                {
                    "inmate_id": inmate_id,
                    "booked_date": march_date(2),
                    "_created_at": created_at,
                }
                for inmate_id, created_at in zip(
                    "abcd",
                    (
                        local_noon(1),
                        utc("2024-03-03 05:59"),
                        utc("2024-03-03 06:00"),
                        local_noon(7),
                    ),
                )
            ],
            POLL: log(
                ("a", 200, START_TIME),
                ("a", 500, START_TIME),
                ("b", 500, START_TIME),
                *(("c", status, START_TIME) for status in (200, 200, 500)),
            ),
        },
        [(march_date(2), 4, 2, 1, 1, 5, 1)],
    ),
]

CASES = [*CHANGE_CASES, *PLAN_CASES, *REPORT_CASES]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by case index."""

    def run_case(case: Case, data_dir):
        return (
            discover_queries()[case.query](spark, write_tables(data_dir, case.tables))
            .filter(case.where)
            .toArrow()
        )

    selected_indices = [
        item.callspec.params["number"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            index: pool.submit(run_case, CASES[index], tmp_path_factory.mktemp("case"))
            for index in selected_indices
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[case.query for case in CASES]
)
def test_query_returns_expected_rows(results, number):
    assert_rows_equal(results[number].result(), CASES[number].expected)
