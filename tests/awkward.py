"""Small, randomly generated test tables with a high density of edge cases that are rare in real data.

Values are drawn from small pools to produce duplicates, reverted values and ties. Timestamps lie on a six-hour
grid across a DST transition, with microsecond jitter, so they fall on and around midnight and whole-day boundaries.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from custody_ledger import schemas
from custody_ledger.schemas import Table
from tests.builders import CELL_TEXTS, page, record
from tests.support import utc

FIRST_MIDNIGHT = utc("2024-03-06 06:00")
NO_BOND = "*NO BOND*"

SERIALS = (0, 1, 2, 3, 22, 23, 43, 44, 65, 1000)
IDS = [f"2024-030{day}{serial:03d}" for day in (6, 7, 8, 9) for serial in SERIALS]
MALFORMED_IDS = [
    "",
    "2024-0230001",
    "2024-0306001A",
    " 2024-0306002",
    "2024-03060003",
    "2024-0306001\n",
]
NAMES = [
    "DOE, JO",
    "doe,  jo ",
    "DOE, JON",
    "DOE, JOAN X",
    "DÖE, JÓ",
    "ROE, AL",
    "A",
    "",
    "Unknown, unknown",
    None,
]
BIRTH_DATES = [date(2004, 2, 29), date(1994, 3, 7), date(2030, 1, 1), None]
HOUSING_LOCATIONS = [
    "U01-A-1",
    "U01-A-1",
    "U01-A-2",
    "u01-a-1",
    "U02-B-1",
    "-",
    "INFIRMARY",
    "RECEPTION",
    "",
]
VISITATION_TEXTS = ["Sun", "Mon", "", "Call for Visit Info x", "call for visit info"]
AMOUNTS = [
    None,
    None,
    Decimal(0),
    Decimal("0.01"),
    Decimal(5000),
    Decimal("5000.01"),
    Decimal(-5),
]
STATUSES = [None, NO_BOND, NO_BOND, NO_BOND, "", "HELD"]
STATUTES = ["S-1", "S-2", "s-1", "", "É"]
HEARING_DATES = [date(2024, 3, day) for day in (6, 8, 9, 12)] + [
    date(2024, 4, 10),
    date(2024, 4, 20),
]
DIRTY_CELLS = {
    "dob": [
        "1/2/1990",
        "02/30/1990",
        "1/2/90",
        "",
        "1/1/0000",
        "1/1/0001",
        "١/٢/١٩٩٠",
        "1990-01-02",
    ],
    "booked_date": ["2/29/2024", "2/29/2023", " 3/9/2024\u2003"],
    "next_court_date": ["", "\xa0", "TBD", "4/2/2024", "4/3/2024"],
    "height": ["59", "5110", "599", "000", "5", "5'11", "51x", ""],
    "weight": ["095", "+7", "-7", "180.5", "", "2147483647", "2147483648"],
    "bail": [
        "0",
        "0.004",
        "1,2,3.455",
        "-.5",
        "5.",
        NO_BOND,
        "*no bond*",
        "$5",
        "nan",
        "1e3",
        ",",
        "9" * 17,
    ],
    "housing_location": HOUSING_LOCATIONS,
    "visiting_information": [*VISITATION_TEXTS, "A,\nB\nA", ", ,"],
    "charges": [
        "",
        "S-1",
        "S-1\nS-1",
        "S-2\tD\tS-1\tD\tS-2\tE",
        "S-3,\r\nD\r\nS-1",
        "S-1\nD\nS-4\nD\nS-5\nD\nS-2",
    ],
    "courthouse_location": ["", "Room 2", "\x1cRoom 2\x85"],
}


def generate_edge_case_tables(seed: int) -> dict[Table, list]:
    rng = Random(seed)
    choice = rng.choice

    def random_inmate_id() -> str:
        return IDS[1] if rng.random() < 0.35 else choice(IDS + MALFORMED_IDS)

    def random_timestamp(step: int):
        return FIRST_MIDNIGHT + timedelta(
            hours=6 * step - choice([0, 0, 1]), microseconds=choice([0, 0, 0, 1, -1])
        )

    def duplicate_and_shuffle(rows: list) -> list:
        rows = (
            rows + rng.sample(rows, len(rows) // 8) + [choice(rows)] * (len(rows) // 4)
        )
        return rng.sample(rows, len(rows))

    def make_capture_rows(row_factory, count: int) -> list:
        """Generate checks in three deliveries that overlap the end of the stored history; some arrive late."""
        poll_ids = sorted(rng.sample(range(2_700, 9_000), count))
        checks = (
            {
                "poll_id": poll_id,
                "origin": choice(["intake"] * 4 + ["recheck"] * 5 + ["manual"]),
                "checked": random_timestamp(12 + 8 * n // count)
                + timedelta(minutes=choice([0, 5, 10, 20])),
                "batch_no": 1 + 3 * n // count + choice([0] * 6 + [1]),
            }
            for n, poll_id in enumerate(poll_ids)
        )
        return duplicate_and_shuffle([{**row_factory(), **check} for check in checks])

    def make_cells(dirty_rate: float) -> dict:
        probabilities = {
            name: 0.8 if "_information" in name or name == "charges" else dirty_rate
            for name in DIRTY_CELLS
        }
        dirty_cells = {
            name: choice(texts)
            for name, texts in DIRTY_CELLS.items()
            if rng.random() < probabilities[name]
        }
        return {
            **CELL_TEXTS,
            "inmate_id": random_inmate_id(),
            "housing_location": choice(HOUSING_LOCATIONS),
            **dirty_cells,
        }

    def make_page_cells() -> dict:
        return {
            name: None if rng.random() < 0.01 else text
            for name, text in make_cells(0.25).items()
        }

    def make_response() -> dict:
        cells = make_cells(0.1)
        return {
            "inmate_id": choice([cells["inmate_id"]] * 9 + [random_inmate_id()]),
            "http_status": choice(
                [200] * 9 + [304, 399, 400, 500, 500, 500, 503, None]
            ),
            "html": choice([page(**cells)] * 15 + [None, "", page(**cells)[:-200]]),
        }

    def make_booking_record() -> dict:
        return record(
            0,
            inmate_id=random_inmate_id(),
            name=choice(NAMES[:3]),
            date_of_birth=choice(BIRTH_DATES[:2]),
            weight=choice([None, 180, 181]),
            housing_location=choice(HOUSING_LOCATIONS[:3] + [""]),
            visiting_information=choice(VISITATION_TEXTS),
            bail_amount=choice(AMOUNTS),
            bail_status=choice(STATUSES),
            statute=choice([*STATUTES, None]),
            description=choice(["D1", "D2", None]),
            next_court_date=choice([*HEARING_DATES, None]),
            courthouse_location=choice(["", "Room 1"]),
        )

    def make_poll_row(n: int) -> tuple:
        inmate_id = (
            IDS[1]
            if rng.random() < 0.35
            else (IDS + MALFORMED_IDS)[(n // 7 + choice([0, 0, 1, 2, -20])) % 46]
        )
        status = 200 if inmate_id == IDS[1] else choice([200] * 12 + [500, 404])
        return (
            10 * n,
            inmate_id,
            status,
            random_timestamp(n // 9 + choice([0, 0, 0, 1, -1])),
        )

    poll_rows = [make_poll_row(n) for n in range(280)]
    end_time = FIRST_MIDNIGHT + timedelta(days=35)
    new_booking_polls = [
        (2_800 + n, f"2024-040900{n}", 200, end_time - timedelta(hours=8 * n))
        for n in range(5)
    ]

    def make_history_rows(*value_pools: list, count: int = 110) -> list:
        rows = rng.sample(poll_rows, count)
        keys = (
            choice(
                [row[:2]] * 18 + [(row[0], random_inmate_id()), (row[0] + 1, row[1])]
            )
            for row in rows
        )
        return duplicate_and_shuffle(
            [(*key, *map(choice, value_pools)) for key in keys]
        )

    def make_inmate_row(inmate_id: str) -> tuple:
        demographics = (
            choice(["R", "", None]),
            choice(["X", "F", None]),
            choice([71, 0, None]),
            choice([180, None]),
        )
        booked_date = choice(
            [date(2024, 3, 6), date(2024, 3, 7), date(2014, 2, 28), date(2014, 3, 1)]
        )
        return (
            inmate_id,
            choice(NAMES),
            choice(BIRTH_DATES),
            *demographics,
            booked_date,
            random_timestamp(rng.randrange(12)),
        )

    return {
        schemas.RESPONSES: make_capture_rows(make_response, 300),
        schemas.PAGE_CELLS: make_capture_rows(make_page_cells, 250),
        schemas.BOOKING_RECORDS: make_capture_rows(make_booking_record, 300),
        schemas.SCAN_CURSOR: [
            (date(2024, 3, 6), 2),
            (date(2024, 3, 8), 23),
            (date(2024, 1, 1), 999),
        ],
        schemas.INMATE: [
            make_inmate_row(inmate_id)
            for inmate_id in rng.sample(IDS + MALFORMED_IDS, 36)
        ],
        schemas.POLL: poll_rows + new_booking_polls,
        schemas.BOND: make_history_rows(AMOUNTS, STATUSES, count=90)
        + [(*row[:2], None, NO_BOND) for row in new_booking_polls],
        schemas.CHARGES: make_history_rows(STATUTES, ["D1", "D2", None]),
        schemas.COURT: make_history_rows(HEARING_DATES, ["", "Room 1"]),
        schemas.HOUSING: make_history_rows(HOUSING_LOCATIONS, count=170),
        schemas.VISITATION: make_history_rows(VISITATION_TEXTS),
    }
