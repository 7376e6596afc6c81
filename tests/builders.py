"""Builders for test pages, responses and records. All people, charges and places are fictional."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal

from tests.support import utc

START_TIME = utc("2024-03-09 12:00")
BOOKING_ID = "2024-0309007"

CELL_TEXTS = {
    "inmate_id": BOOKING_ID,
    "name": "EXAMPLE, PERSON",
    "dob": "01/02/1990",
    "race": "R",
    "sex": "X",
    "height": "511",
    "weight": "180",
    "booked_date": "03/09/2024",
    "housing_location": "U01-A-1",
    "visiting_information": "Sunday,\xa09-5",
    "bail": "50,000",
    "charges": "S-1\xa0Example charge\xa0S-2\xa0Second charge",
    "next_court_date": "04/01/2024",
    "courthouse_location": "Room 1,\r\n Room 1,\xa0Main Street",
}

RECORD_VALUES = {
    "inmate_id": BOOKING_ID,
    "name": "EXAMPLE, PERSON",
    "date_of_birth": date(1990, 1, 2),
    "race": "R",
    "sex": "X",
    "height": 71,
    "weight": 180,
    "booked_date": date(2024, 3, 9),
    "housing_location": "U01-A-1",
    "visiting_information": "Sunday 9-5",
    "bail_amount": Decimal(50000),
    "bail_status": None,
    "statute": "S-1",
    "description": "Example charge",
    "next_court_date": date(2024, 4, 1),
    "courthouse_location": "Room 1 Main Street",
}

_FIELDS = list(CELL_TEXTS)


def build_page_tables(order: Iterable[str] = _FIELDS, **cells: str) -> list[str]:
    """Build the three HTML tables of a page, with a header row above each row of values."""
    texts = {**CELL_TEXTS, **cells}
    names = list(order)

    def render_rows(fields: list[str]) -> str:
        headers = "".join(f"<th>{name}</th>" for name in fields)
        values = "".join(f"<td>{texts[name]}</td>" for name in fields)
        return f"<tr>{headers}</tr>\n<tr>{values}</tr>"

    bodies = (
        render_rows(names[:7]),
        render_rows(names[7:11]) + render_rows(names[11:12]),
        render_rows(names[12:]),
    )
    return [f"<table>{body}</table>".replace("\xa0", "&nbsp;") for body in bodies]


def page(**cells: str) -> str:
    return f"<!DOCTYPE html><html><body><div>{''.join(build_page_tables(**cells))}</div></body></html>"


def response(
    poll_id: int, origin: str = "recheck", http_status: int | None = 200, **columns
) -> dict:
    defaults = {
        "inmate_id": BOOKING_ID,
        "checked": START_TIME + timedelta(minutes=poll_id),
        "html": page(),
        "batch_no": 1,
    }
    return {
        "poll_id": poll_id,
        "origin": origin,
        "http_status": http_status,
        **defaults,
        **columns,
    }


def record(poll_id: int, **columns) -> dict:
    poll_metadata = {
        "poll_id": poll_id,
        "origin": "recheck",
        "checked": START_TIME + timedelta(minutes=poll_id),
    }
    return {**poll_metadata, **RECORD_VALUES, "batch_no": 1, **columns}
