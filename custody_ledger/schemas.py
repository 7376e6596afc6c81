"""Schema definitions for the input tables and the seven stored tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, ordered columns with SQL types, and storage layout.

    ``key`` lists the columns that identify a row for upserts and deletes. A table with ``by_booking`` set is
    partitioned by booking month and sorted by ``inmate_id``, so that a load reads only the data it affects.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    by_booking: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


MONEY_TYPE = "decimal(18,2)"

# The fourteen cells of a booking page, in page order.
CELL_NAMES = (
    "inmate_id",
    "name",
    "dob",
    "race",
    "sex",
    "height",
    "weight",
    "booked_date",
    "housing_location",
    "visiting_information",
    "bail",
    "charges",
    "next_court_date",
    "courthouse_location",
)

IDENTITY_COLUMNS = {
    "name": "string",
    "date_of_birth": "date",
    "race": "string",
    "sex": "string",
    "height": "int",
    "weight": "int",
    "booked_date": "date",
}

RECORD_COLUMNS = {
    "inmate_id": "string",
    **IDENTITY_COLUMNS,
    "housing_location": "string",
    "visiting_information": "string",
    "bail_amount": MONEY_TYPE,
    "bail_status": "string",
    "statute": "string",
    "description": "string",
    "next_court_date": "date",
    "courthouse_location": "string",
}

_CHECK_COLUMNS = {"poll_id": "bigint", "origin": "string", "checked": "timestamp"}
_ID_COLUMNS = {"poll_id": "bigint", "inmate_id": "string"}

RESPONSES = Table(
    "responses",
    {
        **_ID_COLUMNS,
        "origin": "string",
        "http_status": "int",
        "checked": "timestamp",
        "html": "string",
        "batch_no": "int",
    },
)
PAGE_CELLS = Table(
    "page_cells", {**_CHECK_COLUMNS, **dict.fromkeys(CELL_NAMES, "string")}
)
BOOKING_RECORDS = Table(
    "booking_records", {**_CHECK_COLUMNS, **RECORD_COLUMNS, "batch_no": "int"}
)
SCAN_CURSOR = Table("scan_cursor", {"day": "date", "seq": "int"}, key=("day",))


def _make_history_table(name: str, **value_columns: str) -> Table:
    return Table(
        name, {**_ID_COLUMNS, **value_columns}, key=("poll_id",), by_booking=True
    )


INMATE = Table(
    "inmate",
    {"inmate_id": "string", **IDENTITY_COLUMNS, "_created_at": "timestamp"},
    key=("inmate_id",),
    by_booking=True,
)
POLL = Table(
    "poll", {**_ID_COLUMNS, "status": "int", "checked": "timestamp"}, key=("poll_id",)
)
BOND = _make_history_table("inmate_bond", amount=MONEY_TYPE, status="string")
CHARGES = _make_history_table("inmate_charges", statute="string", description="string")
COURT = _make_history_table("court_date", date="date", location="string")
HOUSING = _make_history_table("inmate_housing", location="string")
VISITATION = _make_history_table("visitation", visitation="string")

HISTORY_TABLES = (BOND, CHARGES, COURT, HOUSING, VISITATION)
STORE_TABLES = (INMATE, POLL, *HISTORY_TABLES)
