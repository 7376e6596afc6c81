"""From cell texts to typed booking records, in native expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from custody_ledger.functions.fields import (
    bail_amount,
    bail_status,
    height_inches,
    us_date,
    weight_pounds,
)
from custody_ledger.functions.text import clean_text, collapse_lines, distinct_lines
from custody_ledger.schemas import CELL_NAMES, RECORD_COLUMNS

# A record's first fault. Only intake stores the weight, so only there does a bad one matter.
_FIRST_ERROR_SQL = """CASE
    WHEN _lacks_cell THEN 'cells'
    WHEN date_of_birth IS NULL THEN 'dob'
    WHEN booked_date IS NULL THEN 'booked_date'
    WHEN _names_hearing AND next_court_date IS NULL THEN 'next_court_date'
    WHEN height IS NULL THEN 'height'
    WHEN bail_amount IS NULL AND bail_status IS NULL THEN 'bail'
    WHEN weight IS NULL AND origin = 'intake' THEN 'weight'
END"""

_BAIL_KIND_SQL = """CASE
    WHEN bail_status IS NOT NULL THEN 'no_bond'
    WHEN bail_amount IS NULL THEN 'invalid'
    WHEN bail_amount = 0 THEN 'zero'
    ELSE 'amount'
END"""

_FIRST_CHARGE = ("get(charges, 0) AS statute", "get(charges, 1) AS description")


def _clean_columns(cells: DataFrame, *names: str) -> DataFrame:
    return cells.withColumns({name: clean_text(name) for name in names})


def _multiline_columns() -> dict[str, Column]:
    return {
        "visiting_information": collapse_lines("visiting_information"),
        "courthouse_location": collapse_lines("courthouse_location"),
        "charges": distinct_lines("charges"),
    }


def _date_and_measure_columns() -> dict[str, Column]:
    return {
        "date_of_birth": us_date("dob"),
        "booked_date": us_date("booked_date"),
        "next_court_date": us_date("next_court_date"),
        "height": height_inches("height"),
        "weight": weight_pounds("weight"),
    }


def _bail_columns() -> dict[str, Column]:
    return {"bail_amount": bail_amount("bail"), "bail_status": bail_status("bail")}


def multiline_fields(cells: DataFrame) -> DataFrame:
    """Per check, the visiting text and the courthouse on one line each, and the first charge."""
    values = _multiline_columns()
    fields = _clean_columns(cells, *values).withColumns(values)
    return fields.selectExpr(
        "poll_id",
        "visiting_information",
        "courthouse_location",
        *_FIRST_CHARGE,
        "array_size(charges) AS charge_tokens",
    ).distinct()


def parse_dates_and_measures(cells: DataFrame) -> DataFrame:
    """Per check, the three dates, the height and the weight, each null where its cell does not fit."""
    values = _date_and_measure_columns()
    cleaned = _clean_columns(
        cells, "dob", "booked_date", "next_court_date", "height", "weight"
    )
    return cleaned.withColumns(values).select("poll_id", *values).distinct()


def parse_bail(cells: DataFrame) -> DataFrame:
    """Per check, the bail as an amount or a status, and its ``kind``: amount, zero, no_bond or invalid."""
    values = _bail_columns()
    bails = _clean_columns(cells, "bail").withColumns(values)
    return bails.selectExpr("poll_id", f"{_BAIL_KIND_SQL} AS kind", *values).distinct()


def with_parsed_record(cells: DataFrame) -> DataFrame:
    """Replace the fourteen cells by the record's typed values and ``error``, keeping other columns.

    ``error`` names the first fault, and all values of a faulty row are null. Needs ``origin``.
    """
    facts = {
        "_lacks_cell": expr(" OR ".join(f"{name} IS NULL" for name in CELL_NAMES)),
        "_names_hearing": expr("next_court_date <> ''"),
    }
    typed = _clean_columns(cells, *CELL_NAMES).withColumns(
        facts | _multiline_columns() | _date_and_measure_columns() | _bail_columns()
    )
    judged = typed.selectExpr("*", *_FIRST_CHARGE, f"{_FIRST_ERROR_SQL} AS error")
    others = (name for name in cells.columns if name not in CELL_NAMES)
    values = (f"if(error IS NULL, {name}, NULL) AS {name}" for name in RECORD_COLUMNS)
    return judged.selectExpr(*others, *values, "error")


def parse_records(cells: DataFrame) -> DataFrame:
    """One typed record per check, or the name of its first fault."""
    return with_parsed_record(cells.select("poll_id", "origin", *CELL_NAMES)).distinct()
