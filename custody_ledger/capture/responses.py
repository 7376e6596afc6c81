"""Classify and filter captured responses without parsing their bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from custody_ledger.functions.clock import local_day
from custody_ledger.functions.ids import booking_day

# The two request origins: intake probes for new ids, and recheck polls known ids again.
INTAKE = "intake"
RECHECK = "recheck"
PROGRAMS = (INTAKE, RECHECK)
HAS_KNOWN_ORIGIN = f"origin IN {PROGRAMS}"


def outcome() -> Column:
    """Map the HTTP status to ``present``, ``absent`` or ``error``.

    The site returns 500 when a booking is not found. Any other failure, or a missing response, gives no
    information about the booking and must never be treated as an absence.
    """
    return expr(
        "CASE WHEN http_status < 400 THEN 'present' WHEN http_status = 500 THEN 'absent' ELSE 'error' END"
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``local_day`` and ``problem``, the row's first validation error."""
    validation_error = (
        when(expr(f"({HAS_KNOWN_ORIGIN}) IS NOT TRUE"), "origin")
        .when(isnull(booking_day("inmate_id")), "inmate_id")
        .when(expr("http_status < 400 AND coalesce(html, '') = ''"), "body")
    )
    return responses.withColumns(
        {
            "outcome": outcome(),
            "local_day": local_day("checked"),
            "problem": validation_error,
        }
    )


def list_batch_numbers(df: DataFrame) -> list[int]:
    """Return the distinct ``batch_no`` values in ascending order."""
    return sorted(
        batch_no for (batch_no,) in df.select("batch_no").distinct().collect()
    )


def min_poll_id_predicate(df: DataFrame) -> str:
    """Return a SQL predicate for checks at or above the minimum ``poll_id`` in ``df``.

    These are the checks that rows in ``df`` can duplicate or precede. The bound is a literal so that predicate
    pushdown can use Parquet statistics to skip all but the newest files of a large table.
    """
    min_poll_id = df.selectExpr("min(poll_id)").first()[0]
    return "false" if min_poll_id is None else f"poll_id >= {min_poll_id}"
