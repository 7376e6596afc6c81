"""Parse and validate responses. A check is a parsed response together with its validation result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from custody_ledger.capture.pages import DEFAULT_LAYOUT, Layout, with_cells
from custody_ledger.capture.records import with_parsed_record
from custody_ledger.capture.responses import HAS_KNOWN_ORIGIN, INTAKE, RECHECK
from custody_ledger.operators.timeline import Timeline, next_non_null
from custody_ledger.schemas import (
    BOOKING_RECORDS,
    CELL_NAMES,
    RECORD_COLUMNS,
    RESPONSES,
    Table,
)
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

REJECTED_PAGES = Table(
    "rejected_pages",
    {**RESPONSES.columns, "reason": "string", "recovered_poll_id": "bigint"},
)

_ACCEPTED = "reason IS NULL AND http_status < 400"


def parse_responses(
    responses: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    watermark: int | None = None,
    from_page: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per ``poll_id`` with the response, its parsed record and any rejection ``reason``.

    The reason is ``stale`` if ``poll_id`` is at or below ``watermark``, ``origin`` for an unknown origin,
    ``http`` for a failed request, or else the page's first validation error. Pages are parsed before
    deduplication so that only compact records and rejected bodies are shuffled. ``from_page`` lists
    extra columns to select, which may reference the ``cells`` array, ``error`` and the full ``page``.
    """
    is_stale = "false" if watermark is None else f"poll_id <= {watermark}"
    reason = f"""CASE
        WHEN {is_stale} THEN 'stale'
        WHEN ({HAS_KNOWN_ORIGIN}) IS NOT TRUE THEN 'origin'
        WHEN http_status < 400 THEN error
        WHEN http_status IS DISTINCT FROM 500 THEN 'http'
    END"""
    should_parse = f"http_status < 400 AND {HAS_KNOWN_ORIGIN} AND NOT ({is_stale})"
    pages = with_cells(responses, layout, should_parse, whole_page=bool(from_page))
    pages = with_parsed_record(pages.withColumn("cells", array(*CELL_NAMES)))
    request_columns = (
        "poll_id",
        "requested_id",
        "origin",
        "http_status",
        "checked",
        "batch_no",
    )
    validated = pages.selectExpr("*", f"{reason} AS reason")
    rejected_html = expr("if(reason IS NULL, NULL, html) AS html")
    projected = validated.select(
        *request_columns, *RECORD_COLUMNS, "reason", rejected_html, *from_page
    )
    return projected.dropDuplicates(["poll_id"])


def accepted_records(checks: DataFrame) -> DataFrame:
    """Return the typed records of valid pages, identified by the id parsed from the page."""
    return checks.filter(_ACCEPTED).select(*BOOKING_RECORDS.columns)


def set_aside(checks: DataFrame) -> DataFrame:
    """Return rejected responses in their original form, with the rejection ``reason``."""
    rejected = (
        checks.filter("reason IS NOT NULL")
        .drop("inmate_id")
        .withColumnRenamed("requested_id", "inmate_id")
    )
    return rejected.select(*RESPONSES.columns, "reason")


def poll_log(checks: DataFrame) -> DataFrame:
    """Return the poll log rows for intake and re-check requests.

    A re-check is logged under the requested id with status 200 or 500, regardless of its body. Intake logs
    only valid pages, under the id parsed from the page, because most ids it probes were never assigned.
    """
    is_loggable = (
        "(http_status < 400 OR http_status = 500) AND reason IS DISTINCT FROM 'stale'"
    )
    return checks.filter(
        f"(origin = 'recheck' AND {is_loggable}) OR ({_ACCEPTED})"
    ).selectExpr(
        "poll_id",
        "if(origin = 'recheck', requested_id, inmate_id) AS inmate_id",
        "if(http_status = 500, 500, 200) AS status",
        "checked",
    )


def build_poll_log(responses: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Build the poll log from raw responses. Only intake pages are parsed; re-check bodies are never read."""
    intakes = parse_responses(
        responses.filter(f"origin = '{INTAKE}' AND http_status < 400"), layout
    )
    rechecks = responses.filter(f"origin = '{RECHECK}'").selectExpr(
        "*", "inmate_id AS requested_id", "NULL AS reason"
    )
    return poll_log(intakes).union(poll_log(rechecks).distinct())


def rejected_pages(checks: DataFrame) -> DataFrame:
    """Return failed requests and unparseable pages, each with the next valid check of the same id."""
    attempts = checks.filter(f"{HAS_KNOWN_ORIGIN} AND http_status IS DISTINCT FROM 500")
    validation_results = attempts.select("poll_id", "requested_id", "reason")
    recoveries = Timeline(validation_results, ["requested_id"], ["poll_id"]).annotate(
        validation_results,
        recovered_poll_id=next_non_null("CASE WHEN reason IS NULL THEN poll_id END"),
    )
    return set_aside(attempts).join(
        recoveries.filter("reason IS NOT NULL").drop("requested_id", "reason"),
        "poll_id",
    )


def write_rejected_pages(
    store: Store, responses: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Overwrite the rejected pages table. Response bodies are retained so that they can be reprocessed."""
    with staged(
        parse_responses(responses, layout).select(
            *RESPONSES.columns, "requested_id", "reason"
        )
    ) as checks:
        store.commit(replace={REJECTED_PAGES: rejected_pages(checks)})
