"""Named queries over the captured data in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.capture import checks, pages, profiles, records, relearning
from custody_ledger.schemas import PAGE_CELLS, RESPONSES
from custody_ledger.sources.tables import create_scratch_store, read_tables


def extract_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fourteen text fields from each page body.

    One row per check that returned a page. Fields are read from fixed table, row and cell positions and
    trimmed. If any is missing, ``complete`` is false and all fields are null.
    """
    return pages.extract_cells(*read_tables(spark, data_dir, RESPONSES))


def multiline_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten multiline cells.

    One row per check. Lines are deduplicated. For charges, only the first statute and its description
    are kept, along with the distinct line count.
    """
    return records.multiline_fields(*read_tables(spark, data_dir, PAGE_CELLS))


def parse_dates_and_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, height and weight cells into dates and integers.

    One row per check. Heights are converted to inches. A value that cannot be parsed is null and does not
    affect the others.
    """
    return records.parse_dates_and_measures(*read_tables(spark, data_dir, PAGE_CELLS))


def parse_bail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bail cell.

    One row per check, with a ``kind`` of amount, zero, no_bond or invalid. Commas are ignored and amounts
    are rounded to the nearest cent.
    """
    return records.parse_bail(*read_tables(spark, data_dir, PAGE_CELLS))


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate full records using the same rules as a load.

    One row per check. An invalid page has its first validation error in ``error`` and null values. An
    invalid weight is an error only for intake.
    """
    return records.parse_records(*read_tables(spark, data_dir, PAGE_CELLS))


def poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the poll log from captured responses.

    Re-checks are logged as 200 or 500 under the requested id, and valid intake pages as 200 under the id
    parsed from the page. Failed requests and intake misses are not logged.
    """
    return checks.build_poll_log(*read_tables(spark, data_dir, RESPONSES))


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected responses for inspection or reprocessing.

    One row per failed request or unparseable page, with its ``reason`` and the next valid check of the
    same id, if any. The stored table retains the response bodies.
    """
    store = create_scratch_store(spark, "rejected-pages")
    checks.write_rejected_pages(store, *read_tables(spark, data_dir, RESPONSES))
    return store.read(checks.REJECTED_PAGES).select(
        "poll_id", "inmate_id", "origin", "reason", "recovered_poll_id"
    )


def page_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by table layout to detect site redesigns early.

    One row per layout, with first and last seen timestamps. The usual layout is ``1:0,7|2:0,4,0,1|3:0,2``.
    """
    return profiles.page_layout_census(*read_tables(spark, data_dir, RESPONSES))


def cell_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns in the typed cells to detect new formats early.

    One row per field and pattern, with its share and earliest example. In a pattern, 9 represents a digit
    and A or a represents a letter.
    """
    return profiles.cell_format_profile(*read_tables(spark, data_dir, PAGE_CELLS))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site outages, the usual cause of gaps in booking histories.

    One row per run of consecutive ten-minute windows in which at least half of the requests failed. HTTP 500
    means the booking is absent and does not count as a failure.
    """
    return profiles.outage_episodes(*read_tables(spark, data_dir, RESPONSES))


def page_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample responses for manual review against the parser output.

    Up to five per local day, origin and outcome, sampled uniformly and deterministically. The stored
    table retains the response bodies.
    """
    store = create_scratch_store(spark, "audit-sample")
    profiles.write_audit_sample(store, *read_tables(spark, data_dir, RESPONSES))
    return store.read(profiles.AUDIT_SAMPLE).select(
        "local_day", "origin", "outcome", "pick", "stratum_size", "poll_id"
    )


def layout_relearning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from rejected pages by inferring the new field positions.

    One row per page rejected under the fixed positions, with the original ``reason``, its layout, the number
    of fields located and, if ``recovered`` is true, the typed record.
    """
    store = create_scratch_store(spark, "relearned-layouts")
    relearning.relearn_layouts(store, *read_tables(spark, data_dir, RESPONSES))
    return store.read(relearning.RECOVERED_RECORDS)
