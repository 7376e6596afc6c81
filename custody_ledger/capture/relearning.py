"""Recover records from pages whose markup no longer matches the fixed cell positions.

Valid pages provide two signals: each field's heading, and each booking's values shortly before or after
the rejected page. Every rejected page votes for the cells that match a field's heading or value, and
votes are aggregated per layout. Each page is then parsed using its layout's top-voted positions, so a
value is recovered even if it changed on that page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnull, transform, when

from custody_ledger.capture.checks import parse_responses
from custody_ledger.capture.pages import DEFAULT_LAYOUT, Layout
from custody_ledger.capture.records import with_parsed_record
from custody_ledger.capture.responses import HAS_KNOWN_ORIGIN
from custody_ledger.functions.sql import named_exprs
from custody_ledger.functions.text import clean_text
from custody_ledger.operators.skew import salted_join
from custody_ledger.operators.timeline import Timeline, next_non_null, previous_non_null
from custody_ledger.schemas import CELL_NAMES, RECORD_COLUMNS, Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

# Minimum average votes per page of a layout to accept a position. Each page casts up to two votes for a cell.
MIN_SUPPORT = 0.5

# Fields that a layout may omit. They default to an empty string, which never overwrites an existing value.
OPTIONAL_CELLS = (
    "weight",
    "housing_location",
    "charges",
    "next_court_date",
    "courthouse_location",
)

_HAS_PAGE = f"http_status < 400 AND {HAS_KNOWN_ORIGIN}"

LEARNED_POSITIONS = Table(
    "learned_positions",
    {"layout": "string", "field": "string", "cell": "int", "support": "double"},
)
_REQUEST_COLUMNS = {
    "poll_id": "bigint",
    "requested_id": "string",
    "origin": "string",
    "http_status": "int",
    "checked": "timestamp",
    "batch_no": "int",
}
RECOVERED_RECORDS = Table(
    "recovered_records",
    {
        **_REQUEST_COLUMNS,
        "reason": "string",
        "layout": "string",
        "fields_located": "int",
        "recovered": "boolean",
        **RECORD_COLUMNS,
    },
)


def parse_responses_with_cells(
    responses: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Run ``parse_responses`` and, in the same pass, add ``fields`` for valid pages or all ``cells`` otherwise."""
    field_headings = "transform(cells, text -> get(page.headings, int(array_position(page.texts, text)) - 1))"
    is_valid = isnull("error")
    page_columns = [
        *named_exprs(
            layout="concat(page.shape, '#', hex(xxhash64(page.headings)))",
            headings=f"if(error IS NULL, {field_headings}, page.headings)",
        ),
        when(is_valid, transform("cells", lambda text: clean_text(text))).alias(
            "fields"
        ),
        when(~is_valid, transform("page.texts", lambda text: clean_text(text))).alias(
            "cells"
        ),
    ]
    return parse_responses(responses, layout, from_page=page_columns)


def _most_common_headings(pages: DataFrame) -> DataFrame:
    """Return the most frequent heading for each of the fourteen fields across valid pages."""
    headings = pages.filter("reason IS NULL").selectExpr(
        "posexplode(headings) AS (field_no, heading)"
    )
    counts = (
        headings.filter("heading IS NOT NULL").groupBy("field_no", "heading").count()
    )
    return counts.groupBy("field_no").agg(
        *named_exprs(heading="max(struct(count, heading)).heading")
    )


def _with_expected_values(pages: DataFrame) -> DataFrame:
    """Return rejected pages with ``expected``, the fields of the same id's previous (or else next) valid page."""
    checks = pages.selectExpr(
        "requested_id",
        "poll_id",
        "CASE WHEN reason IS NULL THEN poll_id END AS readable",
    )
    neighbors = Timeline(checks, ["requested_id"], ["poll_id"]).annotate(
        checks, before=previous_non_null("readable"), after=next_non_null("readable")
    )
    reference_ids = neighbors.filter("readable IS NULL").selectExpr(
        "poll_id", "coalesce(before, after) AS twin"
    )
    valid_pages = pages.filter("reason IS NULL").selectExpr(
        "poll_id AS twin", "fields AS expected"
    )
    expected = salted_join(reference_ids, valid_pages, ["twin"])
    return pages.filter("reason IS NOT NULL").join(expected, "poll_id", "left")


def learn_positions(pages: DataFrame) -> DataFrame:
    """Infer the 0-based ``cell`` index of each field for every layout among the rejected pages."""
    fields = _with_expected_values(pages).selectExpr(
        "*", f"posexplode(array{CELL_NAMES}) AS (field_no, field)"
    )
    vote_sql = "int((get(headings, at) = heading) IS TRUE) + int((text <> '' AND text = get(expected, field_no)) IS TRUE)"
    votes = fields.join(
        broadcast(_most_common_headings(pages)), "field_no", "left"
    ).selectExpr(
        "layout",
        "field",
        f"posexplode(transform(cells, (text, at) -> {vote_sql})) AS (cell, votes)",
    )
    vote_totals = (
        votes.filter("votes > 0")
        .groupBy("layout", "field", "cell")
        .agg(*named_exprs(votes="sum(votes)"))
    )
    # Select the top-voted cell per field, then resolve conflicts by keeping the top-voted field per cell.
    best_cells = vote_totals.groupBy("layout", "field").agg(
        *named_exprs(cell="max_by(cell, struct(votes, -cell))", votes="max(votes)")
    )
    matches = best_cells.groupBy("layout", "cell").agg(
        *named_exprs(field="max(struct(votes, field)).field", votes="max(votes)")
    )
    page_counts = pages.filter("reason IS NOT NULL").groupBy("layout").count()
    positions = matches.join(page_counts, "layout").selectExpr(
        "layout", "field", "cell", "votes / count AS support"
    )
    return positions.filter(f"support >= {MIN_SUPPORT}")


def recover_records(pages: DataFrame, positions: DataFrame) -> DataFrame:
    """Reparse each rejected page using its layout's learned positions, flagging valid records as ``recovered``."""
    position_maps = positions.groupBy("layout").agg(
        *named_exprs(at="map_from_entries(collect_list(struct(field, cell)))")
    )
    cell_exprs = {
        name: f"get(cells, try_element_at(at, '{name}'))" for name in CELL_NAMES
    }
    # Discard a court date that has no courthouse, since it would be mistaken for a new court appointment.
    cell_exprs["next_court_date"] = (
        f"if({cell_exprs['courthouse_location']} IS NULL, NULL, {cell_exprs['next_court_date']})"
    )
    cell_exprs |= {name: f"coalesce({cell_exprs[name]}, '')" for name in OPTIONAL_CELLS}
    joined = salted_join(
        pages.filter("reason IS NOT NULL"), position_maps, ["layout"], "left"
    )
    records = with_parsed_record(
        joined.select(
            "*",
            *named_exprs(
                **cell_exprs, fields_located="coalesce(array_size(map_keys(at)), 0)"
            ),
        )
    )
    return records.withColumn("recovered", isnull("error")).select(
        *RECOVERED_RECORDS.columns
    )


def relearn_layouts(
    store: Store, responses: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Overwrite the learned positions and recovered records tables using the pages that ``layout`` rejects."""
    with staged(
        parse_responses_with_cells(responses.filter(_HAS_PAGE), layout).drop("html")
    ) as checks:
        relearn_from_checks(store, checks)


def relearn_from_checks(store: Store, checks: DataFrame) -> None:
    """Like ``relearn_layouts``, but take the staged output of ``parse_responses_with_cells`` as input."""
    pages = checks.filter(_HAS_PAGE).select(
        *_REQUEST_COLUMNS, "reason", "layout", "headings", "fields", "cells"
    )
    with staged(learn_positions(pages)) as positions:
        store.commit(
            replace={
                LEARNED_POSITIONS: positions,
                RECOVERED_RECORDS: recover_records(pages, positions),
            }
        )
