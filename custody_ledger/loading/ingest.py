"""Ingestion of captured responses into the seven store tables.

Intake, re-check, batch delivery and streaming loads share one code path. Any sequence of loads gives the
same result as a single load of all responses in ``poll_id`` order, regardless of batching, arrival order
or duplicates. Each load is a single commit.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from custody_ledger.capture.checks import (
    accepted_records,
    poll_log,
    parse_responses,
    set_aside,
)
from custody_ledger.capture.pages import DEFAULT_LAYOUT, Layout
from custody_ledger.capture.relearning import RECOVERED_RECORDS
from custody_ledger.capture.responses import (
    INTAKE,
    RECHECK,
    list_batch_numbers,
    min_poll_id_predicate,
)
from custody_ledger.functions.sql import named_exprs, union_all
from custody_ledger.history.changes import compute_new_entries
from custody_ledger.history.entries import (
    HISTORIES,
    split_entries,
    read_history_entries,
)
from custody_ledger.loading.records import (
    REGISTRATIONS,
    corrected_entries,
    get_first_intakes,
    registrations,
)
from custody_ledger.schemas import (
    BOOKING_RECORDS,
    HISTORY_TABLES,
    INMATE,
    POLL,
    RESPONSES,
    Table,
)
from custody_ledger.sources.scratch import scratch_scope, staged
from custody_ledger.sources.store import Store

QUARANTINE = Table(
    "quarantine", {**RESPONSES.columns, "reason": "string"}, key=("poll_id",)
)

_HORIZON_KEY = "horizon"
_DELIVERIES_KEY = "deliveries"

# Tables with at most one row per check, mapped to the function that builds their rows from the checks.
_CHECK_ROW_BUILDERS = {
    POLL: poll_log,
    BOOKING_RECORDS: accepted_records,
    QUARANTINE: set_aside,
}


def get_load_horizon(store: Store) -> int | None:
    """Return the highest ``poll_id`` in the store before its first load.

    The source records for those rows were not retained, so late data cannot be merged into that range:
    responses at or below the horizon are rejected as stale. The first load sets the horizon permanently.
    """
    if store.has_mark(_HORIZON_KEY):
        return store.mark(_HORIZON_KEY)
    poll_ids = union_all(
        store.read(table).select("poll_id") for table in (POLL, *HISTORY_TABLES)
    )
    return poll_ids.selectExpr("max(poll_id)").first()[0]


def load_responses(
    store: Store,
    responses: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    marks: Mapping[str, Any] | None = None,
) -> None:
    """Log the checks, register new bookings, update the histories and quarantine unparseable responses.

    The typed records are also persisted, since a late-arriving page may require replaying them. ``marks``
    are written in the same commit as the rows.
    """
    horizon = get_load_horizon(store)
    _load_checks(
        store,
        parse_responses(responses, layout, horizon),
        responses,
        {_HORIZON_KEY: horizon, **(marks or {})},
    )


def _load_checks(
    store: Store,
    checks: DataFrame,
    poll_ids: DataFrame,
    marks: Mapping[str, Any],
    release: bool = False,
) -> None:
    """Commit the changes derived from ``checks``. ``poll_ids`` is any cheap-to-scan DataFrame with their ``poll_id``.

    If ``release`` is set, checks that now parse are deleted from the quarantine in the same commit.
    """
    overlap_predicate = (
        min_poll_id_predicate(poll_ids) if store.has_mark(_HORIZON_KEY) else "false"
    )
    recent = {
        table: store.read(table).filter(overlap_predicate)
        for table in _CHECK_ROW_BUILDERS
    }
    existing_rows = _filter_by_poll_ids(recent, poll_ids) if release else recent
    with scratch_scope(), staged(_flag_loaded(checks, existing_rows)) as checks:
        new_rows = {
            table: build_rows(checks.filter(f"NOT in_{table.name}"))
            for table, build_rows in _CHECK_ROW_BUILDERS.items()
        }
        records = new_rows[BOOKING_RECORDS]
        pruned_store = store.about(records)
        with (
            corrected_entries(
                records, recent[BOOKING_RECORDS], read_history_entries(pruned_store)
            ) as entries,
            registrations(pruned_store, records) as upserts,
        ):
            retracted = entries.filter("withdrawn")
            retracted_labels = {
                label for (label,) in retracted.select("history").distinct().collect()
            }
            deletes = split_entries(
                retracted,
                [history for history in HISTORIES if history.label in retracted_labels],
            )
            if release:
                deletes[QUARANTINE] = checks.filter("in_quarantine AND reason IS NULL")
            store.commit(
                append={**new_rows, **split_entries(entries.filter("NOT withdrawn"))},
                upsert=upserts,
                withdraw=deletes,
                marks=marks,
            )


def _filter_by_poll_ids(
    tables: Mapping[Table, DataFrame], poll_ids: DataFrame
) -> dict[Table, DataFrame]:
    """Semi-join each table on ``poll_id``. Quarantined checks span the whole log, so a lower bound prunes little."""
    distinct_ids = poll_ids.select("poll_id").distinct()
    return {
        table: df.join(distinct_ids, "poll_id", "semi") for table, df in tables.items()
    }


def _flag_loaded(checks: DataFrame, recent: Mapping[Table, DataFrame]) -> DataFrame:
    """Add an ``in_<table>`` flag per table, true if that table already has a row for the check."""
    loaded_ids = union_all(
        df.selectExpr("poll_id", f"'{table.name}' AS holder")
        for table, df in recent.items()
    )
    flags = {f"in_{table.name}": f"any(holder = '{table.name}')" for table in recent}
    # Do not quarantine a recovered page again when it is redelivered.
    flags[f"in_{QUARANTINE.name}"] += f" OR any(holder = '{BOOKING_RECORDS.name}')"
    return checks.join(
        loaded_ids.groupBy("poll_id").agg(*named_exprs(**flags)), "poll_id", "left"
    ).fillna(False, list(flags))


def load_intake(
    store: Store, responses: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Load intake probes for new ids. Parseable pages register and log their booking; misses write no rows."""
    load_responses(store, responses.filter(f"origin = '{INTAKE}'"), layout)


def load_rechecks(
    store: Store, responses: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Load re-check responses, logging each result as present or absent. No bookings are registered."""
    load_responses(store, responses.filter(f"origin = '{RECHECK}'"), layout)


def load_delivery(
    store: Store, responses: DataFrame, batch_no: int, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Load one delivery and mark it complete. Deliveries that are already complete are skipped."""
    completed_batches = store.mark(_DELIVERIES_KEY, default=[])
    if batch_no not in completed_batches:
        load_responses(
            store,
            responses.filter(f"batch_no = {batch_no}"),
            layout,
            {_DELIVERIES_KEY: [*completed_batches, batch_no]},
        )


def load_deliveries(
    store: Store, responses: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Load the pending deliveries one at a time, oldest first."""
    for batch_no in list_batch_numbers(responses):
        load_delivery(store, responses, batch_no, layout)


def reload_quarantine(store: Store, *layouts: Layout) -> None:
    """Reparse the quarantined pages with each of the given layouts in turn.

    Pages that parse are merged in ``poll_id`` order and deleted from the quarantine. The rest stay
    quarantined with their body and reason.
    """
    horizon = get_load_horizon(store)
    for layout in layouts:
        pages = store.read(QUARANTINE).filter("http_status < 400").drop("reason")
        _load_checks(
            store,
            parse_responses(pages, layout, horizon),
            pages,
            {_HORIZON_KEY: horizon},
            release=True,
        )


def load_recovered(store: Store) -> None:
    """Load the records recovered by the latest ``relearn_layouts`` run, as if their pages had parsed normally."""
    horizon = get_load_horizon(store)
    recovered = store.read(RECOVERED_RECORDS).filter(
        "recovered" if horizon is None else f"recovered AND poll_id > {horizon}"
    )
    checks = recovered.drop("reason").select(
        "*", *named_exprs(reason="string(NULL)", html="string(NULL)")
    )
    _load_checks(store, checks, recovered, {_HORIZON_KEY: horizon}, release=True)


def rebuild_store(
    store: Store, archive: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Rebuild the store's tables from the archived responses alone, e.g. after a parser fix."""
    with staged(parse_responses(archive, layout)) as checks:
        rebuild_from_checks(store, checks)


def rebuild_from_checks(store: Store, checks: DataFrame) -> None:
    """Overwrite the store's tables from staged checks, as returned by ``parse_responses``."""
    rows_by_table = {
        table: build_rows(checks) for table, build_rows in _CHECK_ROW_BUILDERS.items()
    }
    records = rows_by_table[BOOKING_RECORDS]
    with (
        staged(compute_new_entries(records)) as entries,
        staged(get_first_intakes(records)) as first_intakes,
    ):
        store.commit(
            replace={
                **rows_by_table,
                **split_entries(entries),
                INMATE: first_intakes,
                REGISTRATIONS: first_intakes,
            },
            marks={_HORIZON_KEY: None, _DELIVERIES_KEY: []},
        )
