"""Current-state table with one row per booking, maintained by upserting typed records.

Each value is stored with the ``poll_id`` of its latest observation, so blank, late-arriving and duplicate
records never overwrite a newer value. Merging deliveries is idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from custody_ledger.capture.responses import list_batch_numbers
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.entries import (
    ENTRY_VALUES,
    STATE_HISTORIES,
    read_history_entries,
)
from custody_ledger.history.state import STATE_COLUMNS
from custody_ledger.schemas import MONEY_TYPE, Table
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import TableSource

CURRENT_VALUES = {
    "inmate_id": "string",
    "housing": "string",
    "visiting": "string",
    "statute": "string",
    "bond_amount": MONEY_TYPE,
    "bond_status": "string",
    "last_poll_id": "bigint",
}
# Columns populated from each history. The columns in a group are always updated together.
_COLUMNS_BY_HISTORY = {
    "bond": ("bond_poll_id", "bond_amount", "bond_status"),
    "charges": ("charges_poll_id", "statute"),
    "housing": ("housing_poll_id", "housing"),
    "visitation": ("visitation_poll_id", "visiting"),
}
CURRENT_STATE = Table(
    "current_state",
    {
        **CURRENT_VALUES,
        **{f"{label}_poll_id": "bigint" for label in _COLUMNS_BY_HISTORY},
    },
    key=("inmate_id",),
    by_booking=True,
)

_MERGED_DELIVERIES_KEY = "current_state_deliveries"


def _to_state_rows(observations: DataFrame) -> DataFrame:
    """Flatten rows with one struct per history (null if not observed) to the current-state schema."""
    values = {
        name: STATE_COLUMNS[name]
        for _, *names in _COLUMNS_BY_HISTORY.values()
        for name in names
    }
    poll_ids = {
        f"{label}_poll_id": f"CASE WHEN {label} IS NOT NULL THEN poll_id END"
        for label in _COLUMNS_BY_HISTORY
    }
    return observations.select(
        "inmate_id",
        *named_exprs(**values, **poll_ids, last_poll_id="poll_id", is_news="true"),
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the values with the highest ``poll_id`` per booking and history, preferring incoming rows on ties."""
    latest_exprs = {
        f"newest_{label}": f"max_by(struct({', '.join(names)}), struct({label}_poll_id, is_news))"
        for label, names in _COLUMNS_BY_HISTORY.items()
    }
    bookings = states.groupBy("inmate_id").agg(
        *named_exprs(**latest_exprs, last_poll_id="max(last_poll_id)")
    )
    return bookings.select(
        "inmate_id", "last_poll_id", *(f"{alias}.*" for alias in latest_exprs)
    )


def init_current_state(store: Store, histories: TableSource) -> None:
    """Create the current-state table from the stored histories if it does not exist."""
    if not store.has(CURRENT_STATE):
        struct_exprs = {
            label: f"CASE history WHEN '{label}' THEN struct({', '.join(ENTRY_VALUES)}) END"
            for label in _COLUMNS_BY_HISTORY
        }
        observations = read_history_entries(histories, STATE_HISTORIES).select(
            "inmate_id", "poll_id", *named_exprs(**struct_exprs)
        )
        store.commit(
            append={CURRENT_STATE: _get_latest_states(_to_state_rows(observations))}
        )


def compute_merged_states(current: DataFrame, records: DataFrame) -> DataFrame:
    """Return the merged state row for each booking in ``records``, whether new or existing."""
    observation_exprs = named_exprs(
        **{history.label: history.observation for history in STATE_HISTORIES}
    )
    incoming = _to_state_rows(
        records.select("inmate_id", "poll_id", *observation_exprs)
    )
    existing = current.join(records.select("inmate_id").distinct(), "inmate_id", "semi")
    return _get_latest_states(
        incoming.unionByName(existing.selectExpr("*", "false AS is_news"))
    )


def merge_deliveries(store: Store, records: DataFrame) -> None:
    """Upsert the pending deliveries of records, oldest first, with one commit per delivery."""
    for batch_no in list_batch_numbers(records):
        merged_batches = store.mark(_MERGED_DELIVERIES_KEY, default=[])
        if batch_no not in merged_batches:
            delivery = records.filter(f"batch_no = {batch_no}")
            states = compute_merged_states(
                store.about(delivery).read(CURRENT_STATE), delivery
            )
            store.commit(
                upsert={CURRENT_STATE: states},
                marks={_MERGED_DELIVERIES_KEY: [*merged_batches, batch_no]},
            )
