"""One full intake and re-check cycle: load the captured responses, then plan the next sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custody_ledger.capture.pages import DEFAULT_LAYOUT, Layout
from custody_ledger.functions.sql import named_exprs
from custody_ledger.loading.ingest import load_responses
from custody_ledger.plans.sweep import TIERS, WORKLIST, write_worklist
from custody_ledger.schemas import BOND, POLL
from custody_ledger.sources.store import Store


def load_and_plan(
    store: Store, responses: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Load the responses, then overwrite the worklist only after the load has committed."""
    load_responses(store, responses, layout)
    write_worklist(store, store.read(POLL), store.read(BOND))


def summarize_cycle(store: Store, since_version: int) -> DataFrame:
    """Return each logged booking's state at ``since_version``, new check count, tier and first worklist slot."""
    totals = (
        store.read(POLL)
        .groupBy("inmate_id")
        .agg(*named_exprs(checks="count(*)", absences="count_if(status <> 200)"))
    )
    new_counts = (
        store.since(since_version)
        .read(POLL)
        .groupBy("inmate_id")
        .agg(
            *named_exprs(new_checks="count(*)", new_absences="count_if(status <> 200)")
        )
    )
    slots = (
        store.read(WORKLIST)
        .groupBy("inmate_id")
        .agg(*named_exprs(first_slot="min(slot)"))
    )
    bookings = totals.join(new_counts, "inmate_id", "left").fillna(0)
    prior_state_sql = "CASE WHEN checks = new_checks THEN 'new' WHEN absences = new_absences THEN 'active' ELSE 'gone' END"
    return (
        bookings.join(store.read(TIERS), "inmate_id", "left")
        .join(slots, "inmate_id", "left")
        .selectExpr(
            "inmate_id",
            f"{prior_state_sql} AS earlier_state",
            "coalesce(tier, 'gone') AS tier",
            "new_checks",
            "first_slot",
        )
    )
