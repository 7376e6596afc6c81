"""Export each booking's identity fields and event timeline as a JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.entries import ENTRY_VALUES
from custody_ledger.schemas import INMATE, Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

# Each document is a single JSON line that must fit in one task's memory. This many events is about 0.5 GB.
MAX_EVENTS = 5_000_000

_EVENT = {"poll_id": "bigint", "kind": "string", "checked": "timestamp", **ENTRY_VALUES}
_EVENTS = (
    f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _EVENT.items())}>>"
)

TIMELINES = Table("timelines", {**INMATE.columns, "events": _EVENTS}, format="json")


class DocumentTooLarge(ValueError):
    """Raised when a booking exceeds the maximum number of events per document."""


def _build_events(poll: DataFrame, entries: DataFrame) -> DataFrame:
    """Union each booking's arrival, departure (first absence) and deduplicated history entries."""
    boundary_checks = poll.groupBy("inmate_id").agg(
        *named_exprs(
            arrival="min(struct(poll_id, checked))",
            departure="min(struct(poll_id, checked)) FILTER (WHERE status <> 200)",
        )
    )
    custody_events = boundary_checks.unpivot(
        "inmate_id", ["arrival", "departure"], "kind", "check"
    ).filter("check IS NOT NULL")
    change_events = entries.withColumnRenamed("history", "kind").distinct()
    return change_events.unionByName(
        custody_events.select("inmate_id", "kind", "check.*"), allowMissingColumns=True
    )


def export_timelines(
    target: Store,
    inmate: DataFrame,
    poll: DataFrame,
    entries: DataFrame,
    max_events: int = MAX_EVENTS,
) -> None:
    """Overwrite the export with one JSON line per registered booking, containing all of its events in order.

    Documents are never truncated. If a booking exceeds ``max_events``, nothing is written and
    ``DocumentTooLarge`` is raised with the booking's id.
    """
    with staged(
        _build_events(poll, entries).join(inmate, "inmate_id", "semi")
    ) as events:
        if (
            oversized := events.groupBy("inmate_id")
            .count()
            .filter(f"count > {max_events}")
            .take(3)
        ):
            raise DocumentTooLarge(
                f"bookings with more than {max_events} events: {dict(oversized)}"
            )
        sorted_events = events.groupBy("inmate_id").agg(
            sort_array(collect_list(struct(*_EVENT))).alias("events")
        )
        documents = inmate.join(sorted_events, "inmate_id", "left")
        target.commit(
            replace={
                TIMELINES: documents.selectExpr(
                    *INMATE.columns, "coalesce(events, array()) AS events"
                )
            }
        )


def summarize_timelines(export_store: Store) -> DataFrame:
    """Read an export and return each booking's event count, ordered event kinds and last ``poll_id``."""
    summary_cols = named_exprs(
        events="bigint(size(events))",
        kinds="array_join(events.kind, '>')",
        last_poll_id="array_max(events.poll_id)",
    )
    return export_store.read(TIMELINES).select("inmate_id", "name", *summary_cols)
