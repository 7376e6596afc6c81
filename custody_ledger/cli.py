"""Command-line interface with one subcommand per job, plus ``query`` to run a named query.

Each job is a function that takes the store as its first argument. Its docstring is used as the help text,
and its remaining parameters become command-line options, which are defined in ``OPTIONS``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from custody_ledger.capture import checks, profiles, relearning
from custody_ledger.capture.pages import DEFAULT_LAYOUT, Layout
from custody_ledger.catalog import Query, discover_queries
from custody_ledger.history import export, upkeep
from custody_ledger.history.entries import read_history_entries
from custody_ledger.loading import creation, current_state, cycle, ingest, landing
from custody_ledger.loading.records import REGISTRATIONS
from custody_ledger.models import (
    bond_amount,
    change_likelihood,
    intake_volume,
    long_stay,
)
from custody_ledger.plans import backfill, discovery, sweep
from custody_ledger.schemas import (
    BOND,
    BOOKING_RECORDS,
    CHARGES,
    INMATE,
    POLL,
    RESPONSES,
    SCAN_CURSOR,
    STORE_TABLES,
)
from custody_ledger.session import build_session
from custody_ledger.sharing import database, release, retention
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import open_tables, read_validated_parquet
from custody_ledger.streaming import health, loads, monitors
from custody_ledger.streaming.sink import drain

# Tables that gain a new directory with every load or micro-batch.
INCREMENTAL_TABLES = (
    *STORE_TABLES,
    BOOKING_RECORDS,
    SCAN_CURSOR,
    REGISTRATIONS,
    ingest.QUARANTINE,
    current_state.CURRENT_STATE,
    loads.CHANGE_FEED,
    loads.FEED_POSITIONS,
    loads.LATE_RECORDS,
    loads.SCAN_PASSES,
    loads.ANNOUNCEMENTS,
    monitors.ACTIVE_SET,
    monitors.PRIORITY_SET,
    health.CAPTURE_HEALTH,
    health.COUNTED_CHECKS,
)


def _layout_file(path: str) -> Layout:
    overrides = json.loads(Path(path).read_text())
    return {
        **DEFAULT_LAYOUT,
        **{field: tuple(position) for field, position in overrides.items()},
    }


OPTIONS = {
    "store": {"help": "the store's folder"},
    "responses": {
        "help": "Parquet files of captured responses, or a store that they were landed in"
    },
    "tables": {
        "help": "a folder of <table>.parquet files, or another store, to start from"
    },
    "layout": {
        "type": _layout_file,
        "help": "a JSON file that gives moved fields a new [table, row, cell]",
    },
    "delivery": {
        "type": int,
        "help": "the one batch_no to load; by default all that are outstanding",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "an ISO time with its zone; by default the latest check",
    },
    "miss_limit": {
        "type": int,
        "help": "the number of missing serials in a row that ends a scan",
    },
    "target": {"help": "the store to write to"},
    "keys": {"help": "the private store for the table from pseudonyms to ids"},
    "secret_file": {"type": Path, "help": "a file of at least 16 secret bytes"},
    "smallest_group": {
        "type": int,
        "help": "combinations of traits that fewer bookings share are blanked",
    },
    "hours": {
        "type": int,
        "help": "how long a booking is kept after its last check found it gone",
    },
    "source": {"help": "the folder in which Parquet files arrive"},
    "bonds": {"help": "the folder in which bond rows arrive"},
    "checkpoint": {"help": "the stream's checkpoint folder"},
    "every": {
        "help": "keep running with this trigger interval, such as '10 minutes', instead of stopping"
    },
}


def _read_responses(store: Store, location: str) -> DataFrame:
    source = open_tables(store.spark, location)
    if not isinstance(source, Store):
        return read_validated_parquet(store.spark, location, RESPONSES)
    if not source.has(landing.LANDED_RESPONSES):
        raise ValueError(f"no responses were landed in {location}")
    return landing.landed_responses(source).select(*RESPONSES.columns)


def _run_stream(writer: DataStreamWriter, every: str | None) -> None:
    if every is None:
        drain(writer)
    else:
        writer.trigger(processingTime=every).start().awaitTermination()


def create_store(store: Store, tables: str | None = None) -> None:
    """Create any of the seven core tables that do not exist yet."""
    creation.create_store(store, open_tables(store.spark, tables) if tables else None)


def land(store: Store, responses: str) -> None:
    """Archive responses by local date, storing invalid ones separately."""
    landing.land_responses(store, _read_responses(store, responses))


def load_intake(store: Store, responses: str, layout: Layout = DEFAULT_LAYOUT) -> None:
    """Load the responses to intake probes for new bookings."""
    ingest.load_intake(store, _read_responses(store, responses), layout)


def load_rechecks(
    store: Store, responses: str, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Load the re-checks of known bookings."""
    ingest.load_rechecks(store, _read_responses(store, responses), layout)


def load_deliveries(
    store: Store,
    responses: str,
    delivery: int | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> None:
    """Load intake and re-check responses, one delivery batch at a time."""
    if delivery is None:
        ingest.load_deliveries(store, _read_responses(store, responses), layout)
    else:
        ingest.load_delivery(store, _read_responses(store, responses), delivery, layout)


def load_and_plan(
    store: Store, responses: str, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Load intake and re-check responses and plan the next sweep."""
    cycle.load_and_plan(store, _read_responses(store, responses), layout)


def reload_quarantine(store: Store, layout: Layout) -> None:
    """Reprocess quarantined pages with a different layout."""
    ingest.reload_quarantine(store, layout)


def rebuild(store: Store, responses: str, layout: Layout = DEFAULT_LAYOUT) -> None:
    """Rebuild the tables from scratch using only the archived responses."""
    ingest.rebuild_store(store, _read_responses(store, responses), layout)


def plan_sweep(store: Store, as_of: datetime | None = None) -> None:
    """Overwrite the re-check worklist."""
    sweep.write_worklist(store, store.read(POLL), store.read(BOND), as_of)


def plan_backfill(store: Store) -> None:
    """Overwrite the list of missing IDs to backfill."""
    backfill.write_probe_list(store, store.read(INMATE))


def scan(
    store: Store,
    responses: str,
    miss_limit: int = discovery.MISS_LIMIT,
    tables: str | None = None,
) -> None:
    """Run one discovery scan for new bookings and save each day's cursor."""
    if tables:
        creation.create_store(store, open_tables(store.spark, tables), [SCAN_CURSOR])
    discovery.run_discovery_scan(store, _read_responses(store, responses), miss_limit)


def update_current_state(store: Store, tables: str) -> None:
    """Merge pending deliveries of typed records into the current-state table."""
    source = open_tables(store.spark, tables)
    current_state.init_current_state(store, source)
    current_state.merge_deliveries(store, source.read(BOOKING_RECORDS))


def compact_histories(store: Store, target: str) -> None:
    """Write the history tables with duplicate and unchanged rows removed."""
    upkeep.compact_histories(store, Store(store.spark, target))


def export_timelines(store: Store, target: str) -> None:
    """Write one JSON document per booking."""
    export.export_timelines(
        Store(store.spark, target),
        store.read(INMATE),
        store.read(POLL),
        read_history_entries(store),
    )


def export_database(store: Store, target: str) -> None:
    """Export the seven core tables as CSV files with consecutively numbered checks."""
    if not database.export_database(store, Store(store.spark, target)):
        raise SystemExit(
            "The export is written, but its checks do not fit 32-bit columns."
        )


def release_for_research(
    store: Store,
    target: str,
    keys: str,
    secret_file: Path,
    smallest_group: int = release.MIN_GROUP_SIZE,
) -> None:
    """Write pseudonymized bookings, with the key table in a separate store."""
    output_stores = Store(store.spark, target), Store(store.spark, keys)
    release.write_release(
        store, *output_stores, secret_file.read_bytes(), smallest_group
    )


def purge_expired(
    store: Store, target: str, hours: int = retention.RETENTION_HOURS
) -> None:
    """Write a new store that excludes bookings past the retention period."""
    retention.purge_expired(store, Store(store.spark, target), hours)


def list_rejected(
    store: Store, responses: str, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Write failed requests and unparseable pages with their bodies and rejection reasons."""
    checks.write_rejected_pages(store, _read_responses(store, responses), layout)


def draw_audit_sample(store: Store, responses: str) -> None:
    """Write a deterministic sample of responses for manual review of the parser."""
    profiles.write_audit_sample(store, _read_responses(store, responses))


def relearn_layouts(
    store: Store, responses: str, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Infer field positions on rejected pages and write the recovered records."""
    relearning.relearn_layouts(store, _read_responses(store, responses), layout)


def load_recovered(store: Store) -> None:
    """Load the records that relearn-layouts recovered."""
    ingest.load_recovered(store)


def train_models(store: Store, target: str) -> None:
    """Train and save the four models, with their held-out predictions and errors."""
    inmate_df, poll_df, bond_df, charges_df = map(
        store.read, (INMATE, POLL, BOND, CHARGES)
    )
    model_store = Store(store.spark, target)
    change_likelihood.evaluate_change_likelihood(
        model_store, poll_df, read_history_entries(store)
    )
    long_stay.evaluate_long_stays(model_store, poll_df, charges_df, bond_df)
    bond_amount.evaluate_bond_amounts(model_store, inmate_df, bond_df, charges_df)
    intake_volume.evaluate_intake_volume(model_store, inmate_df)


def consolidate(store: Store) -> None:
    """Compact the directories created by incremental loads into one per table."""
    store.consolidate(*INCREMENTAL_TABLES)


def stream_ingest(
    store: Store,
    source: str,
    checkpoint: str,
    every: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> None:
    """Update the seven core tables from a stream of responses."""
    _run_stream(
        loads.ingest_stream(store.spark, source, store.root, checkpoint, layout), every
    )


def stream_changes(
    store: Store, source: str, checkpoint: str, every: str | None = None
) -> None:
    """Append changes from a stream of typed records to the change feed."""
    _run_stream(loads.change_stream(store.spark, source, store.root, checkpoint), every)


def stream_cursor(
    store: Store, source: str, checkpoint: str, every: str | None = None
) -> None:
    """Advance the scan cursors from a stream of responses."""
    _run_stream(loads.cursor_stream(store.spark, source, store.root, checkpoint), every)


def stream_new_bookings(
    store: Store, source: str, tables: str, checkpoint: str, every: str | None = None
) -> None:
    """Emit bookings from a stream of typed records that are not in the given tables."""
    inmate_df = open_tables(store.spark, tables).read(INMATE)
    _run_stream(
        loads.new_booking_stream(
            store.spark, source, store.root, checkpoint, inmate=inmate_df
        ),
        every,
    )


def stream_active(
    store: Store, source: str, checkpoint: str, every: str | None = None
) -> None:
    """Update the active set from a stream of checks."""
    _run_stream(
        monitors.active_stream(store.spark, source, store.root, checkpoint), every
    )


def stream_priority(
    store: Store, source: str, bonds: str, checkpoint: str, every: str | None = None
) -> None:
    """Update the priority set from streams of checks and bond rows."""
    _run_stream(
        monitors.priority_stream(store.spark, source, bonds, store.root, checkpoint),
        every,
    )


def stream_capture_health(
    store: Store, source: str, checkpoint: str, every: str | None = None
) -> None:
    """Count incoming responses by outcome over a one-hour sliding window."""
    _run_stream(
        health.capture_health_stream(store.spark, source, store.root, checkpoint), every
    )


JOBS = (
    create_store,
    land,
    load_intake,
    load_rechecks,
    load_deliveries,
    load_and_plan,
    reload_quarantine,
    rebuild,
    plan_sweep,
    plan_backfill,
    scan,
    update_current_state,
    compact_histories,
    export_timelines,
    export_database,
    release_for_research,
    purge_expired,
    list_rejected,
    draw_audit_sample,
    relearn_layouts,
    load_recovered,
    train_models,
    consolidate,
    stream_ingest,
    stream_changes,
    stream_cursor,
    stream_new_bookings,
    stream_active,
    stream_priority,
    stream_capture_health,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="custody-ledger", description="Keep and query the history of bookings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            job_parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **OPTIONS[name]
            )

    subparsers.add_parser("list", help="List the named queries.")
    folders_parser = subparsers.add_parser(
        "folders", help="Print the folders that hold a table, for other programs."
    )
    folders_parser.add_argument("table")
    folders_parser.add_argument("--store", required=True, **OPTIONS["store"])
    query_parser = subparsers.add_parser("query", help="Run a named query.")
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument(
        "--data", required=True, help="a store, or a folder of <table>.parquet files"
    )
    query_parser.add_argument(
        "--out", help="a new folder for the result; without it the first rows are shown"
    )
    query_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "json", "csv")
    )
    return parser


def _describe_query(query: Query) -> str:
    description = inspect.getdoc(query).replace("\n\n", "\n")
    return f"{query.__name__}\n{textwrap.indent(description, '    ')}"


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        print(
            "\n".join(_describe_query(query) for query in discover_queries().values())
        )
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("custody_ledger").setLevel(logging.INFO)
    spark = build_session()
    if command == "query":
        result_df = discover_queries()[options["name"]](spark, options["data"])
        if options["out"]:
            result_df.write.save(options["out"], format=options["format"], header=True)
        else:
            result_df.show(truncate=False)
    elif command == "folders":
        print(*Store(spark, options["store"]).folders(options["table"]), sep="\n")
    else:
        options.pop("job")(Store(spark, options.pop("store")), **options)
