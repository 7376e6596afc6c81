"""Profile captured data to detect site changes before they corrupt a load."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    translate,
    xxhash64,
)

from custody_ledger.capture.pages import repartition_for_parsing
from custody_ledger.capture.responses import classify_responses, outcome
from custody_ledger.functions.clock import MINUTE
from custody_ledger.functions.markup import table_shapes
from custody_ledger.functions.sql import named_exprs
from custody_ledger.functions.text import clean_text
from custody_ledger.operators.shares import with_share
from custody_ledger.operators.skew import MAX_BROADCAST_ROWS
from custody_ledger.schemas import RESPONSES, Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

TYPED_CELLS = ("dob", "height", "weight", "booked_date", "bail", "next_court_date")

AUDIT_SAMPLE = Table(
    "audit_sample",
    {
        "local_day": "date",
        "outcome": "string",
        "pick": "int",
        "stratum_size": "bigint",
        **RESPONSES.columns,
    },
)


def page_layout_census(responses: DataFrame) -> DataFrame:
    """Count pages per table layout, with each layout's first and last seen timestamps."""
    pages = repartition_for_parsing(
        responses.filter("http_status < 400").select("poll_id", "checked", "html")
    )
    layouts = pages.select(
        "poll_id", "checked", table_shapes(col("html")).alias("layout")
    ).distinct()
    return layouts.groupBy("layout").agg(
        *named_exprs(
            pages="count(*)", first_checked="min(checked)", last_checked="max(checked)"
        )
    )


def cell_format_profile(cells: DataFrame) -> DataFrame:
    """Return the format patterns of the typed cells, such as ``99/99/9999``, each with a count and an example."""
    texts = (
        cells.select("poll_id", *TYPED_CELLS)
        .distinct()
        .unpivot("poll_id", list(TYPED_CELLS), "field", "text")
    )
    texts = texts.filter("text IS NOT NULL").withColumn("text", clean_text("text"))
    alphanumerics = string.digits + string.ascii_uppercase + string.ascii_lowercase
    pattern = translate("text", alphanumerics, "9" * 10 + "A" * 26 + "a" * 26).alias(
        "shape"
    )
    counts = texts.groupBy("field", "text").agg(
        *named_exprs(cells="count(*)", first_poll_id="min(poll_id)")
    )
    counts = counts.groupBy("field", pattern).agg(
        *named_exprs(
            cells="sum(cells)",
            first_poll_id="min(first_poll_id)",
            example="min_by(text, first_poll_id)",
        )
    )
    return with_share(counts, ["field"], "cells").select(
        "field", "shape", "cells", "share", "first_poll_id", "example"
    )


def outage_episodes(responses: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Find runs of consecutive tumbling windows in which at least half of the requests failed."""
    window_micros = window_minutes * MINUTE
    slot = expr(
        f"(unix_micros(checked) - pmod(unix_micros(checked), {window_micros})) div {window_micros} AS slot"
    )
    requests = responses.select(
        "poll_id", "inmate_id", slot, (outcome() == "error").alias("failed")
    ).distinct()
    slots = requests.groupBy("slot").agg(
        *named_exprs(requests="count(*)", failures="count_if(failed)")
    )
    # An unpartitioned window is safe: there is one row per time slot, regardless of request volume.
    episode_id = col("slot") - row_number().over(Window.orderBy("slot"))
    slots = slots.filter("2 * failures >= requests").withColumn("episode", episode_id)
    episodes = slots.groupBy("episode").agg(
        *named_exprs(
            started=f"timestamp_micros(min(slot) * {window_micros})",
            ended=f"timestamp_micros((max(slot) + 1) * {window_micros})",
            requests="sum(requests)",
            failures="sum(failures)",
        )
    )
    failures = requests.filter("failed").join(
        broadcast(slots.select("slot", "episode")), "slot"
    )
    affected_bookings = failures.groupBy("episode").agg(
        *named_exprs(bookings_hit="count(DISTINCT inmate_id)")
    )
    return episodes.join(affected_bookings, "episode").drop("episode")


def sample_responses_for_audit(
    responses: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of checks, stratified by day, origin and outcome."""
    stratum_keys = ["local_day", "origin", "outcome"]
    checks = classify_responses(responses).select(*stratum_keys, "poll_id").distinct()
    # Spark applies the rank limit per stratum within each partition before shuffling.
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64("poll_id", lit(seed)), "poll_id"
    )
    sampled = checks.withColumn("pick", row_number().over(sample_window)).filter(
        f"pick <= {per_stratum}"
    )
    return sampled.join(
        checks.groupBy(*stratum_keys).agg(*named_exprs(stratum_size="count(*)")),
        stratum_keys,
    )


def write_audit_sample(
    store: Store, responses: DataFrame, per_stratum: int = 5, seed: int = 0
) -> None:
    """Overwrite the audit sample table with the sampled responses, including their bodies."""
    with staged(
        sample_responses_for_audit(responses, per_stratum, seed).drop("origin")
    ) as sampled_checks:
        if sampled_checks.count() <= MAX_BROADCAST_ROWS:
            sample = responses.join(broadcast(sampled_checks), "poll_id").distinct()
        else:
            sample = responses.dropDuplicates(["poll_id"]).join(
                sampled_checks, "poll_id"
            )
        store.commit(replace={AUDIT_SAMPLE: sample})
