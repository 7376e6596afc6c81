"""Reports on charges: all listed statutes, amendments and statute co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custody_ledger.functions.sql import named_exprs
from custody_ledger.functions.text import clean_text, lines
from custody_ledger.history.changes import booking_timeline
from custody_ledger.operators.cooccurrence import frequent_pairs
from custody_ledger.operators.timeline import previous_non_null


def _explode_statutes(cells: DataFrame) -> DataFrame:
    """Explode each booking's distinct charges texts into one row per statute, with the first and last poll id.

    A cell's lines alternate between statute and description. Most pages repeat an earlier text, so
    texts are deduplicated before they are split.
    """
    pages_df = cells.filter("inmate_id IS NOT NULL AND charges IS NOT NULL")
    distinct_texts_df = pages_df.groupBy(
        clean_text("inmate_id").alias("inmate_id"),
        clean_text("charges").alias("charges"),
    ).agg(*named_exprs(first_poll_id="min(poll_id)", last_poll_id="max(poll_id)"))
    charge_struct_sql = (
        "struct(at AS listed_at, line AS statute, get(charges, at + 1) AS description)"
    )
    line_pairs_sql = f"transform(charges, (line, at) -> {charge_struct_sql})"
    return distinct_texts_df.withColumn("charges", lines("charges")).selectExpr(
        "inmate_id",
        "first_poll_id",
        "last_poll_id",
        f"inline(filter({line_pairs_sql}, listing -> listing.listed_at % 2 = 0))",
    )


def all_charges(cells: DataFrame) -> DataFrame:
    """Return every statute ever listed for each booking. The history stores only the first one listed."""
    statutes_per_text_df = (
        _explode_statutes(cells)
        .groupBy("inmate_id", "statute", "first_poll_id", "last_poll_id")
        .agg(
            *named_exprs(
                description="min_by(description, listed_at)",
                counts="count(*)",
                is_first="min(listed_at) = 0",
            )
        )
    )
    return statutes_per_text_df.groupBy("inmate_id", "statute").agg(
        *named_exprs(
            description="max_by(description, last_poll_id)",
            first_poll_id="min(first_poll_id)",
            last_poll_id="max(last_poll_id)",
            most_counts="int(max(counts))",
            ever_first="any(is_first)",
        )
    )


def charge_cooccurrence(cells: DataFrame) -> DataFrame:
    """Return the statute pairs that co-occur in at least two bookings, with their lift."""
    pairs_df = frequent_pairs(
        _explode_statutes(cells), basket="inmate_id", item="statute"
    )
    return pairs_df.toDF(
        "statute_a", "statute_b", "together", "bookings_a", "bookings_b", "lift"
    )


def charge_amendments(charges: DataFrame, bond: DataFrame) -> DataFrame:
    """Count transitions between statutes, and how often the bond was lowered or raised in the same check."""
    events_df = charges.drop("description").unionByName(
        bond.selectExpr("poll_id", "inmate_id", "struct(amount) AS bond"),
        allowMissingColumns=True,
    )
    checks_df = events_df.groupBy("inmate_id", "poll_id").agg(
        *named_exprs(statute="max(statute)", bond="max(bond)")
    )
    lagged_df = booking_timeline(events_df).annotate(
        checks_df,
        from_statute=previous_non_null("statute"),
        old_bond=previous_non_null("bond"),
    )
    return (
        lagged_df.filter("statute <> from_statute")
        .groupBy("from_statute", *named_exprs(to_statute="statute"))
        .agg(
            *named_exprs(
                amendments="count(*)",
                bookings="count(DISTINCT inmate_id)",
                bond_lowered="count_if(bond.amount < old_bond.amount)",
                bond_raised="count_if(bond.amount > old_bond.amount)",
            )
        )
    )
