"""Link bookings of the same person by name and date of birth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from custody_ledger.functions.clock import local_day
from custody_ledger.functions.sql import named_exprs
from custody_ledger.functions.text import person_name
from custody_ledger.history.presence import summarize_checks
from custody_ledger.operators.components import connected_components
from custody_ledger.operators.similarity import fuzzy_self_join
from custody_ledger.operators.skew import salted_join
from custody_ledger.operators.timeline import (
    Timeline,
    overall,
    position,
    previous_non_null,
)
from custody_ledger.sources.scratch import materialize

IDENTITY_COLUMNS = ("name", "date_of_birth")

_HAS_IDENTITY = "name IS NOT NULL AND date_of_birth IS NOT NULL"


def filter_identified_bookings(inmate: DataFrame) -> DataFrame:
    """Normalize names and keep the bookings that have both a valid name and a date of birth."""
    return inmate.withColumn("name", person_name("name")).filter(_HAS_IDENTITY)


def repeat_bookings(inmate: DataFrame, poll: DataFrame) -> DataFrame:
    """Return repeat bookings of the same normalized name and date of birth, with days since the previous one ended."""
    bookings = filter_identified_bookings(inmate).select(
        "inmate_id", *IDENTITY_COLUMNS, "booked_date"
    )
    departures = summarize_checks(poll).select(
        "inmate_id", local_day("left_at").alias("left_on")
    )
    numbered_bookings = Timeline(
        bookings, IDENTITY_COLUMNS, ["booked_date", "inmate_id"]
    ).annotate(
        bookings.join(departures, "inmate_id", "left"),
        number=position(),
        first=overall("min", "struct(booked_date, inmate_id)"),
        before=previous_non_null("struct(inmate_id, left_on)"),
    )
    return numbered_bookings.filter("number > 1").select(
        "inmate_id",
        *named_exprs(
            booking_number="int(number)",
            first_id="first.inmate_id",
            previous_id="before.inmate_id",
            days_out="datediff(booked_date, before.left_on)",
        ),
    )


def distinct_identities(
    inmate: DataFrame, keys: Sequence[str] = IDENTITY_COLUMNS, **extra_aggs: str
) -> DataFrame:
    """Deduplicate bookings by ``keys`` (name and date of birth by default), using the lowest id as ``spelling_id``.

    Linking identities instead of bookings avoids a pair explosion for people with many bookings.
    ``extra_aggs`` are additional SQL aggregates over each identity's bookings.
    """
    grouped = filter_identified_bookings(inmate).groupBy(*keys)
    return materialize(
        grouped.agg(
            *named_exprs(
                spelling_id="min(inmate_id)", bookings="count(*)", **extra_aggs
            )
        )
    )


def assign_person_ids(
    inmate: DataFrame,
    identities: DataFrame,
    links: DataFrame,
    keys: Sequence[str] = IDENTITY_COLUMNS,
) -> DataFrame:
    """Assign each booking a ``person_id`` and that person's total number of ``bookings``.

    A person is a connected component of ``identities`` with ``links`` as edges, identified by its lowest
    booking id. A booking without a valid name or date of birth forms a singleton cluster. Extra columns
    in ``identities`` are propagated to the matching bookings.
    """
    components = connected_components(links, "node_a", "node_b").withColumnRenamed(
        "node", "spelling_id"
    )
    clustered = identities.join(components, "spelling_id", "left")
    members = materialize(
        clustered.withColumn("person_id", coalesce("component", "spelling_id"))
    )
    booking_counts = members.groupBy("person_id").agg(
        *named_exprs(bookings="sum(bookings)")
    )
    people = salted_join(members.drop("bookings"), booking_counts, ["person_id"])
    bookings = inmate.withColumn("name", person_name("name")).select("inmate_id", *keys)
    extra_cols = (
        name
        for name in identities.columns
        if name not in (*keys, "spelling_id", "bookings")
    )
    linked = salted_join(bookings.filter(_HAS_IDENTITY), people, keys)
    singletons = bookings.filter(f"NOT ({_HAS_IDENTITY})").select(
        "inmate_id", *named_exprs(person_id="inmate_id", bookings="1L")
    )
    return linked.select("inmate_id", "person_id", "bookings", *extra_cols).unionByName(
        singletons, allowMissingColumns=True
    )


def person_clusters(inmate: DataFrame) -> DataFrame:
    """Cluster bookings into people by transitively linking names within edit distance 2 that share a date of birth."""
    identities = distinct_identities(inmate)
    return assign_person_ids(
        inmate,
        identities,
        fuzzy_self_join(
            identities, "date_of_birth", "spelling_id", "name", spanning=True
        ),
    )
