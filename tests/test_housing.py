"""Test cellmate overlaps and contact tracing against hand-computed cases."""

from __future__ import annotations

from datetime import timedelta

from custody_ledger.reports.housing import cellmate_overlaps, contact_reach
from custody_ledger.schemas import HOUSING, POLL
from tests.builders import START_TIME
from tests.support import create_df, to_sorted_tuples


def hour(offset: int):
    return START_TIME + timedelta(hours=offset)


def build_housing_and_poll_tables(
    spark, stays: dict[str, list[tuple[int, str | None]]]
):
    """Build housing and poll DataFrames from each booking's (hour offset, new location or None) polls."""
    polls = list(
        enumerate(
            (inmate_id, offset, location)
            for inmate_id, events in stays.items()
            for offset, location in events
        )
    )
    housing_rows = [
        (poll_id, inmate_id, location)
        for poll_id, (inmate_id, _, location) in polls
        if location
    ]
    poll_rows = [
        (poll_id, inmate_id, 200, hour(offset))
        for poll_id, (inmate_id, offset, _) in polls
    ]
    return create_df(spark, HOUSING, housing_rows), create_df(spark, POLL, poll_rows)


def test_overlaps_are_summed_excluding_adjacent_intervals_and_common_areas(spark):
    stays = {
        "a": [(0, "X-1"), (10, "RECEPTION"), (20, None)],
        "b": [(1, "X-1"), (3, "RECEPTION"), (8, "X-1"), (10, "RECEPTION"), (20, None)],
        "c": [(10, "X-1"), (12, None)],
    }
    assert to_sorted_tuples(
        cellmate_overlaps(*build_housing_and_poll_tables(spark, stays))
    ) == [("X-1", "a", "b", hour(1), hour(10), 4 * 3600)]


def test_exposure_propagates_forward_in_time_up_to_three_hops(spark):
    stays = {
        "source": [
            (0, "X-0"),
            (2, "INFIRMARY"),
            (3, "X-1"),
            (5, "RECEPTION"),
            (20, "X-9"),
            (21, None),
        ],
        "too early": [(0, "X-0"), (9, None)],
        "first": [(4, "X-1"), (6, "X-2"), (8, None)],
        "second": [(0, "X-2"), (9, "X-3"), (11, None)],
        "third": [(10, "X-3"), (12, "X-4"), (14, None)],
        "too far": [(12, "X-4"), (14, None)],
        "twice": [(7, "X-2"), (8, "X-9"), (21, None)],
    }
    assert to_sorted_tuples(
        contact_reach(*build_housing_and_poll_tables(spark, stays))
    ) == [
        ("first", 1, hour(4)),
        ("second", 2, hour(6)),
        ("source", 0, hour(2)),
        ("third", 3, hour(10)),
        ("twice", 1, hour(7)),
    ]


def test_contact_tracing_handles_skewed_cell_without_enumerating_pairs(spark):
    cellmate_stays = {str(i): [(0, "X-1"), (5, None)] for i in range(50_000)}
    stays = {"source": [(0, "INFIRMARY"), (1, "X-1"), (2, None)], **cellmate_stays}
    exposures_df = contact_reach(*build_housing_and_poll_tables(spark, stays))
    assert to_sorted_tuples(exposures_df.groupBy("hops", "exposed_at").count()) == [
        (0, hour(0), 1),
        (1, hour(1), len(cellmate_stays)),
    ]
