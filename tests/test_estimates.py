"""Test that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean
from zoneinfo import ZoneInfo

import pytest

from custody_ledger.capture import profiles
from custody_ledger.capture.queries import page_audit_sample
from custody_ledger.reports import queries
from custody_ledger.schemas import POLL, RESPONSES
from tests.brute_force import deduplicate_and_sort, is_present
from tests.support import collect_dicts, create_df, to_sorted_tuples, read_rows


def to_local_date(timestamp):
    return timestamp.astimezone(ZoneInfo("America/Chicago")).date()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, awkward) -> str:
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def checks(folder) -> list[dict]:
    return read_rows(folder, POLL)


def test_approx_bookings_seen_is_within_error_bound(spark, folder, checks):
    ids_by_day = defaultdict(list)
    for poll in checks:
        if poll["status"] == 200:
            ids_by_day[to_local_date(poll["checked"])].append(poll["inmate_id"])
    rows = to_sorted_tuples(queries.approx_bookings_seen(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (day, len(ids)) for day, ids in ids_by_day.items()
    )
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            exact_count = len(
                {
                    inmate_id
                    for offset in range(window_days)
                    for inmate_id in ids_by_day.get(day - timedelta(offset), [])
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_revisit_quantiles_are_within_error_bound(spark, folder, checks):
    gaps_by_day = defaultdict(list)
    for (prev_id, prev_checked), (inmate_id, checked) in pairwise(
        sorted((poll["inmate_id"], poll["checked"]) for poll in checks)
    ):
        if prev_id == inmate_id:
            gaps_by_day[to_local_date(checked)].append(
                (checked - prev_checked) // timedelta(seconds=1)
            )
    rows = to_sorted_tuples(queries.approx_revisit_quantiles(spark, folder))
    assert [row[:3] for row in rows] == sorted(
        (day, len(gaps), max(gaps)) for day, gaps in gaps_by_day.items()
    )
    for day, count, _, *estimates in rows:
        gaps, rank_tolerance = sorted(gaps_by_day[day]), 0.01 * count + 1
        assert estimates == sorted(estimates) and set(estimates) <= set(gaps)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                bisect_left(gaps, estimate) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(gaps, estimate) + rank_tolerance
            )


def test_approx_most_requested_is_within_error_bound(spark, folder, checks):
    exact_counts = Counter(
        (to_local_date(poll["checked"]), poll["inmate_id"]) for poll in checks
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    rows = to_sorted_tuples(queries.approx_most_requested(spark, folder))
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.02 * daily_totals[key[0]]
    } <= {row[:2] for row in rows}
    for day, inmate_id, estimate, total in rows:
        assert (
            total == daily_totals[day] and exact_counts[day, inmate_id] >= 0.01 * total
        )
        assert abs(estimate - exact_counts[day, inmate_id]) <= 0.01 * total


def test_audit_sample_is_uniform_within_each_stratum(spark, folder):
    strata = defaultdict(list)
    sampled_ranks = defaultdict(list)
    for row in deduplicate_and_sort(read_rows(folder, RESPONSES)):
        outcome = (
            "present"
            if is_present(row)
            else "absent" if row["http_status"] == 500 else "error"
        )
        strata[to_local_date(row["checked"]), row["origin"], outcome].append(
            row["poll_id"]
        )
    for day, origin, outcome, sample_number, stratum_size, poll_id in to_sorted_tuples(
        page_audit_sample(spark, folder)
    ):
        poll_ids, ranks = (
            strata[day, origin, outcome],
            sampled_ranks[day, origin, outcome],
        )
        ranks.append((poll_ids.index(poll_id) + 0.5) / stratum_size)
        assert (sample_number, stratum_size) == (len(ranks), len(poll_ids))
    assert {key: len(set(ranks)) for key, ranks in sampled_ranks.items()} == {
        key: min(5, len(poll_ids)) for key, poll_ids in strata.items()
    }
    assert (
        0.42 < fmean(rank for ranks in sampled_ranks.values() for rank in ranks) < 0.58
    )


def test_audit_sample_ignores_row_order_and_preserves_response_bodies(
    spark, store, awkward
):
    responses = deduplicate_and_sort(read_rows(awkward, RESPONSES))
    profiles.write_audit_sample(
        store, create_df(spark, RESPONSES, responses).repartition(3)
    )
    sample_df = store.read(profiles.AUDIT_SAMPLE)
    expected_df = page_audit_sample(spark, awkward)
    assert to_sorted_tuples(sample_df.select(*expected_df.columns)) == to_sorted_tuples(
        expected_df
    )
    assert all(
        row in responses for row in collect_dicts(sample_df.select(*RESPONSES.columns))
    )
