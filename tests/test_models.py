"""Test that each model uses the correct holdout set, beats a simple baseline on it and avoids data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from math import log
from statistics import fmean
from zoneinfo import ZoneInfo

import pytest

from custody_ledger.history.entries import read_history_entries
from custody_ledger.models import (
    bond_amount,
    change_likelihood,
    intake_volume,
    long_stay,
    queries,
)
from custody_ledger.models.evaluation import HOLDOUT_ERRORS
from custody_ledger.schemas import (
    BOND,
    CHARGES,
    COURT,
    HISTORY_TABLES,
    HOUSING,
    INMATE,
    POLL,
)
from custody_ledger.sources.tables import open_tables, read_tables
from tests.builders import START_TIME
from tests.support import assert_rows_equal, to_sorted_tuples, read_rows, write_tables

TWO_WEEKS = timedelta(days=14)


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def group_rows_by_booking(folder: str, table) -> dict[str, list[dict]]:
    rows_by_booking = defaultdict(list)
    for row in sorted(read_rows(folder, table), key=lambda row: row["poll_id"]):
        rows_by_booking[row["inmate_id"]].append(row)
    return rows_by_booking


def assert_beats_group_means(
    store, table, training, holdout, min_examples=1, scale=float
):
    """Assert that the model's holdout MSE is below a group-mean baseline and that both errors are recorded.

    ``training`` is a list of (group, value) pairs. ``holdout`` maps each expected output row, excluding its
    prediction, to its (group, value) pair.
    """
    values_by_group = defaultdict(list)
    for group, value in training:
        values_by_group[group].append(value)
    group_means = {
        group: fmean(values)
        for group, values in values_by_group.items()
        if group is not None and len(values) >= min_examples
    }
    global_mean = fmean(value for _, value in training)
    rows = to_sorted_tuples(store.read(table))
    assert [row[:-1] for row in rows] == to_sorted_tuples(holdout) and len(rows) >= 200
    model_mse = fmean((holdout[row[:-1]][1] - scale(row[-1])) ** 2 for row in rows)
    baseline_mse = fmean(
        (value - group_means.get(group, global_mean)) ** 2
        for group, value in holdout.values()
    )
    assert model_mse < baseline_mse
    assert_rows_equal(
        store.read(HOLDOUT_ERRORS), [(table.name, len(rows), model_mse, baseline_mse)]
    )


def test_change_likelihood_model_beats_rate_by_booking_age(spark, store, sample):
    polls_by_booking = group_rows_by_booking(sample, POLL)
    now = max(poll["checked"] for polls in polls_by_booking.values() for poll in polls)
    changed_poll_ids = {
        row["poll_id"] for table in HISTORY_TABLES for row in read_rows(sample, table)
    }
    training, holdout = [], {}
    for inmate_id, polls in polls_by_booking.items():
        start = min(poll["checked"] for poll in polls)
        for poll in polls[1:]:
            example = (
                min(7, (poll["checked"] - start).days),
                poll["poll_id"] in changed_poll_ids,
            )
            if now - poll["checked"] < TWO_WEEKS:
                holdout[poll["poll_id"], inmate_id, example[1]] = example
            else:
                training.append(example)
    tables = open_tables(spark, sample)
    change_likelihood.evaluate_change_likelihood(
        store, tables.read(POLL), read_history_entries(tables)
    )
    assert_beats_group_means(
        store, change_likelihood.CHANGE_LIKELIHOOD, training, holdout
    )


def test_long_stay_model_beats_rate_by_statute(spark, store, sample):
    polls_by_booking = group_rows_by_booking(sample, POLL)
    now = max(poll["checked"] for polls in polls_by_booking.values() for poll in polls)
    statutes = {
        (row["inmate_id"], row["poll_id"]): row["statute"]
        for row in read_rows(sample, CHARGES)
    }
    training, holdout = [], {}
    for inmate_id, polls in polls_by_booking.items():
        start = min(poll["checked"] for poll in polls)
        is_long_stay = all(
            poll["status"] == 200 or poll["checked"] - start >= TWO_WEEKS
            for poll in polls
        )
        example = statutes.get((inmate_id, polls[0]["poll_id"])), is_long_stay
        if now - start >= 3 * TWO_WEEKS:
            training.append(example)
        elif now - start >= TWO_WEEKS:
            holdout[inmate_id, is_long_stay] = example
    long_stay.evaluate_long_stays(
        store, *read_tables(spark, sample, POLL, CHARGES, BOND)
    )
    assert_beats_group_means(
        store, long_stay.LONG_STAYS, training, holdout, min_examples=20
    )


def test_bond_amount_model_beats_mean_by_statute(spark, store, sample):
    bonds = group_rows_by_booking(sample, BOND)
    charges = group_rows_by_booking(sample, CHARGES)
    bookings = read_rows(sample, INMATE)
    latest_booked_date = max(booking["booked_date"] for booking in bookings)
    training, holdout = [], {}
    for booking in bookings:
        inmate_id = booking["inmate_id"]
        amounts = [
            row["amount"] for row in bonds[inmate_id] if (row["amount"] or 0) > 0
        ]
        if amounts and charges[inmate_id]:
            example = charges[inmate_id][0]["statute"], log(amounts[0])
            if latest_booked_date - booking["booked_date"] < 2 * TWO_WEEKS:
                holdout[inmate_id, example[0], amounts[0]] = example
            else:
                training.append(example)
    bond_amount.evaluate_bond_amounts(
        store, *read_tables(spark, sample, INMATE, BOND, CHARGES)
    )
    assert_beats_group_means(
        store, bond_amount.EXPECTED_BONDS, training, holdout, min_examples=5, scale=log
    )


def test_intake_volume_model_beats_mean_by_weekday_and_hour(spark, store, sample):
    local_times = [
        row["_created_at"].astimezone(ZoneInfo("America/Chicago"))
        for row in read_rows(sample, INMATE)
    ]
    hourly_counts = Counter((time.date(), time.hour) for time in local_times)
    first_day = min(hourly_counts)[0]
    last_day = max(hourly_counts)[0]
    training, holdout = [], {}
    for days_ago in range((last_day - first_day).days + 1):
        day = last_day - timedelta(days_ago)
        for hour in range(24):
            example = (day.weekday(), hour), hourly_counts[day, hour]
            if days_ago < 14:
                holdout[day, hour, example[1]] = example
            else:
                training.append(example)
    intake_volume.evaluate_intake_volume(store, *read_tables(spark, sample, INMATE))
    assert_beats_group_means(store, intake_volume.INTAKE_VOLUME, training, holdout)


def test_recheck_features_do_not_leak_poll_outcome(spark, tmp_path):
    rows = {
        POLL: [(n, "a", 200, START_TIME + timedelta(days=n)) for n in (1, 2, 3)],
        HOUSING: [(1, "a", "RECEPTION"), (2, "a", "U-1"), (2, "a", "U-1")],
        COURT: [(3, "a", date(2024, 4, 1), "")],
    }
    tables = open_tables(spark, write_tables(tmp_path, rows))
    features_df = change_likelihood.recheck_traits(
        tables.read(POLL), read_history_entries(tables)
    )
    assert to_sorted_tuples(
        features_df.select("poll_id", "age", "hours", "place", "hearing", "changed")
    ) == [
        (2, 1, 24.0, "RECEPTION", None, True),
        (3, 2, 24.0, "cell", None, True),
    ]


def test_predictions_are_neutral_without_training_data(spark, tmp_path):
    booking = {
        "inmate_id": "a",
        "booked_date": START_TIME.date(),
        "_created_at": START_TIME,
    }
    folder = write_tables(
        tmp_path,
        {
            POLL: [(1, "a", 200, START_TIME), (2, "a", 500, START_TIME)],
            INMATE: [booking],
        },
    )
    assert_rows_equal(
        queries.change_likelihood_model(spark, folder), [(2, "a", False, 0.5)]
    )
    assert queries.long_stay_model(spark, folder).isEmpty()
    assert (
        to_sorted_tuples(
            queries.intake_volume_forecast(spark, folder).select("predicted")
        )
        == [(0.0,)] * 24
    )


def test_unseen_statute_falls_back_to_grade_estimate_without_target_leakage(
    spark, tmp_path
):
    training = [
        (f"S{n}", "GRAVE x" if n < 10 else "PETTY x", 100_000 if n < 10 else 1_000, 100)
        for n in range(20)
    ]
    holdout = [("N1", "GRAVE y", 1, 0), ("N2", "GRAVE y", 10**9, 0), ("N3", None, 5, 0)]
    tables = defaultdict(list)
    for poll_id, (statute, description, amount, age_days) in enumerate(
        training + holdout
    ):
        booked_at = START_TIME - timedelta(days=age_days)
        tables[INMATE].append(
            {
                "inmate_id": statute,
                "booked_date": booked_at.date(),
                "_created_at": booked_at,
            }
        )
        tables[CHARGES] += [(poll_id, statute, statute, description)] * 2
        tables[BOND].append((poll_id, statute, Decimal(amount), None))
    result_df = queries.bond_amount_model(spark, write_tables(tmp_path, tables))
    predictions = dict(to_sorted_tuples(result_df.select("statute", "expected_amount")))
    assert 50_000 < predictions["N1"] == predictions["N2"] < 100_000
    assert predictions["N3"] == pytest.approx(10_000)
