"""Named model queries: each trains on a data directory and returns its holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custody_ledger.history.entries import read_history_entries
from custody_ledger.models import (
    bond_amount,
    change_likelihood,
    intake_volume,
    long_stay,
)
from custody_ledger.schemas import BOND, CHARGES, INMATE, POLL
from custody_ledger.sources.tables import create_scratch_store, open_tables, read_tables


def change_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a re-check will detect a change.

    Returns one row per re-check in the two-week holdout period, with whether it changed a history and the
    ``probability`` predicted from point-in-time features.
    """
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(spark, "models")
    change_likelihood.evaluate_change_likelihood(
        store, tables.read(POLL), read_history_entries(tables)
    )
    return store.read(change_likelihood.CHANGE_LIKELIHOOD)


def long_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a booking's first check whether the stay will last at least two weeks.

    Returns one row per holdout booking (first checked two to six weeks before the log ends), with the actual
    outcome and the ``probability`` predicted from its charge and bond.
    """
    store = create_scratch_store(spark, "models")
    long_stay.evaluate_long_stays(
        store, *read_tables(spark, data_dir, POLL, CHARGES, BOND)
    )
    return store.read(long_stay.LONG_STAYS)


def bond_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a booking's first bond amount from its charge alone, for outlier detection.

    Returns one row per booking in the four-week holdout period, with its statute and its actual and
    expected amounts.
    """
    store = create_scratch_store(spark, "models")
    bond_amount.evaluate_bond_amounts(
        store, *read_tables(spark, data_dir, INMATE, BOND, CHARGES)
    )
    return store.read(bond_amount.EXPECTED_BONDS)


def intake_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of new bookings that intake will find each hour.

    Returns one row per local hour in the two-week holdout period, with the actual count and the forecast
    from the weekly seasonality of earlier data.
    """
    store = create_scratch_store(spark, "models")
    intake_volume.evaluate_intake_volume(store, *read_tables(spark, data_dir, INMATE))
    return store.read(intake_volume.INTAKE_VOLUME)
