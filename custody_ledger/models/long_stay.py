"""Predict which new bookings will last at least two weeks, to plan bed capacity and size later sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from custody_ledger.functions.clock import DAY, elapsed_micros
from custody_ledger.functions.fields import charge_grade
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.presence import summarize_checks, latest_check_time
from custody_ledger.models import classifier
from custody_ledger.models.evaluation import write_evaluation, with_baseline
from custody_ledger.schemas import Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

LONG_STAY_THRESHOLD = 14 * DAY
HOLDOUT_PERIOD = 42 * DAY
BASELINE_MIN_EXAMPLES = 20

LONG_STAYS = Table(
    "long_stays",
    {"inmate_id": "string", "long_stay": "boolean", "probability": "double"},
)

FEATURE_TERMS = (("statute",), ("grade",), ("bond",))


def build_stay_examples(
    poll: DataFrame, charges: DataFrame, bond: DataFrame
) -> DataFrame:
    """Label the bookings old enough to have a known outcome, and add features from their first check."""
    booking_age = elapsed_micros("first_checked", latest_check_time(poll))
    stays = (
        summarize_checks(poll)
        .filter(booking_age >= LONG_STAY_THRESHOLD)
        .select(
            "inmate_id",
            col("first_poll_id").alias("poll_id"),
            coalesce(
                elapsed_micros("first_checked", "left_at") >= LONG_STAY_THRESHOLD,
                lit(True),
            ).alias("long_stay"),
            (booking_age < HOLDOUT_PERIOD).alias("held_out"),
        )
    )
    join_keys = ["inmate_id", "poll_id"]
    charge_features = charges.select(
        *join_keys, "statute", charge_grade("description").alias("grade")
    ).distinct()
    bond_features = bond.select(
        *join_keys,
        *named_exprs(bond="coalesce(string(floor(2 * log10(amount))), status)"),
    ).distinct()
    return stays.join(charge_features, join_keys, "left").join(
        bond_features, join_keys, "left"
    )


def evaluate_long_stays(
    store: Store, poll: DataFrame, charges: DataFrame, bond: DataFrame
) -> None:
    """Train on bookings at least six weeks old, save the model, and score the rest with the saved model.

    The baseline is the training set's long-stay rate for the same statute, or the global rate for rare statutes.
    """
    with staged(build_stay_examples(poll, charges, bond)) as examples:
        training = examples.filter("NOT held_out")
        classifier.train(
            store, LONG_STAYS.name, training, "long_stay", FEATURE_TERMS, penalty=4.0
        )
        actual = "double(long_stay)"
        holdout = with_baseline(
            examples.filter("held_out"),
            training,
            "statute",
            actual,
            BASELINE_MIN_EXAMPLES,
        )
        write_evaluation(
            store,
            LONG_STAYS,
            classifier.score(store, LONG_STAYS.name, holdout, FEATURE_TERMS),
            actual,
            "probability",
        )
