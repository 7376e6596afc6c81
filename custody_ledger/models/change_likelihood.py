"""Predict which re-checks will detect a change, so that those requests can be prioritized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from custody_ledger.functions.clock import (
    DAY,
    HOUR,
    elapsed_micros,
    local_day,
    whole_periods,
)
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline
from custody_ledger.history.entries import BOND, COURT, HOUSING
from custody_ledger.history.presence import latest_check_time
from custody_ledger.models import classifier
from custody_ledger.models.evaluation import write_evaluation, with_baseline
from custody_ledger.operators.timeline import overall, previous_non_null
from custody_ledger.schemas import Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

HOLDOUT_PERIOD = 14 * DAY
MAX_AGE = 7

CHANGE_LIKELIHOOD = Table(
    "change_likelihood",
    {
        "poll_id": "bigint",
        "inmate_id": "string",
        "changed": "boolean",
        "probability": "double",
    },
)

FEATURE_TERMS = (
    ("age",),
    ("wait",),
    ("hearing",),
    ("place",),
    ("age", "place"),
    ("age", "bond"),
    ("hearing", "hearing_then"),
)


def _days_from_hearing_sql(day_col: str) -> str:
    return f"CASE WHEN hearing_date IS NOT NULL THEN greatest(-3, least(3, datediff({day_col}, hearing_date))) END"


def recheck_traits(checks: DataFrame, entries: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``changed`` label for every check after a booking's first.

    The features are the booking's ``age`` in days, the ``hours`` since its previous check and their log2
    bucket ``wait``, the days from its next hearing at this check and at the previous one, and its
    ``place`` and ``bond`` categories. To avoid label leakage, history is taken only from rows with a lower
    ``poll_id``: a check sorts before the entries that it wrote.
    """
    entry_events = entries.selectExpr(
        "inmate_id", "poll_id", "history", "value", "date", "true AS is_entry"
    )
    check_events = checks.selectExpr(
        "inmate_id", "poll_id", "checked", "false AS is_entry"
    )
    events = check_events.unionByName(entry_events, allowMissingColumns=True)
    timeline = booking_timeline(events)
    annotated = timeline.annotate(
        events,
        distinct=True,
        ties=["is_entry"],
        first=overall(
            "min", "CASE WHEN NOT is_entry THEN struct(poll_id, checked) END"
        ),
        earliest=overall("min", "checked"),
        last_checked=previous_non_null("checked"),
        hearing_date=previous_non_null(
            f"CASE history WHEN '{COURT.label}' THEN date END"
        ),
        place=previous_non_null(
            f"CASE history WHEN '{HOUSING.label}' THEN if(contains(value, '-'), 'cell', value) END"
        ),
        bond=previous_non_null(
            f"CASE history WHEN '{BOND.label}' THEN if(value IS NULL, 'amount', 'status') END"
        ),
    )
    rechecks = annotated.filter(
        "NOT is_entry AND last_checked IS NOT NULL"
    ).withColumns(
        {
            "age": least(whole_periods("first.checked", "checked", DAY), lit(MAX_AGE)),
            "hours": greatest(
                elapsed_micros("last_checked", "checked") / HOUR, lit(0.0)
            ),
            "today": local_day("checked"),
            "last_day": local_day("last_checked"),
        }
    )
    changed_polls = (
        timeline.partition(entries.select("poll_id"), "poll_id")
        .distinct()
        .withColumn("found", lit(True))
    )
    # Both sides have small partitions, so a shuffle hash join on the ids avoids sorting the wide re-check rows.
    return (
        timeline.partition(rechecks, "poll_id")
        .join(changed_polls.hint("shuffle_hash"), "poll_id", "left")
        .select(
            *("poll_id", "inmate_id", "checked", "earliest", "last_checked"),
            *("age", "hours", "hearing_date", "place", "bond"),
            *named_exprs(
                wait="floor(log2(greatest(hours, 0.125)))",
                hearing=_days_from_hearing_sql("today"),
                hearing_then=_days_from_hearing_sql("last_day"),
                changed="found IS NOT NULL",
            ),
        )
    )


def evaluate_change_likelihood(
    store: Store, poll: DataFrame, entries: DataFrame
) -> None:
    """Train on all but the last two weeks, save the model, and score those weeks with the saved model.

    The baseline is the training set's change rate for bookings of the same age.
    """
    examples = recheck_traits(poll, entries).withColumns(
        {
            "held_out": elapsed_micros("checked", latest_check_time(poll))
            < HOLDOUT_PERIOD,
            "logged_age": least(
                whole_periods("earliest", "checked", DAY), lit(MAX_AGE)
            ),
        }
    )
    with staged(examples) as examples:
        training = examples.filter("NOT held_out")
        classifier.train(
            store,
            CHANGE_LIKELIHOOD.name,
            training,
            "changed",
            FEATURE_TERMS,
            penalty=2.0,
        )
        holdout = with_baseline(
            examples.filter("held_out"), training, "logged_age", "double(changed)"
        )
        scored = classifier.score(store, CHANGE_LIKELIHOOD.name, holdout, FEATURE_TERMS)
        write_evaluation(
            store, CHANGE_LIKELIHOOD, scored, "double(changed)", "probability"
        )
