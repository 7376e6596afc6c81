"""Model of the expected initial bond for a charge, used to identify unusually high or low amounts.

The model is a three-level lookup table of mean log amounts. Each statute's mean is shrunk towards its
grade's mean, and each grade's towards the overall mean, with stronger shrinkage for smaller samples. It
uses only the charge as input, never name, race or sex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, datediff, exp

from custody_ledger.functions.fields import charge_grade
from custody_ledger.functions.sql import named_exprs, union_all
from custody_ledger.history.state import get_earliest_rows
from custody_ledger.models.evaluation import write_evaluation, with_baseline
from custody_ledger.operators.skew import find_hot_keys, salted_join
from custody_ledger.schemas import MONEY_TYPE, Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

HOLDOUT_DAYS = 28
BASELINE_MIN_EXAMPLES = 5

# Pseudo-count given to the parent level's mean when smoothing.
PRIOR_WEIGHT = 2.0

BOND_MODEL = Table(
    "bond_model", {"level": "string", "key": "string", "log_amount": "double"}
)
EXPECTED_BONDS = Table(
    "expected_bonds",
    {
        "inmate_id": "string",
        "statute": "string",
        "amount": MONEY_TYPE,
        "expected_amount": "double",
    },
)


def build_bond_examples(
    inmate: DataFrame, bond: DataFrame, charges: DataFrame
) -> DataFrame:
    """Return each registered booking's first positive bond amount and first charge."""
    max_booked_date = inmate.selectExpr("max(booked_date)").scalar()
    bookings = inmate.select(
        "inmate_id",
        (datediff(max_booked_date, "booked_date") < HOLDOUT_DAYS).alias("held_out"),
    )
    first_amounts = get_earliest_rows(bond.filter("amount > 0").drop("status")).drop(
        "poll_id"
    )
    first_charges = get_earliest_rows(charges).select(
        "inmate_id", "statute", charge_grade("description").alias("grade")
    )
    return bookings.join(first_amounts, "inmate_id").join(first_charges, "inmate_id")


def _smoothed_mean_sql(prior: str) -> str:
    return f"(total + {PRIOR_WEIGHT}D * {prior}) / (examples + {PRIOR_WEIGHT}D)"


def train(store: Store, examples: DataFrame) -> None:
    """Fit the statute, grade and overall means and save them to the store."""
    statute_stats = examples.groupBy("statute").agg(
        *named_exprs(
            examples="count(*)", total="sum(ln(amount))", grade="mode(grade, true)"
        )
    )
    with staged(statute_stats) as statutes:
        overall = statutes.selectExpr(
            "coalesce(sum(total) / sum(examples), 0) AS overall"
        )
        grades = statutes.groupBy("grade").agg(
            *named_exprs(examples="count(*)", total="sum(total / examples)")
        )
        grades = grades.filter("grade IS NOT NULL").withColumn(
            "overall", overall.scalar()
        )
        grades = grades.selectExpr("grade", f"{_smoothed_mean_sql('overall')} AS usual")
        with_priors = salted_join(statutes, grades, ["grade"], "left")
        with_priors = with_priors.withColumn(
            "usual", coalesce("usual", overall.scalar())
        )
        levels = (
            with_priors.select(
                *named_exprs(
                    level="'statute'",
                    key="statute",
                    log_amount=_smoothed_mean_sql("usual"),
                )
            ),
            grades.select(
                *named_exprs(level="'grade'", key="grade", log_amount="usual")
            ),
            overall.select(
                *named_exprs(
                    level="'overall'", key="string(NULL)", log_amount="overall"
                )
            ),
        )
        store.commit(replace={BOND_MODEL: union_all(levels)})


def score(store: Store, examples: DataFrame) -> DataFrame:
    """Add ``expected_amount`` from the saved model, falling back from statute to grade to the overall mean."""
    model, scored = store.read(BOND_MODEL), examples
    for level in ("statute", "grade"):
        lookup = model.filter(f"level = '{level}'").selectExpr(
            f"key AS {level}", f"log_amount AS by_{level}"
        )
        scored = salted_join(
            scored, lookup, [level], "left", find_hot_keys(examples, [level])
        )
    overall = model.filter("level = 'overall'").select("log_amount").scalar()
    return scored.select(
        *examples.columns,
        exp(coalesce("by_statute", "by_grade", overall)).alias("expected_amount"),
    )


def evaluate_bond_amounts(
    store: Store, inmate: DataFrame, bond: DataFrame, charges: DataFrame
) -> None:
    """Train on all but the last four weeks, save the model, and use it to score the held-out weeks.

    The baseline is the statute's geometric mean in the training set, if the statute has enough examples.
    """
    with staged(build_bond_examples(inmate, bond, charges)) as examples:
        training = examples.filter("NOT held_out")
        train(store, training)
        held_out = with_baseline(
            examples.filter("held_out"),
            training,
            "statute",
            "ln(amount)",
            BASELINE_MIN_EXAMPLES,
        )
        with staged(held_out) as held_out:
            write_evaluation(
                store,
                EXPECTED_BONDS,
                score(store, held_out),
                "ln(amount)",
                "ln(expected_amount)",
            )
