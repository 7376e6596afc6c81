"""Reports on initial bonds and how they change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from custody_ledger.functions.clock import DAY, whole_periods
from custody_ledger.functions.fields import NO_BOND
from custody_ledger.functions.sql import named_exprs
from custody_ledger.history.changes import booking_timeline
from custody_ledger.history.presence import active_bookings
from custody_ledger.history.state import get_earliest_rows, get_latest_rows
from custody_ledger.operators.quantiles import exact_quantiles
from custody_ledger.operators.timeline import previous_non_null
from custody_ledger.sources.scratch import materialize

_FIRST_AMOUNT = "min_by(amount, poll_id) FILTER (WHERE amount IS NOT NULL)"
_IS_INITIALLY_DENIED = f"min_by(status <=> '{NO_BOND}', poll_id)"


def bond_trajectories(bond: DataFrame) -> DataFrame:
    """Count how often each booking's bond was lowered, raised, granted after no bond, or revoked."""
    lagged_df = booking_timeline(bond).annotate(
        bond.drop("status"), distinct=True, before=previous_non_null("struct(amount)")
    )
    return lagged_df.groupBy("inmate_id").agg(
        *named_exprs(
            first_amount=_FIRST_AMOUNT,
            last_amount="max_by(amount, poll_id) FILTER (WHERE amount IS NOT NULL)",
            reductions="count_if(amount < before.amount)",
            raises="count_if(amount > before.amount)",
            grants="count_if(before IS NOT NULL AND before.amount IS NULL AND amount IS NOT NULL)",
            revocations="count_if(before.amount IS NOT NULL AND amount IS NULL)",
            ends_without_bond="max_by(amount IS NULL, poll_id)",
        )
    )


def bond_by_statute(charges: DataFrame, bond: DataFrame) -> DataFrame:
    """Compute initial bond denial counts and quartiles of the initial amount, per initial statute."""
    initial_bonds_df = bond.groupBy("inmate_id").agg(
        *named_exprs(amount=_FIRST_AMOUNT, denied=_IS_INITIALLY_DENIED)
    )
    bookings_df = materialize(
        get_earliest_rows(charges)
        .join(initial_bonds_df, "inmate_id", "left")
        .select("statute", "amount", "denied")
    )
    totals_df = bookings_df.groupBy("statute").agg(
        *named_exprs(
            bookings="count(*)",
            no_bond_first="count_if(denied)",
            with_amount="count(amount)",
            total_amount="sum(CAST(amount AS decimal(28,2)))",
        )
    )
    quartiles_df = exact_quantiles(
        bookings_df, ["statute"], "amount", p25=0.25, median=0.5, p75=0.75
    )
    return totals_df.join(quartiles_df, "statute", "left")


def bond_disparity(inmate: DataFrame, charges: DataFrame, bond: DataFrame) -> DataFrame:
    """Compare denials and initial amounts per race and sex against the baseline for the same initial statutes.

    Bookings are pre-aggregated to the count, mean and variance of their log amounts per group and statute,
    which avoids a skewed join of common statutes back to their bookings.
    """
    initial_bonds_df = bond.groupBy("inmate_id").agg(
        *named_exprs(
            log_amount="ln(min_by(amount, poll_id) FILTER (WHERE amount > 0))",
            denied=_IS_INITIALLY_DENIED,
        )
    )
    bookings_df = inmate.join(get_earliest_rows(charges), "inmate_id").join(
        initial_bonds_df, "inmate_id"
    )
    demographic_cols = named_exprs(
        race="if(race <> '', race, 'unknown')", sex="if(sex <> '', sex, 'unknown')"
    )
    group_stats_df = bookings_df.groupBy("statute", *demographic_cols).agg(
        *named_exprs(
            size="count(*)", denials="count_if(denied)", n="count(log_amount)"
        ),
        *named_exprs(mean="avg(log_amount)", variance="var_pop(log_amount)"),
    )
    over_statute = "OVER (PARTITION BY statute)"
    comparison_df = group_stats_df.selectExpr(
        "*",
        f"size * sum(denials) {over_statute} / sum(size) {over_statute} AS expected",
        f"mean - try_divide(sum(n * mean) {over_statute}, sum(n) {over_statute}) AS gap",
    )
    mean_residual = "try_divide(sum(n * gap), sum(n))"
    sum_of_squares = f"greatest(sum(n * (variance + gap * gap)) - sum(n) * pow({mean_residual}, 2), 0)"
    margin_of_error = f"CASE WHEN sum(n) > 1 THEN 1.96 * sqrt({sum_of_squares} / (sum(n) - 1) / sum(n)) END"
    return comparison_df.groupBy("race", "sex").agg(
        *named_exprs(
            bookings="sum(size)",
            denied="sum(denials)",
            expected_denied="sum(expected)",
            with_amount="sum(n)",
        ),
        *named_exprs(amount_ratio=f"exp({mean_residual})"),
        *named_exprs(
            ratio_low=f"exp({mean_residual} - {margin_of_error})",
            ratio_high=f"exp({mean_residual} + {margin_of_error})",
        ),
    )


def held_on_low_bond(
    poll: DataFrame,
    bond: DataFrame,
    charges: DataFrame,
    max_amount: int = 5000,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` longest-held active bookings with a bond of at most ``max_amount``, per current statute."""
    low_bonds_df = (
        get_latest_rows(bond.drop("status"))
        .filter(f"amount > 0 AND amount <= {max_amount}")
        .drop("poll_id")
    )
    statutes_df = get_latest_rows(charges.drop("description")).drop("poll_id")
    candidates_df = materialize(
        active_bookings(poll)
        .join(low_bonds_df, "inmate_id")
        .join(statutes_df, "inmate_id", "left")
    )
    # Spark's window group limit keeps only each partition's top rows per statute before the shuffle.
    ranked_df = candidates_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY statute ORDER BY first_checked, inmate_id) AS place",
    )
    counts_df = candidates_df.groupBy(*named_exprs(counted="statute")).agg(
        *named_exprs(candidates="count(*)")
    )
    days_held = (
        whole_periods("first_checked", "last_checked", DAY)
        .cast("int")
        .alias("days_held")
    )
    longest_held_df = ranked_df.filter(f"place <= {top_n}").join(
        counts_df, expr("statute <=> counted")
    )
    return longest_held_df.select(
        "inmate_id", "statute", "place", "amount", days_held, "candidates"
    )
