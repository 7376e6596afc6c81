"""Write a model's holdout predictions and error metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from custody_ledger.functions.sql import named_exprs
from custody_ledger.operators.skew import salted_join
from custody_ledger.schemas import Table
from custody_ledger.sources.scratch import staged
from custody_ledger.sources.store import Store

logger = logging.getLogger(__name__)

HOLDOUT_ERRORS = Table(
    "held_out_errors",
    {
        "model": "string",
        "examples": "bigint",
        "error": "double",
        "baseline_error": "double",
    },
    key=("model",),
)


def with_baseline(
    holdout: DataFrame,
    training: DataFrame,
    group_col: str,
    actual: str,
    min_examples: int = 1,
) -> DataFrame:
    """Add ``baseline``: the training mean of ``actual`` per ``group_col``, or the global mean for rare groups."""
    group_means = training.groupBy(group_col).agg(
        *named_exprs(baseline=f"if(count(*) >= {min_examples}, avg({actual}), NULL)")
    )
    global_mean = training.selectExpr(f"avg({actual})").scalar()
    return salted_join(holdout, group_means, [group_col], "left").withColumn(
        "baseline", coalesce("baseline", global_mean)
    )


def write_evaluation(
    store: Store, table: Table, scored: DataFrame, actual: str, predicted: str
) -> None:
    """Overwrite ``table`` with the holdout predictions and upsert the model and baseline mean squared errors.

    ``actual`` and ``predicted`` are SQL expressions on the same scale as the ``baseline`` column.
    """
    with staged(scored) as predictions:
        metrics = predictions.select(
            *named_exprs(
                model=f"'{table.name}'",
                examples="count(*)",
                error=f"avg(pow({actual} - {predicted}, 2))",
                baseline_error=f"avg(pow({actual} - baseline, 2))",
            )
        )
        store.commit(replace={table: predictions}, upsert={HOLDOUT_ERRORS: metrics})
        logger.info("%s: %s held-out examples, error %s, baseline %s", *metrics.first())
