"""Tests that long histories are split across more tasks instead of larger ones. All poll data is synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from custody_ledger.history.entries import read_history_entries
from custody_ledger.history.state import state_at_each_check
from custody_ledger.models.change_likelihood import recheck_traits
from custody_ledger.plans import adaptive
from custody_ledger.plans.adaptive import adaptive_recheck_schedule
from custody_ledger.schemas import HOUSING, POLL
from custody_ledger.sources.scratch import materialize
from custody_ledger.sources.tables import open_tables
from tests.support import (
    assert_rows_equal,
    to_sorted_tuples,
    settings,
    utc,
    write_tables,
)

CHECKS, TASK_ROWS = 4_000, 250
SMALL_TASK_CONF = {
    "spark.custodyLedger.taskRows": str(TASK_ROWS),
    "spark.custodyLedger.minSliceRows": "1",
}


@pytest.fixture(
    scope="module", params=[0, CHECKS // 2], ids=["even", "one_dominant_booking"]
)
def log(request, spark, tmp_path_factory) -> tuple[DataFrame, DataFrame]:
    """Return the poll log and its history entries, with a housing change on every seventh poll."""
    inmate_ids = [
        "dominant" if i < request.param else f"booking {i % 400}" for i in range(CHECKS)
    ]
    polls = [
        (i, inmate_ids[i], 200, utc("2024-01-01") + timedelta(minutes=i))
        for i in range(CHECKS)
    ]
    housing_rows = [(i, inmate_ids[i], f"unit-{i}") for i in range(0, CHECKS, 7)]
    tables = open_tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("log"), {POLL: polls, HOUSING: housing_rows}
        ),
    )
    return tables.read(POLL), read_history_entries(tables)


def assert_same_rows_from_small_tasks(spark, job, input_dfs) -> None:
    expected = to_sorted_tuples(job(*input_dfs))
    with settings(spark, SMALL_TASK_CONF):
        actual = job(*input_dfs).withColumn("task", spark_partition_id()).toArrow()
    assert (
        max(actual["task"].value_counts().field("counts").to_pylist()) <= 2 * TASK_ROWS
    )
    assert_rows_equal(actual.drop_columns("task"), expected)


def test_state_at_each_check_runs_in_small_tasks(spark, log):
    assert_same_rows_from_small_tasks(spark, state_at_each_check, log)


def test_recheck_labeling_runs_in_small_tasks(spark, log):
    assert_same_rows_from_small_tasks(spark, recheck_traits, log)


def test_schedule_sorts_and_labels_polls_in_small_tasks(spark, log):
    expected = to_sorted_tuples(adaptive_recheck_schedule(*log))
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with settings(spark, SMALL_TASK_CONF):
        assert_rows_equal(adaptive_recheck_schedule(*log), expected)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert (
        sum(stage.numCompletedTasks >= CHECKS / TASK_ROWS for stage in stages if stage)
        >= 2
    )


@pytest.mark.parametrize(
    "dominant", [0, CHECKS // 2], ids=["even", "one_dominant_booking"]
)
def test_schedule_distributes_active_bookings_across_tasks(
    spark, tmp_path, monkeypatch, dominant
):
    inmate_ids = [
        "dominant" if i < dominant else f"booking {i // 2}" for i in range(CHECKS)
    ]
    polls = [
        (i, inmate_ids[i], 200, utc("2024-01-01") + timedelta(minutes=i))
        for i in range(CHECKS)
    ]
    housing_rows = [(i, inmate_ids[i], f"unit-{i}") for i in range(0, CHECKS, 7)]
    tables = open_tables(
        spark, write_tables(tmp_path, {POLL: polls, HOUSING: housing_rows})
    )
    input_dfs = tables.read(POLL), read_history_entries(tables)
    expected = to_sorted_tuples(adaptive_recheck_schedule(*input_dfs))
    max_partition_sizes = []

    def record_max_partition_size(df: DataFrame) -> DataFrame:
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
        max_partition_sizes.append(
            max(partition_ids.value_counts().field("counts").to_pylist())
        )
        return df

    monkeypatch.setattr(
        adaptive,
        "recheck_traits",
        lambda *inputs: record_max_partition_size(recheck_traits(*inputs)),
    )
    monkeypatch.setattr(
        adaptive, "materialize", lambda df: materialize(record_max_partition_size(df))
    )
    with settings(spark, SMALL_TASK_CONF):
        assert_rows_equal(adaptive_recheck_schedule(*input_dfs), expected)
    assert [row[0] for row in expected] == sorted(set(inmate_ids))
    assert max(max_partition_sizes) <= 2 * TASK_ROWS, max_partition_sizes
