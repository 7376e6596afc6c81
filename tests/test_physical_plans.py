"""Tests for physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re

import pytest

from custody_ledger.capture.relearning import parse_responses_with_cells
from custody_ledger.catalog import discover_queries
from custody_ledger.history.changes import housing_changes
from custody_ledger.loading import landing
from custody_ledger.plans.discovery import gap_bounded_scan
from custody_ledger.schemas import BOOKING_RECORDS, RESPONSES, SCAN_CURSOR
from custody_ledger.sources.tables import open_tables
from tests.support import settings


@pytest.fixture
def plan(spark, awkward, capsys):
    """Return a function that explains a named query with automatic broadcast joins disabled."""

    def explain(name: str) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            discover_queries()[name](spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "active_bookings",
        "approx_most_requested",
        "bond_changes",
        "bond_trajectories",
        "charge_changes",
        "custody_stays",
        "false_departures",
        "housing_changes",
        "latest_state",
        "parse_records",
        "state_at_each_check",
        "visitation_changes",
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(plan, name):
    operators = get_plan_operators(plan(name))
    assert operators.count("Exchange") == 1
    assert not any("Python" in operator for operator in operators)


@pytest.mark.parametrize("name", ["extract_cells", "poll_log", "page_layout_census"])
def test_each_page_is_parsed_once(plan, name):
    assert get_plan_operators(plan(name)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["gap_bounded_scan", "outage_episodes"])
def test_status_only_queries_prune_html_column(plan, name):
    assert "html" not in plan(name)


def test_poll_log_reads_html_for_intake_pages_only(plan):
    scans = re.findall(
        r"PushedFilters: .*EqualTo\(origin,(\w+)\).*\nReadSchema: (.*)",
        plan("poll_log"),
    )
    assert {origin: "html" in columns for origin, columns in scans} == {
        "intake": True,
        "recheck": False,
    }


def test_relearning_parses_each_page_once(spark, awkward, capsys):
    parse_responses_with_cells(open_tables(spark, awkward).read(RESPONSES)).explain(
        "formatted"
    )
    plan_text = capsys.readouterr().out
    assert (
        get_plan_operators(plan_text).count("ArrowEvalPython") == 1
        and plan_text.count("pages(") == 1
    )


def test_landing_reads_sorts_and_shuffles_html_once(spark, store, awkward, capsys):
    responses_df = open_tables(spark, awkward).read(RESPONSES)
    landing.land_responses(store, responses_df.filter("batch_no = 1"))
    landing.get_new_responses(responses_df, landing.landed_responses(store)).explain(
        "formatted"
    )
    plan_text = capsys.readouterr().out
    assert (
        get_plan_operators(plan_text).count("Exchange")
        == get_plan_operators(plan_text).count("Sort")
        == 1
    )
    assert len(re.findall("ReadSchema: .*html", plan_text)) == 1


@pytest.mark.parametrize(
    "table", [BOOKING_RECORDS, RESPONSES], ids=["housing_changes", "gap_bounded_scan"]
)
def test_sliced_plans_scan_source_at_most_three_times(
    spark, awkward, sliced, capsys, table
):
    tables = open_tables(spark, awkward)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    source_df = tables.read(table).mapInArrow(count_scans, table.ddl)
    result_df = (
        housing_changes(source_df)
        if table is BOOKING_RECORDS
        else gap_bounded_scan(source_df, tables.read(SCAN_CURSOR))
    )
    result_df.explain("formatted")
    plan_text = capsys.readouterr().out
    assert result_df.count() and scan_count.value == 3
    assert (
        "_slice" in plan_text and get_plan_operators(plan_text).count("Exchange") <= 4
    )


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(origin,intake)" in plan("gap_bounded_scan")
    assert "Not(EqualTo(housing_location,))" in plan("housing_changes")


@pytest.mark.parametrize("name", ["discovery_lag", "held_on_low_bond"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "cellmate_overlaps",
        "daily_unit_occupancy",
        "priority_bookings",
        "recheck_yield",
        "roster_as_of",
    ],
)
def test_joins_are_equi_joins_and_do_not_broadcast_unbounded_tables(plan, name):
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
    } & set(get_plan_operators(plan(name)))
