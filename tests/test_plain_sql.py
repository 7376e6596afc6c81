"""Tests that each query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from custody_ledger.catalog import discover_queries, load_sql_queries
from custody_ledger.operators.skew import MIN_SLICE_ROWS_SETTING
from tests.support import assert_rows_equal, run_sql

QUERIES = discover_queries()
STATEMENTS = load_sql_queries()


@pytest.fixture(scope="module")
def folders(data_root, awkward):
    return {"sample": str(data_root / "sf0.01"), "awkward": awkward}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently and yield their futures, keyed by query and dataset.

    On the edge-case (``awkward``) dataset, every skewed key is split into slices.
    """
    sessions = {"sample": spark, "awkward": spark.newSession()}
    sessions["awkward"].conf.set(MIN_SLICE_ROWS_SETTING, "1")

    def run_query(name: str, data: str):
        return QUERIES[name](sessions[data], folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "folders" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(results, folders, name, data):
    actual = results[name, data].result()
    expected = run_sql(folders[data], STATEMENTS[name])
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
