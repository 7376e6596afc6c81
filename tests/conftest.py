"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from custody_ledger.operators.skew import MIN_SLICE_ROWS_SETTING
from custody_ledger.session import create_local_session
from custody_ledger.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables

SPARK_SETTINGS = {
    # A time zone far from both UTC and the site's exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    # Retaining the query plans of thousands of tiny jobs would exhaust the small driver heap.
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(4, SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small edge-case dataset with ties, duplicates, blanks, late-arriving rows and one hot booking key."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def sliced(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        yield
