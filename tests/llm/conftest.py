"""Fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, edge_case_rows


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_labels(sample) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }


@pytest.fixture
def odd(spark):
    return documents(spark, edge_case_rows())


@pytest.fixture
def nothing(spark):
    return documents(spark, [])
