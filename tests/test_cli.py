"""Test the CLI end to end, from captured responses to a report."""

from __future__ import annotations

import json

import pytest

from custody_ledger.catalog import load_sql_queries
from custody_ledger.cli import build_parser, main
from custody_ledger.schemas import POLL, RESPONSES
from tests import brute_force
from tests.support import assert_rows_equal, read_rows, run_sql, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("custody_ledger.cli.build_session", lambda: spark)


def test_land_load_and_report(spark, awkward, tmp_path, capsys):
    archive_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("archive", "store", "out")
    )
    main(
        ["land", "--store", archive_dir, "--responses", f"{awkward}/responses.parquet"]
    )
    main(["create-store", "--store", store_dir])
    main(["load-and-plan", "--store", store_dir, "--responses", archive_dir])
    main(["consolidate", "--store", store_dir])
    main(["query", "latest_state", "--data", store_dir, "--out", output_dir])
    main(["folders", POLL.name, "--store", store_dir])

    expected_tables = brute_force.load(read_rows(awkward, RESPONSES))
    assert_rows_equal(
        spark.read.parquet(*capsys.readouterr().out.split()), expected_tables[POLL]
    )
    expected_report = run_sql(
        write_tables(tmp_path / "expected", expected_tables),
        load_sql_queries()["latest_state"],
    )
    assert_rows_equal(spark.read.parquet(output_dir), expected_report)


def test_layout_file_overrides_only_specified_fields(tmp_path):
    layout_path = tmp_path / "layout.json"
    layout_path.write_text(json.dumps({"bail": [2, 2, 5]}))
    layout = (
        build_parser()
        .parse_args(
            ["reload-quarantine", "--store", "store", "--layout", str(layout_path)]
        )
        .layout
    )
    assert (layout["bail"], layout["name"]) == ((2, 2, 5), (1, 2, 2))


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert "active_bookings\n    Say who is in custody" in capsys.readouterr().out
