"""Tests for the database export, retention purge and research release. All people and secrets are synthetic."""

from __future__ import annotations

import csv
import hmac
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from custody_ledger.schemas import BOND, CHARGES, HOUSING, INMATE, POLL
from custody_ledger.sharing import database, queries, release, retention
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import open_tables
from tests.builders import START_TIME
from tests.support import to_sorted_tuples, write_tables

SECRET = b"made up for this test only"


def test_edge_case_values_round_trip_through_csv_export(
    spark, store, tmp_path, monkeypatch
):
    texts = [
        None,
        "",
        " ",
        " a, b ",
        '"',
        '""',
        'say "x"\\',
        "a\nb",
        "a\r\nb\r",
        "\r",
        "\\N",
        "#é😀\t",
        "null",
    ]
    timestamp = START_TIME + timedelta(microseconds=7)
    tables = {
        CHARGES: [(10 * i, "", "S", text) for i, text in enumerate(texts, 1)] * 2,
        POLL: [(10**12, "a", 500, timestamp)],
    }
    source = open_tables(spark, write_tables(tmp_path / "in", tables))
    assert database.export_database(source, store)
    monkeypatch.setattr(database, "MAX_SERIAL", len(texts))
    assert not database.export_database(source, store)

    assert to_sorted_tuples(store.read(database.EXPORT_TABLES[CHARGES])) == [
        (i, "", "S", text) for i, text in enumerate(texts, 1)
    ]
    assert to_sorted_tuples(store.read(database.EXPORT_TABLES[POLL])) == [
        (14, "a", 500, timestamp)
    ]
    assert to_sorted_tuples(store.read(database.POLL_ID_MAPPING))[-2:] == [
        (130, 13),
        (10**12, 14),
    ]
    manifest = to_sorted_tuples(store.read(database.MANIFEST).filter("row_count > 0"))
    assert manifest == [("inmate_charges", 13, 15, False), ("poll", 1, 15, False)]
    (csv_path,) = Path(*store.folders(CHARGES.name)).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(row["description"] for row in csv.DictReader(csv_file)) == sorted(
            text or "" for text in texts
        )


def test_purge_retains_recent_and_returned_bookings_and_required_aliases(
    spark, store, tmp_path
):
    now = START_TIME + timedelta(hours=720)
    polls = [
        ("erased", 500, START_TIME),
        ("alias", 200, START_TIME),
        ("alias", 500, START_TIME),
        ("returned", 500, START_TIME),
    ]
    polls += [
        ("returned", 200, START_TIME),
        ("recent", 500, START_TIME + timedelta(microseconds=1)),
        ("held", 200, now),
    ]
    tables = {
        INMATE: [("erased",), ("unchecked",)],
        POLL: [(poll_id, *poll) for poll_id, poll in enumerate(polls)],
        HOUSING: [(0, "erased", "A"), (1, "held", "A")] * 2,
    }
    source = open_tables(spark, write_tables(tmp_path / "in", tables))
    for _ in range(2):
        expired = retention.purge_expired(source, store)
    assert store.version == 1 and to_sorted_tuples(
        retention.summarize_purge(source, store, expired)
    ) == [
        ("alias", "deferred", 2, 2),
        ("erased", "erased", 3, 0),
        ("held", "kept", 2, 2),
        ("recent", "kept", 1, 1),
        ("returned", "kept", 2, 2),
        ("unchecked", "kept", 1, 1),
    ]
    assert all(
        "erased" not in pq.read_table(path)["inmate_id"].to_pylist()
        for path in Path(store.root).rglob("*.parquet")
    )
    with pytest.raises(ValueError, match="not a new store"):
        retention.purge_expired(source, store, hours=1)


def test_release_suppresses_rare_combinations_and_uses_hmac_pseudonyms(
    spark, store, tmp_path
):
    inmates = [
        (inmate_id, "NAME", date(1990, 1, 2), "R", sex, 70, 180, date(2024, 3, 9))
        for inmate_id, sex in zip("abcdef", "MMMMMF")
    ]
    tables = {
        INMATE: inmates,
        POLL: [
            (1, "a", 200, START_TIME),
            (2, "a", 200, START_TIME + timedelta(hours=47)),
            (3, "a", 500, START_TIME + timedelta(days=9)),
        ],
        BOND: [(1, "a", None, "*NO BOND*"), (2, "a", Decimal(5000), None)],
        CHARGES: [(1, "f", "S", None), (2, "f", "T", None)],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    rows = to_sorted_tuples(queries.research_release(spark, data_dir, SECRET))
    assert [row[:2] for row in rows] == [
        (inmate_id, hmac.new(SECRET, inmate_id.encode(), "sha256").hexdigest())
        for inmate_id in "abcdef"
    ]
    assert rows[0][2:] == ("2024-03", "R", "M", "30", None, None, "*NO BOND*", 1, True)
    assert rows[5][2:] == (None, None, None, None, "S", None, None, None, None)
    with pytest.raises(ValueError, match="apart"):
        release.write_release(
            open_tables(spark, data_dir),
            store,
            Store(spark, f"{store.root}/keys"),
            SECRET,
        )
