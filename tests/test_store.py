"""Tests for store commits, schema validation and the shared scratch directory."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from custody_ledger.schemas import HOUSING, RESPONSES, Table
from custody_ledger.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    staged,
)
from custody_ledger.sources.store import Store
from custody_ledger.sources.tables import (
    SchemaMismatchError,
    read_validated_parquet,
    read_tables,
)
from tests.builders import response
from tests.support import create_df, to_sorted_tuples, settings

NOTES_TABLE = Table("notes", {"id": "int", "note": "string"}, key=("id",))
OTHER_TABLE = Table("other", NOTES_TABLE.columns)


def notes(store: Store, *rows: tuple) -> dict:
    return {NOTES_TABLE: create_df(store.spark, NOTES_TABLE, rows)}


def test_commit_supports_append_upsert_delete_and_replace(spark, store):
    assert not store.has(NOTES_TABLE) and store.read(NOTES_TABLE).dtypes == list(
        NOTES_TABLE.columns.items()
    )
    store.commit(append=notes(store, (1, "a"), (2, "b"), (3, None)))
    store.commit(
        upsert=notes(store, (2, "B"), (4, "")), withdraw=notes(store, (1, "a"))
    )
    assert to_sorted_tuples(store.read(NOTES_TABLE)) == [(2, "B"), (3, None), (4, "")]
    store.commit(append=notes(store, (1, "back")))
    assert to_sorted_tuples(store.since(1).read(NOTES_TABLE)) == [
        (1, "back"),
        (2, "B"),
        (4, ""),
    ]
    store.commit(replace=notes(store, (9, "z")))
    assert to_sorted_tuples(*read_tables(spark, store.root, NOTES_TABLE)) == [(9, "z")]
    with pytest.raises(LookupError, match="no table other"):
        read_tables(spark, store.root, NOTES_TABLE, OTHER_TABLE)


def test_unpartitioned_table_is_read_in_full_until_compaction_partitions_it_by_month(
    spark, store
):
    housing_df = create_df(
        spark, HOUSING, [(1, "2024-0101001", "A"), (2, "2024-0201001", "B")]
    )
    store.commit(
        append={replace(HOUSING, by_booking=False): housing_df.filter("poll_id = 1")}
    )
    store.commit(append={HOUSING: housing_df.filter("poll_id = 2")})
    assert store.about(housing_df.filter("poll_id = 1")).read(HOUSING).count() == 2
    store.consolidate(HOUSING)
    assert (
        store.about(housing_df.filter("poll_id = 1")).read(HOUSING).count(),
        store.read(HOUSING).count(),
    ) == (1, 2)


def test_commit_is_atomic_across_tables(spark, store):
    store.commit(append=notes(store, (1, "a")))
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('disk full')) AS note"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            append={**notes(store, (2, "b")), OTHER_TABLE: failing_df},
            marks={"done": True},
        )
    reopened = Store(spark, store.root)
    assert (
        to_sorted_tuples(reopened.read(NOTES_TABLE)),
        reopened.has(OTHER_TABLE),
        reopened.has_mark("done"),
    ) == ([(1, "a")], False, False)


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = Store(spark, store.root)
    store.commit(append=notes(store, (1, "first")))
    with pytest.raises(FileExistsError):
        stale_store.commit(append=notes(store, (1, "second")))
    assert to_sorted_tuples(Store(spark, store.root).read(NOTES_TABLE)) == [
        (1, "first")
    ]


def test_compaction_writes_plain_parquet_and_deletes_no_files(spark, store):
    store.commit(upsert=notes(store, (1, "a"), (2, "b")))
    store.commit(upsert=notes(store, (2, "B")))
    paths_before = set(Path(store.root).rglob("*"))
    with pytest.raises(ValueError, match="consolidate"):
        store.folders(NOTES_TABLE.name)
    store.consolidate(NOTES_TABLE, OTHER_TABLE)
    assert to_sorted_tuples(spark.read.parquet(*store.folders(NOTES_TABLE.name))) == [
        (1, "a"),
        (2, "B"),
    ]
    assert paths_before < set(Path(store.root).rglob("*")) and not store.has(
        OTHER_TABLE
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("html"), "html is missing"),
        (lambda df: df.withColumn("extra", lit(1)), "expected no such column"),
        (
            lambda df: df.withColumn("http_status", lit("200")),
            "http_status is string, expected int",
        ),
    ],
)
def test_input_with_schema_mismatch_is_rejected(spark, tmp_path, change, complaint):
    change(create_df(spark, RESPONSES, [response(1)])).write.parquet(
        str(tmp_path / "in")
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_validated_parquet(spark, str(tmp_path / "in"), RESPONSES)


def test_staged_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staged_path = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert (
            staged_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and staged_df.count() == 3
        )
    assert not staged_path.exists()


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    with scratch_scope():
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
    assert not scoped_path.exists() and materialize(spark.range(3)).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_for_shared_folder(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_store_finds_latest_version_after_many_commits(spark, store):
    reader = Store(spark, store.root)
    for version in range(1, 20):
        store.commit(marks={"number": version})
        assert Store(spark, store.root).mark("number") == version
    reader.refresh()
    assert reader.version == 19


def test_compacted_files_have_disjoint_poll_id_ranges(spark, store):
    checks_table = Table("checks", {"poll_id": "bigint"})
    for start in (0, 1):
        store.commit(
            append={checks_table: spark.range(start, 2_000, 2).toDF("poll_id")}
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.consolidate(checks_table)
    file_stats_df = (
        store.read(checks_table)
        .groupBy(input_file_name().alias("file"))
        .agg(F.min("poll_id"), F.max("poll_id"))
    )
    ranges = to_sorted_tuples(file_stats_df.drop("file"))
    assert len(ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(ranges)
    )
