"""End-to-end pipeline tests on a corpus with injected toxic and duplicate documents. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, with_conflicting_columns
from tests.llm.test_packing import assert_gapless, reference_pieces
from tests.support import assert_rows_equal, collect_dicts

FOOTER = "All rights are reserved by the publishers of this page and of every other page here"
CLEAN = range(400)
TOXIC = range(400, 480)
COPIES = range(480, 490)
REFLOWED = range(490, 500)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = Random(1)
    path = tmp_path_factory.mktemp("corpus")
    langs = rng.choices(["en", "de", "fr"], (8, 1, 1), k=480)
    texts = [generate_text(rng, lang) for lang in langs]
    for k in TOXIC:
        texts[k] += " You dimwit. What a blockhead."
    for k in range(100, 200):
        texts[k] += f"\n{FOOTER} {k}"
    # Changing the line breaks and casing leaves a duplicate with no line in common with its original.
    texts += texts[:10] + [
        text.replace("\n", " ").replace("e", "E") for text in texts[10:20]
    ]
    rows = [
        (k, text, lang, "web", len(text))
        for k, (text, lang) in enumerate(zip(texts, langs + langs[:20]))
    ]
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), schema=DOCUMENTS_SCHEMA),
        path / "documents.parquet",
    )
    labelled_ids = list(range(0, 480, 2))
    pq.write_table(
        pa.table(
            {"doc_id": labelled_ids, "toxic": [int(k in TOXIC) for k in labelled_ids]}
        ),
        path / "labels.parquet",
    )
    return str(path)


def run_pipeline_stages(spark, docs, data_dir: str, tmp_path) -> list[list[dict]]:
    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(collect_dicts(docs))
    return results


def test_each_stage_removes_only_targeted_content(spark, folder, tmp_path):
    *stage_outputs, pieces = run_pipeline_stages(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder, tmp_path
    )
    ids = [sorted(row["doc_id"] for row in rows) for rows in stage_outputs]
    assert ids[:3] == [[*CLEAN, *COPIES, *REFLOWED], [*CLEAN, *REFLOWED], [*CLEAN]]
    assert [row["doc_id"] for row in stage_outputs[1] if FOOTER in row["text"]] == [100]
    assert all(
        row["n_chars"] == len(row["text"]) for rows in stage_outputs for row in rows
    )
    assert (
        set(ids[3]) < set(CLEAN)
        and 0.45
        < Counter(row["lang"] for row in stage_outputs[3])["en"] / len(ids[3])
        < 0.68
    )
    assert_gapless(pieces, 1_024)
    expected = reference_pieces(
        [(row["doc_id"], row["text"]) for row in stage_outputs[3]], 1_024
    )
    assert_rows_equal([tuple(row.values())[:5] for row in pieces], expected)
    assert_rows_equal(corpus_pipeline.run(spark, folder), pieces)


def test_handles_edge_case_rows_and_preserves_input_columns(
    spark, odd, folder, tmp_path
):
    docs = with_conflicting_columns(odd, "score", "n_lines", "rate", "copies")
    *stage_outputs, pieces = run_pipeline_stages(spark, docs, folder, tmp_path)
    assert [len(rows) for rows in stage_outputs[:3]] == [12, 10, 7]
    assert {
        row[name] for rows in stage_outputs for row in rows for name in docs.columns[5:]
    } == {"mine"}
    assert {row["doc_id"] for row in pieces} == {
        row["doc_id"] for row in stage_outputs[3]
    }


def test_empty_input_produces_empty_output(spark, nothing, folder, tmp_path):
    assert run_pipeline_stages(spark, nothing, folder, tmp_path) == [[]] * 5
