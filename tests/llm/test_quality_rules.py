"""Test quality rules against hand-computed values and reference SQL. The low-quality texts are synthetic."""

from __future__ import annotations

from random import Random

import duckdb
import pytest

from custody_ledger.llm import queries, statements
from custody_ledger.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts, to_sorted_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \t\n\n\x0b": (0, 0, 0, 0, 0),
        "a\u00a0b 😀 <#>": (3, 7, 3, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b\nc y A b c": (11, 11, 0, 0, 6),
        "x\n\ny\n\nx\nx \n \n \nx": (5, 5, 0, 2, 0),
    }
    result_df = apply_quality_rules(documents(spark, enumerate(cases)))
    assert to_sorted_tuples(result_df.select("doc_id", *COUNT_COLUMNS)) == [
        (i, *counts) for i, counts in enumerate(cases.values())
    ]


def test_each_rule_flags_its_low_quality_text(spark):
    clean_text = generate_text(Random(1), lines=5)
    failing_text_by_rule = {
        "words": " ".join(clean_text.split()[:49]),
        "repeat_word_share": f"{clean_text} {clean_text}",
        "symbols_per_word": clean_text.replace(" ", "# ", 20),
        "capital_share": clean_text.upper(),
        "letter_share": clean_text.replace(" ", "1234 "),
        "stop_word_share": clean_text.replace(" ", "x "),
        "mean_word_length": clean_text.replace(".", "x" * 100),
        "bullet_line_share": "- " + clean_text.replace("\n", "\n- "),
        "ellipsis_line_share": clean_text.replace("\n", "..\n"),
        "duplicate_line_share": clean_text + "\nMenu" * 9,
    }
    result_df = apply_quality_rules(
        documents(
            spark,
            enumerate(
                [
                    clean_text,
                    " ".join(clean_text.split()[:50]),
                    *failing_text_by_rule.values(),
                ]
            ),
        )
    )
    clean_row, fifty_word_row, *failing_rows = to_sorted_tuples(
        result_df.select("doc_id", "kept", "base_failed", "failed_rules")
    )
    assert clean_row[1:] == fifty_word_row[1:] == (True, False, [])
    for rule, (_, is_kept, base_failed, failed_rules) in zip(
        failing_text_by_rule, failing_rows, strict=True
    ):
        assert (
            rule in failed_rules
            and not is_kept
            and base_failed == (rule in ("words", "repeat_word_share"))
        )


def test_thresholds_are_configurable(spark):
    docs_df = documents(spark, [(1, generate_text(Random(1)))])
    assert not apply_quality_rules(docs_df, [Threshold("words", most=60)]).first().kept
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("beauty")


def test_handles_edge_case_rows(odd, nothing):
    rows = collect_dicts(
        apply_quality_rules(with_conflicting_columns(odd, "kept", "n_words"))
    )
    assert [row["n_words"] for row in rows] == [
        len((row[1] or "").encode().split()) for row in edge_case_rows()
    ]
    assert all(
        row["kept"] == (row["n_words"] >= 50) and row["record"] == "mine"
        for row in rows
    )
    assert apply_quality_rules(nothing).count() == 0


def test_query_matches_sql_in_one_scan_without_python_udfs(spark, sample, capsys):
    result_df = queries.quality_rules(spark, sample)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert_rows_equal(
            result_df, connection.sql(statements.QUALITY_RULES).to_arrow_table()
        )
    result_df.filter("kept").explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
