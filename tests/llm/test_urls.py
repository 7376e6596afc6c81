"""Test URL rules against hand-computed cases and the URL classifier on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from custody_ledger.llm import queries
from custody_ledger.llm.recipe import URL_RULES
from custody_ledger.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    filter_urls,
    fit_url_model,
)
from custody_ledger.schemas import Table
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, create_df, to_sorted_tuples

PAGES = Table("pages", {"page_id": "bigint", "url": "string", "verdict": "string"})


def test_rules_match_hand_computed_cases(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?next=/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "x://com/fr/a://b.org/": ("com", "/fr/a://b.org/", "com/fr/", ALLOW),
        "://É.example.com/de/\n": ("É.example.com", "/de/\n", "com/de/", BLOCK),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_url_rules(create_df(spark, PAGES, enumerate(cases)), URL_RULES)
    actual = to_sorted_tuples(
        result_df.select("page_id", "host", "path", "rule", "verdict")
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_block_rule_wins_tie_between_equal_length_rules(spark):
    rules = [UrlRule(ALLOW, "a.example", "/"), UrlRule(BLOCK, "example", "/xy")]
    assert (
        apply_url_rules(create_df(spark, PAGES, [(1, "http://a.example/xy")]), rules)
        .first()
        .verdict
        == BLOCK
    )


def test_unseen_urls_get_calibrated_verdicts(spark):
    rng = Random(1)
    words = {
        ALLOW: "library museum garden school recipe".split(),
        BLOCK: "casino pills jackpot free-bets xxx".split(),
    }

    def make_page(page_id: int) -> tuple:
        verdict = BLOCK if page_id % 4 == 0 else ALLOW
        host, path = ("-".join(rng.choices(words[verdict], k=2)) for _ in range(2))
        # Flip 10% of the training labels, so calibrated probabilities stay away from 0 and 1.
        label = (
            verdict
            if rng.random() > 0.1 or page_id >= 3_000
            else ({ALLOW, BLOCK} - {verdict}).pop()
        )
        return page_id, f"https://{host}.example/{path}/{rng.randrange(100)}", label

    pages = [make_page(page_id) for page_id in range(3_400)]
    rows = collect_dicts(
        filter_urls(
            create_df(spark, PAGES, pages[3_000:]),
            [],
            fit_url_model(create_df(spark, PAGES, pages[:3_000])),
        )
    )
    assert sum(
        row["verdict"] == verdict for row, (*_, verdict) in zip(rows, pages[3_000:])
    ) >= 0.95 * len(rows)
    assert 0.25 < sum(row["block_chance"] for row in rows) / len(rows) < 0.35


def test_handles_edge_case_rows(spark):
    matched_row = (1, "http://example.org/")
    long_url_row = (3, "http://example.net/" + "é\x00" * 100_000)
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            PAGES,
            [(None, None), matched_row, matched_row, (2, ""), long_url_row],
        ),
        "host",
        "rule",
        "log_ratio",
    )
    rows = collect_dicts(filter_urls(pages_df, URL_RULES))
    assert [row["verdict"] for row in rows] == [BLOCK, ALLOW, ALLOW, BLOCK, ALLOW]
    assert {(row["block_chance"], row["entropies"]) for row in rows} == {(0, "mine")}
    allow_and_block_rules = [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "net")]
    assert [
        row["verdict"]
        for row in collect_dicts(filter_urls(pages_df, allow_and_block_rules))
    ] == [BLOCK, ALLOW, ALLOW, BLOCK, BLOCK]
    assert filter_urls(create_df(spark, PAGES, []), URL_RULES).count() == 0


def test_query_classifies_every_page_and_rules_take_precedence(spark, sample):
    rows = collect_dicts(queries.url_verdicts(spark, sample))
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    assert len(rows) == spark.read.parquet(f"{sample}/pages.parquet").count()
    assert all(
        row["verdict"] == verdict_by_rule[row["rule"]] for row in rows if row["rule"]
    )
    assert {row["verdict"] for row in rows if not row["rule"]} == {ALLOW, BLOCK}


def test_model_too_large_to_broadcast_gives_same_probabilities(spark):
    # These URLs are synthetic.
    url_expr = "concat('https://', array('good', 'bad', 'other')[int(id % 3)], '.example/', hex(id * 7919)) AS url"
    pages_df = spark.range(300).selectExpr(url_expr)
    rules = [UrlRule("allow", "good.example"), UrlRule("block", "bad.example")]
    expected, actual = (
        filter_urls(pages_df, rules, model)
        .orderBy("url")
        .select("log_ratio", "block_chance")
        .toPandas()
        .to_numpy()
        for model in (
            None,
            fit_url_model(apply_url_rules(pages_df, rules), max_grams=200),
        )
    )
    assert actual == pytest.approx(expected)
