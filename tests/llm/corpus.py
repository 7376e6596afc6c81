"""Small test corpora. All texts, including low-quality and toxic ones, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th ing er wh ou ly sh ed an or".split(),
    "de": "sch ung keit ä ver ich pf tz en ü".split(),
    "fr": "eau oi é que ment è ç aux ai ou".split(),
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "und", "die"],
    "fr": ["le", "et", "des"],
}


def generate_sentence(rng: Random, lang: str = "en", words: int = 10) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(words)).capitalize() + "."


def generate_text(rng: Random, lang: str = "en", lines: int = 4) -> str:
    return "\n".join(
        f"{generate_sentence(rng, lang)} {generate_sentence(rng, lang)}"
        for _ in range(lines)
    )


def documents(spark: SparkSession, rows: Iterable[tuple | Mapping]) -> DataFrame:
    """Create a documents DataFrame from mappings or tuples in schema order. Omitted columns are null."""
    mappings = [
        row if isinstance(row, Mapping) else dict(zip(DOCUMENTS_SCHEMA.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(mappings, DOCUMENTS_SCHEMA))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, and duplicate texts, rows and IDs."""
    rng = Random(0)
    duplicate_row = (9_005, generate_text(rng), "en", "web", 1)
    return [
        (None, None, None, None, None),
        (None, generate_text(rng), "en", "web", 1),
        (9_001, None, "en", None, None),
        (9_002, "", None, "web", 0),
        (9_003, " \t\n\r\x0b\x0c\n", "en", "web", 7),
        (9_004, generate_text(rng, lines=1_500), "en", "web", 1),
        duplicate_row,
        duplicate_row,
        (9_006, duplicate_row[1], None, None, None),
        (9_007, generate_text(rng), "en", "web", 1),
        (9_007, generate_text(rng), "en", "web", 1),
        (-9_008, "\x00\x02 İß 漢字 😀\u00a0e\u0301 12", "en", "web", 1),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output columns and with the operators' temporary columns."""
    temp_columns = (
        "row",
        "record",
        "place",
        "node",
        "line",
        "words",
        "label",
        "entropies",
        "mix",
        "others",
        "a.b",
    )
    return df.withColumns({name: lit("mine") for name in (*temp_columns, *names)})


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}
