"""Rule-based quality filtering, with a table of thresholds compiled into a single projection.

The metrics follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher"
(2021). All of them are row-level Spark expressions, so the job is a scan with no Python UDFs or shuffles.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from custody_ledger.llm.columns import (
    WORD,
    let,
    text_or_empty,
    with_struct_fields,
    words,
)

SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•◦▪]\s"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"

# The most frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a an in is that it for was on are as with be by at this from or have not
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de des du et un une en à est que qui dans pour pas au sur avec ce il
    el la los las de del que y en un una por con no se para es al lo como su
    """.split())

# Maps each metric to its (numerator, denominator) columns. The denominator is None for plain counts.
MEASURES = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds for a metric. A ratio of 0/0 is treated as 0."""

    measure: str
    least: float = 0
    most: float = float("inf")

    def __post_init__(self):
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(MEASURES)}"
            )

    def broken(self) -> Column:
        numerator, denominator = MEASURES[self.measure]
        value = (
            col(numerator) / greatest(denominator, lit(1))
            if denominator
            else col(numerator)
        )
        return ~value.between(self.least, self.most)


# A text that fails any of these is too short or too repetitive for any use.
BASE_THRESHOLDS = (
    Threshold("words", least=50),
    Threshold("repeat_word_share", most=0.5),
)

PROSE_THRESHOLDS = (
    Threshold("mean_word_length", least=3, most=12),
    Threshold("symbols_per_word", most=0.1),
    Threshold("capital_share", most=0.4),
    Threshold("letter_share", least=0.6),
    Threshold("stop_word_share", least=0.02),
    Threshold("duplicate_line_share", most=0.5),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the count columns used by ``MEASURES``, plus ``base_failed``, ``failed_rules`` and ``kept``.

    Each row is evaluated independently on its full text, so duplicate rows get the same result, other columns
    may be null and empty input returns an empty result. Null text is treated as empty and fails the same rules.
    Thresholds are inclusive. Existing columns with the same names as the added ones are overwritten.
    """
    with_counts = with_struct_fields(docs, _counts(text_or_empty(), sorted(stop_words)))
    failed = _failed_rules([*BASE_THRESHOLDS, *thresholds])
    return with_counts.withColumns(
        {
            "base_failed": size(_failed_rules(BASE_THRESHOLDS)) > 0,
            "failed_rules": failed,
            "kept": size(failed) == 0,
        }
    )


def _failed_rules(thresholds: Sequence[Threshold]) -> Column:
    return array_compact(
        array(*(when(rule.broken(), rule.measure) for rule in thresholds))
    )


def _counts(text: Column, stop_words: list[str]) -> Column:
    def count_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    def build_counts(parsed: Column) -> Column:
        tokens, lines = parsed["tokens"], parsed["lines"]
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": count_chars(SYMBOL),
            "n_letters": count_chars(r"\p{L}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(tokens, lambda word: lower(word).isin(stop_words))
            ),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        struct(words(text).alias("tokens"), lines_with_words.alias("lines")),
        build_counts,
    )


def _count_repeated_ngram_words(tokens: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        text = concat_ws(" ", *(tokens[start + k] for k in range(ngram_size)))
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        spans = transform(
            F.filter(ngrams, is_duplicate),
            lambda ngram: sequence(ngram["start"], ngram["start"] + ngram_size - 1),
        )
        return size(array_distinct(flatten(spans)))

    sorted_ngrams = sort_array(
        transform(sequence(lit(0), size(tokens) - ngram_size), build_ngram)
    )
    return when(
        size(tokens) > ngram_size, let(sorted_ngrams, count_covered_words)
    ).otherwise(0)
