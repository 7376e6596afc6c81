"""Plain DuckDB SQL for the corpus queries whose whole result SQL can state. The tests compare the two."""

from __future__ import annotations

from custody_ledger.llm.quality_rules import STOP_WORDS

QUALITY_RULES = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), counts AS (
    SELECT doc_id, body, words, lines, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
        greatest(n_words, 1) AS per_word, greatest(word_chars, 1) AS per_char, greatest(len(lines), 1) AS per_line
    FROM parts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'words' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeat_word_share' END,
        CASE WHEN word_chars / per_word NOT BETWEEN 3 AND 12 THEN 'mean_word_length' END,
        CASE WHEN n_symbols / per_word > 0.1 THEN 'symbols_per_word' END,
        CASE WHEN len(regexp_extract_all(body, '\p{{Lu}}')) / per_char > 0.4 THEN 'capital_share' END,
        CASE WHEN length(regexp_replace(body, '\PL', '', 'g')) / per_char < 0.6 THEN 'letter_share' END,
        CASE WHEN len(list_filter(words, lambda word: lower(word) IN {sorted(STOP_WORDS)})) / per_word < 0.02
            THEN 'stop_word_share' END,
        CASE WHEN n_dup_lines / per_line > 0.5 THEN 'duplicate_line_share' END,
        CASE WHEN len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•◦▪]\s'))) / per_line > 0.9
            THEN 'bullet_line_share' END,
        CASE WHEN len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)\s*$'))) / per_line > 0.3
            THEN 'ellipsis_line_share' END
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""
