"""Named queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, lower, lpad

from custody_ledger.llm import recipe
from custody_ledger.llm.language import fit_language_identifier, identify_languages
from custody_ledger.llm.line_dedup import dedup_lines
from custody_ledger.llm.neighbours import nearest_neighbours
from custody_ledger.llm.packing import pack_pieces
from custody_ledger.llm.quality_classifier import fit_quality_model, score_quality
from custody_ledger.llm.quality_rules import apply_quality_rules
from custody_ledger.llm.recipe import read_table
from custody_ledger.llm.simhash import near_duplicate_groups
from custody_ledger.llm.toxicity import score_toxicity
from custody_ledger.llm.urls import filter_urls


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, whether it passes and any rules it failed."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token pieces, with their token id checksums and positions in the training sequences."""
    pieces = recipe.tokenize_with_checksums(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("token_ids"), recipe.SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, recipe.SHINGLE_WORDS, recipe.HAMMING_RADIUS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    holdout = recipe.LANGUAGE_HOLDOUT
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_identifier(holdout.training(docs))
    )
    return predictions.select(
        "doc_id", holdout.flag(), "lang_pred", "score", "cross_entropy", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality. Training uses only the positive labels outside the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    holdout = recipe.QUALITY_HOLDOUT
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    scored = score_quality(docs, fit_quality_model(holdout.training(docs), trusted))
    return _select_predictions(scored, holdout, recipe.QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        recipe.train_toxicity_model(spark, data_dir),
    )
    return _select_predictions(
        scored, recipe.TOXICITY_HOLDOUT, recipe.TOXICITY_THRESHOLD
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, posterior per target domain, sampling rate and whether it is sampled."""
    with_rates = recipe.with_sampling_rates(read_table(spark, data_dir, "documents"))
    share_cols = (
        coalesce(col("posteriors")[domain], lit(0.0)).alias(f"share_{domain}")
        for domain in recipe.MIX_TARGETS
    )
    return with_rates.select(
        "doc_id", "source", "n_tokens", *share_cols, "rate", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed.

    The longest matching rule applies. Unmatched URLs are classified by models trained on the URLs that match a rule.
    """
    classified = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), recipe.URL_RULES
    )
    return classified.drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors,
        vectors.filter(col("vec_id") % recipe.QUERY_ID_MODULUS == 0),
        recipe.NUM_NEIGHBOURS,
    )


def _select_predictions(
    scored: DataFrame, holdout: recipe.HoldoutSplit, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", holdout.flag(), "score", predicted)
