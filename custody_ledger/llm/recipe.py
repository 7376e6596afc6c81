"""Production settings for the corpus operators, shared by the named queries and the pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from custody_ledger.llm.mixing import fit_domain_classifier, compute_sampling_rates
from custody_ledger.llm.tokens import tokenize_into_pieces
from custody_ledger.llm.toxicity import ToxicityModel, fit_toxicity
from custody_ledger.llm.urls import ALLOW, BLOCK, UrlRule


@dataclass(frozen=True)
class HoldoutSplit:
    """A hash-based split that holds out one fold of document ids from training for evaluation."""

    folds: int
    fold: int

    def flag(self) -> Column:
        """Return whether the CRC-32 of ``doc_id`` as a string falls in the holdout fold. Null ids are never held out."""
        return (
            (crc32(col("doc_id").cast("string")) % self.folds)
            .eqNullSafe(self.fold)
            .alias("held_out")
        )

    def training(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.flag())


LANGUAGE_HOLDOUT = HoldoutSplit(folds=4, fold=2)
QUALITY_HOLDOUT = HoldoutSplit(folds=5, fold=0)
TOXICITY_HOLDOUT = HoldoutSplit(folds=3, fold=1)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3

NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20

# Label column for the domain classifier, and the target fraction of tokens for each domain.
MIX_DOMAIN = "lang"
MIX_TARGETS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, using their original text as labelled."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, TOXICITY_HOLDOUT.training(labels))


def with_sampling_rates(docs: DataFrame) -> DataFrame:
    """Add the sampling rates that meet ``MIX_TARGETS``. Rates are capped at 1, as upsampling would undo deduplication."""
    return compute_sampling_rates(
        docs, fit_domain_classifier(docs, MIX_DOMAIN), MIX_TARGETS, max_rate=1.0
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize the documents into pieces and add the CRC-32 of each piece's token ids."""
    return tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("token_ids")
    )
