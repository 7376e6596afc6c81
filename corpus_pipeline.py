"""Preprocessing pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output
is materialized as Parquet and read back as the next stage's ``docs``, so losing an executor recomputes at most
part of one stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from custody_ledger.llm import recipe
from custody_ledger.llm.line_dedup import dedup_lines
from custody_ledger.llm.mixing import replicate_rows
from custody_ledger.llm.packing import assemble_sequences, pack_pieces
from custody_ledger.llm.simhash import drop_near_duplicates
from custody_ledger.llm.staging import Workspace, materialize_for_app
from custody_ledger.llm.toxicity import score_toxicity
from custody_ledger.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Null and empty texts are kept; duplicate rows are kept or dropped together."""
    scored = score_toxicity(
        _pack_columns(docs), recipe.train_toxicity_model(spark, sf_dir)
    )
    return _unpack_columns(
        scored.filter(col("score") < recipe.TOXICITY_THRESHOLD), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents whose lines are all removed.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are unchanged, and duplicate rows are
    reduced to one.
    """
    deduped = dedup_lines(_pack_columns(docs)).filter(
        "n_lines = 0 OR n_removed_lines < n_lines"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed_lines") > 0, length("text")).otherwise(
            col("others.n_chars")
        )
        deduped = deduped.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(deduped, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Null and empty texts form one cluster, as do duplicate rows."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.HAMMING_RADIUS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents so that each domain has its target share of tokens.

    The domain label may be null because the classifier uses the text. Duplicate rows are kept or dropped together.
    """
    return _unpack_columns(
        replicate_rows(
            recipe.with_sampling_rates(_pack_columns(docs, recipe.MIX_DOMAIN))
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return pack_pieces(recipe.tokenize_with_checksums(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage reads full texts and may get empty input."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize_for_app(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.out)


def _pack_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Nest all columns except ``text`` in the ``others`` struct, so that operators cannot overwrite them."""
    others = struct("*").dropFields("text")
    return docs.select("doc_id", "text", *extra_columns, others.alias("others"))


def _unpack_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(
        *(
            "text" if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
