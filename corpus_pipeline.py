"""Convert raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All
but the last return the retained rows with the same columns as ``docs``. Columns other than
``doc_id``, ``text`` and ``n_chars`` pass through unchanged, regardless of name, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.jaccard import drop_near_duplicates
from starloom.llm.quality import fit_quality_model
from starloom.llm.queries import (
    QUALITY_THRESHOLD,
    read_table,
    training_labels,
    training_pieces,
)
from starloom.llm.repeats import remove_duplicate_substrings
from starloom.llm.secret_examples import generate_synthetic_findings
from starloom.llm.secret_scan import fit_secret_model, redact_secrets
from starloom.session import build_session
from starloom.sources.scratch import ScratchScope, materialize, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    return _apply_preserving_columns(
        docs, lambda df: model.score(df).filter(f"score >= {QUALITY_THRESHOLD}")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard >= 0.8), keeping each cluster's smallest id."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in a lower-id document, and drop documents this empties."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return remove_duplicate_substrings(df, window=50).filter(
            "n_removed = 0 OR n_removed < n_words"
        )

    return _recompute_n_chars(_apply_preserving_columns(docs, deduplicate))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    model = fit_secret_model(generate_synthetic_findings(docs))
    return _recompute_n_chars(
        _apply_preserving_columns(docs, lambda df: redact_secrets(df, model))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document. Returns one row per piece, with its token ids."""
    return training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet.

    A stage's scratch data is freed as soon as the next stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = ScratchScope()
    for _, stage in STAGES:
        with scratch_scope() as scratch:
            docs = materialize(stage(spark, docs, sf_dir))
        previous_scratch.free()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform and return only the input columns, aliasing them to avoid collisions."""
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"passed_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
