"""Tests for the quality classifier: held-out accuracy, weighted k-NN voting and data leakage."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.quality import fit_quality_model, term_vectors
from starloom.llm.queries import is_held_out, quality_scores, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    generate_words,
    read_sample_rows,
)
from tests.support import assert_frames_equal

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_recall_meets_target_for_both_classes(spark, large_dir):
    rows = {row.doc_id: row for row in quality_scores(spark, large_dir).collect()}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    held_out = [
        label
        for label in read_sample_rows(large_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        class_rows = [
            rows[label["doc_id"]] for label in held_out if label["quality"] == quality
        ]
        assert np.mean([row.predicted == quality for row in class_rows]) >= 0.97


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, small_dir, tmp_path
):
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = (
        read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_frames_equal(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, small_dir).toArrow()
    )


def test_scores_match_weighted_knn_on_capped_training_sample(spark):
    rng = random.Random(9)
    texts = [" ".join(generate_words(rng, rng.randint(5, 60))) for _ in range(300)]
    labels_df = spark.createDataFrame(
        [(i, rng.randint(0, 1)) for i in range(200)], LABELS_SCHEMA
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    model = fit_quality_model(docs_df, labels_df, max_examples=50, dimensions=8)
    assert model.examples.shape == (50, 8)

    projections = (term_vectors(pa.array(texts)) - model.centre) @ model.axes
    for row in model.score(docs_df, neighbours=5).collect():
        cosines = (
            model.examples
            @ projections[row.doc_id]
            / np.linalg.norm(projections[row.doc_id])
        )
        top_k = np.argsort(cosines)[-5:]
        assert row.score == pytest.approx(
            np.average(model.labels[top_k], weights=cosines[top_k])
        )


def test_edge_case_rows_have_valid_scores(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twin text"),
        (21, "twin text"),
        (21, "twin text"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, make_long_text())], clashing=True)
    labels = [
        (0, 1),
        (3, 1),
        (3, 0),
        (4, None),
        (5, 1),
        (None, 0),
        (20, 0),
        (21, 1),
        (99, 1),
    ]
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert sorted(model.labels) == [0, 0.5, 1, 1]
    scored_df = model.score(docs_df, neighbours=1)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scored_df.columns == docs_df.columns and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[doc_id] for doc_id in (0, 1, 2, 3, 20)] == pytest.approx(
        [0, 0, 0, 0.5, 0.5]
    )


def test_score_defaults_to_one_without_training_examples(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert model.score(make_documents_df(spark, [(1, "some words")])).first().score == 1
