"""Tests for the pipeline stages on a corpus with injected data quality issues."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.queries import (
    near_duplicate_classes,
    packed_pieces,
    read_table,
    repeat_removal,
)
from starloom.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    read_sample_rows,
    split_words,
)
from tests.support import losing_shuffle_output, collect_sorted_rows

# Fake credential used only for testing.
SECRET = "password = hunter2hunter2hunter2"


def test_each_stage_removes_its_target_issue_and_keeps_clean_text(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium_dir, "documents")
    }
    high_quality_texts = [
        texts[row["doc_id"]]
        for row in read_sample_rows(medium_dir, "labels")
        if row["quality"]
    ]
    vocabulary = [
        w
        for w in split_words(max(high_quality_texts, key=len))
        if w.rstrip(",.").isalpha()
    ]
    rng = random.Random(15)
    clean, base, unique_suffix, secret_prefix = (
        " ".join(rng.choices(vocabulary, k=300)) for _ in range(4)
    )
    repeated_passage = " ".join(split_words(base)[100:160])
    injected_texts = {
        -9: clean,
        -8: base,
        -7: "BUY!! NOW!! " * 200,
        -6: base,
        -5: f"{base} and more",
        -4: f"{repeated_passage} {unique_suffix}",
        -3: f"{secret_prefix} {SECRET}",
    }
    expected_changes = [
        {-7: None},
        {-6: None, -5: None},
        {-4: unique_suffix},
        {-3: f"{secret_prefix} [REDACTED]"},
    ]

    injected_df = make_documents_df(spark, injected_texts.items()).withColumn(
        "n_chars", F.length("text")
    )
    docs_df = input_df = read_table(spark, medium_dir, "documents").unionByName(
        injected_df, True
    )
    for (_, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        injected_texts = {
            doc_id: text for doc_id, text in (injected_texts | changes).items() if text
        }
        assert (
            dict(docs_df.filter("doc_id < 0").select("doc_id", "text").collect())
            == injected_texts
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars <> length(text)").isEmpty()
        )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, medium_dir)
    assert (
        pieces_df.select("doc_id").distinct().count()
        == docs_df.count()
        > 0.7 * len(texts)
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, small_dir, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_long_text(50_000)),
    ]
    rows += [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    result_df = stage(spark, docs_df, small_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert {row[2:] for row in result_df.collect()} == {tuple(CONFLICTING_COLUMN_NAMES)}


@pytest.mark.parametrize(
    "query", [near_duplicate_classes, repeat_removal, packed_pieces]
)
def test_stages_recover_from_lost_shuffle_output(spark, small_dir, query):
    with losing_shuffle_output(spark):
        recovered_rows = collect_sorted_rows(query(spark, small_dir))
    assert recovered_rows == collect_sorted_rows(query(spark, small_dir))


def test_empty_input_returns_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
