"""Tests comparing bottom-k sketch estimates with exact results from the shingle sets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import fingerprints
from starloom.llm.fingerprints import BottomKSketcher, sketch_to_hex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    generate_words,
    split_words,
)
from tests.support import get_executed_plan, collect_sorted_rows


def shingles(text, n=5):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


@pytest.mark.parametrize(("length", "error"), [(100, 1e-12), (6000, 0.2)])
def test_estimates_are_exact_for_small_sets_and_close_for_large(spark, length, error):
    rng = random.Random(10)
    sketcher = BottomKSketcher(k=256)
    pairs = []
    for overlap_tenths in range(11):
        words_a = generate_words(rng, length)
        words_b = words_a[: length * overlap_tenths // 10] + generate_words(
            rng, length // 2
        )
        pairs.append((" ".join(words_a), "\n ".join(words_b).upper()))
    df = spark.createDataFrame(pairs, "a string, b string")
    estimates_df = df.withColumns(
        {name: sketcher.sketch(name) for name in df.columns}
    ).select(
        sketcher.resemblance("a", "b"),
        sketcher.containment("a", "b"),
        sketcher.distinct_count("b"),
    )
    for texts, (resemblance, containment, count) in zip(pairs, estimates_df.collect()):
        set_a, set_b = map(shingles, texts)
        assert resemblance == pytest.approx(
            len(set_a & set_b) / len(set_a | set_b), abs=error / 2
        )
        assert containment == pytest.approx(
            len(set_a & set_b) / len(set_a), abs=error / 2
        )
        assert count == pytest.approx(len(set_b), rel=error)


def test_merged_partial_sketches_match_full_sketch(spark, monkeypatch):
    words = generate_words(random.Random(11), 1000)
    sketcher = BottomKSketcher(k=32)
    full_df = make_documents_df(spark, [(1, " ".join(words)), (None, None)])
    expected = collect_sorted_rows(
        sketcher.fingerprint(full_df).select("doc_id", "sketch")
    )
    parts = [(1, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)]
    sketches_df = sketcher.fingerprint(
        make_documents_df(spark, [*parts, *parts, (1, ""), (None, None)])
    )
    assert collect_sorted_rows(sketcher.merge_by(sketches_df, "doc_id")) == expected
    monkeypatch.setattr(fingerprints, "PART_SHINGLES", 7)
    assert (
        collect_sorted_rows(sketcher.fingerprint(full_df).select("doc_id", "sketch"))
        == expected
    )


def test_sketches_edge_case_texts_without_python_udfs_or_shuffles(spark):
    sketcher = BottomKSketcher()
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    result_df = sketcher.fingerprint(
        make_documents_df(spark, enumerate(texts), clashing=True)
    ).select(
        "doc_id",
        "n_shingles",
        F.length(sketch_to_hex("sketch")),
        sketcher.resemblance("sketch", "sketch"),
        sketcher.containment("sketch", F.lit(None)),
    )
    for text, (_, count, hex_length, self_resemblance, null_containment) in zip(
        texts, collect_sorted_rows(result_df)
    ):
        exact_count = len(shingles(text))
        assert count == pytest.approx(exact_count, rel=0.3) and hex_length == 16 * min(
            exact_count, 128
        )
        assert (self_resemblance, null_containment) == (1, exact_count == 0)
    assert not re.search("Python|Exchange", get_executed_plan(result_df))


def test_empty_input_returns_no_fingerprints(spark):
    assert BottomKSketcher().fingerprint(make_documents_df(spark, [])).collect() == []
