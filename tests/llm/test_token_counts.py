"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import segments
from starloom.llm.merges import ALPHABET_END, WordMerger
from starloom.llm.segments import CachedTokenizer, vocabulary_path
from starloom.llm.token_counts import apply_edits, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    with_conflicting_columns,
)

VOCABULARY_PATH = vocabulary_path("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, edits array<struct<start:int, length:int, replacement:string>>"
FRAGMENTS = [*" \n\t,.'sé7\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}😀", "  ", " "]
FRAGMENTS += ["word", "Re", "'ll", "<|endoftext|>"]


def make_random_text(rng, *max_lengths):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, rng.choice(max_lengths))))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segmentation_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(segments, "CACHE_ENTRIES", 300)
    rng = random.Random(6)
    tokenizer_json = Path(vocabulary_path(name)).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    cached_tokenizer = CachedTokenizer(tokenizer_json)
    for _ in range(5):
        texts = [*EDGE_CASE_TEXTS, *(make_random_text(rng, 40) for _ in range(300))]
        token_ids, offsets = cached_tokenizer.encode(pa.array(texts))
        for text, actual_ids in zip(texts, np.split(token_ids, offsets[1:-1])):
            assert (
                actual_ids.tolist()
                == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_vectorized_bpe_merges_match_reference_tokenizer(name):
    rng = random.Random(16)
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    alphabets = ["aA", "etaoinshr", "éßİΣσςжЖe", [*map(chr, range(ALPHABET_END + 50))]]
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 26)))
        for letters in 2500 * alphabets
    ]
    candidates = pa.array(
        [rng.choice(["", " ", "\n"]) + word for word in words + alphabets[-1]]
    )
    merger = WordMerger(reference_tokenizer)
    supported_words = candidates.filter(merger.accepts(candidates))
    expected = [
        reference_tokenizer.encode(word).ids for word in supported_words.to_pylist()
    ]
    assert (
        len(supported_words) > 5000
        and merger.encode(supported_words).to_pylist() == expected
    )


def test_rejects_tokenizer_incompatible_with_segmentation():
    tokenizer_config = json.loads(Path(VOCABULARY_PATH).read_text("utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="reach across"):
        CachedTokenizer(json.dumps(tokenizer_config))


def test_counts_are_exact_after_two_rounds_of_random_edits(spark):
    rng = random.Random(7)
    reference_tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    rows = []
    expected = {}
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(make_random_text(rng, 200) for _ in range(300))]
    ):
        edits = [
            (
                rng.randint(0, 400),
                rng.choice([0, 1, 3, 90]),
                make_random_text(rng, 0, 3, 400),
            )
            for _ in range(rng.randint(0, 5))
        ]
        rows.append((doc_id, text, edits))
        edited_text = text or ""
        for start, length, replacement in 2 * edits:
            edited_text = (
                edited_text[:start] + replacement + edited_text[start + length :]
            )
        expected[doc_id] = (
            len(reference_tokenizer.encode(text or "")),
            edited_text,
            len(reference_tokenizer.encode(edited_text)),
        )

    docs_df = with_conflicting_columns(
        spark.createDataFrame(2 * rows, SCHEMA).coalesce(2)
    )
    counts_df = count_tokens(docs_df, VOCABULARY_PATH).withColumn(
        "before", F.col("n_tokens")
    )
    result = apply_edits(
        apply_edits(counts_df, VOCABULARY_PATH), VOCABULARY_PATH
    ).collect()
    assert len(result) == 2 * len(rows)
    assert all(
        (row.before, row.text, row.n_tokens) == expected[row.doc_id] for row in result
    )


def test_small_edit_to_long_text_avoids_full_reencoding(spark):
    text = make_long_text()
    docs_df = spark.createDataFrame(
        [(1, text, [(len(text) // 2, 0, "!")])], SCHEMA
    ).coalesce(1)
    assert (
        0
        < apply_edits(count_tokens(docs_df, VOCABULARY_PATH), VOCABULARY_PATH)
        .first()
        .n_reencoded
        < 200
    )


def test_skips_null_edits_and_rebuilds_missing_token_tree(spark):
    edits = [None, (None, 1, "x"), (-5, 6, None), (99, None, " end")]
    docs_df = spark.createDataFrame(
        [(1, "one two", edits), (2, None, None)], SCHEMA
    ).coalesce(1)
    result_df = apply_edits(
        docs_df.withColumn("token_tree", F.lit(None).cast("binary")), VOCABULARY_PATH
    )
    assert [(row.text, row.n_tokens) for row in result_df.collect()] == [
        ("ne two end", 3),
        ("", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents_df(spark, []), VOCABULARY_PATH).collect() == []
