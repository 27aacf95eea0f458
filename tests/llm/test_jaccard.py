"""Tests comparing the Jaccard similarity join with a brute-force all-pairs implementation."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jaccard
from starloom.llm.incidence import block_product
from starloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from starloom.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    apply_random_edits,
    make_documents_df,
    make_long_text,
    generate_words,
    split_words,
)
from tests.support import assert_frames_equal, collect_sorted_rows


def shingles(text, n):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def brute_force_jaccard(texts, n, threshold):
    """Return the shingle sets, all similar pairs, and each document's connected component."""
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    pairs = [
        (left_id, right_id, overlap)
        for left_id, right_id in combinations(sorted(sets), 2)
        if (overlap := len(sets[left_id] & sets[right_id]))
        and overlap >= Fraction(str(threshold)) * len(sets[left_id] | sets[right_id])
    ]
    components = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id, _ in pairs:
        low, high = sorted((components[left_id], components[right_id]))
        if low != high:
            components = {
                doc: low if label == high else label
                for doc, label in components.items()
            }
    return sets, pairs, components


def make_near_duplicate_texts(seed):
    """Generate near-duplicate clusters and chains around the threshold, plus shared boilerplate."""
    rng = random.Random(seed)
    boilerplate = generate_words(rng, 40)
    cluster_base = generate_words(rng, 70)
    chain = [generate_words(rng, 60)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = chain + [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(120)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(1, 12)) for _ in range(60)]
    texts += [rng.choices("abB", k=rng.randint(1, 9)) for _ in range(60)]
    texts = [" ".join(words) for words in texts] + 2 * EDGE_CASE_TEXTS
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(("n", "threshold"), [(4, 0.85), (2, 0.6)])
def test_classes_and_pairs_match_brute_force(spark, monkeypatch, n, threshold):
    monkeypatch.setattr(jaccard, "PILOT_ROWS", 4)
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 24)
    texts = make_near_duplicate_texts(n)
    sets, pairs, components = brute_force_jaccard(texts, n, threshold)
    join = JaccardJoin(
        make_documents_df(spark, texts.items(), clashing=True),
        n,
        threshold,
        shelf_bytes=40_000,
    )

    assert collect_sorted_rows(join.classes()) == sorted(
        (doc, len(sets[doc]), components[doc]) for doc in sets
    )
    canonical_ids = {
        doc: canonical_id for doc, _, canonical_id in collect_sorted_rows(join.copies())
    }
    for doc, shingle_set in sets.items():
        assert canonical_ids[doc] == (
            min(d for d in sets if sets[d] == shingle_set) if shingle_set else doc
        )
    canonical_pairs = [
        p for p in pairs if canonical_ids[p[0]] == p[0] and canonical_ids[p[1]] == p[1]
    ]
    assert collect_sorted_rows(join.pairs().drop("similarity")) == canonical_pairs


def test_block_product_counts_common_columns():
    rng = random.Random(3)
    rows = [
        {*rng.sample(range(6000), 900), *rng.sample(range(90_000), 300)}
        for _ in range(90)
    ]
    packed = pa.chunked_array(
        [[np.array(list(row), np.uint64).tobytes() for row in rows]]
    )
    expected = [[len(left & right) for right in rows[40:]] for left in rows[:40]]
    assert block_product(packed[:40], packed[40:]).tolist() == expected


def test_near_duplicate_cluster_needs_only_pilot_pass(spark, monkeypatch):
    rng = random.Random(4)
    calls = []
    original_multiply = JaccardJoin._multiply
    monkeypatch.setattr(
        JaccardJoin,
        "_multiply",
        lambda *args: calls.append(args) or original_multiply(*args),
    )
    base_words = generate_words(rng, 200)
    cluster_df = make_documents_df(
        spark,
        ((i, " ".join(apply_random_edits(rng, base_words, 1))) for i in range(600)),
    )
    assert {
        row.component_id for row in JaccardJoin(cluster_df).classes().collect()
    } == {0}
    assert len(calls) == 1


def test_deduplication_keeps_one_row_per_class_with_edge_cases(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr("starloom.operators.joins.BROADCAST_ROWS", 0)
    long_text = make_long_text()
    # A similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    rows = [
        (1, "a b c d e"),
        (2, "A b c d"),
        (3, "p q r s"),
        (4, "p q r"),
        (5, "z"),
        (5, "z"),
    ]
    rows += [
        (None, "z"),
        (None, "z"),
        (6, None),
        (7, None),
        (8, long_text),
        (9, f"{long_text} more"),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df, n=1, threshold=0.8)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (i,) for i in (None, None, 1, 3, 4, 5, 6, 7, 8)
    ]


def test_empty_input_returns_no_classes(spark):
    assert JaccardJoin(make_documents_df(spark, [])).classes().isEmpty()


def test_sample_data_matches_reference_sql(spark, medium_dir):
    query = near_duplicate_classes
    assert_frames_equal(query(spark, medium_dir), run_reference_sql(medium_dir, query))
