"""Test duplicate substring removal against a brute-force index of all word n-grams."""

import random
from collections import Counter

import pytest

from starloom.llm.queries import repeat_removal
from starloom.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    apply_random_edits,
    make_documents_df,
    make_long_text,
    generate_words,
    split_words,
)
from tests.support import assert_frames_equal, get_executed_plan, collect_sorted_rows


def brute_force_remove_repeats(rows, window):
    """Yield each row's document ID, retained words and removed word positions."""

    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words) if doc_id is not None else ()):
            if min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        yield doc_id, tuple(
            w for i, w in enumerate(words) if i not in removed_positions
        ), frozenset(removed_positions)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_removed_words_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr("starloom.llm.shelves.MAX_TASKS", 2)
    rng = random.Random(window)
    passage, texts = generate_words(rng, 60), []
    for _ in range(150):
        start = rng.randrange(45)
        excerpt = apply_random_edits(
            rng, passage[start : start + rng.randint(11, 30)], rng.randint(0, 1)
        )
        texts.append(
            generate_words(rng, rng.randint(0, 8))
            + excerpt
            + generate_words(rng, rng.randint(0, 8))
        )
    texts += [rng.choices("aA", k=rng.randint(0, 70)) for _ in range(80)]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + 2 * EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [
        *rows[:5],
        (rows[6][0], texts[7]),
        (None, texts[0]),
        (None, " ".join(passage)),
    ]

    actual = Counter()
    for row in remove_duplicate_substrings(
        make_documents_df(spark, rows), window, shelf_bytes=20_000
    ).collect():
        removed_positions = [r.start + i for r in row.repeats for i in range(r.length)]
        actual[
            row.doc_id, tuple(split_words(row.text)), frozenset(removed_positions)
        ] += 1
        assert (row.n_removed, row.n_words) == (
            len(removed_positions),
            len(removed_positions) + len(split_words(row.text)),
        )
        assert all(
            a.start + a.length < b.start for a, b in zip(row.repeats, row.repeats[1:])
        )
        assert all(repeat.source_id < row.doc_id for repeat in row.repeats)
    assert actual == Counter(brute_force_remove_repeats(rows, window))


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    long_text = make_long_text()
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b c y\tz"),
        (3, None),
        (4, long_text),
        (5, f"new {long_text}"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, rows, clashing=True), window=3
    )
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "n_words", "shelf", "`a.b``c`")
    ) == [
        (1, "a b c", 3, "shelf", "a.b`c"),
        (2, " x\n\ny\tz", 6, "shelf", "a.b`c"),
        (3, None, 0, "shelf", "a.b`c"),
        (4, long_text, 400_000, "shelf", "a.b`c"),
        (5, "new ", 400_001, "shelf", "a.b`c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_repeat_removal_matches_reference_sql_and_scans_input_once(spark, medium_dir):
    result_df = repeat_removal(spark, medium_dir)
    assert_frames_equal(result_df, run_reference_sql(medium_dir, repeat_removal))
    assert get_executed_plan(result_df).count("FileScan") == 1
