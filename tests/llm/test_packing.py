"""Tests that packed sequences contain every token exactly once, with little padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.packing import (
    Piece,
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from starloom.llm.queries import packed_pieces
from starloom.llm.segments import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

VOCABULARY_PATH = vocabulary_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


def encode_with_eos(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def check_and_measure_padding(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, then return the padding ratio."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_first_fit_decreasing_matches_linear_search():
    rng, bins = random.Random(5), []
    pieces = [Piece(row, 0, rng.randint(1, 100)) for row in range(500)]
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        candidate_bins = (
            b for b in bins if sum(p.length for p in b) + piece.length <= 100
        )
        if (target_bin := next(candidate_bins, None)) is None:
            bins.append(target_bin := [])
        target_bin.append(piece)
    assert first_fit_decreasing(pieces, 100) == bins


def test_edge_case_texts_round_trip_regardless_of_partitioning(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_long_text(20_000)])
    ) | {None: "no id"}
    docs_df = make_documents_df(spark, texts.items(), clashing=True)
    packed_df = pack_documents(
        docs_df, VOCABULARY_PATH, 2, capacity=64, group_bytes=60_000
    )
    pieces = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    check_and_measure_padding(pieces, 64)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: encode_with_eos(text) for doc_id, text in texts.items()
    }
    repacked_df = pack_documents(
        docs_df.repartition(2), VOCABULARY_PATH, 2, capacity=64, group_bytes=60_000
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize(("max_padding", "sequences"), [(1.0, 40), (0.01, 24)])
def test_splits_documents_only_to_meet_padding_limit(spark, max_padding, sequences):
    duplicates_df = make_documents_df(spark, [(7, "a b c d e")] * 40)
    packed_df = pack_documents(
        duplicates_df, VOCABULARY_PATH, 2, capacity=10, max_padding=max_padding
    )
    assert check_and_measure_padding(packed_df.collect(), 10) <= max_padding
    rows = assemble_sequences(packed_df).collect()
    assert len(rows) == sequences and all(row.offsets[0] == 0 for row in rows)
    token_ids = np.frombuffer(b"".join(row.token_ids for row in rows), "<u4")
    assert sorted(token_ids) == sorted(40 * encode_with_eos("a b c d e"))


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_documents_df(spark, []), VOCABULARY_PATH, 2).collect() == []
    )


def test_sample_data_checksums_match_reference_tokenizer(spark, medium_dir):
    tokens_by_doc = {
        row["doc_id"]: encode_with_eos(row["text"])
        for row in read_sample_rows(medium_dir, "documents")
    }
    pieces = packed_pieces(spark, medium_dir).collect()
    assert check_and_measure_padding(pieces, 4096) <= 0.01
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
