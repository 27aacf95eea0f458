"""Tests comparing piece IDs, spans and decoded text with the sentencepiece library."""

import hashlib
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starloom.llm.piece_normalizer import (
    BYTE_PIECE,
    CHARACTER_MAP,
    PIECE_TYPE,
    iter_protobuf_fields,
)
from starloom.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from starloom.llm.queries import piece_round_trips
from starloom.llm.segments import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

MODEL_PATH = vocabulary_path("piece_bpe_32k.model")
MODEL_BYTES = Path(MODEL_PATH).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_BYTES)
FRAGMENTS = [
    *" \n\tA▁ﬁｶﾞ①㈱¨ﷺ😀𓀀\xa0\x01",
    *unicodedata.normalize("NFD", "ệ각"),
    "  ",
    "word",
]


def field(number, payload):
    """Encode a length-delimited protobuf field."""
    size, header = len(payload), [number << 3 | 2]
    while size >= 0x80:
        header.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*header, size]) + payload


def with_normalizer(rule, dummy_prefix, remove_extra_spaces):
    """Return the bundled model with one of sentencepiece's built-in normalization rules."""
    spec = SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    character_map = field(
        CHARACTER_MAP, dict(iter_protobuf_fields(spec)).get(CHARACTER_MAP, b"")
    )
    return MODEL_BYTES + field(
        3, character_map + bytes([0x18, dummy_prefix, 0x20, remove_extra_spaces])
    )


def without_byte_fallback():
    retained_fields = (
        field(number, value)
        for number, value in iter_protobuf_fields(MODEL_BYTES)
        if number != 1
        or dict(iter_protobuf_fields(value)).get(PIECE_TYPE) != BYTE_PIECE
    )
    return b"".join(retained_fields) + field(2, bytes([0x98, 0x02, 0]))


MODELS = {
    "supplied": lambda: MODEL_BYTES,
    "compatibility forms": lambda: with_normalizer("nmt_nfkc", True, True),
    "case folding": lambda: with_normalizer("nmt_nfkc_cf", True, False),
    "no prefix": lambda: with_normalizer("identity", False, True),
    "unknown pieces": without_byte_fallback,
}


@pytest.mark.parametrize("variant", MODELS)
def test_ids_and_spans_match_sentencepiece(variant):
    rng, model = random.Random(8), MODELS[variant]()
    reference = SentencePieceProcessor(model_proto=model)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)
    )
    texts = [*EDGE_CASE_TEXTS[1:], *random_texts]
    (columns,) = PieceEncoder(model).encode(iter([pa.array(texts)]))
    for text, *actual in zip(texts, *(column.to_pylist() for column in columns)):
        expected = [
            (p.id, p.begin, p.end) for p in reference.encode_as_proto(text).pieces
        ]
        assert list(zip(*actual)) == expected, ascii(text)


def test_edge_case_texts_round_trip(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, make_long_text(60_000)]))
    docs_df = make_documents_df(spark, [*texts.items(), (3, texts[3])], clashing=True)
    rows = decode_pieces(encode_pieces(docs_df, MODEL_PATH), MODEL_PATH).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        source = (texts[row.doc_id] or "").encode()
        assert row.ids == REFERENCE_TOKENIZER.encode(
            source
        ) and row.decoded == REFERENCE_TOKENIZER.decode(row.ids)
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
        )


def test_decodes_null_and_unknown_ids(spark):
    (word_id,) = REFERENCE_TOKENIZER.encode("word")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, word_id],), ([-1],)], "ids array<int>"
    )
    decoded = decode_pieces(ids_df.coalesce(1), MODEL_PATH).collect()
    assert [row.decoded for row in decoded] == ["", "", "word", " ⁇ "]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_returns_no_pieces(spark, rows):
    encoded_df = encode_pieces(make_documents_df(spark, rows), MODEL_PATH)
    assert [row.ids for row in encoded_df.collect()] == [[]] * len(rows)


def test_sample_data_digests_match_sentencepiece(spark, medium_dir):
    def build_expected_row(row):
        ids = REFERENCE_TOKENIZER.encode(row["text"])
        texts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = sorted(
        map(build_expected_row, read_sample_rows(medium_dir, "documents"))
    )
    assert collect_sorted_rows(piece_round_trips(spark, medium_dir)) == expected
