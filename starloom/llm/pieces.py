"""SentencePiece encoding and decoding, with source byte offsets for every encoded piece."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm import piece_normalizer as model_format
from starloom.llm.arrays import lengths_to_offsets, flatten_bytes, to_list_array
from starloom.llm.frames import text_or_empty, with_computed_columns
from starloom.llm.piece_normalizer import (
    SPACE,
    SPACE_MARK,
    Normalizer,
    iter_protobuf_fields,
)
from starloom.llm.segments import SegmentCache

# Alignment uses about 80 bytes of memory per byte of text, so chunks are smaller than usual.
CHUNK_BYTES = 1 << 20

# Appending this protobuf message to a model disables its character map, dummy prefix and extra
# whitespace removal, so that the library only performs segmentation.
NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode ``text``, adding piece ``ids`` and their UTF-8 byte offsets ``starts`` and ``ends``.

    The ids match the sentencepiece library's, without BOS or EOS. Spans are ascending, half-open,
    and refer to the text before normalization. When one character produces several pieces, the
    last spans it and the others have empty spans, as does a standalone dummy prefix.

    Null and empty texts yield empty arrays. Rows are encoded independently, and existing columns
    with the same names are replaced. ``round_trip`` also adds the output of `decode_pieces` in the
    same pass, which avoids a second Python worker per task.
    """
    model = Path(model_path).read_bytes()
    encoder = PieceEncoder(model)

    def encode(chunks: Iterator[pa.Array]) -> Iterator[list]:
        decoder = SentencePieceProcessor(model_proto=model)
        for ids, *spans in encoder.encode(chunks):
            yield [ids, *spans, _decode(decoder, ids)] if round_trip else [ids, *spans]

    schema = (
        "ids array<int>, starts array<int>, ends array<int>"
        + round_trip * ", decoded string"
    )
    return with_computed_columns(
        docs, text_or_empty("text"), encode, schema, CHUNK_BYTES
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing it if it already exists.

    A null array yields an empty string, and null ids are skipped. Out-of-vocabulary ids are
    decoded as the model's unknown piece.
    """
    model = Path(model_path).read_bytes()

    def decode(chunks: Iterator[pa.Array]) -> Iterator[list]:
        decoder = SentencePieceProcessor(model_proto=model)
        for id_lists in chunks:
            yield [_decode(decoder, id_lists)]

    return with_computed_columns(
        encoded, F.col("ids"), decode, "decoded string", CHUNK_BYTES
    )


def _decode(decoder: SentencePieceProcessor, id_lists: pa.ListArray) -> list[str]:
    values = id_lists.flatten()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
        lengths_to_offsets(lengths)
    ]
    ids = values.drop_null().to_numpy()
    ids = np.where((ids >= 0) & (ids < len(decoder)), ids, decoder.unk_id())
    return [
        decoder.decode(piece_ids.tolist()) for piece_ids in np.split(ids, offsets[1:-1])
    ]


class PieceEncoder:
    """Normalizes text, segments each distinct word, and maps the pieces back to source offsets."""

    def __init__(self, model: bytes):
        fields = list(iter_protobuf_fields(model))

        def get_submessage(field_number: int) -> bytes:
            return b"".join(value for field, value in fields if field == field_number)

        trainer_spec = dict(iter_protobuf_fields(get_submessage(model_format.TRAINER)))
        pieces = [
            dict(iter_protobuf_fields(v))
            for field, v in fields
            if field == model_format.PIECES
        ]
        texts = [
            piece[model_format.PIECE_TEXT].replace(SPACE_MARK, b" ") for piece in pieces
        ]
        piece_types = np.array(
            [piece.get(model_format.PIECE_TYPE, 0) for piece in pieces]
        )

        self._normalize = Normalizer(get_submessage(model_format.NORMALIZER))
        if trainer_spec.get(model_format.SPACE_AS_SUFFIX):
            raise ValueError("models that mark the ends of words are not supported")
        if self._normalize.character_map and model_format.USER_PIECE in piece_types:
            raise ValueError(
                "user-defined pieces are not supported beside a character map"
            )
        self._bare_model = model + NO_NORMALIZATION
        self._widths = np.where(
            piece_types == model_format.BYTE_PIECE, 1, list(map(len, texts))
        )
        # BPE merges never cross word boundaries unless a piece has a space after a non-space.
        is_bpe = trainer_spec.get(model_format.MODEL_TYPE) == model_format.BPE_MODEL
        self._by_word = is_bpe and not any(b" " in text.lstrip(b" ") for text in texts)

    def encode(self, chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        """Yield the piece ids, start offsets and end offsets for each chunk of texts."""
        processor = SentencePieceProcessor(model_proto=self._bare_model)
        segment = SegmentCache(partial(self._segment, processor))
        for texts in chunks:
            data, source_offsets = flatten_bytes(texts)
            text = self._normalize(data, source_offsets)
            is_boundary = np.zeros(len(text.data) + 1, bool)
            if self._by_word:
                is_boundary[1:-1] = (text.data[1:] == SPACE) & (text.data[:-1] != SPACE)
            is_boundary[text.bounds] = True
            boundaries = np.flatnonzero(is_boundary)
            pieces, offsets = segment(text.data, boundaries)
            ids, widths = pieces.view(np.int32).reshape(-1, 2).T
            offsets = offsets[np.searchsorted(boundaries, text.bounds)]

            counts = np.diff(offsets)
            starts = text.origin[lengths_to_offsets(widths)[:-1]]
            ends = np.roll(starts, -1)
            ends[offsets[1:][counts > 0] - 1] = text.ends[counts > 0]
            base = np.repeat(source_offsets[:-1].astype(np.int32), counts)
            yield [
                to_list_array(values, offsets)
                for values in (ids.copy(), starts - base, ends - base)
            ]

    def _segment(
        self, processor: SentencePieceProcessor, column: pa.Array
    ) -> pa.ListArray:
        """Split words into pieces, packing each id and normalized byte width into one int64."""
        words = column.to_numpy(zero_copy_only=False).tolist()
        id_lists = pa.array(
            processor.encode(words, num_threads=1), pa.list_(pa.int32())
        )
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        widths = self._widths[ids]
        unk_positions = np.flatnonzero(ids == processor.unk_id())
        for word_index in np.unique(
            np.searchsorted(offsets, unk_positions, "right") - 1
        ):
            surfaces = (
                piece.encode()
                for piece in processor.encode_as_pieces(words[word_index])
            )
            piece_widths = [
                len(surface.replace(SPACE_MARK, b" ")) for surface in surfaces
            ]
            widths[offsets[word_index] : offsets[word_index + 1]] = piece_widths
        pairs = np.column_stack([ids, widths]).astype(np.int32)
        return to_list_array(pairs.view(np.int64).ravel(), offsets)
