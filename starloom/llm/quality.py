"""Document quality scoring with k-nearest neighbours in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import to_binary_array, flatten_bytes, row_indices
from starloom.llm.frames import bounded_sample, text_or_empty, with_computed_columns
from starloom.llm.words import Words, window_hashes, window_starts
from starloom.operators.joins import broadcast_if_small

# Byte classes: 0 = lowercase letter, 1 = uppercase letter, 2 = digit, 3 = sentence punctuation,
# 4 = other ASCII, 5 = part of a non-ASCII character.
BYTE_CLASSES = np.full(256, 4)
BYTE_CLASSES[ord("a") : ord("z") + 1] = 0
BYTE_CLASSES[ord("A") : ord("Z") + 1] = 1
BYTE_CLASSES[ord("0") : ord("9") + 1] = 2
BYTE_CLASSES[list(b".,;:?'\"")] = 3
BYTE_CLASSES[0x80:] = 5
CLASS_COUNT = 6
LENGTH_STEPS = 8
GAP_STEPS = 16
WORD_BUCKETS = 512
TERM_COUNT = WORD_BUCKETS + 256 + CLASS_COUNT**2 * LENGTH_STEPS + 2 * GAP_STEPS

BLOCK_ROWS = 64
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A projection from term vectors to the latent space, plus labelled unit vectors in it."""

    centre: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def score(self, docs: DataFrame, neighbours: int = 15) -> DataFrame:
        """Add or replace a ``score`` column in [0, 1], computed from ``text`` only.

        The score is the mean label of the nearest examples, weighted by cosine similarity.
        Examples tied with the k-th neighbour are included. A text with no similar example gets the
        mean of all labels, or 1 if there are no labels. Null and blank texts score 0.
        """
        arrays = (self.centre, self.axes, self.examples, self.labels)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(arrays)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
            centre, axes, examples, labels = broadcast_model.value
            for texts in batches:
                terms = term_vectors(texts)
                embeddings = _l2_normalize((terms - centre) @ axes)
                blocks = np.split(
                    embeddings, range(BLOCK_ROWS, len(embeddings), BLOCK_ROWS)
                )
                scores = [
                    _knn_vote(block @ examples.T, labels, neighbours)
                    for block in blocks
                ]
                yield [np.where(terms.any(axis=1), np.concatenate(scores), 0.0)]

        return with_computed_columns(
            docs, text_or_empty("text"), score_batches, "score double"
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, dimensions: int = 48
) -> QualityModel:
    """Fit a model on documents joined by ``doc_id`` to a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled, which bounds the data collected and broadcast.
    Duplicate ids use their mean label and lexicographically smallest text. Null labels, null ids
    and blank texts are ignored.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    sample = bounded_sample(
        mean_labels.join(texts, "doc_id", "left_semi"), max_examples, "doc_id"
    )
    labelled = texts.join(broadcast_if_small(sample, max_examples), "doc_id")
    examples = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def vectorize(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            terms = term_vectors(batch).astype(np.float32)
            yield [
                to_binary_array(terms.ravel(), TERM_COUNT * np.arange(len(batch) + 1))
            ]

    features = with_computed_columns(
        examples, F.col("text"), vectorize, "terms binary"
    ).drop("text")
    table = features.toArrow().sort_by("doc_id")
    terms = flatten_bytes(table["terms"])[0].view(np.float32).reshape(-1, TERM_COUNT)
    has_words = terms.any(axis=1)
    terms = terms[has_words]
    centre = terms.sum(axis=0) / max(len(terms), 1)
    terms -= centre
    _, singular_vectors = np.linalg.eigh(terms.T @ terms)
    axes = singular_vectors[:, -dimensions:]
    embeddings = _l2_normalize((terms @ axes).astype(np.float64))
    targets = table["label"].to_numpy()[has_words]
    return QualityModel(centre, axes.astype(np.float64), embeddings, targets)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return square-root term frequencies for each full text, in five equally weighted groups.

    Hashed words and byte counts capture content. Word shapes and the distances between repeated
    words and repeated trigrams capture language-independent style.
    """
    words = Words(texts)
    hashes = words.hashes()
    rows = row_indices(words.counts)
    first = BYTE_CLASSES[words.data[words.starts]]
    last = BYTE_CLASSES[words.data[words.ends - 1]]
    length_bucket = np.minimum((words.ends - words.starts) // 2, LENGTH_STEPS - 1)
    trigrams = window_starts(words.bounds, 3)

    def count_terms(row_ids: np.ndarray, terms: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            row_ids * width + terms, minlength=len(texts) * width
        ).reshape(-1, width)

    text_bytes = np.split(words.data, words.text_bounds[1:-1])
    shapes = (first * CLASS_COUNT + last) * LENGTH_STEPS + length_bucket
    feature_groups = [
        count_terms(
            rows, (hashes % np.uint64(WORD_BUCKETS)).view(np.int64), WORD_BUCKETS
        ),
        np.array([np.bincount(data, minlength=256) for data in text_bytes]),
        count_terms(rows, shapes, CLASS_COUNT**2 * LENGTH_STEPS),
        count_terms(rows, _gaps(hashes, rows), GAP_STEPS),
        count_terms(
            rows[trigrams],
            _gaps(window_hashes(hashes, 3)[trigrams], rows[trigrams]),
            GAP_STEPS,
        ),
    ]
    freqs = np.hstack(
        [f / np.maximum(f.sum(axis=1, keepdims=True), 1) for f in feature_groups]
    )
    return np.sqrt(freqs) * (words.counts > 0)[:, None]


def _gaps(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each hash's previous occurrence in the same text.

    First occurrences get 0.
    """
    shift = np.uint64(32)
    keys = (hashes >> shift) ^ rows.view(np.uint64)
    sorted_keys = np.sort(keys << shift | np.arange(len(hashes), dtype=np.uint64))
    positions = sorted_keys.astype(np.uint32).astype(np.int64)
    repeats = np.flatnonzero(
        (np.diff(sorted_keys >> shift) == 0) & (np.diff(rows[positions]) == 0)
    )
    gaps = np.zeros(len(hashes), np.int64)
    gaps[positions[repeats + 1]] = np.frexp(
        positions[repeats + 1] - positions[repeats]
    )[1]
    return np.minimum(gaps, GAP_STEPS - 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    if not len(labels):
        return np.ones(len(similarities))
    kth_index = max(len(labels) - neighbours, 0)
    kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
    rows, columns = np.nonzero(
        similarities > np.maximum(kth_similarity - TIE_TOLERANCE, 0)
    )
    weights = similarities[rows, columns]
    total = np.bincount(rows, weights, len(similarities))
    weighted_sum = np.bincount(rows, weights * labels[columns], len(similarities))
    return np.divide(
        weighted_sum,
        total,
        out=np.full(len(similarities), labels.mean()),
        where=total > 0,
    )
