"""Secret detection using regex rules, plus a character-level network for secrets they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.char_network import SYMBOLS, CharNetwork, platt_scaling, sigmoid
from starloom.llm.frames import bounded_sample, text_or_empty, with_computed_columns

# Maps each kind of secret to its regex and the minimum length of the last capture group.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
MODEL_KIND = "model"

# Model candidates are long sequences of token characters, excluding plain words.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{12,}(?:={1,2}(?![A-Za-z0-9+/_=]))?")
PLAIN_WORD = re.compile(r"[A-Z]?[a-z]*|[A-Z]+")

BEFORE, INSIDE, AFTER = 20, 40, 8
ZONES = (slice(0, BEFORE), slice(BEFORE, BEFORE + INSIDE), slice(BEFORE + INSIDE, None))
CALIBRATION_FRACTION = 0.25

SPANS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, probability: double>>"
)

Finding = tuple[str, str, str]
Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration parameters and detection probability threshold."""

    network: CharNetwork
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = 0.5

    def log_odds(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the log-odds of the top-scoring window for each ``(before, candidate, after)``."""
        codes, counts = _encode_windows(findings)
        logits = np.maximum.reduceat(
            self.network.logits(codes), lengths_to_offsets(counts)[:-1]
        )
        return self.slope * logits + self.intercept

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return sigmoid(self.log_odds(findings))


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    max_findings: int = 20_000,
    epochs: int = 5,
) -> SecretModel:
    """Train on rows of ``before``, ``candidate``, ``after`` and ``is_secret``.

    At most ``max_findings`` distinct rows are collected. A quarter of each class is held out to
    calibrate the probabilities and to lower the threshold from 0.5 until the target ``recall`` is
    met on the held-out secrets. Null context is treated as empty, and unlabelled rows are skipped.
    """
    text_cols = [
        text_or_empty(name).alias(name) for name in ("before", "candidate", "after")
    ]
    labelled = (
        findings.select(*text_cols, F.col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    rows = bounded_sample(labelled, max_findings, *labelled.columns).collect()
    labels = np.array([row.is_secret for row in rows], bool)
    if min(labels.sum(), (~labels).sum()) * CALIBRATION_FRACTION < 1:
        raise ValueError("training needs several secrets and several harmless findings")

    held_out = np.zeros(len(rows), bool)
    for class_indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
        held_out[class_indices[: int(len(class_indices) * CALIBRATION_FRACTION)]] = True
    training, calibration = (
        [rows[i][:3] for i in np.flatnonzero(m)] for m in (~held_out, held_out)
    )

    network = CharNetwork(ZONES)
    codes, counts = _encode_windows(training)
    network.fit(codes, np.repeat(labels[~held_out], counts), epochs)
    platt_params = platt_scaling(
        SecretModel(network).log_odds(calibration), labels[held_out]
    )
    model = SecretModel(network, *platt_params)
    positive_probs = model.probabilities(calibration)[labels[held_out]]
    recall_threshold = float(np.quantile(positive_probs, 1 - recall, method="lower"))
    return replace(model, threshold=min(model.threshold, recall_threshold))


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace a ``secrets`` column with the spans detected in each row's full ``text``.

    Spans use end-exclusive code point offsets and are sorted by start, then kind. `RULES` matches
    are always reported with probability 1, and different kinds may overlap. The network adds spans
    of kind ``model`` for candidates not covered by a rule match. Null and empty texts have no
    spans, and each row is scanned independently.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [find_secrets(texts, model)]

    return with_computed_columns(
        docs, text_or_empty("text"), scan_batches, SPANS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Scan as in `scan_secrets` and replace each contiguous flagged range of text with ``mask``.

    Span offsets refer to the original ``text``. Null texts and texts with no spans are unchanged.
    """

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            spans = find_secrets(texts.fill_null(""), model)
            yield [
                spans,
                [
                    _mask_spans(t, row_spans, mask)
                    for t, row_spans in zip(texts.to_pylist(), spans)
                ],
            ]

    text = F.make_valid_utf8(F.col("text").cast("string"))
    return with_computed_columns(
        docs, text, redact_batches, f"{SPANS_SCHEMA}, text string"
    )


def find_secrets(column: pa.Array, model: SecretModel) -> list[list[Span]]:
    texts = column.to_pylist()
    spans: list[list[Span]] = [[] for _ in texts]
    for kind, (pattern, min_len) in RULES.items():
        # Prefilter with Arrow, which finds matching rows quickly but does not return offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row], re.ASCII)
            spans[row] += [
                (kind, *m.span(), 1.0)
                for m in matches
                if len(m[m.lastindex]) >= min_len
            ]

    candidates = [
        (row, *bounds)
        for row, t in enumerate(texts)
        for bounds in _find_candidates(t, spans[row])
    ]
    findings = [
        _extract_with_context(texts[row], start, end) for row, start, end in candidates
    ]
    for (row, start, end), probability in zip(
        candidates, model.probabilities(findings).tolist()
    ):
        if probability >= model.threshold:
            spans[row].append((MODEL_KIND, start, end, probability))
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]


def _find_candidates(text: str, rule_spans: list[Span]) -> Iterator[tuple[int, int]]:
    pending = sorted((span[1:3] for span in rule_spans), reverse=True)
    max_end = 0
    for match in CANDIDATE.finditer(text):
        candidate = match[0].rstrip(".")
        if not PLAIN_WORD.fullmatch(candidate.rstrip("=")):
            start = match.start()
            end = match.start() + len(candidate)
            while pending and pending[-1][0] <= start:
                max_end = max(max_end, pending.pop()[1])
            if end > max_end:
                yield start, end


def _extract_with_context(text: str, start: int, end: int) -> Finding:
    return (
        text[max(start - BEFORE, 0) : start],
        text[start:end],
        text[end : end + AFTER],
    )


def _encode_windows(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return character codes for the windows covering each candidate, and its window count."""
    windows, counts = [], []
    for before, candidate, after in findings:
        left, right = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(
            AFTER, "\0"
        )
        last_start = max(len(candidate) - INSIDE, 0)
        starts = [*range(0, last_start, INSIDE), last_start]
        windows += (
            left + candidate[i : i + INSIDE].ljust(INSIDE, "\0") + right for i in starts
        )
        counts.append(len(starts))
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4")
    codes = np.minimum(code_points, SYMBOLS - 1).astype(np.uint8)
    return codes.reshape(-1, BEFORE + INSIDE + AFTER), np.array(counts, np.int64)


def _mask_spans(text: str | None, spans: list[Span], mask: str) -> str | None:
    if not spans:
        return text
    parts = [text[: spans[0][1]]]
    max_end = spans[0][2]
    for _, start, end, _ in spans:
        if start > max_end:
            parts.append(text[max_end:start])
        max_end = max(max_end, end)
    return mask.join([*parts, text[max_end:]])
