"""Tests for secret scanning rules, the character network and probability calibration."""

import hashlib
import re

import numpy as np
import pytest

from starloom.llm.char_network import CharNetwork, platt_scaling, sigmoid
from starloom.llm.queries import read_table, secret_spans
from starloom.llm.secret_examples import generate_synthetic_findings
from starloom.llm.secret_scan import (
    RULES,
    fit_secret_model,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

# All credentials in this file are synthetic test data.
TOKEN = "acme_x7Kq2LmZ9pRt4VbN8cYw3JdF6hGs1AeU5oT"
RULE_CASES = [
    "é😀 PassWord\" : 'abcdefghijkl' api_key=abcdefghijk apikey  =  0123456789abcdef0",
    "token=token=abc secret=token:abcdefghijklmnop ſecret=abcdefghijklmnop",
    "AKIAABCDEFGHIJKLM AKIAABCDEFGHIJKLMN xAKIA012345678901234 0123456789abcde DEADBEEFDEADBEEF",
]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_secret_model(
        generate_synthetic_findings(read_table(spark, small_dir, "documents"))
    )


def find_rule_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((rule, *match.span()) for rule, match in matches), key=lambda span: span[1]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = CharNetwork([slice(0, 6), slice(6, None)])
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    char_codes = rng.integers(0, 128, (8, 14))
    labels = rng.integers(0, 2, 8)

    def compute_loss():
        logits = network.logits(char_codes)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(char_codes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 4, 20_000)
    labels = rng.random(len(logits)) < sigmoid(0.5 * logits - 1)
    assert platt_scaling(logits, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_model_meets_recall_precision_and_calibration_targets_on_holdout(
    spark, medium_dir, model
):
    rows = generate_synthetic_findings(
        read_table(spark, medium_dir, "documents"), 3000, seed=1
    ).collect()
    probabilities = model.probabilities([row[:3] for row in rows])
    labels = np.array([row.is_secret for row in rows])
    predictions = probabilities >= model.threshold
    assert predictions[labels].mean() >= 0.97 and labels[predictions].mean() >= 0.95
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_model_detects_secrets_missed_by_rules(spark, model):
    benign_text = "See docs/getting-started.html on 2024-03-01T10 or call ConnectionPoolBuilder today."
    benign_text += (
        ' Set connection_timeout=30, retry_interval="5" and notifications="off".'
    )
    long_text = make_long_text()
    rows = [
        (1, f"Use {TOKEN}."),
        (2, benign_text),
        (3, f"token = {TOKEN}"),
        (4, f"{long_text} {TOKEN}"),
    ]
    scanned_rows = scan_secrets(
        make_documents_df(spark, rows, clashing=True), model
    ).collect()
    assert {row.doc_id: [span[:3] for span in row.secrets] for row in scanned_rows} == {
        1: [("model", 4, 44)],
        2: [],
        3: [("assign", 0, 48)],
        4: [("model", len(long_text) + 1, len(long_text) + 41)],
    }


def test_redacts_overlapping_spans_once_and_preserves_edge_case_texts(spark, model):
    text_with_secrets = f"é token={'0a' * 10} and {TOKEN} end"
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, text_with_secrets),
            (None, text_with_secrets),
        ],
        clashing=True,
    )
    redacted_rows = collect_sorted_rows(
        redact_secrets(docs_df, model, "*").select("doc_id", "text")
    )
    assert redacted_rows == [(None, "é * and * end")] * 2 + list(
        enumerate(EDGE_CASE_TEXTS)
    )


def test_training_requires_both_classes(spark):
    findings_df = generate_synthetic_findings(make_documents_df(spark, []), 40)
    with pytest.raises(ValueError, match="several harmless"):
        fit_secret_model(findings_df.filter("is_secret"))


def test_secret_spans_match_reference_regexes(spark, medium_dir, tmp_path):
    texts = [
        *(row["text"] for row in read_sample_rows(medium_dir, "documents")),
        *RULE_CASES,
        *EDGE_CASE_TEXTS,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_rows(secret_spans(spark, str(tmp_path)))
    assert len(rows) == len(texts)
    for text, (_, *counts, digest, spans) in zip(texts, rows):
        matches = find_rule_matches(text or "")
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert counts == [sum(match[0] == rule for match in matches) for rule in RULES]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span[:5] not in ("", "model")
        ] == expected_spans
    assert sum("model" in row[-1] for row in rows) <= len(rows) / 100
