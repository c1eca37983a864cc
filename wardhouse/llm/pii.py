"""Detect and redact personally identifiable information (PII).

Fixed rules detect unambiguous cases. High-recall generators also propose overlapping candidates, which boosted trees
score by format and context before calibrated thresholds are applied. Texts are processed without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse.llm.arrays import make_struct_array
from wardhouse.llm.corpus import bounded_sample, expand_struct
from wardhouse.llm.pii_examples import generate_training_examples
from wardhouse.llm.pii_spans import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)
from wardhouse.llm.tasks import per_text, sanitize_text
from wardhouse.llm.trees import BoostedTrees, sigmoid

_CANDIDATE_BATCH_SIZE = 20_000
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "by_rule": pa.bool_(),
    }
)
_RESULT_SCHEMA = "spans array<struct<kind string, start int, end int, probability double, by_rule boolean>>, redacted string"

Example = tuple[str, Sequence[Span]]


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    by_rule: bool


@dataclass(frozen=True)
class PiiDetector:
    """A PII detector using boosted trees, log-odds calibration (slope and intercept), and a threshold per kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def train(
        cls,
        annotated: DataFrame,
        *,
        max_documents: int = 10_000,
        precision: float = 0.97,
    ) -> PiiDetector:
        """Train on at most ``max_documents`` rows with ``text`` and annotated ``spans`` of ``(kind, start, end)``."""
        df = annotated.select(sanitize_text().alias("text"), "spans").dropna()
        examples = [
            (text, [Span(span.kind, span.start, span.end) for span in spans if span])
            for text, spans in bounded_sample(df, max_documents, "text").collect()
        ]
        return cls.fit(examples, precision=precision)

    @classmethod
    def fit(
        cls, examples: Sequence[Example], *, precision: float = 0.97
    ) -> PiiDetector:
        """Fit the trees on three quarters of the examples and calibrate them on the rest.

        Each kind's threshold is the lowest probability, at least 0.5, that achieves the target ``precision`` on the
        held-out candidates.
        """
        feature_matrix, labels, _ = _build_training_data(
            [example for i, example in enumerate(examples) if i % 4]
        )
        trees = BoostedTrees.fit(feature_matrix, labels)
        feature_matrix, labels, kinds = _build_training_data(examples[::4])
        log_odds = trees.log_odds(feature_matrix)
        calibration = _fit_platt_scaling(log_odds, labels)
        probs = sigmoid(np.polyval(calibration, log_odds))
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Scan each ``text`` in full and add the detected PII ``spans`` and the ``redacted`` text.

        Each span has ``kind``, ``start`` and ``end`` (in code points), ``probability``, and ``by_rule``, which marks
        rule-based matches. These are always kept. Spans are sorted by start, then kind. ``redacted`` replaces each
        span with a tag such as ``[EMAIL]`` and is null if there is nothing to redact, including for null or empty
        text. Duplicate rows are preserved, and columns with the added names are overwritten. Empty input produces
        empty output.
        """
        detector = documents.sparkSession.sparkContext.broadcast(self)

        def detect_and_redact(texts: pa.Array) -> pa.Array:
            results = detector.value.find(texts)
            redacted = [
                redact(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, results)
            ]
            return make_struct_array(
                spans=pa.array(results, pa.list_(_FINDING_TYPE)),
                redacted=pa.array(redacted, pa.string()),
            )

        return expand_struct(
            documents,
            per_text(documents.sparkSession, detect_and_redact, _RESULT_SCHEMA),
        )

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the PII findings for each text."""
        results = [[] for _ in range(len(texts))]
        for row, spans in find_base_spans(texts).items():
            results[row] += [Finding(*span, 1.0, True) for span in spans]
        for batch in batched(_featurize_candidates(texts), _CANDIDATE_BATCH_SIZE):
            rows, spans, feature_vectors = zip(*batch)
            probs = sigmoid(
                np.polyval(
                    self.calibration, self.trees.log_odds(np.array(feature_vectors))
                )
            )
            for row, span, prob in zip(rows, spans, probs.tolist()):
                if prob >= self.thresholds[span.kind]:
                    results[row].append(Finding(*span, prob, False))
        return [
            _resolve_overlaps(findings) if findings else findings
            for findings in results
        ]


@cache
def starter_detector() -> PiiDetector:
    """Return a detector trained on synthetic sentences. Training on annotations of the corpus is more accurate."""
    return PiiDetector.fit(generate_training_examples())


def redact(text: str, spans: Sequence[Span | Finding]) -> str:
    """Replace each span with a tag. Spans must be sorted by start; overlapping spans share the first span's tag."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _featurize_candidates(texts: pa.Array) -> Iterator[tuple[int, Span, list[int]]]:
    for row, spans in find_candidate_spans(texts).items():
        text = texts[row].as_py()
        yield from ((row, span, features(text, span)) for span in spans)


def _resolve_overlaps(findings: list[Finding]) -> list[Finding]:
    """Keep all rule matches, then any candidate that covers new text, prioritised by length and then probability."""
    is_covered = bytearray(max(finding.end for finding in findings))
    selected = []
    for finding in sorted(
        findings, key=lambda f: (not f.by_rule, f.start - f.end, -f.probability, f)
    ):
        if finding.by_rule or 0 in is_covered[finding.start : finding.end]:
            is_covered[finding.start : finding.end] = b"\1" * (
                finding.end - finding.start
            )
            selected.append(finding)
    return sorted(selected, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def _build_training_data(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's features, label and kind. A candidate is positive if it equals an annotated span."""
    candidates = list(
        _featurize_candidates(pa.array([text for text, _ in examples], pa.string()))
    )
    if not candidates:
        raise ValueError("the examples hold too few candidates to learn from")
    rows, spans, feature_vectors = zip(*candidates)
    labels = [span in examples[row][1] for row, span in zip(rows, spans)]
    return (
        np.array(feature_vectors),
        np.array(labels, float),
        np.array([span.kind for span in spans]),
    )


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on the log odds. Label smoothing keeps it finite on separable data (Platt, 1999)."""
    num_positives = labels.sum()
    design = np.vander(log_odds, 2)
    coefs = np.zeros(2)
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        step = np.linalg.lstsq(
            design.T * (probs * (1 - probs)) @ design, design.T @ (targets - probs)
        )[0]
        coefs += step
        if np.abs(step).max() < 1e-8:
            return coefs
    raise RuntimeError("the calibration did not converge")


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        accepted = labels[probs >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return threshold
    return 1.0
