"""Find credentials in texts and source files.

High-recall regexes extract assigned values and opaque tokens as candidates. Most are commit hashes, identifiers or
placeholders, so a random forest trained on reviewed findings filters out the false positives. Its features include
candidate length, character-class transitions, dictionary coverage, the file path and the surrounding words. Scanning
needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import find_matching_rows, make_struct_array
from wardhouse.llm.corpus import bounded_sample, expand_struct
from wardhouse.llm.pii import redact
from wardhouse.llm.pii_spans import Span
from wardhouse.llm.tasks import prepare_executors, sanitize_text
from wardhouse.llm.trees import RandomForest

_SECRET_NAME_PATTERN = r"(?i:key|secret|token|pass|pwd|auth|credential)[\w.-]{0,24}"
_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"
# (RE2 prefilter, pattern) pairs. Group 1 is the candidate. The prefilter must match every text that its pattern does.
_CANDIDATE_PATTERNS = [
    (
        "PRIVATE KEY-----",
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,40}-----)?)",
    ),
    (
        rf"{_SECRET_NAME_PATTERN}[\"']? *[:=]",
        rf"{_SECRET_NAME_PATTERN}[\"']? {{0,8}}(?::=|=>|[:=]) {{0,8}}[\"']?([^\s\"',;]{{6,}})",
    ),
    ("://[^ ]*@", r"://[^\s:/@]{1,64}:([^\s/@]{4,128})@"),
    (
        rf"{_TOKEN_CHAR_PATTERN}{{8}}[A-Z0-9]|{_TOKEN_CHAR_PATTERN}[A-Z0-9]{_TOKEN_CHAR_PATTERN}{{8}}",
        rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{16}})({_TOKEN_CHAR_PATTERN}[a-z+/_-]*+[A-Z0-9]{_TOKEN_CHAR_PATTERN}*+(?:\.{_TOKEN_CHAR_PATTERN}{{16,}})*+={{0,2}})",
    ),
]
_CHAR_CLASS_TRANSITIONS = list(product("aA0-", repeat=2))
_CONTEXT_CHARACTERS = 48
_WORDS_BEFORE = 3
_WORDS_AFTER = 1
_SHORTEST_WORD, _LONGEST_WORD = 4, 14
_CANDIDATE_BATCH_SIZE = 20_000
_SECRET_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
)
_RESULT_SCHEMA = "n_candidates long, secrets array<struct<start: int, end: int, probability: double>>, redacted string"


class SecretCandidate(NamedTuple):
    """A potential secret with its file path and surrounding text."""

    path: str
    before: str
    value: str
    after: str

    def clues(self) -> set[str]:
        """Return the context features: the value's prefix, the words in the path and the words next to the value."""
        preceding = _split_words(self.before)[-_WORDS_BEFORE:]
        return {
            f"prefix:{self.value[:3]}",
            *[f"path:{word}" for word in _split_words(self.path)],
            *[
                f"near:{word}"
                for word in preceding + _split_words(self.after)[:_WORDS_AFTER]
            ],
        }


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]


def find_candidate_spans(texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
    """Find candidate ``(start, end)`` spans, keyed by row. On overlap, keep the earliest span, then the longest."""
    spans_by_row = {}
    for prefilter, pattern in _CANDIDATE_PATTERNS:
        for row in find_matching_rows(texts, prefilter):
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_row.setdefault(row, []).extend(match.span(1) for match in matches)
    for row, spans in spans_by_row.items():
        spans_by_row[row] = []
        for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            if not spans_by_row[row] or start >= spans_by_row[row][-1][1]:
                spans_by_row[row].append((start, end))
    return spans_by_row


@dataclass(frozen=True)
class SecretFeatureExtractor:
    """Builds feature vectors using a lowercase ``dictionary`` and the selected context features in ``clues``."""

    dictionary: frozenset[str]
    clues: Sequence[str]

    def of(self, candidates: Iterable[SecretCandidate]) -> np.ndarray:
        return np.array([self._describe(candidate) for candidate in candidates], float)

    def _describe(self, candidate: SecretCandidate) -> list[float]:
        value = candidate.value
        context_features = candidate.clues()
        char_classes = [
            (
                "a"
                if char.islower()
                else "A" if char.isupper() else "0" if char.isdigit() else "-"
            )
            for char in value
        ]
        transitions = Counter(pairwise(char_classes))
        return [
            len(value),
            -sum(
                count / len(value) * math.log2(count / len(value))
                for count in Counter(value).values()
            ),
            *[transitions[pair] / len(value) for pair in _CHAR_CLASS_TRANSITIONS],
            sum(prev != curr for prev, curr in pairwise(char_classes)) / len(value),
            sum(ord(curr) - ord(prev) in (0, 1) for prev, curr in pairwise(value))
            / len(value),
            self._dictionary_coverage(value.lower()),
            bool(re.search(r"[:=>] *[\"']?$", candidate.before)),
            bool(re.search(rf"{_SECRET_NAME_PATTERN}\W{{0,6}}$", candidate.before)),
            *[feature in context_features for feature in self.clues],
        ]

    def _dictionary_coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words, using greedy longest match."""
        covered = position = 0
        while position < len(value):
            lengths = range(
                min(_LONGEST_WORD, len(value) - position), _SHORTEST_WORD - 1, -1
            )
            length = next(
                (
                    n
                    for n in lengths
                    if value[position : position + n] in self.dictionary
                ),
                0,
            )
            covered, position = covered + length, position + max(length, 1)
        return covered / len(value)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using a random forest and the feature extractor it was trained with."""

    features: SecretFeatureExtractor
    forest: RandomForest

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str],
        *,
        max_findings: int = 5000,
        max_context_features: int = 48,
    ) -> SecretScanner:
        """Train on at most ``max_findings`` reviewed rows ``(path, text, start, end, is_secret)``, sampled by hash.

        ``start`` and ``end`` are zero-based code point offsets into ``text``. Unlabelled or empty findings are ignored.
        Only the ``max_context_features`` most discriminative context features are used. If there is no training data,
        the scanner reports every candidate as a secret.
        """
        start = F.col("start")
        end = F.col("end")
        text = sanitize_text()
        before_length = F.least(start, F.lit(_CONTEXT_CHARACTERS))
        ranges = [
            (start - before_length, before_length),
            (start, end - start),
            (end, F.lit(_CONTEXT_CHARACTERS)),
        ]
        excerpts = [F.substr(text, offset + 1, length) for offset, length in ranges]
        label = F.col("is_secret").cast("int")
        examples = findings.filter(label.isNotNull() & (start >= 0)).select(
            _sanitize_path(), *excerpts, label
        )
        examples = examples.toDF(*SecretCandidate._fields, "label").filter(
            F.col("value") != ""
        )
        sample = bounded_sample(examples, max_findings, *examples.columns).collect()
        candidates = [SecretCandidate(*row[:-1]) for row in sample]
        labels = np.array([row.label for row in sample])
        extractor = SecretFeatureExtractor(
            frozenset(map(str.lower, dictionary)),
            _rank_context_features(candidates, labels)[:max_context_features],
        )
        return cls(
            extractor,
            (
                RandomForest.fit(extractor.of(candidates), labels)
                if sample
                else RandomForest([])
            ),
        )

    def scan(self, files: DataFrame, *, threshold: float = 0.5) -> DataFrame:
        """Add ``n_candidates``, ``secrets`` and ``redacted`` columns to a DataFrame with ``path`` and ``text``.

        Each secret has ``start`` and ``end`` offsets in code points and a ``probability`` of at least ``threshold``;
        its value is omitted. ``redacted`` is null if no secrets are found. Texts are scanned in full, and a null text
        or path is treated as empty. Duplicate rows are preserved, empty input gives empty output, and existing columns
        with the output names are overwritten.
        """
        broadcast_scanner = files.sparkSession.sparkContext.broadcast(self)

        def scan_batch(paths: pa.Array, texts: pa.Array) -> pa.Array:
            return broadcast_scanner.value.find(paths, texts, threshold)

        prepare_executors(files.sparkSession)
        return expand_struct(
            files,
            F.arrow_udf(scan_batch, _RESULT_SCHEMA)(_sanitize_path(), sanitize_text()),
        )

    def find(
        self, paths: pa.Array, texts: pa.Array, threshold: float
    ) -> pa.StructArray:
        """Compute the output columns of ``scan`` for one Arrow batch."""
        counts = np.zeros(len(texts), np.int64)
        secrets = [[] for _ in range(len(texts))]
        for batch in batched(_iter_candidates(paths, texts), _CANDIDATE_BATCH_SIZE):
            rows, spans, candidates = zip(*batch)
            probabilities = (
                self.forest.chances(self.features.of(candidates))
                if self.forest.trees
                else np.ones(len(rows))
            )
            for row, span, probability in zip(rows, spans, probabilities.tolist()):
                counts[row] += 1
                if probability >= threshold:
                    secrets[row].append((*span, probability))
        redacted = [
            (
                redact(
                    text.as_py(),
                    [Span("secret", start, end) for start, end, _ in row_secrets],
                )
                if row_secrets
                else None
            )
            for text, row_secrets in zip(texts, secrets)
        ]
        return make_struct_array(
            n_candidates=counts,
            secrets=pa.array(secrets, pa.list_(_SECRET_TYPE)),
            redacted=pa.array(redacted, pa.string()),
        )


def _sanitize_path() -> Column:
    return F.coalesce(F.make_valid_utf8("path"), F.lit(""))


def _iter_candidates(
    paths: pa.Array, texts: pa.Array
) -> Iterator[tuple[int, tuple[int, int], SecretCandidate]]:
    for row, spans in find_candidate_spans(texts).items():
        path = paths[row].as_py()
        text = texts[row].as_py()
        for start, end in spans:
            before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            after = text[end : end + _CONTEXT_CHARACTERS]
            yield row, (start, end), SecretCandidate(
                path, before, text[start:end], after
            )


def _rank_context_features(
    candidates: Sequence[SecretCandidate], labels: np.ndarray
) -> list[str]:
    """Rank context features by how far their mean label deviates from the overall mean, in standard errors."""
    counts = Counter()
    residual_sums = Counter()
    mean = labels.sum() / max(len(labels), 1)
    for candidate, label in zip(candidates, labels):
        for feature in candidate.clues():
            counts[feature] += 1
            residual_sums[feature] += label - mean
    return sorted(
        counts,
        key=lambda feature: (
            -abs(residual_sums[feature]) / math.sqrt(counts[feature]),
            feature,
        ),
    )
