"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, create_test_df, random_text
from tests.support import collect_sorted_rows
from wardhouse.llm.pii import PiiDetector, redact, starter_detector
from wardhouse.llm.pii_examples import generate_training_examples
from wardhouse.llm.pii_spans import find_base_spans


def reference_luhn_check(digits):
    weighted_digits = [
        int(digit) * (1 + position % 2) for position, digit in enumerate(digits[::-1])
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and reference_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"@@..+- ()aé😀٣10",
    "255",
    "256",
    "1.2.",
    "0000",
    "4111111111111111",
    "a@b.c",
    "+1 555",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_and_are_always_kept(text):
    assert find_base_spans(pa.array([text])).get(0, []) == find_reference_spans(text)
    (spans,) = starter_detector().find(pa.array([text]))
    assert sorted(span[:3] for span in spans if span.by_rule) == sorted(
        find_reference_spans(text)
    )


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("Write to jo [at] example [dot] org today", "Write to [EMAIL] today"),
        ("Try (212) 555-0147 or +44 20 7946 0958.", "Try [PHONE] or [PHONE]."),
        (
            "Her SSN is 219-09-9999, born 1980-04-12",
            "Her SSN is [NATIONAL_ID], born [BIRTH_DATE]",
        ),
        ("Pay DE89 3704 0044 0532 0130 00 now", "Pay [BANK_ACCOUNT] now"),
        ("Dear Zoë Quill, of 221 Maple Street", "Dear [NAME], of [ADDRESS]"),
        ("seen 4111111111111111 10.1.2.3 there", "seen [CARD] [IP] there"),
        ("Order 2125550147 was released 1980-04-12 at 10:30:45 in New York", None),
        ("The total is 4111 1111 1111 1112 for 1990-2010", None),
    ],
)
def test_model_detects_pii_missed_by_rules_without_false_positives(text, redacted):
    assert redact(text, starter_detector().find(pa.array([text]))[0]) == (
        redacted or text
    )


def test_trained_detector_has_high_precision_and_recall_on_holdout(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    train_df = create_test_df(spark, generate_training_examples(3000), schema)
    detector = PiiDetector.train(train_df, max_documents=2500)
    holdout = generate_training_examples(1000, seed=1)
    predictions = detector.find(pa.array([text for text, _ in holdout]))
    expected = {
        (row, *span) for row, (_, spans) in enumerate(holdout) for span in spans
    }
    actual = {
        (row, *span[:3]) for row, spans in enumerate(predictions) for span in spans
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_handles_edge_case_rows(spark):
    long_text = (
        f"{random_text(1, 800_000)} {'a' * 200_000} {'7' * 200_000} {'a@' * 50_000} 😀 "
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text}a@b.org"),
        (4, "a@b.org"),
        (4, "a@b.org"),
        (None, "+1.212.55.50147"),
    ]
    scanned = starter_detector().scan(documents(spark, rows))
    assert collect_sorted_rows(
        scanned.selectExpr("doc_id", "redacted", "size(spans)", "row")
    ) == [
        (1, None, 0, "extra"),
        (2, None, 0, "extra"),
        (3, f"{long_text}[EMAIL]", 1, "extra"),
        *[(4, "[EMAIL]", 1, "extra")] * 2,
        (None, "[PHONE]", 1, "extra"),
    ]
    assert starter_detector().scan(documents(spark, [])).isEmpty()
