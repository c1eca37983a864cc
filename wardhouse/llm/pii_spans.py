"""Rule-based PII detection, candidate span generation, and feature extraction for classifying the candidates."""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa

from wardhouse.llm.arrays import find_matching_rows

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "national_id",
    "bank_account",
    "record_number",
    "birth_date",
    "address",
    "name",
)

# Context words that indicate each kind of PII. Negative cues indicate a likely false positive.
CUES = {
    "email": "email mail write contact reach courriel correo",
    "ip": "ip host client login connected remote",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone call tel telephone mobile cell fax telefon téléphone teléfono",
    "national_id": "ssn social security taxpayer",
    "bank_account": "iban account transfer konto compte cuenta",
    "record_number": "mrn chart medical member policy passport",
    "birth_date": "born dob birth birthday birthdate geboren né née nacido nacida",
    "address": "address lives resides home deliver",
    "name": "mr mrs ms dr dear name named patient signed regards sincerely herr frau madame monsieur señor señora",
}
NEGATIVE_CUES = "order invoice version build serial isbn sku part ticket tracking total page section released updated code"
_KIND_BY_CUE = {
    word: kind
    for kind, words in {**CUES, "decoy": NEGATIVE_CUES}.items()
    for word in words.split()
}
_CONTEXT_CHARACTERS, _FAR = 48, 9


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_card_number(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_valid_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_valid_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value.replace("[.]", "."))
    except ValueError:
        return False
    return True


SpanFinder = Callable[[str], Iterator[Span]]


def _make_regex_finder(
    kind: str, pattern: str, is_valid: Callable[[str], bool] = bool
) -> SpanFinder:
    """Build a finder for leftmost non-overlapping matches. A capture group, if present, defines the span."""
    compiled = re.compile(pattern, re.ASCII)
    group = compiled.groups
    return lambda text: (
        Span(kind, *match.span(group))
        for match in compiled.finditer(text)
        if is_valid(match[group])
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from the ``@``, since a left-to-right search is quadratic on long runs of letters."""
    local_part_chars = string.ascii_letters + string.digits + "._%+-"
    min_start = 0
    for domain in re.finditer(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++", text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(local_part_chars)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_numeric_spans(text: str) -> Iterator[Span]:
    """Yield every sequence of up to six adjacent digit groups, once per kind that allows its digit count."""
    lengths = {
        "card": range(12, 20),
        "phone": range(7, 16),
        "national_id": [9],
        "record_number": range(6, 11),
    }
    for match in re.finditer(r"[0-9]++(?:\)?[ ./-]?\(?[0-9]++)*+", text):
        groups = [
            group.span() for group in re.compile("[0-9]+").finditer(text, *match.span())
        ]
        for i, (start, first_end) in enumerate(groups):
            num_digits, prev_char = 0, text[max(start - 1, 0) : start]
            start -= prev_char == "+" or (
                prev_char == "("
                and text.startswith(")", first_end)
                and i + 1 < len(groups)
            )
            for group_start, end in groups[i : i + 6]:
                num_digits += end - group_start
                yield from (
                    Span(kind, start, end)
                    for kind, allowed in lengths.items()
                    if num_digits in allowed
                )


# Each finder is paired with an RE2 prefilter, which must match every text that the finder matches.
_BASE_FINDERS = [
    ("@", _find_emails),
    (
        r"[0-9]\.[0-9]",
        _make_regex_finder("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4),
    ),
    (
        r"[0-9]([ -]?[0-9]){11}",
        _make_regex_finder("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    ),
    (
        r"\+[0-9]",
        _make_regex_finder(
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ),
]

_CAPITALISED_WORD = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| at | AT | @ )"
_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| dot | DOT |\.)"
_OBFUSCATED_EMAIL = (
    rf"\b[\w.+-]{{1,40}}+{_AT}[\w-]{{1,40}}(?:{_DOT}[\w-]{{2,20}}){{1,4}}"
)
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET_SUFFIX = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Way)"
_DATE = rf"\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}|\d\d? {_MONTH} \d{{4}}|{_MONTH} \d\d?, \d{{4}}"
_CANDIDATE_FINDERS = [
    ("[0-9]{2}", _find_numeric_spans),
    (rf"{_AT}[\w-]+{_DOT}\w", _make_regex_finder("email", _OBFUSCATED_EMAIL)),
    (
        r"[0-9]\[\.\]",
        _make_regex_finder("ip", r"\b\d{1,3}(?:(?:\[\.\]|\.)\d{1,3}){3}\b"),
    ),
    (
        ":[0-9A-Fa-f]*:",
        _make_regex_finder("ip", r"\b[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}\b"),
    ),
    (
        "[A-Z]{2}[0-9]{2}",
        _make_regex_finder(
            "bank_account", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"
        ),
    ),
    ("[0-9]{4}", _make_regex_finder("birth_date", rf"\b(?:{_DATE})\b")),
    (
        "[0-9] [A-ZÀ-Þ]",
        _make_regex_finder(
            "address", rf"\b\d{{1,5}}(?: {_CAPITALISED_WORD}){{1,3}} {_STREET_SUFFIX}\b"
        ),
    ),
    (
        r"[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]",
        _make_regex_finder(
            "name", rf"(?<!\w)(?=({_CAPITALISED_WORD} {_CAPITALISED_WORD}))"
        ),
    ),
    (
        r"(Mr|Mrs|Ms|Dr)\.? [A-ZÀ-Þ]",
        _make_regex_finder(
            "name", rf"\b(?:Mr|Mrs|Ms|Dr)\.? ({_CAPITALISED_WORD}+)(?! [A-ZÀ-Þ])"
        ),
    ),
]
_VALIDATORS = {
    "card": _is_card_number,
    "ip": _is_valid_ip_address,
    "bank_account": lambda value: iban_remainder(value) == 1,
}


def find_base_spans(texts: pa.Array) -> dict[int, list[Span]]:
    """Find plain emails, IPv4 addresses, Luhn-valid card numbers and ``+``-prefixed phone numbers, keyed by row."""
    return _find_spans(texts, _BASE_FINDERS)


def find_candidate_spans(texts: pa.Array) -> dict[int, list[Span]]:
    """Find high-recall PII candidates, keyed by row. Candidates may overlap, and most are false positives."""
    return _find_spans(texts, _CANDIDATE_FINDERS)


def _find_spans(
    texts: pa.Array, finders: list[tuple[str, SpanFinder]]
) -> dict[int, list[Span]]:
    spans_by_row = defaultdict(list)
    for prefilter, finder in finders:
        for row in find_matching_rows(texts, prefilter):
            spans_by_row[row] += finder(texts[row].as_py())
    return spans_by_row


def features(text: str, span: Span) -> list[int]:
    """Return a candidate's feature vector: its format, its boundaries and the distance in words to the nearest cues."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + _CONTEXT_CHARACTERS]
    tokens = re.findall(r"\w+", value)
    digits = extract_digits(value)
    preceding, following = (
        _get_cue_kinds(words)
        for words in (re.findall(r"\w+", before)[::-1], re.findall(r"\w+", after))
    )
    return [
        *[kind == other for other in KINDS],
        len(value),
        len(digits),
        len(tokens),
        len(tokens[0]),
        len(tokens[-1]),
        min(map(len, tokens)),
        int(digits[:1] or -1),
        *[value.count(char) for char in " -./+(["],
        kind in _VALIDATORS and _VALIDATORS[kind](value),
        "dot" in value.lower(),
        any(_get_cue_kinds(tokens)),
        _classify_boundary(before[::-1]),
        _classify_boundary(after),
        *[
            cues.index(cue) if cue in cues else _FAR
            for cues in (preceding, following)
            for cue in (kind, "decoy")
        ],
        next(
            (
                distance
                for distance, cue in enumerate(preceding)
                if cue not in (None, kind, "decoy")
            ),
            _FAR,
        ),
    ]


def _get_cue_kinds(words: list[str]) -> list[str | None]:
    return [_KIND_BY_CUE.get(word.lower()) for word in words[:_FAR]]


def _classify_boundary(outward_context: str) -> int:
    """Return 2 if the span is part of a longer number or word, 1 if a number is one space away, and 0 otherwise."""
    return (
        2
        if re.match(r"\+|\w|[./-]\d|[ ()]{2}\d", outward_context)
        else 1 if re.match(r" \d", outward_context) else 0
    )
