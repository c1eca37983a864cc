"""Synthetic labelled sentences for bootstrapping a PII detector when no annotations are available.

All names and numbers are randomly generated. Each sentence contains one or two values, either PII or hard negatives
that resemble it, surrounded by filler words.
"""

from __future__ import annotations

import random
import re
import string

from wardhouse.llm.pii_spans import (
    CUES,
    NEGATIVE_CUES,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Template placeholders: # = digit, % = digit 2-9, ~ = hex digit, <w> = word, <W> = capitalised word, <M> = month.
_DATE_FORMATS = ["19##-0%-1#", "1#/0%/19##", "%.%.20##", "1# <M> 19##", "<M> %, 19##"]
# Formats that are recognisable as PII without context.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "<w> [at] <w> [dot] com",
        "<w>(at)<w>.org",
        "<w> at <w> dot net",
        "<w> AT <w> DOT com",
        "<w> @ <w>.de",
    ],
    "ip": [
        "2001:db8:~~~~::~~~",
        "2~~~:~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~",
        "fe80::~~~~:~~~~",
        "1##[.]%#[.]%[.]1##",
    ],
    "card": [
        gap.join([f"{issuer}###", "####", "####", "####"])
        for issuer in "45"
        for gap in ("", " ", "-", ".")
    ],
    "phone": [
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (%##) %##-####",
        "+%# %# #### ####",
        "0% ## ## ## ##",
    ],
    "national_id": ["%##-##-####"],
    "bank_account": [
        "DE## #### #### #### #### ##",
        "GB##WEST##############",
        "FR## #### #### #### #### #### ###",
    ],
    "address": ["%## <W> Street", "%# <W> <W> Avenue", "% <W> Road", "%### <W> Lane"],
}
# Formats that count as PII only when preceded by a cue word.
_AMBIGUOUS_FORMATS = {
    "email": ["<w> at <w>.com"],
    "phone": ["%#########", "%##-####", "0### #######", "%## %## ####", "0##/#######"],
    "national_id": ["%########", "%## ## ####"],
    "record_number": ["%#####", "%######", "########", "##########"],
    "birth_date": _DATE_FORMATS,
    "name": ["<W> <W>"],
}
_NON_PII_FORMATS = [
    "978-%-###-#####-#",
    "% ### ###",
    "%#.###.###",
    "1#:%#:%#",
    "19##-20##",
    "%.######",
    "## ## ### # ####",
    "1############",
    "####-####-####",
    "AB##########",
    "<W> <W> <W>",
    "~~~~~~~~~~~~~~~~~~",
    "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~",
]
_MONTHS = "January February March April May June July August September October November December".split()
_CUE_SEPARATORS = [" ", " ", ": ", " is ", " number ", " me on ", ". "]


def generate_training_examples(
    count: int = 4000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, PII spans)`` pairs. The output is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def _generate_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    text = _fill_template(rng, "<w> " * rng.randrange(8))
    spans = []
    for _ in range(rng.choice([1, 1, 2])):
        kind, prefix, value = _generate_mention(rng)
        text += rng.choice([prefix, prefix, prefix.capitalize()])
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", ", ", ". ", "\n"])
    return text + _fill_template(rng, "<w> " * rng.randrange(6)), spans


def _generate_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, prefix, value)`` tuple, where ``kind`` is None if the value is not PII."""
    formats = rng.choice([_UNAMBIGUOUS_FORMATS, _AMBIGUOUS_FORMATS])
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in formats.items()
            for template in templates
        ]
    )
    cue, negative_cue = (
        rng.choice(words.split()) + rng.choice(_CUE_SEPARATORS)
        for words in (CUES[kind], NEGATIVE_CUES)
    )
    negative_prefix = rng.choice(["", negative_cue])
    roll = rng.random()
    if roll < 0.2:
        return None, negative_prefix, _fill_template(rng, rng.choice(_NON_PII_FORMATS))
    if roll < 0.23:
        return (
            "name",
            rng.choice(["Mr. ", "Mrs. ", "Ms ", "Dr. "]),
            _fill_template(rng, "<W>"),
        )
    if template in _AMBIGUOUS_FORMATS.get(kind, ()):
        return (
            (kind, cue, _fill_template(rng, template))
            if roll < 0.6
            else (None, negative_prefix, _fill_template(rng, template))
        )
    value = _fill_template(rng, template)
    if roll > 0.7 and not _has_valid_checksum(kind, value):
        return None, negative_prefix, value
    while not _has_valid_checksum(kind, value):
        value = _fill_template(rng, template)
    return kind, rng.choice(["", cue]), value


def _has_valid_checksum(kind: str, value: str) -> bool:
    return (
        passes_luhn(extract_digits(value))
        if kind == "card"
        else kind != "bank_account" or iban_remainder(value) == 1
    )


def _fill_template(rng: random.Random, template: str) -> str:
    choices = {
        "#": string.digits,
        "%": string.digits[2:],
        "~": string.hexdigits[:16],
        "<M>": _MONTHS,
    }

    def fill_placeholder(match: re.Match) -> str:
        if match[0] in choices:
            return rng.choice(choices[match[0]])
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return word.capitalize() if match[0] == "<W>" else word

    return re.sub("[#%~]|<[wWM]>", fill_placeholder, template)
