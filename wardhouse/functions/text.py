"""ASCII-only text normalization, so results are independent of locale and Unicode version."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

PHONE_DIGITS = 10


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string. Returns null if it is blank."""
    return F.when(
        ~is_blank(text), F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
    )


def extract_letters(text: Column | str) -> Column:
    """Extract and lowercase the ASCII letters. Returns null if there are none."""
    return normalize_text(F.regexp_replace(text, "[^A-Za-z]+", ""))


def normal_email(email: Column | str) -> Column:
    """Normalize an email address. Returns null for values without ``@``, such as the placeholder ``n/a``."""
    return F.when(F.contains(email, F.lit("@")), normalize_text(email))


def normal_phone(phone: Column | str) -> Column:
    """Return the national number without country code, punctuation or extension, or null if it is too short."""
    digits = F.regexp_replace(phone, r"(?s)[xX].*|[^0-9]", "")
    return F.when(
        F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))
    )
