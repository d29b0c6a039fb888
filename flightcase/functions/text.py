"""Blank string handling and case- and accent-insensitive matching of codes and names."""

import re
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))


def _build_accent_map() -> dict[str, str]:
    """Map accented or stroked lowercase Latin, Greek and Cyrillic letters to their base letters."""
    accent_map = {"ς": "σ"}
    for letter in map(chr, range(0xC0, 0x2000)):
        base = unicodedata.normalize("NFD", letter).rstrip(_COMBINING_ACCENTS)
        name = unicodedata.name(base, "") if len(base) == 1 else ""
        if stroke_match := re.fullmatch("LATIN SMALL LETTER (.) WITH STROKE", name):
            base = stroke_match[1].lower()
        if letter.islower() and len(base) == 1 and base != letter:
            accent_map[letter] = base
    return accent_map


_ACCENT_MAP = _build_accent_map()


def text(column: Column | str) -> Column:
    """Coalesce null to an empty string; both represent an empty CSV field."""
    return F.coalesce(column, F.lit(""))


def is_blank(column: Column | str) -> Column:
    """Check whether the string is null or empty. Whitespace does not count as blank."""
    return text(column) == ""


def null_if_blank(column: str) -> Column:
    """Replace empty strings with null."""
    return F.when(F.col(column) != "", F.col(column))


def match_key(column: Column | str) -> Column:
    """Build a case- and accent-insensitive join key.

    Whitespace is significant, and blank values match each other. The key is a plain string, so it
    joins about ten times faster than a collated one and still allows hash aggregation.
    """
    lowered = F.lower(column)
    accented = "".join(_ACCENT_MAP) + _COMBINING_ACCENTS
    # Round-trip through uppercase to case-fold letters with no single capital: ß becomes ss.
    unaccented = F.translate(
        F.lower(F.upper(lowered)), accented, "".join(_ACCENT_MAP.values())
    )
    return F.coalesce(F.when(_is_ascii(column), lowered), unaccented, F.lit(""))


def upper_ascii(column: Column | str) -> Column:
    """Uppercase the letters a-z, leaving all other characters unchanged."""
    translated = F.translate(column, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(_is_ascii(column), F.upper(column)).otherwise(translated)


def _is_ascii(column: Column | str) -> Column:
    return F.octet_length(column) == F.length(column)
