"""Normalisation of manually entered text: null markers, whitespace, slugs, synonyms and boolean flags."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName

# Placeholders for missing values in manual input and exports.
NULL_MARKERS = ("", "null", "none", "nan", "na", "n/a", "--", "???")
SLUG_NULL_MARKERS = ("n/a", "na", "--", "???")

# Portuguese accented letters and their ASCII equivalents.
ACCENTED = "áàãâäéèêëíìîïóòõôöúùûüç"
UNACCENTED = "aaaaaeeeeiiiiooooouuuuc"

# Accepted string representations of true and false.
TRUE_VALUES = ("true", "t", "1", "sim", "s", "yes", "y")
FALSE_VALUES = ("false", "f", "0", "nao", "n", "no")


def _matches_any_word(text: Column, words: Iterable[str]) -> Column:
    return text.rlike(rf"(?i)^(?:{'|'.join(map(re.escape, words))})\z")


def is_null_marker(value: ColumnOrName) -> Column:
    """Return whether the value is a null marker, ignoring case and surrounding spaces."""
    return _matches_any_word(F.trim(value), NULL_MARKERS)


def without_null_markers(value: ColumnOrName) -> Column:
    """Trim the value and replace null markers with null."""
    return F.when(~is_null_marker(value), F.trim(value))


def clean_text(value: ColumnOrName) -> Column:
    """Trim a name or free text, replace null markers with null and collapse whitespace to single spaces."""
    irregular_whitespace_pattern = r"\s(?:\s+|(?<! ))"
    return F.regexp_replace(
        without_null_markers(value), irregular_whitespace_pattern, " "
    )


def clean_code(value: ColumnOrName) -> Column:
    """Apply :func:`clean_text` and lowercase the result; intended for enumerated codes and email addresses."""
    return F.lower(clean_text(value))


def lower_trim(value: ColumnOrName) -> Column:
    """Trim and lowercase the value, preserving accents."""
    return F.lower(F.trim(value))


def slugify(
    value: ColumnOrName, null_markers: Sequence[str] = SLUG_NULL_MARKERS
) -> Column:
    """Convert a category to a lowercase, unaccented slug such as ``'cartao_credito'``; null markers become null."""
    underscored = replace_literal(lower_trim(value), " ", "_")
    # translate is expensive, so skip it for ASCII-only strings, which have no accents.
    has_non_ascii = F.octet_length(value) > F.length(value)
    slug = F.when(
        has_non_ascii, F.translate(underscored, ACCENTED, UNACCENTED)
    ).otherwise(underscored)
    could_be_marker = F.length(F.trim(value)) <= max(map(len, null_markers))
    return F.when(could_be_marker & slug.isin(*null_markers), None).otherwise(slug)


def map_synonyms(value: Column, synonyms: Mapping[str, str | None]) -> Column:
    """Map synonyms to their canonical values (None maps to null), leaving other values unchanged."""
    mapped = value
    for synonym, canonical in synonyms.items():
        mapped = F.when(value == synonym, canonical).otherwise(mapped)
    return mapped


def replace_literal(value: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every occurrence of ``old``, treating it as a literal string rather than a regex."""
    return F.replace(value, F.lit(old), F.lit(new))


def upper_letters(value: ColumnOrName) -> Column:
    """Keep only ASCII letters and uppercase them, as for state codes: ``'s.p.'`` gives ``'SP'``."""
    return F.upper(F.regexp_replace(without_null_markers(value), "[^A-Za-z]", ""))


def parse_flag(value: ColumnOrName) -> Column:
    """Parse a boolean using ``TRUE_VALUES`` and ``FALSE_VALUES``, ignoring case; anything else gives null."""
    trimmed = F.trim(value)
    return F.when(_matches_any_word(trimmed, TRUE_VALUES), True).when(
        _matches_any_word(trimmed, FALSE_VALUES), False
    )
