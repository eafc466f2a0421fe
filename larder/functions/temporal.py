"""Parsing of dates and times in multiple formats. Results are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column

# Date and local timestamp formats used by the source systems.
ISO_DATE_FORMAT = "yyyy-MM-dd"
DATE_FORMATS = (ISO_DATE_FORMAT, "dd-MM-yyyy", "dd/MM/yyyy")
ALL_DATE_FORMATS = (*DATE_FORMATS, "yyyy/MM/dd")
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
)

_FIELD = re.compile("yyyy|MM|dd|HH|mm|ss|SSS")


def _formats_to_regex(formats: Sequence[str]) -> str:
    """Build a regex matching any of the formats, with named groups: ``dd1`` captures the day of format 1."""

    def to_regex(index: int, fmt: str) -> str:
        escaped = re.escape(fmt.replace("'", "")).replace("yyyy", "(?!0000)yyyy")
        return _FIELD.sub(
            lambda field: rf"(?<{field[0]}{index}>\d{{{len(field[0])}}})", escaped
        )

    return f"^(?:{'|'.join(to_regex(index, fmt) for index, fmt in enumerate(formats))})"


def matches_format(value: ColumnOrName, *formats: str) -> Column:
    """Return whether the entire string matches one of the formats, without checking that the date is valid."""
    return F.rlike(value, F.lit(rf"{_formats_to_regex(formats)}\z"))


def _normalize_to_iso(text: Column, formats: Sequence[str]) -> Column:
    """Rewrite the date part as ``yyyy-MM-dd``, or return null if no format matches.

    Matching by regex and casting once avoids the cost of an exception for each failed parse attempt.
    """
    date_formats = [fmt[: len(ISO_DATE_FORMAT)] for fmt in formats]
    replacement = "-".join(
        "".join(f"${{{field}{n}}}" for n in range(len(date_formats)))
        for field in ISO_DATE_FORMAT.split("-")
    )
    iso_text = F.when(F.substring(text, 5, 1) == "-", text).otherwise(
        F.regexp_replace(text, _formats_to_regex(date_formats), replacement)
    )
    return F.when(matches_format(text, *formats), iso_text)


def parse_date(value: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date that exactly matches one of the formats; anything else gives null.

    Each format must consist of ``yyyy``, ``MM`` and ``dd`` with single-character separators, either
    in that order or with the year last.
    """
    return _normalize_to_iso(as_column(value).cast("string"), formats).try_cast("date")


def parse_timestamp(
    value: ColumnOrName, formats: Sequence[str] = TIMESTAMP_FORMATS
) -> Column:
    """Trim and parse a value in one of the formats as ``timestamp_ntz``; invalid input gives null."""
    return _normalize_to_iso(F.trim(value), formats).try_cast("timestamp_ntz")


def parse_time_of_day(value: ColumnOrName) -> Column:
    """Normalise ``HH:mm`` or ``HH:mm:ss``, optionally preceded by a valid ISO date, to an ``HH:mm:ss`` string."""
    text = F.trim(value)
    time_part = F.substring_index(text, " ", -1)
    is_well_formed = text.rlike(
        r"^(?:\d{4}-\d\d-\d\d )?(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"
    )
    is_date_valid = (time_part == text) | parse_date(
        F.substring_index(text, " ", 1), [ISO_DATE_FORMAT]
    ).isNotNull()
    return F.when(
        is_well_formed & is_date_valid, F.rpad(time_part, len("HH:mm:ss"), ":00")
    )


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date or local timestamp as ``yyyy-MM``."""
    return F.substring(F.to_date(date_col).cast("string"), 1, len("yyyy-MM"))
