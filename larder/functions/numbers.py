"""Parsing of manually entered numbers, and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column


def _cast_if_matches(
    value: ColumnOrName, pattern: str, cleaned: Column, data_type: str
) -> Column:
    # A failing try_cast throws and catches an exception, which costs far more than a regex check.
    return F.when(F.rlike(value, F.lit(pattern)), cleaned).try_cast(data_type)


def parse_integer(value: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer, keeping only digits and minus signs: ``'12 un'`` gives 12, ``'5.0'`` gives 50."""
    return _cast_if_matches(
        value, r"\d", F.regexp_replace(value, "[^0-9-]", ""), data_type
    )


def parse_id(value: ColumnOrName) -> Column:
    """Parse a 64-bit ID with the lenient rules of :func:`parse_integer`: ``'#12'`` gives 12."""
    return parse_integer(value, "bigint")


def parse_whole_number(value: ColumnOrName, data_type: str = "int") -> Column:
    """Strictly parse an optionally signed integer, ignoring surrounding spaces; anything else gives null."""
    return _cast_if_matches(value, r"^ *[+-]?\d+ *\z", F.trim(value), data_type)


def parse_decimal(value: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Parse an amount with a decimal point or comma, such as ``'R$ 412,70'``, rounding half away from zero.

    Return null if the amount has multiple separators (``'3.412,70'``) or overflows the type.
    """
    cleaned = F.replace(
        F.regexp_replace(value, "[^0-9.,-]", ""), F.lit(","), F.lit(".")
    )
    decimal_pattern = r"^(?=\D*+\d)[^.,]*+[.,]?[^.,]*+\z"
    return _cast_if_matches(
        value, decimal_pattern, cleaned, f"decimal({precision},{scale})"
    )


def null_if_negative(number: Column) -> Column:
    """Replace negative values with null."""
    return F.when(number >= 0, number)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double if ``denominator`` is positive, otherwise 0."""
    return F.when(F.sign(denominator) > 0, ratio(numerator, denominator)).otherwise(0.0)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide two counts or amounts, rounding half away from zero; null if ``denominator`` is 0.

    Uses decimal division because a double cannot represent rounding ties such as 1.005 exactly.
    """
    quotient = F.try_divide(
        as_column(numerator).cast("decimal(24,2)"),
        as_column(denominator).cast("decimal(24,2)"),
    )
    return F.round(quotient, scale).cast("double")


def total(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by ``condition``; return 0 if there are none."""
    return F.zeroifnull(
        F.sum(amount if condition is None else F.when(condition, as_column(amount)))
    )
