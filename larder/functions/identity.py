"""Cleaning, validation and masking of tax IDs, phone numbers and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName
from larder.functions.text import lower_trim

# Digit counts of Brazilian tax IDs for individuals (CPF) and companies (CNPJ).
CPF_DIGITS = 11
CNPJ_DIGITS = 14

# Marketing's definition of a deliverable email address; expects lowercase input.
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"


def digits_only(value: ColumnOrName) -> Column:
    """Strip everything except ASCII digits, preserving leading zeros and nulls."""
    return F.regexp_replace(value, "[^0-9]", "")


def has_digit_count(value: ColumnOrName, count: int) -> Column:
    """Return whether the value has exactly ``count`` digits; false for null. Check digits are not validated."""
    return F.length(digits_only(value)).eqNullSafe(count)


def format_tax_id(value: ColumnOrName) -> Column:
    """Format the value as a CPF or CNPJ based on its digit count, or return null if neither matches."""
    digits = digits_only(value)
    cpf = F.regexp_replace(digits, r"(\d{3})(\d{3})(\d{3})(\d{2})", "$1.$2.$3-$4")
    cnpj = F.regexp_replace(
        digits, r"(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})", "$1.$2.$3/$4-$5"
    )
    return F.when(F.length(digits) == CPF_DIGITS, cpf).when(
        F.length(digits) == CNPJ_DIGITS, cnpj
    )


def usable_email(value: ColumnOrName) -> Column:
    """Trim and lowercase an email address, or return null if it is malformed or contains accents."""
    return F.regexp_substr(lower_trim(value), F.lit(rf"^{EMAIL_PATTERN}\z"))


def usable_phone(value: ColumnOrName) -> Column:
    """Strip phone formatting; return null unless 10 or 11 characters (area code and number) remain."""
    number = F.regexp_replace(value, r"[()\s-]", "")
    return F.when(F.length(number).between(10, 11), number)


def mask_middle(
    value: ColumnOrName, head: int = 3, tail: int = 2, fill: str = "***"
) -> Column:
    """Mask all but the first ``head`` and last ``tail`` characters. Values too short to mask become ``fill``."""
    masked = F.concat(
        F.left(value, F.lit(head)), F.lit(fill), F.right(value, F.lit(tail))
    )
    return F.when(F.length(value) <= head + tail, fill).otherwise(masked)


def mask_email(value: ColumnOrName) -> Column:
    """Mask an email address for storage in gold tables, as in ``'ab***@x.test'``; null if it has no ``@``."""
    parts = F.split(value, "@")
    return F.concat(F.substring(F.get(parts, 0), 1, 2), F.lit("***@"), F.get(parts, 1))


def mask_mailbox(value: ColumnOrName) -> Column:
    """The form in which unprivileged readers see an address: ``'abcd@x.test'`` gives ``'ab****@x.test'``."""
    return F.regexp_replace(value, "^([^@]{2})[^@]+", "$1****")
