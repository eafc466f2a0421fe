"""Deterministic keys derived from row values, so fact tables need no join to look them up."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions import ColumnOrName, quoted


def surrogate_key(dimension: str, natural_key: ColumnOrName) -> Column:
    """Return the SHA-256 of ``dimension||id``: stable across runs, distinct per dimension, null for a null key."""
    return F.sha2(F.concat(F.lit(f"{dimension}||"), natural_key), 256)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def row_hash(schema: StructType) -> Column:
    """Return the SHA-256 of all columns joined by ``||``, flattening structs and treating nulls as empty strings."""
    string_cols = [
        F.expr(f"coalesce(cast({leaf} AS string), '')") for leaf in _leaves(schema)
    ]
    return F.sha2(F.concat_ws("||", *string_cols), 256)


def _leaves(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema.fields:
        path = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, f"{path}.")
        else:
            yield path
