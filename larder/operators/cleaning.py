"""Column-level cleaning and policies for handling incomplete rows.

Finance keeps incomplete rows with nulls (:func:`clean`), marketing drops them (:func:`clean_or_drop`),
and personnel quarantines them with an error reason (:mod:`larder.operators.validation`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, quoted
from larder.functions.text import without_null_markers

# Maps each column name to its cleaning function; AS_IS passes the column through unchanged.
Cleaners = Mapping[str, Callable[[str], Column] | None]
AS_IS = None


def _build_clean_columns(cleaners: Cleaners) -> list[ColumnOrName]:
    return [
        name if cleaner is AS_IS else cleaner(name).alias(name)
        for name, cleaner in cleaners.items()
    ]


def clean(df: DataFrame, cleaners: Cleaners) -> DataFrame:
    """Select and clean the listed columns in one projection. Unparseable values become null; no rows are dropped."""
    return df.select(_build_clean_columns(cleaners))


def clean_or_drop(
    df: DataFrame, cleaners: Cleaners, required: Sequence[str] | None = None
) -> DataFrame:
    """Clean as in :func:`clean`, then drop rows with a null in any ``required`` column (default: all columns)."""
    return select_with_pushdown_barrier(df, _build_clean_columns(cleaners)).dropna(
        subset=list(cleaners if required is None else required)
    )


def select_with_pushdown_barrier(
    df: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Select ``columns`` while blocking predicate pushdown, so downstream filters do not re-evaluate them.

    Spark pushes a filter below the projection it references, evaluating expensive parsing in both.
    It cannot push such a filter below a generator, so each row is passed through ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def normalize_null_markers(df: DataFrame) -> DataFrame:
    """Trim all string columns and replace null markers, such as ``'N/A'``, with null."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: without_null_markers(quoted(name)) for name in string_columns}
    )
