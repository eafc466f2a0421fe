"""Skew-tolerant joins that do not fan out rows.

No join hints are used: Spark broadcasts a side only if its measured size allows it. Otherwise both
sides are shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks. AQE can
only do this when both sides come directly from a shuffle, which these joins ensure.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import total


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    *columns: str,
    **aliases: str,
) -> DataFrame:
    """Left join columns from ``table``, which must be unique on the join key, onto ``df``.

    ``on`` maps columns of ``df`` to the key columns of ``table``. ``aliases`` maps output names to
    columns or SQL expressions, which supports role-playing dimensions::

        lookup(employees, employees, {"gerente_id": "id"}, nome_gerente="nome")

    The join is null-safe: a null key matches a null key.
    """
    right = table.selectExpr(
        *_join_key_exprs(on.values()),
        *columns,
        *[f"{expr} AS {alias}" for alias, expr in aliases.items()],
    )
    return df.join(right, _null_safe_join_condition(on), "left").drop(
        *right.columns[: len(on)]
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, using a null-safe join on all columns of ``keys_df``."""
    right = keys_df.selectExpr(*_join_key_exprs(keys_df.columns))
    condition = _null_safe_join_condition(keys_df.columns)
    return df.join(right, condition, "left_semi"), df.join(
        right, condition, "left_anti"
    )


def _join_key_exprs(columns: Iterable[str]) -> list[str]:
    # greatest(k, k) equals k, but hides any existing partitioning on k from the optimizer.
    # Otherwise Spark could skip this side's shuffle, which would prevent skew join optimization.
    return [
        f"greatest({column}, {column}) AS _key_{position}"
        for position, column in enumerate(columns)
    ]


def _null_safe_join_condition(columns: Iterable[str]) -> Column:
    return F.expr(
        " AND ".join(
            f"{column} <=> _key_{position}" for position, column in enumerate(columns)
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drill_across(facts: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum the measures of several fact tables into one row per key found in any of them.

    Every non-key column is summed, and is 0 where its fact table has no rows for the key. Unlike a chain
    of full outer joins, this needs one pre-aggregated shuffle and groups null keys into a single row.
    """
    unioned = union_all(facts)
    return unioned.groupBy(*keys).agg(
        *[total(name).alias(name) for name in unioned.columns if name not in keys]
    )
