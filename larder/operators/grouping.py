"""Skew-resistant group operations that avoid windowing over an entire group.

A window sends every row of a group to one task. These operators use aggregations instead, so each
task partially aggregates its rows for a hot key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import lookup


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order`` (ascending, nulls last), breaking ties on the other columns."""
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    sort_fields = [
        field
        for name in order
        for field in (F.isnull(name).alias(f"_{name}_is_null"), name)
    ]
    first_rows = df.groupBy(*keys).agg(
        F.min(F.struct(*sort_fields, *other_columns)).alias("_least")
    )
    return first_rows.select(
        *[name if name in keys else f"_least.{name}" for name in df.columns]
    )


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group sum of ``value_col`` to each row. ``df`` is read twice, so materialize it if expensive."""
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(output_col))
    return lookup(df, totals, {key: key for key in keys}, output_col)


def with_preceding_max(
    df: DataFrame,
    key: str,
    position_col: str,
    value_col: str,
    output_col: str,
    block_size: int = 100_000,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows in each group; null for the first row.

    Rows are ordered by ``position_col``, which must hold distinct integers within a group. Groups are
    split into blocks of consecutive positions that are windowed independently, so the group-wide
    window only processes one row per block.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(key).orderBy("_block").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(key, "_block")
        .orderBy(position_col)
        .rowsBetween(*preceding_frame)
    )
    blocks = df.withColumn("_block", F.expr(f"{position_col} div {block_size}"))
    preceding_block_max = blocks.groupBy(key, "_block").agg(
        F.max(F.max(value_col)).over(block_window).alias("_carried")
    )
    return (
        lookup(blocks, preceding_block_max, {key: key, "_block": "_block"}, "_carried")
        .withColumn(
            output_col, F.greatest("_carried", F.max(value_col).over(row_window))
        )
        .drop("_block", "_carried")
    )


def compute_metrics(
    df: DataFrame, metrics: Sequence[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Compute all metrics in a single pass over ``df`` and return one row per metric.

    Each metric maps output column names to literals or to aggregates over the whole DataFrame.
    """
    metric_structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in metric.items()])
        for metric in metrics
    ]
    return df.agg(F.array(*metric_structs).alias("findings")).select(
        F.inline("findings")
    )
