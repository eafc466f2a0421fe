"""Data profiling for raw tables: row counts, missing values and date formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import quoted
from larder.functions.temporal import (
    ALL_DATE_FORMATS,
    TIMESTAMP_FORMATS,
    matches_format,
    parse_timestamp,
)
from larder.functions.text import is_null_marker
from larder.operators.cleaning import select_with_pushdown_barrier
from larder.operators.grouping import compute_metrics
from larder.operators.joins import union_all
from larder.session import create_local_df


def count_table_rows(tables: Mapping[tuple, DataFrame], label_schema: str) -> DataFrame:
    """Count the rows (``registros``) of every table in one job. ``label_schema`` describes the mapping's keys."""
    unioned = union_all(
        df.selectExpr(f"{table_id} AS number")
        for table_id, df in enumerate(tables.values())
    )
    counts = unioned.groupBy("number").agg(F.count("*").alias("registros"))
    label_rows = [(table_id, *label) for table_id, label in enumerate(tables)]
    labels_df = create_local_df(
        counts.sparkSession, label_rows, f"number int, {label_schema}"
    )
    return (
        labels_df.join(counts, "number", "left").fillna(0, "registros").drop("number")
    )


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Return one row per column with its data type, null count and null marker count, computed in one pass."""
    return compute_metrics(
        df,
        [
            {
                "tabela": table,
                "coluna": name,
                "column_no": position,
                "data_type": data_type,
                "registros": F.count("*"),
                "nulls": F.count_if(F.isnull(quoted(name))),
                "disguised_nulls": F.count_if(
                    is_null_marker(quoted(name))
                    if data_type == "string"
                    else F.lit(False)
                ),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ],
    )


def profile_formats(df: DataFrame, column: str, label: str) -> DataFrame:
    """Count a string column's values by date or timestamp format, reporting the rest as ``missing`` or ``unreadable``."""
    formats = (*ALL_DATE_FORMATS, *TIMESTAMP_FORMATS)
    parsed = select_with_pushdown_barrier(
        df,
        [F.trim(column).alias("text"), parse_timestamp(column, formats).alias("time")],
    )
    pattern_name = F.when(F.expr("coalesce(text, '') = ''"), "missing").when(
        F.isnull("time"), "unreadable"
    )
    for pattern in formats:
        pattern_name = pattern_name.when(matches_format("text", pattern), pattern)
    return parsed.groupBy(
        F.lit(label).alias("coluna"), pattern_name.alias("pattern_name")
    ).agg(
        F.count("*").alias("registros"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )


def count_null_columns(df: DataFrame) -> Column:
    """Return an expression that counts the null columns in each row."""
    return F.expr(
        " + ".join(f"cast({quoted(name)} IS NULL AS int)" for name in df.columns)
    )
