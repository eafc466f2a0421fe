"""Helpers for reading corpus tables and applying results computed on narrow rows to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Assumes a few numeric columns per row, giving a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def row_key(*extra_columns: str) -> Column:
    """Build a document key from the id and a hash of the text and any ``extra_columns``.

    The key is never null, sorts by id with nulls first, and distinguishes rows with the same id but different text.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text", *extra_columns).alias("content"),
    )


def with_row_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each document as ``key`` and ``row``. Nesting in ``row`` avoids name clashes with operator columns."""
    return docs.select(row_key(*extra_columns).alias("key"), F.struct("*").alias("row"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_keys(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the ``key`` column of the materialized ``excluded_keys``."""
    return (
        with_row_key(docs)
        .join(broadcast_if_small(excluded_keys.select("key")), "key", "left_anti")
        .select("row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Folds are deterministic and balanced; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
