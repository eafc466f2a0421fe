"""Helpers for locating the sample exports and comparing DataFrames with DuckDB results on the same files."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from larder.session import create_local_df

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet export in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def non_floats_first_key(row: tuple) -> tuple:
        return repr(
            [0.0 if isinstance(value, float) else value for value in row]
        ), repr(row)

    return sorted(map(tuple, rows), key=non_floats_first_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB query's column names, types and rows, ignoring row order."""
    with connect(source_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types)), (
            df.dtypes,
            list(zip(relation.columns, types)),
        )
        expected = _sort_rows(relation.fetchall())
    actual = _sort_rows(df.collect())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def count_file_scans(df: DataFrame) -> int:
    """Count the file scans in the optimized logical plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).nodeName() == "LogicalRelation"
        for index in range(leaves.size())
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` for each input value, supplied as column ``v``."""
    df = create_local_df(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]
