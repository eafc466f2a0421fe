"""Data contract definitions and the validation that enforces them before publishing.

A contract is a YAML document::

    name: dim_fornecedor
    description: One row per supplier.
    classification: confidential
    columns:
      id_fornecedor: bigint
      cnpj: string
    key: [id_fornecedor]
    non_negative: []
    personal_data: {cnpj: number}
    privileged_groups: [finance_admin]
    freshness: daily
    completeness: {id_fornecedor: 100}

Only ``name`` and ``columns`` are required. Completeness defaults to 100% for every key column.
A document without a name sets defaults for subsequent documents, such as a domain's ``owner`` and its
``glossary``, which describes columns by name or by a glob pattern like ``flag_*``.
"""

from __future__ import annotations

import functools
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import timedelta
from fnmatch import fnmatchcase
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from larder.functions import quoted
from larder.operators.grouping import compute_metrics
from larder.session import create_local_df, persisted
from larder.sources.tables import Table

try:
    import yaml
except ImportError:
    yaml = None

log = logging.getLogger(__name__)

MAX_AGE = {"hourly": timedelta(hours=1), "daily": timedelta(days=1)}

_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _parse_spark_type(type_name: str) -> DataType:
    name = type_name.lower().replace(" ", "")
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", name):
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    return _TYPES.get(name, StringType())


@dataclass(frozen=True)
class Contract:
    """Schema, quality rules and metadata for a data product."""

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    non_negative: Sequence[str] = ()
    personal_data: Mapping[str, str] = field(default_factory=dict)
    privileged_groups: Sequence[str] = ()
    freshness: str = "daily"
    completeness: Mapping[str, float] = field(default_factory=dict)
    classification: str = "internal"
    description: str = ""
    version: str = "1.0.0"
    owner: str = ""
    status: str = "active"
    glossary: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if undeclared := {*self.key, *self.personal_data, *self.completeness} - set(
            self.columns
        ):
            raise ValueError(
                f"contract {self.name} names columns it does not declare: {sorted(undeclared)}"
            )
        if self.freshness not in MAX_AGE:
            raise ValueError(
                f"contract {self.name} has freshness {self.freshness!r}; choose from {list(MAX_AGE)}"
            )

    @property
    def schema(self) -> StructType:
        """The declared Spark schema; key columns are non-nullable and unknown types default to string."""
        return StructType(
            [
                StructField(name, _parse_spark_type(type_name), name not in self.key)
                for name, type_name in self.columns.items()
            ]
        )

    @property
    def min_filled_pct(self) -> Mapping[str, float]:
        """The minimum percentage of non-null values required per column."""
        return self.completeness or dict.fromkeys(self.key, 100)

    def describe(self, column: str) -> str | None:
        """Return the column's description from the first matching glossary entry, if any."""
        return next(
            (
                text
                for pattern, text in self.glossary.items()
                if fnmatchcase(column, pattern)
            ),
            None,
        )


def parse_contracts(text: str) -> dict[str, Contract]:
    """Parse one or more YAML documents into contracts keyed by name."""
    if yaml is None:
        raise ImportError("reading data contracts needs the PyYAML package")
    contracts, defaults = {}, {}
    for document in yaml.safe_load_all(text):
        if "name" in document:
            contracts[document["name"]] = Contract(**{**defaults, **document})
        else:
            defaults = document
    return contracts


@functools.cache
def packaged_contracts(
    package: str, file: str = "contracts.yaml"
) -> dict[str, Contract]:
    """Load the contracts bundled with a domain package."""
    return parse_contracts(
        resources.files(package).joinpath(file).read_text(encoding="utf-8")
    )


def cast_to_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Cast columns to their declared types, for example decimal amounts to double.

    Undeclared columns are left in place for schema validation to reject.
    """
    actual = {column.name: column.dataType for column in df.schema}
    mismatched = [
        column
        for column in contract.schema
        if actual.get(column.name, column.dataType) != column.dataType
    ]
    return df.withColumns(
        {
            column.name: df[quoted(column.name)].cast(column.dataType)
            for column in mismatched
        }
    )


class CheckKey(NamedTuple):
    """A check name and its target column; ``*`` denotes a table-level check."""

    check_name: str
    coluna: str


def find_schema_violations(df: DataFrame, contract: Contract) -> list[CheckKey]:
    """Find extra columns, missing columns and type mismatches without reading any data."""
    expected = {column.name: column.dataType for column in contract.schema}
    actual = {column.name: column.dataType for column in df.schema}
    return [
        *[CheckKey("extra_column", name) for name in actual if name not in expected],
        *[CheckKey("missing_column", name) for name in expected if name not in actual],
        *[
            CheckKey("wrong_type", name)
            for name in expected
            if name in actual and actual[name] != expected[name]
        ],
    ]


def build_data_checks(
    df: DataFrame, contract: Contract, counted: bool = True
) -> dict[CheckKey, Column]:
    """Build an aggregate expression that counts the violations of each data quality check.

    With ``counted=False``, each expression only reports whether a violation exists. Duplicate rows cannot
    affect that result, so Spark can eliminate lookup joins that add no checked column.
    """
    columns = set(df.columns)
    conditions = {
        **{
            CheckKey("null_key", name): f"{quoted(name)} IS NULL"
            for name in contract.key
            if name in columns
        },
        **{
            CheckKey("negative", name): f"{quoted(name)} < 0"
            for name in contract.non_negative
            if name in columns
        },
    }
    agg_func, empty_expr = (
        ("count_if", "if(count(*) = 0, 1L, 0L)")
        if counted
        else ("bool_or", "bool_or(true) IS NULL")
    )
    checks = {
        check_key: F.expr(f"{agg_func}({condition})")
        for check_key, condition in conditions.items()
    }
    return {**checks, CheckKey("empty", "*"): F.expr(empty_expr)}


def check_contract(
    df: DataFrame,
    contract: Contract,
    extra_checks: Mapping[CheckKey, Column] | None = None,
) -> DataFrame:
    """Run all checks in a single pass and report ``violations`` and ``passed`` for each.

    Schema checks are reported only when they fail. ``extra_checks`` adds aggregates to the same pass.
    """
    checks = {
        **dict.fromkeys(find_schema_violations(df, contract), 1),
        **build_data_checks(df, contract),
        **(extra_checks or {}),
    }
    report_df = compute_metrics(
        df,
        [
            {**check_key._asdict(), "violations": count}
            for check_key, count in checks.items()
        ],
    )
    return report_df.withColumn("passed", F.col("violations") == 0)


class PublishResult(NamedTuple):
    """The rows submitted for publishing and any failed checks that caused their rejection."""

    rows: DataFrame
    refused_for: Sequence[CheckKey] = ()


def publish(
    df: DataFrame, contract: Contract, table: Table, cache: bool = True
) -> PublishResult:
    """Overwrite the table with ``df`` if it satisfies the contract; otherwise write nothing.

    All data checks run in one aggregation. With ``cache``, ``df`` is persisted for reuse by the write.
    Otherwise the aggregation computes only the checked columns, which is cheaper for large, wide tables.
    """
    failed_checks = find_schema_violations(df, contract)
    if not failed_checks:
        with persisted(df) if cache else nullcontext():
            checks = build_data_checks(df, contract, counted=False)
            failed_checks = [
                check_key
                for check_key, violated in zip(checks, df.agg(*checks.values()).first())
                if violated
            ]
            if not failed_checks:
                return PublishResult(table.write(df))
    log.warning(
        "%s was not published: %s",
        contract.name,
        ", ".join(f"{check} ({column})" for check, column in failed_checks),
    )
    return PublishResult(df, failed_checks)


def publish_sequentially(
    batches: Iterable[DataFrame], contract: Contract, table: Table
) -> DataFrame:
    """Try to publish each batch in order, reporting its outcome and the table's row count afterwards.

    ``outcome`` is ``published`` or the name of the first failed check.
    """
    attempts = []
    for attempt, batch_df in enumerate(batches, start=1):
        df, failed_checks = publish(batch_df, contract, table, cache=False)
        outcome = failed_checks[0].check_name if failed_checks else "published"
        attempts.append(
            (
                attempt,
                outcome,
                df.count(),
                table.read().count() if table.exists() else 0,
            )
        )
    schema = "attempt int, outcome string, candidate_rows bigint, visible_rows bigint"
    return create_local_df(table.spark, attempts, schema)
