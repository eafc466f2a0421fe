"""Service-level checks for published data products, covering contract terms beyond the quality gate."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import quoted
from larder.functions.numbers import ratio, total
from larder.governance.contracts import MAX_AGE, Contract, CheckKey, check_contract
from larder.governance.privacy import ALREADY_MASKED
from larder.operators.grouping import compute_metrics
from larder.session import create_local_df
from larder.sources.tables import Table

# Matches an email address or a formatted personal tax ID (CPF) anywhere in a string.
_PII_PATTERN = r"\w@[\w-]++\.\w|\d{3}\.\d{3}\.\d{3}-\d{2}"


def check_service_levels(
    df: DataFrame,
    product_columns: Mapping[str, str],
    event_time: Column,
    freshness: str,
    as_of: datetime,
) -> DataFrame:
    """Report column completeness and event freshness for each product served from a table.

    ``freshness`` is ``hourly`` or ``daily``. Times are wall-clock times, and events after ``as_of`` are ignored.
    """
    now = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    row_count = F.count("*")
    latest_event_time = F.max(F.when(F.col("_time") <= now, F.col("_time")))
    return compute_metrics(
        df.withColumn("_time", event_time),
        [
            {
                "product": product,
                "registros": row_count,
                "completeness_pct": ratio(100 * F.count(column), row_count),
                "complete": (F.count(column) == row_count) & (row_count > 0),
                "latest": latest_event_time,
                "fresh": (
                    latest_event_time >= now - F.lit(MAX_AGE[freshness])
                ).eqNullSafe(True),
            }
            for product, column in product_columns.items()
        ],
    )


def audit_product(table: Table, contract: Contract, now: datetime) -> DataFrame:
    """Validate a published table against its full contract: one row per check, as in ``check_contract``.

    Extends the quality gate checks with ``unpublished``, ``stale`` (last commit too old as of
    ``now``), ``duplicate_key``, ``incomplete`` (rows short of the completeness threshold), ``unmasked``
    and ``undeclared_personal_data``.
    """
    if not table.exists():
        schema = "check_name string, coluna string, violations bigint, passed boolean"
        return create_local_df(table.spark, [("unpublished", "*", 1, False)], schema)
    current_version = table.version()
    df = table.read(current_version.number)
    age = now - datetime.fromisoformat(current_version.committed_at)
    extra_checks = {
        CheckKey("unpublished", "*"): F.lit(0),
        CheckKey("stale", "*"): F.lit(int(age > MAX_AGE[contract.freshness])),
        **_completeness_checks(df, contract),
        **_privacy_checks(df, contract),
    }
    report_df = check_contract(df, contract, extra_checks)
    if contract.key and set(contract.key) <= set(df.columns):
        report_df = report_df.unionByName(_check_duplicate_keys(df, contract))
    return report_df


def _completeness_checks(df: DataFrame, contract: Contract) -> dict[CheckKey, Column]:
    def count_shortfall(name: str, pct: float) -> Column:
        return F.expr(
            f"greatest(0, bigint(ceil(count(*) * {pct}BD / 100)) - count({quoted(name)}))"
        )

    thresholds = contract.min_filled_pct.items()
    return {
        CheckKey("incomplete", name): count_shortfall(name, pct)
        for name, pct in thresholds
        if name in df.columns
    }


def _matches_pii_pattern(text: Column) -> Column:
    # Both PII formats contain a dot, so checking for one first skips the regex for keys and codes.
    return text.contains(".") & text.rlike(_PII_PATTERN)


def _privacy_checks(df: DataFrame, contract: Contract) -> dict[CheckKey, Column]:
    checks = {}
    for name in (name for name, data_type in df.dtypes if data_type == "string"):
        if name not in contract.personal_data:
            checks[CheckKey("undeclared_personal_data", name)] = F.count_if(
                _matches_pii_pattern(df[quoted(name)])
            )
        elif contract.personal_data[name] == ALREADY_MASKED:
            checks[CheckKey("unmasked", name)] = F.count_if(
                ~F.contains(quoted(name), F.lit("***"))
            )
    return checks


def _check_duplicate_keys(df: DataFrame, contract: Contract) -> DataFrame:
    duplicate_count = total(F.col("_copies") - 1)
    return (
        df.groupBy(*contract.key)
        .agg(F.count("*").alias("_copies"))
        .agg(
            F.lit("duplicate_key").alias("check_name"),
            F.lit(",".join(contract.key)).alias("coluna"),
            duplicate_count.alias("violations"),
            (duplicate_count == 0).alias("passed"),
        )
    )
