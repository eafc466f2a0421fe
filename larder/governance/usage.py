"""Data product usage and platform cost reports, built from access and billing logs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.grouping import with_group_total

RECENT_DAYS = 30


def accesses_by_table(
    access_log_df: DataFrame,
    catalog: str,
    as_of: date,
    lookback_days: int = RECENT_DAYS,
) -> DataFrame:
    """Count recent accesses per table in a catalog, with layer totals, sorted by descending access count.

    ``access_log_df`` has one row per access, with its ``event_date`` and the fully qualified table name in ``tabela``.
    """
    table_name = F.col("tabela")
    layer = (
        F.when(table_name.contains("bronze"), "1_bronze")
        .when(table_name.contains("silver"), "2_silver")
        .when(table_name.contains("gold"), "3_gold")
        .otherwise("9_outros")
    )
    counts_df = (
        access_log_df.filter(
            (F.col("event_date") >= as_of - timedelta(lookback_days))
            & table_name.startswith(catalog)
        )
        .groupBy("tabela")
        .agg(layer.alias("camada"), F.count("*").alias("acessos"))
    )
    return with_group_total(counts_df, ["camada"], "acessos", "total_acessos").orderBy(
        F.desc("acessos"), "tabela"
    )


def usage_by_day_and_sku(
    billing_log_df: DataFrame, as_of: date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Sum recent ``usage_quantity`` by ``usage_date`` and ``sku_name``, latest date first."""
    return (
        billing_log_df.filter(F.col("usage_date") >= as_of - timedelta(lookback_days))
        .groupBy("usage_date", "sku_name")
        .agg(F.sum("usage_quantity").alias("total"))
        .orderBy(F.desc("usage_date"), "sku_name")
    )
