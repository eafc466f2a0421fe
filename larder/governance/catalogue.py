"""Data product catalogue combining contract metadata with statistics from the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions import quoted
from larder.governance.contracts import Contract
from larder.operators.joins import drill_across
from larder.session import create_local_df
from larder.sources.lake import Lake
from larder.sources.tables import Table

# LGPD is Brazil's data protection law.
PERSONAL_DATA_TAGS = {"sensitive": "pii", "privacy": "lgpd"}

Products = Sequence[tuple[str, Contract]]


def column_catalogue_table(lake: Lake) -> Table:
    """Return the table that stores column metadata for all products."""
    return Table(lake.spark, f"{lake.root}/catalogue/columns")


def write_column_catalogue(lake: Lake, products: Products) -> DataFrame:
    """Write one row per product column with its type, description, key flag and privacy tags."""
    column_rows = [
        (
            domain,
            contract.name,
            name,
            data_type,
            contract.describe(name),
            name in contract.key,
            tags,
        )
        for domain, contract in products
        for name, data_type in contract.columns.items()
        for tags in [PERSONAL_DATA_TAGS if name in contract.personal_data else {}]
    ]
    schema = (
        "dominio string, tabela string, coluna string, data_type string, description string, is_key boolean, "
        "tags map<string,string>"
    )
    return column_catalogue_table(lake).write(
        create_local_df(lake.spark, column_rows, schema)
    )


def describe_products(lake: Lake, products: Products) -> DataFrame:
    """Return each product's contract metadata, ``published`` flag, row count and non-null PII value count."""
    metadata_rows, count_dfs = [], []
    for index, (domain, contract) in enumerate(products):
        metadata = (
            contract.version,
            contract.owner,
            contract.status,
            contract.classification,
            contract.freshness,
        )
        is_published = lake.table(domain, "gold", contract.name).exists()
        metadata_rows.append(
            (
                index,
                domain,
                contract.name,
                *metadata,
                [*contract.personal_data],
                is_published,
            )
        )
        df = lake.read_or_empty(domain, "gold", contract.name, contract.schema)
        non_null_exprs = [
            f"int({quoted(name)} IS NOT NULL)"
            for name in contract.personal_data
            if name in df.columns
        ]
        count_exprs = (
            "1 AS registros",
            f"{' + '.join(['0', *non_null_exprs])} AS pii_values",
        )
        count_dfs.append(df.selectExpr(f"{index} AS number", *count_exprs))
    schema = (
        "number int, dominio string, tabela string, version string, owner string, status string, "
        "classification string, freshness string, pii_columns array<string>, published boolean"
    )
    totals_df = drill_across(count_dfs, ["number"])
    return (
        create_local_df(lake.spark, metadata_rows, schema)
        .join(totals_df, "number", "left")
        .fillna(0)
        .drop("number")
    )
