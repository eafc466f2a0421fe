"""Directory layout of the data lake, ``<root>/<domain>/<layer>/<table>``, and of its raw source exports."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.profiling import count_table_rows
from larder.session import create_local_df, new_scratch_path
from larder.sources.filesystem import FileSystem
from larder.sources.sql_names import list_tables, unregister_table
from larder.sources.tables import PartitionedTable, Table

# Marketing, finance and human resources.
DOMAINS = ("mkt", "fin", "rh")
LAYERS = ("bronze", "silver", "quarantine", "gold")
AUDIT_COLUMNS = (
    "data_ingestao",
    "fonte_origem",
    "data_processamento",
    "data_quarentena",
    "tabela_origem",
    "camada",
)


class Lake:
    """A data lake at ``root``. Each table is registered in the catalog as ``<domain>_<layer>.<table>`` on commit.

    Without a root, a new lake is created in shared scratch space and its tables are not registered.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "lake")).rstrip("/")
        self._has_names = bool(root)

    def path(self, domain: str, layer: str, name: str) -> str:
        if domain not in DOMAINS:
            raise ValueError(
                f"unknown domain {domain!r}; choose from {', '.join(DOMAINS)}"
            )
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        if not re.fullmatch(r"\w[\w -]*", name):
            raise ValueError(f"{name!r} cannot be the name of a table")
        return f"{self.root}/{domain}/{layer}/{name}"

    def table(self, domain: str, layer: str, name: str) -> Table:
        return Table(
            self.spark,
            self.path(domain, layer, name),
            self._sql_name(domain, layer, name),
        )

    def partitioned_table(
        self, domain: str, layer: str, name: str, partition_expr: Column
    ) -> PartitionedTable:
        path = self.path(domain, layer, name)
        sql_name = self._sql_name(domain, layer, name)
        return PartitionedTable(self.spark, path, partition_expr, sql_name)

    def name_tables(self) -> None:
        """Sync the session catalog with the lake's tables, dropping stale entries, without rebuilding any table."""
        for domain, layer in product(DOMAINS, LAYERS):
            table_names = FileSystem(self.spark, self.root).names(
                f"{self.root}/{domain}/{layer}/*"
            )
            tables = [
                *filter(
                    Table.exists,
                    (self.table(domain, layer, name) for name in table_names),
                )
            ]
            for table in tables:
                table.publish_name()
            database = f"{domain}_{layer}"
            registered_names = {table.sql_name for table in tables}
            for name in list_tables(self.spark, database):
                if (database, name) not in registered_names:
                    unregister_table(self.spark, database, name)

    def _sql_name(self, domain: str, layer: str, name: str) -> tuple[str, str] | None:
        return (
            (f"{domain}_{layer}", re.sub("[^a-z0-9]", "_", name.lower()))
            if self._has_names
            else None
        )

    def read_or_empty(
        self, domain: str, layer: str, name: str, schema: StructType | str
    ) -> DataFrame:
        """Read a table's current version, or return an empty DataFrame with ``schema`` if it does not exist."""
        table = self.table(domain, layer, name)
        return (
            table.read() if table.exists() else create_local_df(self.spark, [], schema)
        )


def count_registered_table_rows(spark: SparkSession, domain: str) -> DataFrame:
    """Return the ``sql_name`` and current row count (``registros``) of each catalog table in a domain."""
    names = [
        f"{domain}_{layer}.{name}"
        for layer in LAYERS
        for name in list_tables(spark, f"{domain}_{layer}")
    ]
    if not names:
        return create_local_df(spark, [], "sql_name string, registros bigint")
    return count_table_rows(
        {(name,): spark.sql(f"SELECT * FROM {name}") for name in names},
        "sql_name string",
    )


def export_path(source_dir: str, name: str) -> str:
    """Return the path of a source system's Parquet export of a table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, source_dir: str | None, name: str) -> DataFrame:
    """Read a raw export with its source schema."""
    if source_dir is None:
        raise ValueError(f"the export {name} is needed, but no source folder was given")
    return spark.read.parquet(export_path(source_dir, name))


def with_ingestion_metadata(
    df: DataFrame, layer: str, source: Column | str | None = None
) -> DataFrame:
    """Add ingestion audit columns: load timestamp, target layer and, if given, source."""
    source_columns = {} if source is None else {"fonte_origem": F.lit(source)}
    return df.withColumns(
        {
            "data_ingestao": F.current_timestamp(),
            **source_columns,
            "camada": F.lit(layer),
        }
    )


def with_processing_metadata(df: DataFrame, table: str, layer: str) -> DataFrame:
    """Add validation audit columns: processing or quarantine timestamp, source table and target layer."""
    timestamp_col = "data_quarentena" if layer == "quarantine" else "data_processamento"
    return df.withColumns(
        {
            timestamp_col: F.current_timestamp(),
            "tabela_origem": F.lit(table),
            "camada": F.lit(layer),
        }
    )
