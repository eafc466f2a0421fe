"""Read from source systems and write to serving databases over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import total
from larder.operators.joins import union_all
from larder.operators.profiling import count_null_columns
from larder.session import new_scratch_path
from larder.sources.lake import Lake

log = logging.getLogger(__name__)

FETCH_SIZE = 10_000
BATCH_SIZE = 5_000
# Column types that support range-partitioned reads, in order of preference.
_PARTITION_COLUMN_TYPES = (("int", "bigint"), ("decimal",), ("date", "timestamp"))


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``options`` are JDBC options such as user, password and sslmode.

    ``connections`` limits concurrent read or write tasks so the cluster cannot overload the database.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._read(spark, dbtable=f"({sql}) result")

    def check_connection(
        self,
        spark: SparkSession,
        test_query: str = "SELECT ok FROM (VALUES (1)) probe (ok)",
    ) -> None:
        """Fail fast, rather than mid-load, if the database is unreachable."""
        if not self.query(spark, test_query).collect():
            raise ConnectionError("the database returned no row for the test query")

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table is readable. Raises if the database is unreachable."""
        self.check_connection(spark)
        try:
            self._read(spark, dbtable=table)
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a full table in parallel, range-partitioned on ``partition_column``.

        Defaults to the first integer column, falling back to decimal, then date or timestamp.
        """
        table_df = self._read(spark, dbtable=table)
        candidates = (
            name
            for types in _PARTITION_COLUMN_TYPES
            for name, dtype in table_df.dtypes
            if dtype.startswith(types)
        )
        column = partition_column or next(candidates, None)
        if column is None:
            log.warning(
                "%s has no column to split by and is read over one connection", table
            )
            return table_df
        bounds_query = (
            f'SELECT min("{column}") AS low, max("{column}") AS high FROM {table}'
        )
        low, high = self.query(spark, bounds_query).collect()[0]
        if low is None or self.connections < 2:
            return table_df
        stride = (
            high - low if isinstance(low, date) else Decimal(high - low)
        ) / self.connections
        boundaries = [low + stride * i for i in range(1, self.connections)]
        boundaries = [
            f"'{bound}'" if isinstance(bound, date) else bound.quantize(Decimal(low))
            for bound in boundaries
        ]
        predicates = [
            f'"{column}" < {boundaries[0]} OR "{column}" IS NULL',
            *[
                f'"{column}" >= {start} AND "{column}" < {end}'
                for start, end in pairwise(boundaries)
            ],
            f'"{column}" >= {boundaries[-1]}',
        ]
        return self._reader(spark).jdbc(self.url, table, predicates=predicates)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Overwrite a table's data and schema using batched inserts."""
        options = {
            "batchsize": BATCH_SIZE,
            "numPartitions": self.connections,
            **self.options,
        }
        df.write.format("jdbc").mode("overwrite").options(
            url=self.url, dbtable=table, **options
        ).save()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.options(
            **{"fetchsize": FETCH_SIZE, "preferTimestampNTZ": True, **self.options}
        )

    def _read(self, spark: SparkSession, dbtable: str) -> DataFrame:
        return self._reader(spark).jdbc(self.url, dbtable)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create a temporary embedded Derby database for trial runs. It does not open a port.

    Requires local mode because executors in other processes cannot access it.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "an embedded database is only visible in local mode; pass a real database"
        )
    return Database(
        f"jdbc:derby:{urlparse(new_scratch_path(spark, 'database')).path};create=true"
    )


def ingest_tables(
    database: Database,
    lake: Lake,
    domain: str,
    tables: Iterable[str],
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Load source tables as is into a domain's bronze layer (full refresh) and return them keyed by name."""
    targets = {name: lake.table(domain, "bronze", name) for name in tables}
    database.check_connection(lake.spark)
    prefix = f"{schema}." if schema else ""
    return {
        name: target.write(database.read(lake.spark, prefix + name))
        for name, target in targets.items()
    }


def build_ingestion_report(
    domain: str, bronze_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row, distinct ID and null counts per bronze table, for reconciliation with the source."""
    return union_all(
        df.agg(
            F.lit(domain).alias("dominio"),
            F.lit(name).alias("tabela"),
            F.count("*").alias("registros"),
            F.count_distinct(df[0]).alias("distinct_ids"),
            total(count_null_columns(df)).alias("null_cells"),
        )
        for name, df in bronze_tables.items()
    )


def export_table(
    database: Database, df: DataFrame, table: str, max_attempts: int = 2
) -> None:
    """Overwrite a serving table with the stored data in ``df`` and raise unless the row counts match.

    A task that fails after committing but before reporting success is retried and inserts duplicates.
    The row count check detects this and retries the overwrite.
    """
    expected_count = df.count()
    for _ in range(max_attempts):
        database.overwrite(df, table)
        actual_count = database.query(
            df.sparkSession, f"SELECT count(*) AS served FROM {table}"
        ).collect()[0][0]
        if actual_count == expected_count:
            return
    raise RuntimeError(
        f"{table} does not hold the {expected_count} rows that were exported"
    )
