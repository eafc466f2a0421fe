"""Register lake tables in the session catalog as external tables, without copying data."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from larder.functions import quoted

# Only catalog tables with this comment are ever altered or dropped.
_LAKE_TABLE_COMMENT = "Current version of a table in the lake"


def _qualified_name(database: str, name: str) -> str:
    return f"{quoted(database)}.{quoted(name)}"


def register_table(
    spark: SparkSession, database: str, name: str, schema: StructType, location: str
) -> None:
    """Register ``database.name`` as an external table over the Parquet files at ``location``.

    An existing table stays queryable throughout, unless a schema change requires dropping and recreating it.
    """
    full_name = _qualified_name(database, name)
    catalog = spark.catalog
    if catalog.tableExists(full_name):
        if catalog.getTable(full_name).description != _LAKE_TABLE_COMMENT:
            raise ValueError(
                f"the name {database}.{name} is taken by a table that is not part of the lake"
            )
        existing_columns = [
            (column.name, column.dataType) for column in catalog.listColumns(full_name)
        ]
        if existing_columns == [
            (column.name, column.dataType.simpleString()) for column in schema
        ]:
            spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION {{location}}", location=location
            )
            catalog.refreshTable(full_name)
            return
        unregister_table(spark, database, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    catalog.createTable(full_name, location, "parquet", schema, _LAKE_TABLE_COMMENT)


def unregister_table(spark: SparkSession, database: str, name: str) -> None:
    """Drop a lake table from the catalog without deleting its data files."""
    if (
        spark.catalog.getTable(_qualified_name(database, name)).description
        == _LAKE_TABLE_COMMENT
    ):
        spark.sql(f"DROP TABLE {_qualified_name(database, name)}")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return a database's non-temporary table names, or an empty list if it does not exist."""
    if not spark.catalog.databaseExists(database):
        return []
    return [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
        if not row.isTemporary
    ]
