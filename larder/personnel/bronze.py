"""Bronze layer: split the personnel exports into their source tables without modifying values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.personnel.source_tables import CANDIDATES, SourceTable


def source_rows(table: SourceTable, export: DataFrame) -> DataFrame:
    """Extract one source table's rows and columns from its export.

    Candidates have no separate export: their record is nested in each of their applications.
    """
    if table is CANDIDATES:
        return (
            export.filter("candidato IS NOT NULL")
            .selectExpr("candidato_id AS id", "candidato.*")
            .distinct()
        )
    if "tabela" in export.columns:
        export = export.filter(F.col("tabela") == table.name)
    return export.selectExpr(*table.columns)
