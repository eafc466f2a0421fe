"""Clean and validate personnel source tables according to their ``SourceTable`` definitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from larder.operators.cleaning import AS_IS, clean
from larder.operators.validation import find_duplicate_keys, validate
from larder.personnel.source_tables import SourceTable, identifier


def cleaned(table: SourceTable, as_of: date, rows: DataFrame) -> DataFrame:
    """Clean and cast the source columns and add the table's derived columns, keeping every row."""
    as_of_literal = f"DATE '{as_of.isoformat()}'"
    derived_exprs = [
        f"{template.format(as_of=as_of_literal)} AS {name}"
        for name, template in table.derived.items()
    ]
    bigint_columns = {name for name, data_type in rows.dtypes if data_type == "bigint"}
    passthrough_ids = {
        name: AS_IS
        for name, cleaner in table.columns.items()
        if cleaner is identifier and name in bigint_columns
    }
    return clean(rows, {**table.columns, **passthrough_ids}).selectExpr(
        "*", *derived_exprs
    )


def repeats(table: SourceTable, rows: DataFrame) -> DataFrame:
    """Return the duplicate keys in the cleaned rows that violate the table's uniqueness rules."""
    return find_duplicate_keys(rows, table.rules)


def validated(
    table: SourceTable, rows: DataFrame, repeated: DataFrame, *parents: DataFrame
) -> DataFrame:
    """Annotate the cleaned rows with validation errors. ``parents`` holds the valid rows of ``table.parents``.

    Self-referencing foreign keys are checked against all of the table's rows, so that one invalid
    manager record does not cause all of that manager's reports to be quarantined.
    """
    referenced_tables = {
        **dict(zip(table.parents, parents, strict=True)),
        table.name: rows.select("id").distinct(),
    }
    return validate(rows, table.rules, referenced_tables, repeated)
