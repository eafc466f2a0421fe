"""Streaming job over personnel events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder import DEFAULT_AS_OF
from larder.operators.validation import (
    Unique,
    get_valid_rows,
    get_invalid_rows,
    validate,
)
from larder.personnel import bronze, silver
from larder.personnel.source_tables import ABSENCES, EMPLOYEES
from larder.session import materialize, persisted
from larder.sources.lake import Lake, with_processing_metadata
from larder.streaming.arrivals import FileStreamSource, append_idempotently

ABSENCE_SCHEMA = (
    "id bigint, tabela string, colaborador_id bigint, aprovador_id bigint, tipo_ausencia string, "
    "status_aprovacao string, data_solicitacao string, data_aprovacao string, data_inicio string, "
    "data_fim string, motivo string, observacao string"
)


def route_absences(
    lake: Lake, source: FileStreamSource, employees: DataFrame
) -> StreamingQuery:
    """Validate incoming absences against a startup snapshot of employees and append each to silver or quarantine.

    Rows are validated independently. Uniqueness checks are left to the daily batch job, because a
    duplicate ID would require retracting a row that has already been accepted.
    """
    silver_table, quarantine_table = (
        lake.table("rh", layer, ABSENCES.name) for layer in ("silver", "quarantine")
    )
    rules = [rule for rule in ABSENCES.rules if not isinstance(rule, Unique)]
    bronze_df = bronze.source_rows(ABSENCES, source.read(lake.spark, ABSENCE_SCHEMA))
    reference_tables = {
        EMPLOYEES.name: materialize(employees.select("id"), "employee-ids")
    }
    validated_df = validate(
        silver.cleaned(ABSENCES, DEFAULT_AS_OF, bronze_df), rules, reference_tables
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            append_idempotently(
                silver_table,
                with_processing_metadata(
                    get_valid_rows(batch_df), ABSENCES.name, "silver"
                ),
                batch_id,
            )
            append_idempotently(
                quarantine_table,
                with_processing_metadata(
                    get_invalid_rows(batch_df), ABSENCES.name, "quarantine"
                ),
                batch_id,
            )

    return source.start(validated_df, silver_table, route_batch)
