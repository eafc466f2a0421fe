"""Personnel data quality checks: quarantine counts and reasons, and issues in rows that passed validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numbers import ratio, total
from larder.operators.grouping import compute_metrics
from larder.operators.joins import lookup, union_all
from larder.operators.key_audit import (
    UniqueKey,
    Relationship,
    audit_keys,
    audit_relationships,
)
from larder.operators.profiling import count_table_rows
from larder.operators.validation import ERROR_SEPARATOR, ERROR_COLUMN
from larder.personnel.source_tables import SOURCE_TABLES, SourceTable
from larder.session import create_local_df, run_concurrently
from larder.sources.lake import Lake

_FINDING_COLUMNS = ("tipo_checagem", "tabela", "regra", "quantidade")
_ROW_COUNT_CHECK = "contagem_registros"

# Columns that must be non-null for each employee movement type.
REQUIRED_COLUMNS_BY_MOVE_TYPE = {
    "admissao": ("cargo_novo_id", "departamento_destino_id"),
    "promocao": ("cargo_anterior_id", "cargo_novo_id"),
    "transferencia": ("departamento_origem_id", "departamento_destino_id"),
    "desligamento": ("cargo_anterior_id", "departamento_origem_id"),
}


def build_quality_report(lake: Lake) -> DataFrame:
    """Compute quality metrics for the stored bronze, silver and quarantine tables, treating missing tables as empty.

    Returns one row per check type, table and rule: row counts per layer, duplicate keys, orphaned
    foreign keys, nulls in required columns, and quarantined rows by reason.
    """

    def read_table(table_layer: tuple[SourceTable, str]) -> DataFrame:
        table, layer = table_layer
        fallback_schema = ", ".join(
            [*[f"{name} bigint" for name in table.columns], f"{ERROR_COLUMN} string"]
        )
        return lake.read_or_empty("rh", layer, table.name, fallback_schema)

    table_layers = [
        (table, layer)
        for table in SOURCE_TABLES
        for layer in ("bronze", "silver", "quarantine")
    ]
    stored_tables = {
        (table.name, layer): df
        for (table, layer), df in zip(
            table_layers, run_concurrently(lake.spark, read_table, table_layers)
        )
    }
    silver = {
        table.name: stored_tables[table.name, "silver"] for table in SOURCE_TABLES
    }
    unique_keys = [
        UniqueKey(table.name, columns)
        for table in SOURCE_TABLES
        for columns in table.unique_keys
    ]
    relationships = [
        Relationship(table.name, key.column, key.parent, "id")
        for table in SOURCE_TABLES
        for key in table.foreign_keys
    ]
    bronze = {
        table_layer: df
        for table_layer, df in stored_tables.items()
        if table_layer[1] == "bronze"
    }
    checks = {
        _ROW_COUNT_CHECK: count_table_rows(bronze, "tabela string, camada string"),
        "duplicados": audit_keys(silver, unique_keys).select(
            "tabela", "colunas", "bad_keys"
        ),
        "fk_invalidas": audit_relationships(silver, relationships).selectExpr(
            "tabela", "colunas || '->' || parent", "bad_rows"
        ),
    }
    report = union_all(
        [
            *[
                df.selectExpr(f"'{check_type}'", "*").toDF(*_FINDING_COLUMNS)
                for check_type, df in checks.items()
            ],
            _count_required_nulls(silver),
            _count_quarantined_rows(
                lake.spark, {name: stored_tables[name, "quarantine"] for name in silver}
            ),
        ]
    )
    return report.withColumn("data_validacao", F.current_timestamp())


def get_layer_row_counts(report: DataFrame) -> DataFrame:
    """Extract row counts (``registros``) by layer (``camada``) and table from a quality report."""
    row_counts = report.filter(F.col("tipo_checagem") == _ROW_COUNT_CHECK)
    return row_counts.selectExpr("regra AS camada", "tabela", "quantidade AS registros")


def _count_required_nulls(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's total rows and nulls per required column by grouping rows on their null flags."""
    null_flag_dfs, metrics = [], []
    for table_index, table in enumerate(SOURCE_TABLES):
        null_flags = {
            name: f"lacks_{position}"
            for position, name in enumerate(table.required_columns)
        }
        flag_exprs = [f"{name} IS NULL AS {flag}" for name, flag in null_flags.items()]
        null_flag_dfs.append(
            silver[table.name].selectExpr(f"{table_index} AS number", *flag_exprs)
        )
        metrics.append(
            (
                _ROW_COUNT_CHECK,
                table.name,
                "silver",
                total("count", F.expr(f"number = {table_index}")),
            )
        )
        for name, flag in null_flags.items():
            null_count = total("count", F.expr(f"number = {table_index} AND {flag}"))
            metrics.append(("nulos_obrigatorios", table.name, name, null_count))
    combined = union_all(null_flag_dfs)
    return compute_metrics(
        combined.groupBy(combined.columns).count(),
        [dict(zip(_FINDING_COLUMNS, metric)) for metric in metrics],
    )


def _count_quarantined_rows(
    spark: SparkSession, quarantine: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's quarantined rows by reason and in total, using a single aggregation."""
    rejected_dfs = [
        df.selectExpr(f"'{name}' AS tabela", ERROR_COLUMN, "1 AS rows")
        for name, df in quarantine.items()
    ]
    # Add a zero-count placeholder row per table so that empty tables still report a total.
    placeholders = create_local_df(
        spark, [(name, 0) for name in quarantine], "tabela string, rows int"
    )
    return (
        union_all([*rejected_dfs, placeholders])
        .groupingSets([["tabela"], ["tabela", ERROR_COLUMN]], "tabela", ERROR_COLUMN)
        .agg(
            (F.grouping(ERROR_COLUMN) == 1).alias("in_all"),
            F.sum("rows").alias("quantidade"),
        )
        .filter("in_all OR quantidade > 0")
        .selectExpr(
            f"if(in_all, '{_ROW_COUNT_CHECK}', 'motivos_quarentena') AS tipo_checagem",
            "tabela",
            f"if(in_all, 'quarantine', {ERROR_COLUMN}) AS regra",
            "quantidade",
        )
    )


def rank_errors(validated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rank each table's validation errors by rejected row count, and count the rows where each is the only error.

    Rows are pre-aggregated by error combination, so window size is bounded by the rules, not by data volume.
    """
    combined = union_all(
        df.selectExpr(f"'{name}' AS tabela", ERROR_COLUMN)
        for name, df in validated_tables.items()
    )
    table_window = Window.partitionBy("tabela")
    combination_counts = combined.groupBy("tabela", ERROR_COLUMN).agg(
        F.count("*").alias("rows"),
        F.sum(F.count("*")).over(table_window).alias("table_rows"),
    )
    rejected_count = F.sum("rows")
    return (
        combination_counts.withColumn(
            "fault", F.explode(F.split(ERROR_COLUMN, rf"\Q{ERROR_SEPARATOR}\E"))
        )
        .groupBy("tabela", "fault")
        .agg(
            rejected_count.alias("rejected_rows"),
            total("rows", F.col("fault") == F.col(ERROR_COLUMN)).alias(
                "only_fault_rows"
            ),
            ratio(100 * rejected_count, F.max("table_rows")).alias("share_pct"),
        )
        .withColumn(
            "fault_rank", F.rank().over(table_window.orderBy(F.desc("rejected_rows")))
        )
    )


def find_business_rule_violations(
    employees: DataFrame, absences: DataFrame, movements: DataFrame
) -> DataFrame:
    """Find rows that pass validation but violate a business rule, returning one row per violation."""
    active_without_shift = employees.filter("status = 'ativo' AND turno_id IS NULL")
    reviewed_absences = absences.filter("status_aprovacao IN ('aprovada', 'recusada')")
    approver_violations = lookup(
        reviewed_absences, employees, {"colaborador_id": "id"}, "gerente_id"
    ).filter("(aprovador_id = gerente_id) IS NOT TRUE")
    is_incomplete = " OR ".join(
        f"(tipo_movimentacao = '{movement_type}' AND {column} IS NULL)"
        for movement_type, required_columns in REQUIRED_COLUMNS_BY_MOVE_TYPE.items()
        for column in required_columns
    )
    approval_rule = (
        "if(aprovador_id IS NULL, 'decided_without_approver', 'approver_not_manager')"
    )
    return union_all(
        [
            active_without_shift.selectExpr(
                "'active_without_shift' AS rule_name", "id", "id AS colaborador_id"
            ),
            approver_violations.selectExpr(
                f"{approval_rule} AS rule_name", "id", "colaborador_id"
            ),
            movements.filter(is_incomplete).selectExpr(
                "'move_incomplete' AS rule_name", "id", "colaborador_id"
            ),
        ]
    )


def find_duplicate_identifiers(
    employees: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count duplicate values among cleaned, valid rows for each column that is unique in the source database."""
    identifiers = {
        "colaborador": (employees, ["cpf", "matricula", "email"]),
        "candidato": (candidates, ["email"]),
    }
    unpivoted = union_all(
        df.unpivot([], columns, "coluna", "value").withColumn("tabela", F.lit(table))
        for table, (df, columns) in identifiers.items()
    )
    is_duplicate = F.col("count") > 1
    return (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("tabela", "coluna", "value")
        .count()
        .groupBy("tabela", "coluna")
        .agg(
            F.sum("count").alias("people"),
            F.count_if(is_duplicate).alias("shared_values"),
            total("count", is_duplicate).alias("people_sharing"),
        )
    )
