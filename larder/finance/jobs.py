"""Finance job entry points.

Each job reads the raw exports in ``source_dir``. Jobs that write tables take the lake root as
``lake_dir``, which defaults to a new directory in shared scratch space.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import DEFAULT_AS_OF
from larder.finance import bronze, forecast, gold, reports, silver
from larder.governance.contracts import packaged_contracts
from larder.operators.joins import union_all
from larder.plans.domain import Plan
from larder.plans.steps import Bronze, Gold, Raw, Quarantine, Silver, PartitionedStep
from larder.sources.csv_files import read_lines
from larder.sources.jdbc import Database
from larder.sources.lake import Lake, read_export

_CLEANERS_BY_TABLE = {
    "categorias_despesa": silver.categories,
    "fornecedores": silver.suppliers,
    "funcionarios": silver.staff,
    "compras_insumos": silver.purchases,
    "compras_mercadorias": silver.purchases,
    "gastos_empresa": silver.expenses,
    "pagamento_funcionarios": silver.payroll,
    "contas_pagar": silver.payables,
    "contas_receber": silver.receivables,
    "fluxo_caixa": silver.cash_flow,
}
# Map equivalent columns in the payables and receivables tables to common names.
_ACCOUNT_COLUMN_RENAMES = {
    "contas_pagar": {"id_conta_pagar": "id_conta", "data_pagamento": "data_baixa"},
    "contas_receber": {
        "id_conta_receber": "id_conta",
        "data_recebimento": "data_baixa",
    },
}


def plan(
    spark: SparkSession,
    source_dir: str | None,
    lake_dir: str | None = None,
    csv_dir: str | None = None,
) -> Plan:
    """Build the plan for all finance tables, reading CSV lines from ``csv_dir`` if given, else from the export."""
    contracts = packaged_contracts(__package__)
    load_lines = (
        partial(read_lines, spark, csv_dir)
        if csv_dir
        else partial(read_export, spark, source_dir, "fin_csv")
    )
    source_file = F.col("arquivo")
    steps = [
        Raw("fin_csv", load_lines),
        PartitionedStep(
            "linhas",
            bronze.parsed_lines,
            "raw.fin_csv",
            parts=("known_table", "malformed"),
        ),
        Bronze(
            "fluxo_caixa",
            partial(read_export, spark, source_dir, "fin_fluxo_caixa"),
            source="fin_fluxo_caixa",
        ),
        *[
            Bronze(
                name,
                partial(bronze.csv_table, table=name),
                "work.linhas",
                source=source_file,
            )
            for name in bronze.CSV_FIELDS
        ],
        Quarantine(
            "linhas_malformadas",
            bronze.malformed_lines,
            "work.linhas",
            source=source_file,
        ),
        *[
            Silver(name, cleaner, f"bronze.{name}")
            for name, cleaner in _CLEANERS_BY_TABLE.items()
        ],
        Gold(
            contracts["dim_categoria"],
            gold.category_dimension,
            "silver.categorias_despesa",
        ),
        Gold(
            contracts["dim_fornecedor"], gold.supplier_dimension, "silver.fornecedores"
        ),
        Gold(contracts["dim_tempo"], gold.calendar_dimension, "bronze.fluxo_caixa"),
        Gold(
            contracts["fato_movimento_caixa"],
            gold.cash_fact,
            "silver.fluxo_caixa",
            cache=False,
        ),
        Gold(
            contracts["fato_dre_mensal"],
            gold.income_statement,
            "gold.fato_movimento_caixa",
        ),
    ]
    return Plan(Lake(spark, lake_dir), "fin", steps)


def daily_run(
    spark: SparkSession,
    source_dir: str | None = None,
    lake_dir: str | None = None,
    csv_dir: str | None = None,
    database: Database | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild all finance tables from the exports or the database, and report each table's status and row count.

    A table that fails or is rejected keeps its previous version and blocks only its downstream tables.
    """
    finance = plan(spark, source_dir, lake_dir, csv_dir)
    if database:
        finance.start_from_database(database, schema)
    ingestion_keys = [] if database else finance.keys("bronze", "quarantine")
    finance.run([*ingestion_keys, *finance.keys("silver", "gold")], keep_going=True)
    return finance.report().filter("camada <> 'quarantine'")


def csv_to_bronze(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest CSV files into string-typed bronze tables, quarantine malformed lines, and return each line's outcome."""
    keys = {table: f"bronze.{table}" for table in bronze.CSV_FIELDS}
    outputs = plan(spark, source_dir, lake_dir, csv_dir).run(
        [*keys.values(), "quarantine.linhas_malformadas"]
    )
    records = [
        outputs[keys[table]].rows.selectExpr(
            "arquivo",
            "linha",
            f"'{table}' AS tabela",
            "false AS malformed",
            f"array({', '.join(fields)}) AS campos",
        )
        for table, fields in bronze.CSV_FIELDS.items()
    ]
    quarantined = outputs["quarantine.linhas_malformadas"].rows
    return union_all(
        [
            *records,
            quarantined.selectExpr("arquivo", "linha", "tabela", "true AS malformed"),
        ]
    )


def safe_header_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each source file's header names alongside their sanitized, unique column names."""
    return bronze.extract_header_names(read_export(spark, source_dir, "fin_csv"))


def silver_cash_flow(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated cash ledger with normalized codes and a numeric document id."""
    return plan(spark, source_dir, lake_dir).produce("silver.fluxo_caixa")


def silver_suppliers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cleaned suppliers, flagging incomplete company tax ids (CNPJ)."""
    return plan(spark, source_dir, lake_dir).produce("silver.fornecedores")


def silver_staff(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cleaned staff records with masked tax ids (CPF)."""
    return plan(spark, source_dir, lake_dir).produce("silver.funcionarios")


def silver_payroll(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cleaned payroll records, flagging those with inconsistent net pay."""
    return plan(spark, source_dir, lake_dir).produce("silver.pagamento_funcionarios")


def silver_expenses(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cleaned company expenses."""
    return plan(spark, source_dir, lake_dir).produce("silver.gastos_empresa")


def silver_purchases(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cleaned ingredient and merchandise purchases, and return their union."""
    renames = {
        "compras_insumos": {"id_compra_insumo": "id_compra"},
        "compras_mercadorias": {"id_compra_mercadoria": "id_compra"},
    }
    return _write_and_union(plan(spark, source_dir, lake_dir), renames)


def silver_accounts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cleaned accounts payable and receivable, and return their union."""
    return _write_and_union(plan(spark, source_dir, lake_dir), _ACCOUNT_COLUMN_RENAMES)


def _write_and_union(finance: Plan, renames: Mapping[str, dict[str, str]]) -> DataFrame:
    outputs = finance.run([f"silver.{table}" for table in renames])
    return _union_tables(
        [outputs[f"silver.{table}"].rows for table in renames], renames
    )


def _union_tables(
    tables: Iterable[DataFrame], renames: Mapping[str, dict[str, str]]
) -> DataFrame:
    return union_all(
        df.withColumnsRenamed(column_renames).select(F.lit(table).alias("tabela"), "*")
        for df, (table, column_renames) in zip(tables, renames.items(), strict=True)
    )


def open_accounts_ageing(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report open payables and receivables at each month end, by ageing bucket."""
    tables = plan(spark, source_dir).view(
        *[f"silver.{table}" for table in _ACCOUNT_COLUMN_RENAMES]
    )
    return reports.open_accounts_ageing(
        _union_tables(tables, _ACCOUNT_COLUMN_RENAMES), as_of
    )


def category_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cleaned expense categories and publish them as a dimension."""
    outputs = plan(spark, source_dir, lake_dir).run(
        ["silver.categorias_despesa", "gold.dim_categoria"]
    )
    return outputs["gold.dim_categoria"].rows


def supplier_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the supplier dimension, one row per id."""
    return plan(spark, source_dir, lake_dir).produce("gold.dim_fornecedor")


def calendar_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the calendar dimension covering the cash ledger's date range."""
    return plan(spark, source_dir, lake_dir).produce("gold.dim_tempo")


def cash_fact(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the cash fact table with each movement's signed amount and income statement group."""
    return plan(spark, source_dir, lake_dir).produce("gold.fato_movimento_caixa")


def income_statement(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the monthly income statement on a cash basis."""
    return plan(spark, source_dir, lake_dir).produce("gold.fato_dre_mensal")


def cash_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unpaid documents, payments without a document, and amount mismatches."""
    return reports.reconcile_payments(
        *plan(spark, source_dir).view("silver.fluxo_caixa", "work.linhas")
    )


def daily_cash_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cash balance for each calendar day."""
    return reports.daily_balance(_load_cash_flow(spark, source_dir))


def supplier_spend(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report monthly spend and overdue amounts per supplier."""
    suppliers, *purchases = plan(spark, source_dir).view(
        "gold.dim_fornecedor", "silver.compras_insumos", "silver.compras_mercadorias"
    )
    return reports.supplier_spend(union_all(purchases), suppliers, as_of)


def formatted_tax_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert raw supplier and staff tax ids to the standard CNPJ and CPF formats."""
    suppliers, staff = plan(spark, source_dir).view(
        "bronze.fornecedores", "bronze.funcionarios"
    )
    supplier_tax_ids = reports.extract_tax_ids(suppliers, "fornecedores", "cnpj")
    return supplier_tax_ids.unionByName(
        reports.extract_tax_ids(staff, "funcionarios", "cpf")
    )


def cash_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate percentiles of movement amounts per month and income statement group."""
    return reports.movement_percentiles(
        gold.cash_movements(_load_cash_flow(spark, source_dir))
    )


def revenue_backtest(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    history_start: date = date(2023, 1, 1),
    days: int = 28,
) -> DataFrame:
    """Backtest the revenue forecast against actuals over a holdout period, by default the last four weeks."""
    movements = gold.cash_movements(_load_cash_flow(spark, source_dir))
    return forecast.forecast_revenue(
        movements, history_start, as_of - timedelta(days), days
    )


def _load_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.cash_flow(read_export(spark, source_dir, "fin_fluxo_caixa"))
