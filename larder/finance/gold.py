"""Build the finance star schema and income statement. Amounts stay decimal unless a contract requires double."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import rounded_ratio, total
from larder.functions.temporal import year_month
from larder.operators.calendar import calendar_attributes, generate_calendar_days
from larder.operators.grouping import first_per_key

# Income statement groups and the mapping from source document type to group.
REVENUE = "1_receita"
COST = "2_custo"
STAFF_EXPENSE = "3_despesa_pessoal"
OPERATING_EXPENSE = "4_despesa_operacional"
OTHER = "9_outros"
GROUP_BY_DOCUMENT_TYPE = {
    "conta_receber": REVENUE,
    "compra_insumo": COST,
    "compra_mercadoria": COST,
    "pagamento_funcionario": STAFF_EXPENSE,
    "gasto_empresa": OPERATING_EXPENSE,
    "conta_pagar": OPERATING_EXPENSE,
}

# Months with fewer revenue entries than this are considered incomplete.
FULL_MONTH_MIN_REVENUE_ENTRIES = 30


def category_dimension(categories: DataFrame) -> DataFrame:
    """Return one row per expense category, labelled as fixed, variable or unclassified."""
    renamed = categories.filter("id_categoria IS NOT NULL").selectExpr(
        "id_categoria", "nome AS nome_categoria", "tipo AS tipo_categoria", "descricao"
    )
    category_type = F.col("tipo_categoria")
    group = F.when(category_type == "fixa", "despesa_fixa").when(
        category_type == "variavel", "despesa_variavel"
    )
    deduplicated = first_per_key(
        renamed,
        ["id_categoria"],
        order=["nome_categoria", "tipo_categoria", "descricao"],
    )
    return deduplicated.withColumn("grupo_dre", group.otherwise("nao_classificada"))


def supplier_dimension(suppliers: DataFrame) -> DataFrame:
    """Deduplicate suppliers by id, keeping the alphabetically first name, and drop contact details."""
    renamed = suppliers.filter("id_fornecedor IS NOT NULL").selectExpr(
        "id_fornecedor",
        "nome_empresa",
        "cnpj",
        "tipo AS tipo_fornecedor",
        "cnpj_valido",
    )
    return first_per_key(
        renamed, ["id_fornecedor"], order=["nome_empresa", "cnpj", "tipo_fornecedor"]
    )


def calendar_dimension(entries: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last date in the cash ledger."""
    days = generate_calendar_days(
        entries, F.min("data_movimento"), F.max("data_movimento")
    )
    return days.withColumns(calendar_attributes("data", weekday_format="EEEE"))


def cash_movements(cash_flow: DataFrame) -> DataFrame:
    """Return entries that settle a document, with their income statement group and signed amount.

    Opening balances and adjustments reference no document and are excluded.
    """
    group_map = F.create_map(
        *[F.lit(part) for pair in GROUP_BY_DOCUMENT_TYPE.items() for part in pair]
    )
    return cash_flow.filter("tipo_referencia IS NOT NULL").select(
        "id_fluxo",
        F.col("data_movimento").alias("data"),
        year_month("data_movimento").alias("ano_mes"),
        "tipo_movimento",
        "tipo_referencia",
        "categoria",
        F.coalesce(F.try_element_at(group_map, "tipo_referencia"), F.lit(OTHER)).alias(
            "grupo_dre"
        ),
        "valor",
        F.expr("if(tipo_movimento = 'entrada', valor, -valor) AS valor_sinalizado"),
        "descricao",
        "criado_em",
    )


def cash_fact(cash_flow: DataFrame) -> DataFrame:
    """Return cash movements sorted by date, which enables file skipping for date range queries."""
    return cash_movements(cash_flow).drop("criado_em").orderBy("data", "id_fluxo")


def income_statement(movements: DataFrame) -> DataFrame:
    """Compute monthly revenue, expenses, net income and margin on a cash basis, exact to the cent."""
    amount = F.col("valor").cast("decimal(20,2)")
    group = F.col("grupo_dre")
    monthly_totals = (
        movements.filter("data IS NOT NULL")
        .groupBy("ano_mes")
        .agg(
            total(amount, group == REVENUE).alias("receita"),
            total(amount, group == COST).alias("custo"),
            total(amount, group == STAFF_EXPENSE).alias("despesa_pessoal"),
            total(amount, group == OPERATING_EXPENSE).alias("despesa_operacional"),
            F.count_if(group == REVENUE).alias("revenue_entries"),
        )
    )
    expenses = F.expr("custo + despesa_pessoal + despesa_operacional")
    net_income = F.col("receita") - expenses
    return monthly_totals.withColumns(
        {
            "total_despesas": expenses,
            "resultado_liquido": net_income,
            "margem_liquida_pct": rounded_ratio(100 * net_income, "receita", 2),
            "mes_completo": F.col("revenue_entries") >= FULL_MONTH_MIN_REVENUE_ENTRIES,
        }
    ).drop("revenue_entries")
