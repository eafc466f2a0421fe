"""Financial controlling reports built from the cleaned finance tables."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.finance.bronze import CSV_FIELDS
from larder.functions.identity import digits_only, format_tax_id
from larder.functions.numbers import parse_decimal, parse_id, ratio, total
from larder.functions.temporal import year_month
from larder.operators.calendar import Span, aggregate_monthly_totals
from larder.operators.cleaning import select_with_pushdown_barrier
from larder.operators.grouping import with_group_total
from larder.operators.joins import lookup, union_all
from larder.session import materialize


class DocumentType(NamedTuple):
    """A source table's reference type in the cash ledger, and its ID and amount columns."""

    name: str
    id_column: str
    amount_column: str


DOCUMENT_TYPES = {
    "contas_receber": DocumentType("conta_receber", "id_conta_receber", "valor"),
    "contas_pagar": DocumentType("conta_pagar", "id_conta_pagar", "valor"),
    "compras_insumos": DocumentType("compra_insumo", "id_compra_insumo", "valor_total"),
    "compras_mercadorias": DocumentType(
        "compra_mercadoria", "id_compra_mercadoria", "valor_total"
    ),
    "gastos_empresa": DocumentType("gasto_empresa", "id_gasto", "valor"),
    "pagamento_funcionarios": DocumentType(
        "pagamento_funcionario", "id_pagamento", "salario_liquido"
    ),
}

# Inclusive (min, max) days past due for each bucket; None means unbounded.
AGEING_BUCKETS = {
    "not_due": (None, 0),
    "1_30": (1, 30),
    "31_60": (31, 60),
    "61_90": (61, 90),
    "over_90": (91, None),
}

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size takes about 50 KB and has a rank error of about 0.1%.
_SKETCH_SIZE = 2048


def _extract_documents(parsed_lines: DataFrame) -> DataFrame:
    """Extract each document's type, ID and amount directly from the parsed lines of all tables."""

    def lookup_by_table(values: list) -> Column:
        return F.try_element_at(
            F.map_from_arrays(F.lit([*DOCUMENT_TYPES]), F.lit(values)), "tabela"
        )

    def get_field(names: list[str]) -> Column:
        return F.get(
            "campos",
            lookup_by_table(
                [
                    CSV_FIELDS[table].index(name)
                    for table, name in zip(DOCUMENT_TYPES, names)
                ]
            ),
        )

    type_names, id_columns, amount_columns = map(list, zip(*DOCUMENT_TYPES.values()))
    return select_with_pushdown_barrier(
        parsed_lines.filter(
            F.col("tabela").isin(*DOCUMENT_TYPES) & ~F.col("malformed")
        ),
        [
            lookup_by_table(type_names).alias("tipo_referencia"),
            parse_id(get_field(id_columns)).alias("id_referencia"),
            parse_decimal(get_field(amount_columns)).alias("document_amount"),
            F.lit(False).alias("is_payment"),
        ],
    )


def open_accounts_ageing(accounts: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the accounts open at each month end up to ``as_of``, by table and ageing bucket.

    An account stays in each bucket for one contiguous range of month ends, so it expands to at most five rows
    however long it is open. Cancelled accounts and settled accounts with no settlement date are excluded.
    """
    eligible_df = select_with_pushdown_barrier(
        accounts,
        ["tabela", "valor", "data_emissao", "data_vencimento", "data_baixa", "status"],
    )
    eligible_df = eligible_df.dropna(
        subset=["data_emissao", "data_vencimento", "valor"]
    ).filter(
        "(status = 'cancelado' OR status IN ('pago', 'recebido') AND data_baixa IS NULL) IS NOT TRUE"
    )

    def build_bucket_span(
        bucket: str, min_days: int | None, max_days: int | None
    ) -> Column:
        bucket_start, bucket_end = (
            F.date_add("data_vencimento", F.lit(days).cast("int"))
            for days in (min_days, max_days)
        )
        last_day = F.least(bucket_end, F.date_sub("data_baixa", 1), F.lit(as_of))
        last_month_end = F.date_sub(F.trunc(F.date_add(last_day, 1), "month"), 1)
        first_day = F.greatest("data_emissao", bucket_start)
        return F.struct(
            F.lit(bucket).alias("age_band"),
            first_day.alias("first_day"),
            last_month_end.alias("last_end"),
        )

    spans = F.inline(
        F.array(
            *[
                build_bucket_span(bucket, *bounds)
                for bucket, bounds in AGEING_BUCKETS.items()
            ]
        )
    )
    bucket_span = Span("first_day", "last_end", {"accounts": "1", "amount": "valor"})
    return aggregate_monthly_totals(
        eligible_df.select("tabela", "valor", spans),
        ["tabela", "age_band"],
        [bucket_span],
    ).selectExpr(
        "tabela",
        "last_day(date(ano_mes)) AS month_end",
        "age_band",
        "accounts",
        "amount::decimal(28,2) AS amount",
    )


def reconcile_payments(cash_flow: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Reconcile each source document against its payments in the cash ledger.

    Both sides are unioned and aggregated once, so documents with many payments do not cause skew.
    Resent documents need no deduplication because duplicates do not change the maximum amount.
    """
    documents_df = _extract_documents(parsed_lines)
    doc_types = DOCUMENT_TYPES.values()
    payments_df = cash_flow.filter(
        F.col("tipo_referencia").isin([doc_type.name for doc_type in doc_types])
    ).selectExpr(
        "tipo_referencia", "id_referencia", "valor AS paid_amount", "true AS is_payment"
    )
    payment_count = F.count_if("is_payment")
    status = (
        F.when(F.every("is_payment"), "no_document")
        .when(payment_count == 0, "no_payment")
        .when(F.max("document_amount") == F.sum("paid_amount"), "matched")
        .otherwise("differs")
    )
    return (
        union_all([documents_df, payments_df])
        .filter("id_referencia IS NOT NULL")
        .groupBy("tipo_referencia", "id_referencia")
        .agg(
            F.max("document_amount").alias("document_amount"),
            payment_count.alias("payments"),
            F.sum("paid_amount").alias("paid_amount"),
            status.alias("status"),
        )
    )


def daily_balance(cash_flow: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and balance over the ledger's date range, including days with no activity.

    The running balance is computed over daily totals, so the window sees 365 rows a year at any data volume.
    """
    is_inflow = F.col("tipo_movimento").eqNullSafe("entrada")
    daily_totals_df = (
        cash_flow.filter("data_movimento IS NOT NULL")
        .groupBy("data_movimento")
        .agg(
            F.count("*").alias("movements"),
            total("valor", is_inflow).alias("inflow"),
            total("valor", ~is_inflow).alias("outflow"),
        )
    )
    date_window = Window.orderBy("data_movimento")
    gap_end = F.coalesce(
        F.date_sub(F.lead("data_movimento").over(date_window), 1), "data_movimento"
    )
    all_dates_df = daily_totals_df.select(
        "*",
        F.sum(F.expr("inflow - outflow")).over(date_window).alias("balance"),
        gap_end.alias("until"),
    ).withColumn("data", F.explode(F.sequence("data_movimento", "until")))
    zero_filled_df = all_dates_df.withColumns(
        {
            name: F.expr(f"if(data = data_movimento, {name}, 0)")
            for name in ("movements", "inflow", "outflow")
        }
    )
    amount_exprs = {
        "inflow": "inflow",
        "outflow": "outflow",
        "saldo_anterior": "cast(balance AS decimal(36,2)) - inflow + outflow",
        "saldo_atual": "balance",
    }
    return zero_filled_df.selectExpr(
        "data",
        "movements",
        *[
            f"cast({expr} AS decimal(38,2)) AS {name}"
            for name, expr in amount_exprs.items()
        ],
    )


def supplier_spend(
    purchases: DataFrame, suppliers: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate purchases by month and supplier, with the overdue amount and share of monthly spend."""
    is_overdue = F.col("status_pagamento").isin("pendente", "atrasado") & (
        F.col("data_vencimento") < as_of
    )
    monthly_df = (
        purchases.dropna(subset=["data_compra", "id_fornecedor", "valor_total"])
        .groupBy(year_month("data_compra").alias("ano_mes"), "id_fornecedor")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("valor_total").alias("spend"),
            total("valor_total", is_overdue).alias("overdue"),
        )
    )
    with_totals_df = with_group_total(
        materialize(monthly_df, "supplier-spend"), ["ano_mes"], "spend", "month_spend"
    )
    return lookup(
        with_totals_df,
        suppliers,
        {"id_fornecedor": "id_fornecedor"},
        "nome_empresa",
        "tipo_fornecedor",
    ).select(
        "ano_mes",
        "id_fornecedor",
        "nome_empresa",
        "tipo_fornecedor",
        "purchases",
        "spend",
        "overdue",
        ratio(100 * F.col("spend"), "month_spend").alias("share_pct"),
    )


def movement_percentiles(movements: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of amounts by month and group using fixed-size KLL sketches.

    The sketches store integer cents, so every estimate is an amount present in the data.
    """
    sketches_df = (
        movements.dropna(subset=["data", "valor"])
        .groupBy("ano_mes", "grupo_dre")
        .agg(
            F.count("*").alias("movements"),
            F.min("valor").alias("min_valor"),
            F.kll_sketch_agg_bigint(
                F.expr("cast(valor * 100 AS bigint)"), _SKETCH_SIZE
            ).alias("cents"),
            F.max("valor").alias("max_valor"),
        )
    )
    estimates = [
        (F.kll_sketch_get_quantile_bigint("cents", F.lit(rank)) * F.expr("0.01"))
        .cast("decimal(18,2)")
        .alias(name)
        for name, rank in PERCENTILES.items()
    ]
    return sketches_df.select(
        "ano_mes", "grupo_dre", "movements", "min_valor", *estimates, "max_valor"
    )


def extract_tax_ids(records: DataFrame, table: str, column: str) -> DataFrame:
    """Extract each source record's tax ID in the standard CPF or CNPJ format."""
    return records.select(
        "arquivo",
        "linha",
        F.lit(table).alias("tabela"),
        F.length(digits_only(column)).alias("digit_count"),
        format_tax_id(column).alias("documento"),
    )
