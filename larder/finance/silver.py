"""Silver layer: type casting and normalisation for the ten finance tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.identity import (
    CNPJ_DIGITS,
    CPF_DIGITS,
    digits_only,
    has_digit_count,
    mask_middle,
)
from larder.functions.numbers import parse_decimal, parse_id, parse_integer
from larder.functions.temporal import parse_date
from larder.functions.text import SLUG_NULL_MARKERS, lower_trim, map_synonyms, slugify
from larder.operators.cleaning import AS_IS, Cleaners, clean


def _slug(column: str) -> Column:
    return slugify(column, (*SLUG_NULL_MARKERS, "null"))


def _is_not_null_literal(column: str) -> Column:
    return F.lower(column) != "null"


def _clean_records(records: DataFrame, cleaners: Cleaners) -> DataFrame:
    """Cast to string, convert empty strings to null, drop all-null and duplicate rows, then apply the cleaners."""
    strings_df = records.selectExpr(
        *[f"nullif(string({name}), '') AS {name}" for name in cleaners]
    )
    return clean(strings_df.dropna("all").distinct(), cleaners)


def cash_flow(entries: DataFrame) -> DataFrame:
    """Deduplicate cash ledger entries by ID and clean them. Accepts batch or streaming input."""
    return clean(
        entries.dropDuplicates(["id_fluxo"]),
        {
            "id_fluxo": AS_IS,
            "data_movimento": AS_IS,
            "tipo_movimento": _slug,
            "tipo_referencia": _slug,
            "categoria": _slug,
            "valor": AS_IS,
            "id_referencia": parse_id,
            "descricao": _slug,
            "criado_em": AS_IS,
        },
    )


def categories(records: DataFrame) -> DataFrame:
    """Clean expense category records."""
    return _clean_records(
        records,
        {"id_categoria": parse_id, "nome": AS_IS, "tipo": _slug, "descricao": AS_IS},
    )


def suppliers(records: DataFrame) -> DataFrame:
    """Clean supplier records and flag whether the company tax ID (CNPJ) has the expected digit count."""
    cleaned_df = _clean_records(
        records,
        {
            "id_fornecedor": parse_id,
            "nome_empresa": F.trim,
            "cnpj": digits_only,
            "tipo": _slug,
            "telefone": digits_only,
            "email": lower_trim,
        },
    )
    is_valid_cnpj = has_digit_count("cnpj", CNPJ_DIGITS).alias("cnpj_valido")
    return cleaned_df.select(
        "id_fornecedor",
        "nome_empresa",
        "cnpj",
        is_valid_cnpj,
        "tipo",
        "telefone",
        "email",
    )


def staff(records: DataFrame) -> DataFrame:
    """Clean employee records, replacing the personal tax ID (CPF) with a masked value and a validity flag."""
    cleaned_df = _clean_records(
        records,
        {
            "id_funcionario": parse_id,
            "nome": F.trim,
            "cpf": lambda column: F.nullif(digits_only(column), F.lit("")),
            "cargo": _slug,
            "salario_base": parse_decimal,
            "data_admissao": parse_date,
            "status": _slug,
        },
    )
    return cleaned_df.select(
        "id_funcionario",
        "nome",
        mask_middle("cpf", fill="*****").alias("cpf_mascarado"),
        has_digit_count("cpf", CPF_DIGITS).alias("cpf_valido"),
        "cargo",
        "salario_base",
        "data_admissao",
        "status",
    )


def purchases(records: DataFrame) -> DataFrame:
    """Clean ingredient or merchandise purchases; their schemas differ in the ID and unit of measure columns."""
    cleaners = {
        "id_compra_insumo": parse_id,
        "id_compra_mercadoria": parse_id,
        "id_fornecedor": parse_id,
        "data_compra": parse_date,
        "descricao": _slug,
        "quantidade": parse_integer,
        "unidade_medida": _slug,
        "valor_unitario": parse_decimal,
        "valor_total": parse_decimal,
        "data_vencimento": parse_date,
        "status_pagamento": _slug,
    }
    return _clean_records(
        records,
        {
            name: cleaner
            for name, cleaner in cleaners.items()
            if name in records.columns
        },
    )


def expenses(records: DataFrame) -> DataFrame:
    """Clean company expense records; a missing payment method defaults to ``nao_informado``."""
    return _clean_records(
        records,
        {
            "id_gasto": parse_id,
            "id_categoria": parse_id,
            "descricao": F.trim,
            "valor": parse_decimal,
            "data_gasto": parse_date,
            "tipo_pagamento": lambda column: F.when(
                _is_not_null_literal(column), _slug(column)
            ).otherwise("nao_informado"),
            "comprovante": AS_IS,
            "observacoes": lambda column: F.when(
                _is_not_null_literal(column), F.trim(column)
            ),
        },
    )


def payroll(records: DataFrame) -> DataFrame:
    """Clean payroll records and flag whether net pay equals gross pay minus deductions plus bonus."""
    cleaned_df = _clean_records(
        records,
        {
            "id_pagamento": parse_id,
            "id_funcionario": parse_id,
            "mes_referencia": parse_date,
            "salario_bruto": parse_decimal,
            "descontos": parse_decimal,
            "bonus": parse_decimal,
            "salario_liquido": parse_decimal,
            "data_pagamento": parse_date,
            "status": lambda column: map_synonyms(_slug(column), {"pagos": "pago"}),
        },
    )
    is_net_pay_consistent = F.expr(
        "salario_liquido = salario_bruto - descontos + bonus"
    )
    return cleaned_df.withColumn("salario_liquido_consistente", is_net_pay_consistent)


def payables(records: DataFrame) -> DataFrame:
    """Clean accounts payable records."""
    return _clean_records(
        records,
        {
            "id_conta_pagar": parse_id,
            "id_fornecedor": parse_id,
            "descricao": _slug,
            "valor": parse_decimal,
            "data_emissao": parse_date,
            "data_vencimento": parse_date,
            "data_pagamento": parse_date,
            "status": _slug,
        },
    )


def receivables(records: DataFrame) -> DataFrame:
    """Clean accounts receivable records."""
    return _clean_records(
        records,
        {
            "id_conta_receber": parse_id,
            "descricao": _slug,
            "valor": parse_decimal,
            "data_emissao": parse_date,
            "data_vencimento": parse_date,
            "data_recebimento": parse_date,
            "status": _slug,
            "forma_pagamento": _slug,
        },
    )
