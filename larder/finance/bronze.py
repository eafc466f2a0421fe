"""Parse raw CSV lines (``arquivo``, ``linha``, ``texto``) into string-typed bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.delimited import (
    sanitize_column_names,
    split_record,
    table_name_from_path,
)

# Fields of each source table, in file order. Header names vary between loads, but the order is stable.
CSV_FIELDS = {
    "categorias_despesa": ("id_categoria", "nome", "tipo", "descricao"),
    "fornecedores": (
        "id_fornecedor",
        "nome_empresa",
        "cnpj",
        "tipo",
        "telefone",
        "email",
    ),
    "funcionarios": (
        "id_funcionario",
        "nome",
        "cpf",
        "cargo",
        "salario_base",
        "data_admissao",
        "status",
    ),
    "compras_insumos": (
        "id_compra_insumo",
        "id_fornecedor",
        "data_compra",
        "descricao",
        "quantidade",
        "unidade_medida",
        "valor_unitario",
        "valor_total",
        "data_vencimento",
        "status_pagamento",
    ),
    "compras_mercadorias": (
        "id_compra_mercadoria",
        "id_fornecedor",
        "data_compra",
        "descricao",
        "quantidade",
        "valor_unitario",
        "valor_total",
        "data_vencimento",
        "status_pagamento",
    ),
    "gastos_empresa": (
        "id_gasto",
        "id_categoria",
        "descricao",
        "valor",
        "data_gasto",
        "tipo_pagamento",
        "comprovante",
        "observacoes",
    ),
    "pagamento_funcionarios": (
        "id_pagamento",
        "id_funcionario",
        "mes_referencia",
        "salario_bruto",
        "descontos",
        "bonus",
        "salario_liquido",
        "data_pagamento",
        "status",
    ),
    "contas_pagar": (
        "id_conta_pagar",
        "id_fornecedor",
        "descricao",
        "valor",
        "data_emissao",
        "data_vencimento",
        "data_pagamento",
        "status",
    ),
    "contas_receber": (
        "id_conta_receber",
        "descricao",
        "valor",
        "data_emissao",
        "data_vencimento",
        "data_recebimento",
        "status",
        "forma_pagamento",
    ),
}
TABLE_WITHOUT_HEADER = "contas_pagar"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line once into ``campos``, keeping the raw ``texto`` instead if it is ``malformed``.

    A line is malformed if it has invalid quoting, the wrong number of fields or an unknown table.
    ``known_table`` is null for unknown tables.
    """
    field_counts = F.create_map(
        *[
            F.lit(part)
            for table, fields in CSV_FIELDS.items()
            for part in (table, len(fields))
        ]
    )
    table, fields = F.col("tabela"), F.col("campos")
    well_formed = (F.size(fields) == F.try_element_at(field_counts, table)).eqNullSafe(
        True
    )
    return (
        lines.select(
            "arquivo", "linha", table_name_from_path("arquivo").alias("tabela"), "texto"
        )
        .filter((F.col("linha") != 1) | (table == TABLE_WITHOUT_HEADER))
        # The generator allows pushdown of table filters but blocks field filters, which would re-parse the line.
        .withColumn("campos", F.explode(F.array(split_record("texto"))))
        .select(
            "arquivo",
            "linha",
            "tabela",
            F.when(well_formed, fields).alias("campos"),
            F.when(~well_formed, F.col("texto")).alias("texto"),
            F.when(table.isin(*CSV_FIELDS), table).alias("known_table"),
            (~well_formed).alias("malformed"),
        )
    )


def csv_table(parsed: DataFrame, table: str) -> DataFrame:
    """Return a table's well-formed records with their source file and line number, without trimming or casting."""
    # The substring filter is pushed down to the scan, which skips blocks holding other tables' files.
    records = parsed.filter(
        F.col("arquivo").contains(table)
        & (F.col("known_table") == table)
        & ~F.col("malformed")
    )
    # Unlike [], get cannot fail if Spark evaluates a downstream field filter before the field count check.
    field_exprs = [
        f"get(campos, {position}) AS {name}"
        for position, name in enumerate(CSV_FIELDS[table])
    ]
    return records.selectExpr("arquivo", "linha", *field_exprs)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine."""
    return parsed.filter("malformed").select("arquivo", "linha", "tabela", "texto")


def extract_header_names(lines: DataFrame) -> DataFrame:
    """Return the raw and sanitized column names from each file's header."""
    headers = lines.filter(
        (F.col("linha") == 1)
        & ~F.col("arquivo").endswith(f"{TABLE_WITHOUT_HEADER}.csv")
    )
    raw_names = F.split("texto", ",")
    name_pairs = F.arrays_zip(
        raw_names.alias("raw_name"), sanitize_column_names(raw_names).alias("safe_name")
    )
    return headers.select("arquivo", F.posexplode(name_pairs)).selectExpr(
        "arquivo", "pos + 1 AS column_no", "col.*"
    )
