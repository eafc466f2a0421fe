"""DuckDB SQL equivalents of the finance jobs, run against the raw exports."""

from functools import partial

from larder.functions import duckdb_sql as sql
from larder.functions.duckdb_sql import (
    to_date,
    digits,
    integer,
    money,
    month,
    rounded_ratio,
    trim,
)

_slug = partial(sql.slug, null_words="'n/a', 'na', '--', '???', 'null'")
_id = partial(integer, data_type="BIGINT")

_FIELD = '("([^"]|"")*"|[^",]*)'
_NET_INCOME_EXPR = "receita - custo - pessoal - operacional"


def income_statement_sql(movements: str) -> str:
    """Build the income statement query for a relation with the ``cash_movements`` schema."""
    return f"""
        SELECT ano_mes, receita::DOUBLE AS receita, custo::DOUBLE AS custo, pessoal::DOUBLE AS despesa_pessoal,
            operacional::DOUBLE AS despesa_operacional, (custo + pessoal + operacional)::DOUBLE AS total_despesas,
            ({_NET_INCOME_EXPR})::DOUBLE AS resultado_liquido,
            {rounded_ratio(f"100 * ({_NET_INCOME_EXPR})", "receita", 2)} AS margem_liquida_pct,
            (receipts >= 30)::VARCHAR AS mes_completo
        FROM (
            SELECT ano_mes, count(*) FILTER (grupo_dre = '1_receita') AS receipts,
                coalesce(sum(valor) FILTER (grupo_dre = '1_receita'), 0) AS receita,
                coalesce(sum(valor) FILTER (grupo_dre = '2_custo'), 0) AS custo,
                coalesce(sum(valor) FILTER (grupo_dre = '3_despesa_pessoal'), 0) AS pessoal,
                coalesce(sum(valor) FILTER (grupo_dre = '4_despesa_operacional'), 0) AS operacional
            FROM {movements} WHERE data IS NOT NULL GROUP BY ano_mes)"""


DEFINITIONS = {
    "csv_lines": rf"""
        SELECT arquivo, linha,
            regexp_replace(regexp_replace(split_part(arquivo, '/', -1), '^[0-9]+_', ''), '\.csv$', '') AS tabela,
            CASE WHEN regexp_full_match(texto || ',', '({_FIELD},)+') THEN [
                CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(texto || ',', '{_FIELD},', 1)] END AS fields
        FROM fin_csv""",
    "csv_records": """
        SELECT arquivo, linha, tabela, (len(fields) = width) IS NOT TRUE AS malformed,
            CASE WHEN len(fields) = width THEN fields END AS campos
        FROM csv_lines LEFT JOIN (VALUES ('categorias_despesa', 4), ('fornecedores', 6), ('funcionarios', 7),
            ('compras_insumos', 10), ('compras_mercadorias', 9), ('gastos_empresa', 8),
            ('pagamento_funcionarios', 9), ('contas_pagar', 8), ('contas_receber', 8)) t(tabela, width) USING (tabela)
        WHERE linha <> 1 OR tabela = 'contas_pagar'""",
    "distinct_records": """
        SELECT DISTINCT tabela, [nullif(field, '') FOR field IN campos] AS f
        FROM csv_records WHERE array_to_string(campos, '') <> ''""",
    "cash_flow": f"""
        SELECT id_fluxo, data_movimento, {_slug("tipo_movimento")} AS tipo_movimento,
            {_slug("tipo_referencia")} AS tipo_referencia, {_slug("categoria")} AS categoria, valor,
            {_id("id_referencia")} AS id_referencia, {_slug("descricao")} AS descricao, criado_em
        FROM (SELECT DISTINCT * FROM fin_fluxo_caixa)""",
    "clean_suppliers": f"""
        SELECT {_id("f[1]")} AS id_fornecedor, {trim("f[2]")} AS nome_empresa, {digits("f[3]")} AS cnpj,
            coalesce(length(cnpj) = 14, false) AS cnpj_valido, {_slug("f[4]")} AS tipo,
            {digits("f[5]")} AS telefone, lower({trim("f[6]")}) AS email
        FROM distinct_records WHERE tabela = 'fornecedores'""",
    "clean_purchases": f"""
        SELECT tabela, {_id("f[1]")} AS id_compra, {_id("f[2]")} AS id_fornecedor, {to_date("f[3]")} AS data_compra,
            {_slug("f[4]")} AS descricao, {integer("f[5]")} AS quantidade,
            CASE WHEN tabela = 'compras_insumos' THEN {_slug("f[6]")} END AS unidade_medida,
            {money("f[-4]")} AS valor_unitario, {money("f[-3]")} AS valor_total,
            {to_date("f[-2]")} AS data_vencimento, {_slug("f[-1]")} AS status_pagamento
        FROM distinct_records WHERE tabela IN ('compras_insumos', 'compras_mercadorias')""",
    "clean_expenses": f"""
        SELECT {_id("f[1]")} AS id_gasto, {_id("f[2]")} AS id_categoria, {trim("f[3]")} AS descricao,
            {money("f[4]")} AS valor, {to_date("f[5]")} AS data_gasto,
            CASE WHEN f[6] IS NULL OR upper(f[6]) = 'NULL' THEN 'nao_informado' ELSE {_slug("f[6]")} END
                AS tipo_pagamento,
            f[7] AS comprovante, CASE WHEN upper(f[8]) <> 'NULL' THEN {trim("f[8]")} END AS observacoes
        FROM distinct_records WHERE tabela = 'gastos_empresa'""",
    "clean_payroll": f"""
        SELECT {_id("f[1]")} AS id_pagamento, {_id("f[2]")} AS id_funcionario, {to_date("f[3]")} AS mes_referencia,
            {money("f[4]")} AS salario_bruto, {money("f[5]")} AS descontos, {money("f[6]")} AS bonus,
            {money("f[7]")} AS salario_liquido, {to_date("f[8]")} AS data_pagamento,
            regexp_replace({_slug("f[9]")}, '^pagos$', 'pago') AS status,
            salario_liquido = salario_bruto::DECIMAL(30,2) - descontos + bonus AS salario_liquido_consistente
        FROM distinct_records WHERE tabela = 'pagamento_funcionarios'""",
    "clean_accounts": f"""
        SELECT tabela, {_id("f[1]")} AS id_conta, {_id("f[2]")} AS id_fornecedor, {_slug("f[3]")} AS descricao,
            {money("f[4]")} AS valor, {to_date("f[5]")} AS data_emissao, {to_date("f[6]")} AS data_vencimento,
            {to_date("f[7]")} AS data_baixa, {_slug("f[8]")} AS status, NULL::VARCHAR AS forma_pagamento
        FROM distinct_records WHERE tabela = 'contas_pagar'
        UNION ALL
        SELECT tabela, {_id("f[1]")}, NULL, {_slug("f[2]")}, {money("f[3]")}, {to_date("f[4]")}, {to_date("f[5]")},
            {to_date("f[6]")}, {_slug("f[7]")}, {_slug("f[8]")}
        FROM distinct_records WHERE tabela = 'contas_receber'""",
    "category_dimension": f"""
        SELECT {_id("f[1]")} AS id_categoria, f[2] AS nome_categoria, {_slug("f[3]")} AS tipo_categoria,
            f[4] AS descricao,
            CASE WHEN tipo_categoria IN ('fixa', 'variavel') THEN 'despesa_' || tipo_categoria
                ELSE 'nao_classificada' END AS grupo_dre
        FROM distinct_records WHERE tabela = 'categorias_despesa' AND id_categoria IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_categoria ORDER BY nome_categoria, tipo_categoria, descricao) = 1""",
    "supplier_dimension": """
        SELECT id_fornecedor, nome_empresa, cnpj, tipo AS tipo_fornecedor, cnpj_valido::VARCHAR AS cnpj_valido
        FROM clean_suppliers WHERE id_fornecedor IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_fornecedor ORDER BY nome_empresa, cnpj, tipo) = 1""",
    "book_days": """
        SELECT unnest(generate_series(min(data_movimento), max(data_movimento), INTERVAL 1 DAY))::DATE AS data
        FROM fin_fluxo_caixa""",
    "cash_movements": f"""
        SELECT id_fluxo, data_movimento AS data, {month("data_movimento")} AS ano_mes, tipo_movimento,
            tipo_referencia, categoria,
            CASE WHEN tipo_referencia = 'conta_receber' THEN '1_receita'
                WHEN tipo_referencia IN ('compra_insumo', 'compra_mercadoria') THEN '2_custo'
                WHEN tipo_referencia = 'pagamento_funcionario' THEN '3_despesa_pessoal'
                WHEN tipo_referencia IN ('gasto_empresa', 'conta_pagar') THEN '4_despesa_operacional'
                ELSE '9_outros' END AS grupo_dre,
            valor, CASE WHEN tipo_movimento = 'entrada' THEN valor ELSE -valor END AS valor_sinalizado,
            descricao, criado_em
        FROM cash_flow WHERE tipo_referencia IS NOT NULL""",
    "income_statement": income_statement_sql("cash_movements"),
}
_statement = partial(sql.statement, DEFINITIONS)

CSV_RECORDS = _statement("FROM csv_records")
CASH_FLOW = _statement("FROM cash_flow")
SUPPLIERS = _statement("FROM clean_suppliers")
PURCHASES = _statement("FROM clean_purchases")
EXPENSES = _statement("FROM clean_expenses")
PAYROLL = _statement("FROM clean_payroll")
ACCOUNTS = _statement("FROM clean_accounts")
CATEGORY_DIMENSION = _statement("FROM category_dimension")
SUPPLIER_DIMENSION = _statement("FROM supplier_dimension")
INCOME_STATEMENT = _statement("FROM income_statement")

STAFF = _statement(
    f"""
    SELECT {_id("f[1]")} AS id_funcionario, {trim("f[2]")} AS nome,
        CASE WHEN length(cpf) > 5 THEN cpf[1:3] || '*****' || cpf[-2:] WHEN cpf <> '' THEN '*****' END AS cpf_mascarado,
        coalesce(length(cpf) = 11, false) AS cpf_valido, {_slug("f[4]")} AS cargo, {money("f[5]")} AS salario_base,
        {to_date("f[6]")} AS data_admissao, {_slug("f[7]")} AS status
    FROM (SELECT f, {digits("f[3]")} AS cpf FROM distinct_records WHERE tabela = 'funcionarios')"""
)

CALENDAR_DIMENSION = _statement(f"""
    SELECT data, year(data)::INT AS ano, month(data)::INT AS mes, day(data)::INT AS dia, {month("data")} AS ano_mes,
        quarter(data)::INT AS trimestre, monthname(data) AS nome_mes, dayname(data) AS dia_semana
    FROM book_days""")

CASH_FACT = _statement("""
    SELECT * EXCLUDE (criado_em) REPLACE (valor::DOUBLE AS valor, valor_sinalizado::DOUBLE AS valor_sinalizado)
    FROM cash_movements""")

RECONCILIATION = _statement("""
    WITH documents AS (
        SELECT kind AS tipo_referencia, id AS id_referencia, max(amount) AS document_amount, count(*) AS issued
        FROM (
            SELECT replace(tabela, 'contas', 'conta'), id_conta, valor FROM clean_accounts
            UNION ALL SELECT replace(tabela, 'compras', 'compra')[:-2], id_compra, valor_total FROM clean_purchases
            UNION ALL SELECT 'gasto_empresa', id_gasto, valor FROM clean_expenses
            UNION ALL SELECT 'pagamento_funcionario', id_pagamento, salario_liquido FROM clean_payroll
        ) t(kind, id, amount) WHERE id IS NOT NULL GROUP BY ALL),
    paid AS (
        SELECT tipo_referencia, id_referencia, count(*) AS entries, sum(valor)::DECIMAL(28,2) AS paid_amount
        FROM cash_flow WHERE id_referencia IS NOT NULL AND tipo_referencia IN ('conta_receber', 'conta_pagar',
            'compra_insumo', 'compra_mercadoria', 'gasto_empresa', 'pagamento_funcionario') GROUP BY ALL)
    SELECT tipo_referencia, id_referencia, document_amount, coalesce(entries, 0) AS payments, paid_amount,
        CASE WHEN issued IS NULL THEN 'no_document' WHEN entries IS NULL THEN 'no_payment'
            WHEN document_amount = paid_amount THEN 'matched' ELSE 'differs' END AS status
    FROM documents FULL JOIN paid USING (tipo_referencia, id_referencia)""")

DAILY_BALANCE = _statement("""
    SELECT *, coalesce(sum(inflow - outflow) OVER (ORDER BY data ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 0)
            AS saldo_anterior,
        sum(inflow - outflow) OVER (ORDER BY data) AS saldo_atual
    FROM (
        SELECT data, count(id_fluxo) AS movements,
            coalesce(sum(valor) FILTER (tipo_movimento = 'entrada'), 0) AS inflow,
            coalesce(sum(valor) FILTER (tipo_movimento IS DISTINCT FROM 'entrada'), 0) AS outflow
        FROM book_days LEFT JOIN cash_flow ON data = data_movimento GROUP BY data)""")

SUPPLIER_SPEND = _statement(f"""
    SELECT ano_mes, id_fornecedor, nome_empresa, tipo_fornecedor, purchases, spend, overdue,
        100 * spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY ano_mes), 0)::DOUBLE AS share_pct
    FROM (
        SELECT {month("data_compra")} AS ano_mes, id_fornecedor, count(*) AS purchases,
            sum(valor_total)::DECIMAL(28,2) AS spend,
            coalesce(sum(valor_total) FILTER (status_pagamento IN ('pendente', 'atrasado')
                AND data_vencimento < DATE '2025-12-31'), 0)::DECIMAL(28,2) AS overdue
        FROM clean_purchases
        WHERE data_compra IS NOT NULL AND id_fornecedor IS NOT NULL AND valor_total IS NOT NULL GROUP BY ALL
    ) LEFT JOIN supplier_dimension USING (id_fornecedor)""")

FORMATTED_TAX_IDS = _statement(f"""
    SELECT arquivo, linha, tabela, length(n)::INT AS digit_count,
        CASE length(n) WHEN 11 THEN n[1:3] || '.' || n[4:6] || '.' || n[7:9] || '-' || n[10:11]
            WHEN 14 THEN n[1:2] || '.' || n[3:5] || '.' || n[6:8] || '/' || n[9:12] || '-' || n[13:14] END AS documento
    FROM (SELECT *, {digits("campos[3]")} AS n FROM csv_records)
    WHERE tabela IN ('fornecedores', 'funcionarios') AND NOT malformed""")

SAFE_HEADER_NAMES = """
    WITH RECURSIVE naming(arquivo, raw, given) AS (
        SELECT arquivo, string_split(texto, ','), []::VARCHAR[]
        FROM fin_csv WHERE linha = 1 AND NOT ends_with(arquivo, 'contas_pagar.csv')
        UNION ALL
        SELECT arquivo, raw, list_append(given, [
            name FOR name IN list_prepend(base, [base || '_' || n FOR n IN range(1, len(raw) + 1)])
            IF NOT list_contains(given, name)][1])
        FROM (
            SELECT *, regexp_replace(raw[len(given) + 1], '[^A-Za-z0-9_]', '_', 'g') AS plain,
                CASE WHEN regexp_matches(plain, '^[A-Za-z_]') THEN plain ELSE 'col_' || plain END AS base
            FROM naming WHERE len(given) < len(raw)))
    SELECT arquivo, len(given)::INT AS column_no, raw[len(given)] AS raw_name, given[-1] AS safe_name
    FROM naming WHERE len(given) > 0"""

DAILY_RUN_REPORT = _statement("""
    WITH delivered(tabela) AS (VALUES ('categorias_despesa'), ('fornecedores'), ('funcionarios'), ('compras_insumos'),
        ('compras_mercadorias'), ('gastos_empresa'), ('pagamento_funcionarios'), ('contas_pagar'), ('contas_receber')),
    fact AS (SELECT CASE WHEN bool_or(valor < 0) THEN 0 ELSE count(*) END AS size FROM cash_movements),
    products(tabela, size, otherwise) AS (
        SELECT 'dim_categoria', count(*), 'refused' FROM category_dimension
        UNION ALL SELECT 'dim_fornecedor', count(*), 'refused' FROM supplier_dimension
        UNION ALL SELECT 'dim_tempo', count(*), 'refused' FROM book_days
        UNION ALL SELECT 'fato_movimento_caixa', size, 'refused' FROM fact
        UNION ALL SELECT 'fato_dre_mensal', if(size = 0, 0, (SELECT count(*) FROM income_statement)),
            if(size = 0, 'skipped', 'refused') FROM fact)
    SELECT 'gold' AS camada, tabela, if(size > 0, 'ok', otherwise) AS status, size AS registros FROM products
    UNION ALL SELECT 'bronze', 'fluxo_caixa', 'ok', count(*) FROM fin_fluxo_caixa
    UNION ALL SELECT 'silver', 'fluxo_caixa', 'ok', count(*) FROM cash_flow
    UNION ALL SELECT 'bronze', tabela, 'ok', count(campos)
        FROM delivered LEFT JOIN csv_records USING (tabela) GROUP BY tabela
    UNION ALL SELECT 'silver', tabela, 'ok', count(f)
        FROM delivered LEFT JOIN distinct_records USING (tabela) GROUP BY tabela""")

OPEN_ACCOUNTS_AGEING = _statement("""
    SELECT tabela, month_end,
        CASE WHEN late <= 0 THEN 'not_due' WHEN late <= 30 THEN '1_30' WHEN late <= 60 THEN '31_60'
            WHEN late <= 90 THEN '61_90' ELSE 'over_90' END AS age_band,
        count(*) AS accounts, sum(valor)::DECIMAL(28,2) AS amount
    FROM (
        SELECT *, last_day(first_day) AS month_end, last_day(first_day) - data_vencimento AS late
        FROM (
            SELECT *, unnest(range(date_trunc('month', data_emissao), DATE '2026-01-01', INTERVAL 1 MONTH)) AS first_day
            FROM clean_accounts))
    WHERE valor IS NOT NULL AND late IS NOT NULL AND coalesce(status, '') <> 'cancelado'
        AND coalesce(data_baixa > month_end, coalesce(status, '') NOT IN ('pago', 'recebido'))
    GROUP BY ALL""")
