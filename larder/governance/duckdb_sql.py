"""DuckDB SQL equivalents of the raw export audits."""

from larder.functions.duckdb_sql import (
    ALL_DATE_PATTERNS,
    NULL_MARKERS_SQL,
    TIMESTAMP_PATTERNS,
    to_timestamp,
    parse_with_patterns,
    trim,
)


def _column_profile(table: str) -> str:
    return f"""
        SELECT '{table}' AS tabela, coluna, column_no,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type,
            (SELECT count(*) FROM {table}) AS registros,
            (SELECT count(*) FROM {table}) - count(cell) AS nulls,
            count(*) FILTER (lower({trim("cell")}) IN {NULL_MARKERS_SQL}) AS disguised_nulls
        FROM (SELECT column_name AS coluna, column_type, row_number() OVER ()::INT AS column_no FROM (DESCRIBE {table}))
        LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME coluna VALUE cell)
            USING (coluna)
        GROUP BY coluna, column_no, column_type"""


TABLE_PROFILE = " UNION ALL ".join(
    map(
        _column_profile,
        ["mkt_lead", "mkt_interacao", "fin_fluxo_caixa", "rh_colaborador"],
    )
)

_DATETIME_PATTERNS = {**ALL_DATE_PATTERNS, **TIMESTAMP_PATTERNS}
_FORMAT_NAME_CASES = " ".join(
    f"WHEN regexp_full_match(cell, '{regex}') THEN $${name}$$"
    for name, (regex, _) in _DATETIME_PATTERNS.items()
)

DATE_FORMAT_PROFILE = f"""
    SELECT coluna,
        CASE WHEN cell IS NULL OR cell = '' THEN 'missing' WHEN moment IS NULL THEN 'unreadable' {_FORMAT_NAME_CASES} END
            AS pattern_name,
        count(*) AS registros, min(moment) AS earliest, max(moment) AS latest
    FROM (
        SELECT coluna, {trim("raw")} AS cell, {parse_with_patterns("cell", _DATETIME_PATTERNS)} AS moment
        FROM (
            SELECT 'mkt_lead.data_entrada', data_entrada FROM mkt_lead
            UNION ALL SELECT 'rh_colaborador.data_admissao', data_admissao FROM rh_colaborador
            UNION ALL SELECT 'mkt_interacao.data_hora', data_hora FROM mkt_interacao) t(coluna, raw))
    GROUP BY ALL"""


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"""
        SELECT 'duplicate' AS kind, '{table}.{key}' AS name, (SELECT count(*) FROM {table}) AS checked_rows,
            count(*) AS bad_keys, coalesce(sum(copies), 0)::BIGINT AS bad_rows
        FROM (SELECT count(*) AS copies FROM {table} GROUP BY {key} HAVING copies > 1)"""


def _orphan_keys_sql(
    table: str, foreign_key: str, parent_table: str, parent_key: str
) -> str:
    return f"""
        SELECT 'orphan', '{table}.{foreign_key}', (SELECT count(*) FROM {table}), count(DISTINCT {foreign_key}), count({foreign_key})
        FROM {table} child WHERE NOT EXISTS (FROM {parent_table} parent WHERE parent.{parent_key} = child.{foreign_key})"""


RAW_KEY_AUDIT = " UNION ALL ".join(
    [
        _duplicate_keys_sql("mkt_interacao", "id_interacao"),
        _duplicate_keys_sql("rh_colaborador", "id"),
        _duplicate_keys_sql("rh_candidatura", "vaga_id,candidato_id"),
        _orphan_keys_sql("mkt_interacao", "id_lead", "mkt_lead", "id_lead"),
        _orphan_keys_sql("mkt_interacao", "id_campanha", "mkt_campanha", "id_campanha"),
        _orphan_keys_sql("mkt_lead", "id_cliente", "mkt_cliente", "id_cliente"),
        _orphan_keys_sql("rh_colaborador", "gerente_id", "rh_colaborador", "id"),
        _orphan_keys_sql("rh_candidatura", "vaga_id", "rh_vaga", "id"),
    ]
)

CASH_BOOK_CONTRACT_REPORT = """
    SELECT *, violations = 0 AS passed FROM (
        SELECT CASE WHEN declared IS NULL THEN 'extra_column' WHEN column_type IS NULL THEN 'missing_column'
            ELSE 'wrong_type' END, column_name, 1::BIGINT
        FROM (DESCRIBE fin_fluxo_caixa)
        FULL JOIN (VALUES ('id_fluxo', 'BIGINT'), ('data_movimento', 'DATE'), ('ano_mes', 'VARCHAR'),
            ('tipo_movimento', 'VARCHAR'), ('tipo_referencia', 'VARCHAR'), ('categoria', 'VARCHAR'),
            ('valor', 'DOUBLE'), ('descricao', 'VARCHAR')) t(column_name, declared) USING (column_name)
        WHERE declared IS DISTINCT FROM column_type
        UNION ALL SELECT 'null_key', 'id_fluxo', count(*) - count(id_fluxo) FROM fin_fluxo_caixa
        UNION ALL SELECT 'null_key', 'data_movimento', count(*) - count(data_movimento) FROM fin_fluxo_caixa
        UNION ALL SELECT 'negative', 'valor', count(*) FILTER (valor < 0) FROM fin_fluxo_caixa
        UNION ALL SELECT 'empty', '*', (count(*) = 0)::BIGINT FROM fin_fluxo_caixa
    ) t(check_name, coluna, violations)"""


def _service_level(
    product: str, table: str, column: str, event_time: str, max_age_hours: int
) -> str:
    return f"""
        SELECT '{product}' AS product, count(*) AS registros,
            100 * count({column}) / nullif(count(*), 0) AS completeness_pct,
            coalesce(completeness_pct = 100, false) AS complete,
            max({event_time}) FILTER ({event_time} <= TIMESTAMP '2026-01-01 06:00:00') AS latest,
            coalesce(latest + INTERVAL {max_age_hours} HOUR >= TIMESTAMP '2026-01-01 06:00:00', false) AS fresh
        FROM {table}"""


SERVICE_LEVEL_REPORT = " UNION ALL ".join(
    [
        _service_level("cash_ids", "fin_fluxo_caixa", "id_fluxo", "criado_em", 24),
        _service_level(
            "cash_dates", "fin_fluxo_caixa", "data_movimento", "criado_em", 24
        ),
        _service_level(
            "interactions", "mkt_interacao", "id_campanha", to_timestamp("data_hora"), 1
        ),
    ]
)
