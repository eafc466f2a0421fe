"""DuckDB reference queries for the expected personnel job outputs as of 2025-12-31, computed from the raw exports."""

from functools import partial

from larder.functions import duckdb_sql as sql
from larder.functions.duckdb_sql import NULL_MARKERS_SQL, month, trim

_AS_OF = "DATE '2025-12-31'"


def _text(column: str) -> str:
    value = f"CASE WHEN lower({trim(column)}) NOT IN {NULL_MARKERS_SQL} THEN {trim(column)} END"
    return rf"regexp_replace({value}, '[\t\n\v\f\r ]+', ' ', 'g')"


def _parse_time_sql(column: str) -> str:
    timestamp_text = f"CASE WHEN contains({trim(column)}, ' ') THEN '' ELSE '2000-01-01 ' END || {trim(column)}"
    patterns = {
        "minutes": (r"\d{4}-\d\d-\d\d \d\d:\d\d", "%Y-%m-%d %H:%M"),
        "seconds": sql.TIMESTAMP_PATTERNS["yyyy-MM-dd HH:mm:ss"],
    }
    return f"strftime({sql.parse_with_patterns(timestamp_text, patterns)}, '%H:%M:%S')"


_CLEANERS = {
    "text": _text,
    "code": lambda column: f"lower({_text(column)})",
    "date": lambda column: sql.to_date(trim(column), sql.ALL_DATE_PATTERNS),
    "time": _parse_time_sql,
    "money": partial(sql.money, precision=10),
    "grade": partial(sql.money, precision=5),
    "whole": lambda column: f"TRY_CAST(nullif(regexp_extract({trim(column)}, '^[+-]?[0-9]+$'), '') AS INTEGER)",
    "digits": lambda column: f"coalesce({sql.digits(column)}, '')",
    "state": lambda column: f"upper(regexp_replace({_text(column)}, '[^a-zA-Z]', '', 'g'))",
    "flag": lambda column: f"""CASE WHEN lower({trim(column)}) IN ('true', 't', '1', 'sim', 's', 'yes', 'y') THEN true
        WHEN lower({trim(column)}) IN ('false', 'f', '0', 'nao', 'n', 'no') THEN false END""",
}


def _select_cleaned_sql(columns: str, source: str) -> str:
    """Build a SELECT from whitespace-separated ``name`` or ``name:cleaner`` column specs."""
    specs = (column.partition(":") for column in columns.split())
    select_exprs = [
        f"{_CLEANERS[cleaner](name)} AS {name}" if cleaner else name
        for name, _, cleaner in specs
    ]
    return f"SELECT {', '.join(select_exprs)} FROM {source}"


def _build_validation_ctes(
    name: str, cleaned_sql: str, checks: dict[str, str], derived: str = ""
) -> dict[str, str]:
    """Build the CTEs ``all_<name>`` (all rows with their validation errors) and ``ok_<name>`` (valid rows).

    ``checks`` maps each error message to its SQL failure condition.
    """
    all_checks = {
        "id obrigatorio": "id IS NULL",
        "id duplicado": "count(*) OVER (PARTITION BY id) > 1",
        **checks,
    }
    errors = ", ".join(
        f"CASE WHEN ({condition}) IS NOT FALSE THEN '{msg}' END"
        for msg, condition in all_checks.items()
    )
    return {
        f"all_{name}": f"SELECT *, {derived} nullif(concat_ws(' | ', {errors}), '') AS motivo_erro FROM ({cleaned_sql})",
        f"ok_{name}": f"FROM all_{name} WHERE motivo_erro IS NULL",
    }


def _not_in_sql(column: str, allowed_values: str) -> str:
    return f"{column} NOT IN {tuple(allowed_values.split())}"


def _required_fk_checks(column: str, parent: str) -> dict[str, str]:
    is_unmatched = f"{column} IS NULL OR {column} NOT IN (SELECT id FROM {parent})"
    return {
        f"{column} obrigatorio": f"{column} IS NULL",
        f"{column} nao encontrado": is_unmatched,
    }


def _optional_fk_checks(column: str, parent: str) -> dict[str, str]:
    is_unmatched = f"{column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
    return {f"{column} nao encontrado": is_unmatched}


def _surrogate_key_sql(prefix: str, column: str) -> str:
    return f"sha256('{prefix}||' || {column})"


def _date_key_sql(column: str) -> str:
    return f"strftime({column}, '%Y%m%d')::INT"


def _flags_sql(column: str, codes: str) -> str:
    return ", ".join(
        f"({column} = '{code}')::INT AS flag_{code}" for code in codes.split()
    )


_INVALID_EMPLOYMENT_TYPE = _not_in_sql(
    "tipo_vinculo", "clt temporario freelancer estagio pj"
)
_MASKED_EMAIL = """CASE WHEN contains(email, '@')
    THEN split_part(email, '@', 1)[:2] || '***@' || split_part(email, '@', 2) END AS email_mascarado"""

DEFINITIONS = {
    **_build_validation_ctes(
        "unidade_restaurante",
        _select_cleaned_sql(
            "id nome_unidade:text tipo_unidade:code cidade:text estado:state status:code",
            "rh_cadastro WHERE tabela = 'unidade_restaurante'",
        ),
        {
            "nome_unidade obrigatorio": "nome_unidade IS NULL",
            "tipo_unidade invalido": _not_in_sql(
                "tipo_unidade", "restaurante cozinha_central delivery administrativo"
            ),
            "cidade obrigatoria": "cidade IS NULL",
            "estado deve ter 2 letras maiusculas": "length(estado) <> 2",
            "status invalido": _not_in_sql("status", "ativa inativa em_reforma"),
        },
    ),
    **_build_validation_ctes(
        "departamento",
        _select_cleaned_sql(
            "id nome_departamento:text tipo_departamento:code ativo:flag unidade_id",
            "rh_cadastro WHERE tabela = 'departamento'",
        ),
        {
            "nome_departamento obrigatorio": "nome_departamento IS NULL",
            "ativo obrigatorio": "ativo IS NULL",
            "tipo_departamento invalido": _not_in_sql(
                "tipo_departamento",
                "cozinha salao bar delivery limpeza estoque administrativo rh financeiro",
            ),
            **_required_fk_checks("unidade_id", "ok_unidade_restaurante"),
        },
    ),
    **_build_validation_ctes(
        "cargo",
        _select_cleaned_sql(
            """id nome_cargo:text nivel:text tipo_cargo:code ativo:flag salario_base:money faixa_salarial_min:money
            faixa_salarial_max:money""",
            "rh_cadastro WHERE tabela = 'cargo'",
        ),
        {
            "nome_cargo obrigatorio": "nome_cargo IS NULL",
            "tipo_cargo invalido": _not_in_sql(
                "tipo_cargo", "operacional lideranca administrativo"
            ),
            "ativo obrigatorio": "ativo IS NULL",
            "salario_base negativo": "coalesce(salario_base < 0, false)",
            "faixa_salarial_min negativa": "coalesce(faixa_salarial_min < 0, false)",
            "faixa_salarial_max negativa": "coalesce(faixa_salarial_max < 0, false)",
            "faixa_salarial_min maior que faixa_salarial_max": "(faixa_salarial_min > faixa_salarial_max) IS TRUE",
        },
    ),
    **_build_validation_ctes(
        "turno",
        _select_cleaned_sql(
            "id nome_turno:text ativo:flag hora_inicio:time hora_fim:time carga_horaria_semanal:grade",
            "rh_cadastro WHERE tabela = 'turno'",
        ),
        {
            "nome_turno obrigatorio": "nome_turno IS NULL",
            "hora_inicio obrigatoria ou invalida": "hora_inicio IS NULL",
            "hora_fim obrigatoria ou invalida": "hora_fim IS NULL",
            "ativo obrigatorio": "ativo IS NULL",
            "carga_horaria_semanal deve ser maior que zero": "coalesce(carga_horaria_semanal <= 0, false)",
        },
    ),
    **_build_validation_ctes(
        "treinamento",
        _select_cleaned_sql(
            "id nome_treinamento:text ativo:flag tipo_treinamento:code obrigatorio:flag validade_meses:whole",
            "rh_cadastro WHERE tabela = 'treinamento'",
        ),
        {
            "nome_treinamento obrigatorio": "nome_treinamento IS NULL",
            "tipo_treinamento invalido": _not_in_sql(
                "tipo_treinamento",
                "integracao seguranca atendimento boas_praticas operacional",
            ),
            "obrigatorio obrigatorio": "obrigatorio IS NULL",
            "validade_meses negativo": "coalesce(validade_meses < 0, false)",
            "ativo obrigatorio": "ativo IS NULL",
        },
    ),
    **_build_validation_ctes(
        "colaborador",
        _select_cleaned_sql(
            """id nome:text data_admissao:date status:code tipo_vinculo:code email:code cpf:digits matricula:text
            salario_atual:money data_desligamento:date gerente_id cargo_id departamento_id turno_id""",
            "rh_colaborador",
        ),
        {
            "nome obrigatorio": "nome IS NULL",
            "data_admissao obrigatoria ou invalida": "data_admissao IS NULL",
            "status invalido": _not_in_sql("status", "ativo afastado ferias desligado"),
            "tipo_vinculo invalido": _INVALID_EMPLOYMENT_TYPE,
            "cpf obrigatorio": "cpf = ''",
            "cpf deve ter 11 digitos": "length(cpf) <> 11",
            "matricula obrigatoria": "matricula IS NULL",
            "salario_atual negativo": "coalesce(salario_atual < 0, false)",
            "data_desligamento menor que data_admissao": (
                "data_desligamento IS NOT NULL AND data_desligamento < data_admissao"
            ),
            "gerente_id igual ao id do colaborador": "gerente_id IS NOT NULL AND gerente_id = id",
            **_required_fk_checks("cargo_id", "ok_cargo"),
            **_required_fk_checks("departamento_id", "ok_departamento"),
            **_optional_fk_checks("turno_id", "ok_turno"),
            **_optional_fk_checks("gerente_id", "rh_colaborador"),
        },
    ),
    **_build_validation_ctes(
        "ausencia",
        _select_cleaned_sql(
            """id colaborador_id aprovador_id tipo_ausencia:code status_aprovacao:code data_solicitacao:date
            data_aprovacao:date data_inicio:date data_fim:date""",
            "rh_evento WHERE tabela = 'ausencia'",
        ),
        {
            "tipo_ausencia invalido": _not_in_sql(
                "tipo_ausencia", "falta atestado ferias licenca afastamento atraso"
            ),
            "status_aprovacao invalido": _not_in_sql(
                "status_aprovacao", "pendente aprovada recusada"
            ),
            "data_solicitacao obrigatoria ou invalida": "data_solicitacao IS NULL",
            "data_inicio obrigatoria ou invalida": "data_inicio IS NULL",
            "data_fim obrigatoria ou invalida": "data_fim IS NULL",
            "data_fim menor que data_inicio": "data_fim < data_inicio",
            "data_aprovacao obrigatoria quando status_aprovacao aprovada": (
                "data_aprovacao IS NULL AND coalesce(status_aprovacao, 'aprovada') = 'aprovada'"
            ),
            **_required_fk_checks("colaborador_id", "ok_colaborador"),
            **_optional_fk_checks("aprovador_id", "ok_colaborador"),
        },
        derived="(data_fim - data_inicio + 1)::INT AS dias_ausencia,",
    ),
    **_build_validation_ctes(
        "movimentacao_colaborador",
        _select_cleaned_sql(
            """id colaborador_id tipo_movimentacao:code data_movimentacao:date data_efetivacao:date
            salario_anterior:money salario_novo:money cargo_anterior_id cargo_novo_id departamento_origem_id
            departamento_destino_id""",
            "rh_evento WHERE tabela = 'movimentacao_colaborador'",
        ),
        {
            "tipo_movimentacao invalido": _not_in_sql(
                "tipo_movimentacao",
                "admissao promocao transferencia alteracao_salarial desligamento afastamento retorno_afastamento",
            ),
            "data_movimentacao obrigatoria ou invalida": "data_movimentacao IS NULL",
            "salario_anterior negativo": "coalesce(salario_anterior < 0, false)",
            "salario_novo negativo": "coalesce(salario_novo < 0, false)",
            **_required_fk_checks("colaborador_id", "ok_colaborador"),
            **_optional_fk_checks("cargo_anterior_id", "ok_cargo"),
            **_optional_fk_checks("cargo_novo_id", "ok_cargo"),
            **_optional_fk_checks("departamento_origem_id", "ok_departamento"),
            **_optional_fk_checks("departamento_destino_id", "ok_departamento"),
        },
        derived="(salario_novo - salario_anterior)::DECIMAL(11,2) AS variacao_salarial,",
    ),
    **_build_validation_ctes(
        "participacao_treinamento",
        _select_cleaned_sql(
            "id colaborador_id treinamento_id status:code data_realizacao:date data_validade:date nota:grade",
            "rh_evento WHERE tabela = 'participacao_treinamento'",
        ),
        {
            "status invalido": _not_in_sql(
                "status", "pendente concluido vencido cancelado"
            ),
            "data_realizacao obrigatoria ou invalida": "data_realizacao IS NULL",
            "nota fora de 0 a 100": "coalesce(nota < 0 OR nota > 100, false)",
            **_required_fk_checks("colaborador_id", "ok_colaborador"),
            **_required_fk_checks("treinamento_id", "ok_treinamento"),
            "participacao duplicada por colaborador, treinamento e data": (
                "count(*) OVER (PARTITION BY colaborador_id, treinamento_id, data_realizacao) > 1"
            ),
        },
        derived=f"coalesce(data_validade < {_AS_OF}, false) AS flag_treinamento_vencido,",
    ),
    **_build_validation_ctes(
        "recrutamento_vaga",
        _select_cleaned_sql(
            """id titulo:text data_abertura:date data_fechamento:date status:code quantidade_vagas:whole
            tipo_vinculo:code salario_ofertado:money departamento_id turno_id""",
            "rh_vaga",
        ),
        {
            "titulo obrigatorio": "titulo IS NULL",
            "data_abertura obrigatoria ou invalida": "data_abertura IS NULL",
            "data_fechamento menor que data_abertura": (
                "data_fechamento IS NOT NULL AND data_fechamento < data_abertura"
            ),
            "status invalido": _not_in_sql(
                "status", "aberta pausada encerrada cancelada"
            ),
            "quantidade_vagas deve ser maior que zero": "quantidade_vagas <= 0",
            "tipo_vinculo invalido": _INVALID_EMPLOYMENT_TYPE,
            "salario_ofertado negativo": "coalesce(salario_ofertado < 0, false)",
            **_required_fk_checks("departamento_id", "ok_departamento"),
            **_optional_fk_checks("turno_id", "ok_turno"),
        },
        derived=f"(coalesce(data_fechamento, {_AS_OF}) - data_abertura + 1)::INT AS dias_aberta,",
    ),
    **_build_validation_ctes(
        "candidato",
        _select_cleaned_sql(
            "id nome:text email:code telefone:digits data_cadastro:date",
            """(SELECT candidato_id AS id, unnest(candidato)
            FROM (SELECT DISTINCT candidato_id, candidato FROM rh_candidatura WHERE candidato IS NOT NULL))""",
        ),
        {
            "nome obrigatorio": "nome IS NULL",
            "email obrigatorio": "email IS NULL",
            "data_cadastro obrigatoria ou invalida": "data_cadastro IS NULL",
        },
    ),
    **_build_validation_ctes(
        "candidatura",
        _select_cleaned_sql(
            """id vaga_id candidato_id data_candidatura:date origem_candidatura:code status_candidatura:code
            etapa_atual:code pretensao_salarial:money""",
            "rh_candidatura",
        ),
        {
            "data_candidatura obrigatoria ou invalida": "data_candidatura IS NULL",
            "origem_candidatura invalida": _not_in_sql(
                "origem_candidatura",
                "site indicacao redes_sociais presencial agencia outro",
            ),
            "status_candidatura invalido": _not_in_sql(
                "status_candidatura",
                "em_analise aprovada recusada desistente contratada",
            ),
            "etapa_atual invalida": _not_in_sql(
                "etapa_atual", "triagem entrevista teste documentacao finalizada"
            ),
            "pretensao_salarial negativa": "coalesce(pretensao_salarial < 0, false)",
            **_required_fk_checks("vaga_id", "ok_recrutamento_vaga"),
            **_required_fk_checks("candidato_id", "ok_candidato"),
            "candidatura duplicada por vaga e candidato": "count(*) OVER (PARTITION BY vaga_id, candidato_id) > 1",
        },
    ),
    "dim_data": f"""
        SELECT {_date_key_sql("data")} AS data_sk, data, day(data)::INT AS dia, month(data)::INT AS mes,
            monthname(data) AS nome_mes, quarter(data)::INT AS trimestre, year(data)::INT AS ano,
            {month("data")} AS ano_mes, strftime(data, '%a') AS dia_semana
        FROM (
            SELECT unnest(generate_series(make_date(year(min(d)), 1, 1), make_date(year(max(d)), 12, 31),
                INTERVAL 1 DAY))::DATE AS data
            FROM (
                SELECT {_AS_OF} AS d
                UNION ALL SELECT unnest([data_admissao, data_desligamento]) FROM ok_colaborador
                UNION ALL SELECT unnest([data_solicitacao, data_inicio, data_fim]) FROM ok_ausencia
                UNION ALL SELECT unnest([data_movimentacao, data_efetivacao]) FROM ok_movimentacao_colaborador
                UNION ALL SELECT unnest([data_realizacao, data_validade]) FROM ok_participacao_treinamento
                UNION ALL SELECT unnest([data_abertura, data_fechamento]) FROM ok_recrutamento_vaga
                UNION ALL SELECT data_cadastro FROM ok_candidato
                UNION ALL SELECT data_candidatura FROM ok_candidatura))""",
    "dim_departamento": f"""
        SELECT {_surrogate_key_sql("departamento", "d.id")} AS departamento_sk, d.id AS departamento_id, nome_departamento,
            tipo_departamento, ativo, unidade_id, nome_unidade, cidade, estado
        FROM ok_departamento d JOIN ok_unidade_restaurante u ON u.id = unidade_id""",
    "posted": """
        SELECT e.*, nome_unidade, nome_departamento, nome_cargo
        FROM ok_colaborador e JOIN dim_departamento USING (departamento_id) JOIN ok_cargo j ON j.id = cargo_id""",
    "staff_months": f"""
        SELECT *, {month("first_day")} AS ano_mes,
            coalesce(data_desligamento >= last_day(first_day), true)::INT AS flag_ativo,
            coalesce({month("data_desligamento")} = ano_mes, false)::INT AS flag_desligado
        FROM (
            SELECT *, unnest(generate_series(date_trunc('month', data_admissao),
                coalesce(data_desligamento, {_AS_OF}), INTERVAL 1 MONTH))::DATE AS first_day
            FROM posted)""",
    "monthly_headcount": """
        SELECT ano_mes, nome_unidade, nome_departamento, nome_cargo, status, count(*) AS headcount,
            sum(flag_ativo)::BIGINT AS active_headcount, sum(salario_atual)::DOUBLE AS salario_total,
            avg(salario_atual) AS salario_medio
        FROM staff_months GROUP BY ALL""",
    "monthly_cost": """
        SELECT ano_mes, nome_unidade, nome_departamento, nome_cargo, count(*) AS headcount,
            sum(salario_atual)::DOUBLE AS salario_total_estimado, avg(salario_atual) AS salario_medio
        FROM staff_months GROUP BY ALL""",
    "monthly_turnover": f"""
        SELECT ano_mes, nome_unidade, nome_departamento, coalesce(heads, 0) AS headcount_medio,
            coalesce(hired, 0) AS admissoes, coalesce(gone, 0) AS desligamentos, coalesce(gone, 0) / heads AS turnover
        FROM (SELECT ano_mes, nome_unidade, nome_departamento, count(*) AS heads FROM staff_months GROUP BY ALL)
        FULL JOIN (
            SELECT {month("data_admissao")} AS ano_mes, nome_unidade, nome_departamento, count(*) AS hired
            FROM posted GROUP BY ALL) USING (ano_mes, nome_unidade, nome_departamento)
        FULL JOIN (
            SELECT {month("data_desligamento")} AS ano_mes, nome_unidade, nome_departamento, count(*) AS gone
            FROM posted WHERE data_desligamento IS NOT NULL GROUP BY ALL)
            USING (ano_mes, nome_unidade, nome_departamento)""",
    "monthly_absence": f"""
        SELECT {month("data_inicio")} AS ano_mes, nome_unidade, nome_departamento, tipo_ausencia,
            count(*) AS qtd_ausencias, sum(a.dias_ausencia)::BIGINT AS dias_ausencia,
            avg(a.dias_ausencia) AS media_dias_por_ausencia
        FROM ok_ausencia a JOIN posted e ON e.id = colaborador_id GROUP BY ALL""",
    "compliance": """
        SELECT nome_unidade, nome_departamento, nome_cargo, nome_treinamento, a.status AS status_participacao,
            count(*) AS qtd_participacoes, count(*) FILTER (a.status = 'concluido') AS qtd_concluidos,
            count(*) FILTER (flag_treinamento_vencido) AS qtd_vencidos,
            count(*) FILTER (a.status = 'pendente') AS qtd_pendentes, avg(nota) AS nota_media
        FROM ok_participacao_treinamento a JOIN posted e ON e.id = colaborador_id
        JOIN ok_treinamento c ON c.id = treinamento_id GROUP BY ALL""",
    "recruitment": """
        SELECT vaga_id, titulo, nome_departamento, origem_candidatura, etapa_atual, status_candidatura,
            count(*) AS qtd_candidaturas, count(*) FILTER (status_candidatura = 'contratada') AS qtd_contratadas,
            qtd_contratadas / qtd_candidaturas AS taxa_contratacao
        FROM ok_candidatura JOIN ok_recrutamento_vaga v ON v.id = vaga_id JOIN dim_departamento USING (departamento_id)
        GROUP BY 1, 2, 3, 4, 5, 6""",
    "panel": f"""
        SELECT ano_mes, coalesce(COLUMNS('^(headcount|admissoes|desligamentos)$'), 0)::BIGINT,
            desligamentos / nullif(headcount, 0) AS turnover, coalesce(COLUMNS('^(qtd|dias)_'), 0)::BIGINT
        FROM (
            SELECT ano_mes, sum(headcount_medio) AS headcount, sum(admissoes) AS admissoes,
                sum(desligamentos) AS desligamentos
            FROM monthly_turnover GROUP BY ALL)
        FULL JOIN (
            SELECT ano_mes, sum(qtd_ausencias) AS qtd_ausencias, sum(dias_ausencia) AS dias_ausencia
            FROM monthly_absence GROUP BY ALL) USING (ano_mes)
        FULL JOIN (
            SELECT {month("data_realizacao")} AS ano_mes,
                count(*) FILTER (status = 'concluido') AS qtd_treinamentos_concluidos,
                count(*) FILTER (data_validade < {_AS_OF}) AS qtd_treinamentos_vencidos
            FROM ok_participacao_treinamento GROUP BY ALL) USING (ano_mes)
        FULL JOIN (
            SELECT {month("data_candidatura")} AS ano_mes, count(*) AS qtd_candidaturas,
                count(*) FILTER (status_candidatura = 'contratada') AS qtd_contratacoes
            FROM ok_candidatura GROUP BY ALL) USING (ano_mes)""",
}

# Source table -> (required columns other than id, foreign keys with their parent tables).
_QUALITY_CHECK_COLUMNS = {
    "unidade_restaurante": ("nome_unidade tipo_unidade cidade estado status", ""),
    "departamento": (
        "nome_departamento tipo_departamento ativo unidade_id",
        "unidade_id->unidade_restaurante",
    ),
    "cargo": ("nome_cargo tipo_cargo ativo", ""),
    "turno": ("nome_turno hora_inicio hora_fim ativo", ""),
    "treinamento": ("nome_treinamento tipo_treinamento obrigatorio ativo", ""),
    "colaborador": (
        "nome data_admissao status tipo_vinculo cpf matricula cargo_id departamento_id",
        "cargo_id->cargo departamento_id->departamento turno_id->turno gerente_id->colaborador",
    ),
    "ausencia": (
        "colaborador_id tipo_ausencia status_aprovacao data_solicitacao data_inicio data_fim",
        "colaborador_id->colaborador aprovador_id->colaborador",
    ),
    "movimentacao_colaborador": (
        "colaborador_id tipo_movimentacao data_movimentacao",
        """colaborador_id->colaborador cargo_anterior_id->cargo cargo_novo_id->cargo
        departamento_origem_id->departamento departamento_destino_id->departamento""",
    ),
    "participacao_treinamento": (
        "colaborador_id treinamento_id status data_realizacao",
        "colaborador_id->colaborador treinamento_id->treinamento",
    ),
    "recrutamento_vaga": (
        "titulo data_abertura status quantidade_vagas tipo_vinculo departamento_id",
        "departamento_id->departamento turno_id->turno",
    ),
    "candidato": ("nome email data_cadastro", ""),
    "candidatura": (
        "data_candidatura origem_candidatura status_candidatura etapa_atual vaga_id candidato_id",
        "vaga_id->recrutamento_vaga candidato_id->candidato",
    ),
}
_EXTRA_UNIQUE_KEYS = {
    "participacao_treinamento": ["colaborador_id,treinamento_id,data_realizacao"],
    "candidatura": ["vaga_id,candidato_id"],
}


def _quality_checks_sql(table: str) -> str:
    required_columns, foreign_keys = _QUALITY_CHECK_COLUMNS[table]
    checks = [
        ("contagem_registros", "bronze", f"all_{table}"),
        ("contagem_registros", "silver", f"ok_{table}"),
        (
            "contagem_registros",
            "quarantine",
            f"all_{table} WHERE motivo_erro IS NOT NULL",
        ),
    ]
    for key in ["id", *_EXTRA_UNIQUE_KEYS.get(table, [])]:
        checks.append(
            (
                "duplicados",
                key,
                f"(SELECT 1 FROM ok_{table} GROUP BY {key} HAVING count(*) > 1)",
            )
        )
    for foreign_key in foreign_keys.split():
        column, parent = foreign_key.split("->")
        orphans = f"ok_{table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM ok_{parent})"
        checks.append(("fk_invalidas", foreign_key, orphans))
    for column in ["id", *required_columns.split()]:
        checks.append(
            ("nulos_obrigatorios", column, f"ok_{table} WHERE {column} IS NULL")
        )
    reasons_query = f"""
        SELECT 'motivos_quarentena' AS tipo_checagem, '{table}' AS tabela, motivo_erro AS regra, count(*) AS quantidade
        FROM all_{table} WHERE motivo_erro IS NOT NULL GROUP BY motivo_erro"""
    count_queries = [
        f"SELECT '{kind}', '{table}', '{rule}', count(*) FROM {source}"
        for kind, rule, source in checks
    ]
    return " UNION ALL ".join([reasons_query, *count_queries])


DEFINITIONS["quality_findings"] = " UNION ALL ".join(
    map(_quality_checks_sql, _QUALITY_CHECK_COLUMNS)
)
_statement = partial(sql.statement, DEFINITIONS)

_EXPORTED_VALUES = {
    **dict.fromkeys(["rh_cadastro", "rh_colaborador", "rh_evento", "rh_vaga"], "*"),
    "rh_candidatura": "* EXCLUDE (candidato), unnest(candidato)",
}
ROW_HASHES = " UNION ALL ".join(
    f"""SELECT '{export}' AS source, id,
        sha256(concat_ws('||', UNPACK(coalesce(COLUMNS(*)::VARCHAR, '')))) AS hash_linha
    FROM (SELECT {projection} FROM {export})"""
    for export, projection in _EXPORTED_VALUES.items()
)

CLEANED_VALUES = _select_cleaned_sql(
    """id nome:text matricula:text observacao:text status:code email:code data_admissao:date data_nascimento:date
    salario_atual:money cpf:digits telefone:digits""",
    "rh_colaborador",
)
FLAGS_AND_TIMES = _select_cleaned_sql(
    "tabela id ativo:flag obrigatorio:flag hora_inicio:time hora_fim:time",
    "rh_cadastro",
)

SITES = _statement("""
    SELECT 'unidade_restaurante' AS tabela, id, nome_unidade AS nome, tipo_unidade AS tipo, cidade, estado, status,
        NULL::BOOLEAN AS ativo, NULL::BIGINT AS unidade_id, motivo_erro
    FROM all_unidade_restaurante
    UNION ALL
    SELECT 'departamento', id, nome_departamento, tipo_departamento, NULL, NULL, NULL, ativo, unidade_id, motivo_erro
    FROM all_departamento""")
SHIFTS_AND_COURSES = _statement(
    """
    SELECT * EXCLUDE (motivo_erro), motivo_erro FROM (
        SELECT 'turno' AS tabela, * RENAME (nome_turno AS nome) FROM all_turno
        UNION ALL BY NAME SELECT 'treinamento' AS tabela, * RENAME (nome_treinamento AS nome) FROM all_treinamento)"""
)
JOBS = _statement("FROM all_cargo")
EMPLOYEES = _statement("FROM all_colaborador")
ABSENCES = _statement("FROM all_ausencia")
MOVES = _statement("""
    SELECT id, colaborador_id, tipo_movimentacao, COLUMNS('^(data|salario)_'), variacao_salarial,
        COLUMNS('^(cargo|departamento)_'), motivo_erro
    FROM all_movimentacao_colaborador""")
ATTENDANCE = _statement("FROM all_participacao_treinamento")
VACANCIES = _statement("FROM all_recrutamento_vaga")
CANDIDATES = _statement("FROM all_candidato")
APPLICATIONS = _statement("FROM all_candidatura")

CALENDAR_DIMENSION = _statement("FROM dim_data")
DEPARTMENT_DIMENSION = _statement("FROM dim_departamento")
CATALOGUE_DIMENSIONS = _statement("""
    SELECT dimensao, id, sha256(dimensao || '||' || id) AS sk, nome, tipo FROM (
        SELECT 'unidade', id, nome_unidade, tipo_unidade FROM ok_unidade_restaurante
        UNION ALL SELECT 'cargo', id, nome_cargo, tipo_cargo FROM ok_cargo
        UNION ALL SELECT 'turno', id, nome_turno, NULL FROM ok_turno
        UNION ALL SELECT 'treinamento', id, nome_treinamento, tipo_treinamento FROM ok_treinamento
    ) t(dimensao, id, nome, tipo)""")
EMPLOYEE_DIMENSION = _statement(f"""
    SELECT {_surrogate_key_sql("colaborador", "id")} AS colaborador_sk, id AS colaborador_id, nome, matricula, status, tipo_vinculo,
        data_admissao, data_desligamento, cargo_id, nome_cargo, departamento_id, nome_departamento, turno_id,
        (SELECT nome_turno FROM ok_turno s WHERE s.id = e.turno_id) AS nome_turno, gerente_id,
        (SELECT m.nome FROM ok_colaborador m WHERE m.id = e.gerente_id) AS nome_gerente,
        cpf[:3] || '***' || cpf[-2:] AS cpf_mascarado, {_MASKED_EMAIL}
    FROM posted e""")
CANDIDATE_DIMENSION = _statement(f"""
    SELECT {_surrogate_key_sql("candidato", "id")} AS candidato_sk, id AS candidato_id, nome, {_MASKED_EMAIL},
        if(length(telefone) > 4, telefone[:2] || '***' || telefone[-2:], '***') AS telefone_mascarado, data_cadastro
    FROM ok_candidato""")
VACANCY_DIMENSION = _statement(f"""
    SELECT {_surrogate_key_sql("vaga", "v.id")} AS vaga_sk, v.id AS vaga_id, titulo, status, tipo_vinculo, departamento_id,
        nome_departamento, turno_id, nome_turno, quantidade_vagas, salario_ofertado::DOUBLE AS salario_ofertado
    FROM ok_recrutamento_vaga v JOIN dim_departamento USING (departamento_id)
    LEFT JOIN ok_turno s ON s.id = turno_id""")

_POST_KEYS = f"{_surrogate_key_sql('departamento', 'departamento_id')} AS departamento_sk, {_surrogate_key_sql('cargo', 'cargo_id')} AS cargo_sk"

STAFF_MONTHLY_FACT = _statement(f"""
    SELECT {_date_key_sql("first_day")} AS data_sk, ano_mes, {_surrogate_key_sql("colaborador", "id")} AS colaborador_sk,
        {_surrogate_key_sql("cargo", "cargo_id")} AS cargo_sk, {_surrogate_key_sql("departamento", "departamento_id")} AS departamento_sk,
        {_surrogate_key_sql("turno", "turno_id")} AS turno_sk, 1 AS qtd_colaborador, salario_atual::DOUBLE AS salario_atual,
        flag_ativo, flag_desligado
    FROM staff_months""")
ABSENCE_FACT = _statement(f"""
    SELECT a.id AS ausencia_id, {_date_key_sql("data_inicio")} AS data_inicio_sk, {_date_key_sql("data_fim")} AS data_fim_sk,
        {_surrogate_key_sql("colaborador", "colaborador_id")} AS colaborador_sk,
        {_surrogate_key_sql("colaborador", "aprovador_id")} AS aprovador_sk, {_POST_KEYS}, tipo_ausencia, status_aprovacao,
        1 AS qtd_ausencia, dias_ausencia, {_flags_sql("status_aprovacao", "aprovada recusada pendente")}
    FROM ok_ausencia a JOIN ok_colaborador e ON e.id = colaborador_id""")
MOVE_FACT = _statement(f"""
    SELECT id AS movimentacao_id, {_date_key_sql("data_movimentacao")} AS data_movimentacao_sk,
        {_date_key_sql("data_efetivacao")} AS data_efetivacao_sk, {_surrogate_key_sql("colaborador", "colaborador_id")} AS colaborador_sk,
        {_surrogate_key_sql("cargo", "cargo_anterior_id")} AS cargo_anterior_sk, {_surrogate_key_sql("cargo", "cargo_novo_id")} AS cargo_novo_sk,
        {_surrogate_key_sql("departamento", "departamento_origem_id")} AS departamento_origem_sk,
        {_surrogate_key_sql("departamento", "departamento_destino_id")} AS departamento_destino_sk, tipo_movimentacao,
        1 AS qtd_movimentacao, COLUMNS('salari')::DOUBLE
    FROM ok_movimentacao_colaborador""")
ATTENDANCE_FACT = _statement(
    f"""
    SELECT a.id AS participacao_treinamento_id, {_date_key_sql("data_realizacao")} AS data_realizacao_sk,
        {_date_key_sql("data_validade")} AS data_validade_sk, {_surrogate_key_sql("colaborador", "colaborador_id")} AS colaborador_sk,
        {_surrogate_key_sql("treinamento", "treinamento_id")} AS treinamento_sk, {_POST_KEYS}, a.status AS status_participacao,
        1 AS qtd_participacao, nota::DOUBLE AS nota, {_flags_sql("a.status", "concluido")},
        flag_treinamento_vencido::INT AS flag_vencido, {_flags_sql("a.status", "pendente")}
    FROM ok_participacao_treinamento a JOIN ok_colaborador e ON e.id = colaborador_id"""
)
APPLICATION_FACT = _statement(f"""
    SELECT a.id AS candidatura_id, {_date_key_sql("data_candidatura")} AS data_candidatura_sk,
        {_surrogate_key_sql("vaga", "vaga_id")} AS vaga_sk, {_surrogate_key_sql("candidato", "candidato_id")} AS candidato_sk,
        {_surrogate_key_sql("departamento", "departamento_id")} AS departamento_sk, origem_candidatura, etapa_atual,
        status_candidatura, 1 AS qtd_candidatura, pretensao_salarial::DOUBLE AS pretensao_salarial,
        {_flags_sql("status_candidatura", "em_analise aprovada recusada desistente contratada")}
    FROM ok_candidatura a JOIN ok_recrutamento_vaga v ON v.id = vaga_id""")
VACANCY_FACT = _statement(f"""
    SELECT id AS vaga_id, {_date_key_sql("data_abertura")} AS data_abertura_sk,
        {_date_key_sql("data_fechamento")} AS data_fechamento_sk, {_surrogate_key_sql("vaga", "id")} AS vaga_sk,
        {_surrogate_key_sql("departamento", "departamento_id")} AS departamento_sk, {_surrogate_key_sql("turno", "turno_id")} AS turno_sk,
        status AS status_vaga, quantidade_vagas, salario_ofertado::DOUBLE AS salario_ofertado, dias_aberta,
        {_flags_sql("status", "aberta encerrada cancelada")}
    FROM ok_recrutamento_vaga""")

MONTHLY_HEADCOUNT = _statement("FROM monthly_headcount")
MONTHLY_TURNOVER = _statement("FROM monthly_turnover")
MONTHLY_ABSENTEEISM = _statement("FROM monthly_absence")
MONTHLY_STAFF_COST = _statement("FROM monthly_cost")
TRAINING_COMPLIANCE = _statement("FROM compliance")
RECRUITMENT_FUNNEL = _statement("FROM recruitment")
EXECUTIVE_PANEL = _statement("FROM panel")
QUALITY_REPORT = _statement("FROM quality_findings")

QUARANTINE_REASONS = _statement("""
    SELECT tabela, fault, count(*) AS rejected_rows, count(*) FILTER (fault = motivo_erro) AS only_fault_rows,
        100 * count(*) / any_value(size) AS share_pct,
        rank() OVER (PARTITION BY tabela ORDER BY count(*) DESC)::INT AS fault_rank
    FROM (
        SELECT *, unnest(string_split(motivo_erro, ' | ')) AS fault
        FROM (SELECT *, count(*) OVER (PARTITION BY tabela) AS size FROM (
            SELECT 'colaborador' AS tabela, motivo_erro FROM all_colaborador
            UNION ALL SELECT 'ausencia', motivo_erro FROM all_ausencia
            UNION ALL SELECT 'movimentacao_colaborador', motivo_erro FROM all_movimentacao_colaborador
            UNION ALL SELECT 'participacao_treinamento', motivo_erro FROM all_participacao_treinamento)))
    GROUP BY tabela, fault""")

BUSINESS_RULE_VIOLATIONS = _statement(
    """
    SELECT 'active_without_shift' AS rule_name, id, id AS colaborador_id
    FROM ok_colaborador WHERE status = 'ativo' AND turno_id IS NULL
    UNION ALL SELECT 'decided_without_approver', id, colaborador_id
    FROM ok_ausencia WHERE status_aprovacao <> 'pendente' AND aprovador_id IS NULL
    UNION ALL SELECT 'approver_not_manager', a.id, colaborador_id
    FROM ok_ausencia a JOIN ok_colaborador e ON e.id = colaborador_id
    WHERE status_aprovacao <> 'pendente' AND aprovador_id IS NOT NULL AND aprovador_id IS DISTINCT FROM gerente_id
    UNION ALL SELECT 'move_incomplete', id, colaborador_id FROM ok_movimentacao_colaborador
    WHERE CASE tipo_movimentacao
        WHEN 'admissao' THEN cargo_novo_id IS NULL OR departamento_destino_id IS NULL
        WHEN 'promocao' THEN cargo_novo_id IS NULL OR cargo_anterior_id IS NULL
        WHEN 'transferencia' THEN departamento_origem_id IS NULL OR departamento_destino_id IS NULL
        WHEN 'desligamento' THEN cargo_anterior_id IS NULL OR departamento_origem_id IS NULL END"""
)

DUPLICATE_IDENTIFIERS = _statement("""
    SELECT tabela, coluna, count(*) AS people, count(DISTINCT held) FILTER (holders > 1) AS shared_values,
        count(*) FILTER (holders > 1) AS people_sharing
    FROM (SELECT *, count(*) OVER (PARTITION BY tabela, coluna, held) AS holders FROM (
        SELECT 'colaborador', 'cpf', id, cpf FROM ok_colaborador
        UNION ALL SELECT 'colaborador', 'matricula', id, matricula FROM ok_colaborador
        UNION ALL SELECT 'colaborador', 'email', id, email FROM ok_colaborador
        UNION ALL SELECT 'candidato', 'email', id, email FROM ok_candidato) t(tabela, coluna, id, held))
    WHERE held IS NOT NULL GROUP BY ALL""")

REPORTING_CHAIN = """
    WITH RECURSIVE people AS (
        SELECT id, gerente_id FROM rh_colaborador WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1),
    below(id, top_id, depth, chain) AS (
        SELECT id, id, 0, if(gerente_id IS NULL, 'complete', 'broken')
        FROM people WHERE gerente_id IS NULL OR gerente_id NOT IN (SELECT id FROM people)
        UNION ALL SELECT people.id, top_id, depth + 1, chain FROM below JOIN people ON gerente_id = below.id)
    SELECT id, top_id, depth, coalesce(chain, 'cycle') AS chain FROM people LEFT JOIN below USING (id)"""

TEAM_ROLLUP = _statement(
    """
    WITH RECURSIVE upward(member, boss, seen) AS (
        SELECT id, id, [id] FROM ok_colaborador
        UNION ALL
        SELECT member, above.id, list_append(seen, above.id)
        FROM upward JOIN ok_colaborador here ON here.id = boss JOIN ok_colaborador above ON above.id = here.gerente_id
        WHERE NOT list_contains(seen, above.id))
    SELECT boss AS gerente_id, count(*) FILTER (len(seen) = 2) AS direct_reports, count(*) AS team_size,
        (max(len(seen)) - 1)::INT AS levels, count(*) FILTER (status <> 'desligado') AS active_members,
        coalesce(sum(salario_atual) FILTER (status <> 'desligado'), 0)::DECIMAL(28,2) AS active_payroll
    FROM upward JOIN ok_colaborador ON id = member WHERE member <> boss GROUP BY boss"""
)

# Maps each gold table to a relation with the same row count.
_GOLD_ROW_COUNT_SOURCES = {
    "dim_data": "dim_data",
    "dim_unidade": "ok_unidade_restaurante",
    "dim_departamento": "ok_departamento",
    "dim_cargo": "ok_cargo",
    "dim_turno": "ok_turno",
    "dim_colaborador": "ok_colaborador",
    "dim_treinamento": "ok_treinamento",
    "dim_candidato": "ok_candidato",
    "dim_vaga": "ok_recrutamento_vaga",
    "fato_quadro_colaboradores_mensal": "staff_months",
    "fato_ausencia": "ok_ausencia",
    "fato_movimentacao_colaborador": "ok_movimentacao_colaborador",
    "fato_participacao_treinamento": "ok_participacao_treinamento",
    "fato_recrutamento_candidatura": "ok_candidatura",
    "fato_recrutamento_vaga": "ok_recrutamento_vaga WHERE (SELECT min(dias_aberta) FROM ok_recrutamento_vaga) >= 0",
    "gold_headcount_mensal": "monthly_headcount",
    "gold_turnover_mensal": "monthly_turnover",
    "gold_absenteismo_mensal": "monthly_absence",
    "gold_treinamentos_conformidade": "compliance",
    "gold_recrutamento_funil": "recruitment",
    "gold_custo_pessoal_estimado": "monthly_cost",
    "gold_painel_rh_executivo": "panel",
    "gold_qualidade_dados": "quality_findings",
}
DAILY_RUN_REPORT = _statement(
    """SELECT regra AS camada, tabela, quantidade AS registros
    FROM quality_findings WHERE tipo_checagem = 'contagem_registros'"""
    + "".join(
        f" UNION ALL SELECT 'gold', '{table}', count(*) FROM {source}"
        for table, source in _GOLD_ROW_COUNT_SOURCES.items()
    )
)

RECORD_ERRORS = _statement(
    " UNION ALL ".join(
        f"SELECT '{table}' AS tabela, id, motivo_erro FROM all_{table}"
        for table in _QUALITY_CHECK_COLUMNS
    )
)

TRAINING_GAPS = _statement(
    """
    SELECT e.id AS colaborador_id, c.id AS treinamento_id, e.departamento_id,
        if(count(a.id) > 0, 'expired', 'never_completed') AS gap, max(a.data_realizacao) AS last_completed
    FROM ok_colaborador e JOIN ok_treinamento c ON c.obrigatorio AND c.ativo
    LEFT JOIN ok_participacao_treinamento a ON a.colaborador_id = e.id AND a.treinamento_id = c.id
        AND a.status IN ('concluido', 'vencido') AND a.data_realizacao <= DATE '2025-12-31'
    WHERE e.data_admissao <= DATE '2025-12-31' AND coalesce(e.data_desligamento >= DATE '2025-12-31', true)
    GROUP BY 1, 2, 3
    HAVING count(*) FILTER (a.status = 'concluido' AND coalesce(a.data_validade >= DATE '2025-12-31', true)) = 0"""
)
