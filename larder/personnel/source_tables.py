"""Definitions of the twelve personnel source tables: source export, column cleaners and validation rules.

These definitions drive cleaning, validation, the execution order of the daily run and the data
quality report. The allowed codes match the source system's enumerations, and the error messages
are shown to the personnel team in the quarantine tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.identity import CPF_DIGITS, digits_only
from larder.functions.numbers import parse_decimal, parse_whole_number
from larder.functions.temporal import ALL_DATE_FORMATS, parse_date, parse_time_of_day
from larder.functions.text import clean_code, clean_text, parse_flag, upper_letters
from larder.operators.cleaning import Cleaners
from larder.operators.validation import (
    Check,
    ForeignKey,
    Rule,
    Unique,
    if_present,
    implies,
    one_of,
    required,
)


@dataclass(frozen=True)
class SourceTable:
    """Definition of a source table.

    ``derived`` columns are SQL expressions over the cleaned columns, with ``{as_of}`` standing for the report date.
    """

    name: str
    export: str
    columns: Cleaners
    rules: Sequence[Rule]
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [rule for rule in self.rules if isinstance(rule, ForeignKey)]

    @property
    def parents(self) -> list[str]:
        """Names of the other tables referenced by foreign keys, which must be validated first."""
        return sorted({fk.parent for fk in self.foreign_keys} - {self.name})

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [rule.columns for rule in self.rules if isinstance(rule, Unique)]

    @property
    def required_columns(self) -> list[str]:
        return [
            rule.required_column
            for rule in self.rules
            if isinstance(rule, Check) and rule.required_column
        ]


def identifier(column: str) -> Column:
    """Parse a primary or foreign key (optional sign and digits) as a bigint; null if malformed or out of range."""
    return parse_whole_number(F.col(column).cast("string"), "bigint")


def _parse_source_date(column: str) -> Column:
    return parse_date(F.trim(column), ALL_DATE_FORMATS)


def _extract_digits(column: str) -> Column:
    return F.coalesce(digits_only(column), F.lit(""))


def _not_negative(error_message: str, column: str) -> Check:
    return if_present(error_message, column, f"{column} >= 0")


def _required_foreign_key(column: str, parent_table: str) -> tuple[Rule, Rule]:
    return required(f"{column} obrigatorio", column), ForeignKey(
        f"{column} nao encontrado", column, parent_table
    )


def _optional_foreign_key(column: str, parent_table: str) -> ForeignKey:
    return ForeignKey(f"{column} nao encontrado", column, parent_table, optional=True)


def _required_parsed_value(column: str) -> Check:
    return required(f"{column} obrigatoria ou invalida", column)


_parse_money = partial(parse_decimal, precision=10)
_parse_small_decimal = partial(parse_decimal, precision=5)

_PRIMARY_KEY_RULES = (required("id obrigatorio", "id"), Unique("id duplicado", ("id",)))
_EMPLOYMENT_TYPE_RULE = one_of(
    "tipo_vinculo invalido",
    "tipo_vinculo",
    ["clt", "temporario", "freelancer", "estagio", "pj"],
)

UNITS = SourceTable(
    "unidade_restaurante",
    export="rh_cadastro",
    columns={
        "id": identifier,
        "nome_unidade": clean_text,
        "tipo_unidade": clean_code,
        "cidade": clean_text,
        "estado": upper_letters,
        "status": clean_code,
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        required("nome_unidade obrigatorio", "nome_unidade"),
        one_of(
            "tipo_unidade invalido",
            "tipo_unidade",
            ["restaurante", "cozinha_central", "delivery", "administrativo"],
        ),
        required("cidade obrigatoria", "cidade"),
        required("estado deve ter 2 letras maiusculas", "estado", "length(estado) = 2"),
        one_of("status invalido", "status", ["ativa", "inativa", "em_reforma"]),
    ),
)

DEPARTMENTS = SourceTable(
    "departamento",
    export="rh_cadastro",
    columns={
        "id": identifier,
        "nome_departamento": clean_text,
        "tipo_departamento": clean_code,
        "ativo": parse_flag,
        "descricao": clean_text,
        "unidade_id": identifier,
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        required("nome_departamento obrigatorio", "nome_departamento"),
        required("ativo obrigatorio", "ativo"),
        one_of(
            "tipo_departamento invalido",
            "tipo_departamento",
            [
                "cozinha",
                "salao",
                "bar",
                "delivery",
                "limpeza",
                "estoque",
                "administrativo",
                "rh",
                "financeiro",
            ],
        ),
        *_required_foreign_key("unidade_id", UNITS.name),
    ),
)

JOBS = SourceTable(
    "cargo",
    export="rh_cadastro",
    columns={
        "id": identifier,
        "nome_cargo": clean_text,
        "nivel": clean_text,
        "tipo_cargo": clean_code,
        "ativo": parse_flag,
        "descricao": clean_text,
        "salario_base": _parse_money,
        "faixa_salarial_min": _parse_money,
        "faixa_salarial_max": _parse_money,
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        required("nome_cargo obrigatorio", "nome_cargo"),
        one_of(
            "tipo_cargo invalido",
            "tipo_cargo",
            ["operacional", "lideranca", "administrativo"],
        ),
        required("ativo obrigatorio", "ativo"),
        _not_negative("salario_base negativo", "salario_base"),
        _not_negative("faixa_salarial_min negativa", "faixa_salarial_min"),
        _not_negative("faixa_salarial_max negativa", "faixa_salarial_max"),
        Check(
            "faixa_salarial_min maior que faixa_salarial_max",
            "(faixa_salarial_min > faixa_salarial_max) IS NOT TRUE",
        ),
    ),
)

SHIFTS = SourceTable(
    "turno",
    export="rh_cadastro",
    columns={
        "id": identifier,
        "nome_turno": clean_text,
        "ativo": parse_flag,
        "hora_inicio": parse_time_of_day,
        "hora_fim": parse_time_of_day,
        "descricao": clean_text,
        "carga_horaria_semanal": _parse_small_decimal,
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        required("nome_turno obrigatorio", "nome_turno"),
        _required_parsed_value("hora_inicio"),
        _required_parsed_value("hora_fim"),
        required("ativo obrigatorio", "ativo"),
        if_present(
            "carga_horaria_semanal deve ser maior que zero",
            "carga_horaria_semanal",
            "carga_horaria_semanal > 0",
        ),
    ),
)

COURSES = SourceTable(
    "treinamento",
    export="rh_cadastro",
    columns={
        "id": identifier,
        "nome_treinamento": clean_text,
        "tipo_treinamento": clean_code,
        "obrigatorio": parse_flag,
        "validade_meses": parse_whole_number,
        "descricao": clean_text,
        "ativo": parse_flag,
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        required("nome_treinamento obrigatorio", "nome_treinamento"),
        one_of(
            "tipo_treinamento invalido",
            "tipo_treinamento",
            ["integracao", "seguranca", "atendimento", "boas_praticas", "operacional"],
        ),
        required("obrigatorio obrigatorio", "obrigatorio"),
        _not_negative("validade_meses negativo", "validade_meses"),
        required("ativo obrigatorio", "ativo"),
    ),
)

EMPLOYEES = SourceTable(
    "colaborador",
    export="rh_colaborador",
    columns={
        "id": identifier,
        "nome": clean_text,
        "telefone": _extract_digits,
        "data_admissao": _parse_source_date,
        "status": clean_code,
        "tipo_vinculo": clean_code,
        "email": clean_code,
        "cpf": _extract_digits,
        "matricula": clean_text,
        "data_nascimento": _parse_source_date,
        "salario_atual": _parse_money,
        "data_desligamento": _parse_source_date,
        "observacao": clean_text,
        "gerente_id": identifier,
        "cargo_id": identifier,
        "departamento_id": identifier,
        "turno_id": identifier,
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        required("nome obrigatorio", "nome"),
        _required_parsed_value("data_admissao"),
        one_of(
            "status invalido", "status", ["ativo", "afastado", "ferias", "desligado"]
        ),
        _EMPLOYMENT_TYPE_RULE,
        required("cpf obrigatorio", "cpf", "cpf <> ''"),
        Check("cpf deve ter 11 digitos", f"length(cpf) = {CPF_DIGITS}"),
        required("matricula obrigatoria", "matricula"),
        _not_negative("salario_atual negativo", "salario_atual"),
        if_present(
            "data_desligamento menor que data_admissao",
            "data_desligamento",
            "data_desligamento >= data_admissao",
        ),
        if_present(
            "gerente_id igual ao id do colaborador", "gerente_id", "gerente_id <> id"
        ),
        *_required_foreign_key("cargo_id", JOBS.name),
        *_required_foreign_key("departamento_id", DEPARTMENTS.name),
        _optional_foreign_key("turno_id", SHIFTS.name),
        _optional_foreign_key("gerente_id", "colaborador"),
    ),
)

ABSENCES = SourceTable(
    "ausencia",
    export="rh_evento",
    columns={
        "id": identifier,
        "colaborador_id": identifier,
        "aprovador_id": identifier,
        "tipo_ausencia": clean_code,
        "status_aprovacao": clean_code,
        "data_solicitacao": _parse_source_date,
        "data_aprovacao": _parse_source_date,
        "data_inicio": _parse_source_date,
        "data_fim": _parse_source_date,
        "motivo": clean_text,
        "observacao": clean_text,
    },
    derived={"dias_ausencia": "datediff(data_fim, data_inicio) + 1"},
    rules=(
        *_PRIMARY_KEY_RULES,
        one_of(
            "tipo_ausencia invalido",
            "tipo_ausencia",
            ["falta", "atestado", "ferias", "licenca", "afastamento", "atraso"],
        ),
        one_of(
            "status_aprovacao invalido",
            "status_aprovacao",
            ["pendente", "aprovada", "recusada"],
        ),
        _required_parsed_value("data_solicitacao"),
        _required_parsed_value("data_inicio"),
        _required_parsed_value("data_fim"),
        Check("data_fim menor que data_inicio", "data_fim >= data_inicio"),
        implies(
            "data_aprovacao obrigatoria quando status_aprovacao aprovada",
            "status_aprovacao = 'aprovada'",
            "data_aprovacao IS NOT NULL",
        ),
        *_required_foreign_key("colaborador_id", EMPLOYEES.name),
        _optional_foreign_key("aprovador_id", EMPLOYEES.name),
    ),
)

MOVES = SourceTable(
    "movimentacao_colaborador",
    export="rh_evento",
    columns={
        "id": identifier,
        "colaborador_id": identifier,
        "tipo_movimentacao": clean_code,
        "data_movimentacao": _parse_source_date,
        "data_efetivacao": _parse_source_date,
        "salario_anterior": _parse_money,
        "salario_novo": _parse_money,
        "cargo_anterior_id": identifier,
        "cargo_novo_id": identifier,
        "departamento_origem_id": identifier,
        "departamento_destino_id": identifier,
        "motivo": clean_text,
        "observacao": clean_text,
    },
    derived={"variacao_salarial": "salario_novo - salario_anterior"},
    rules=(
        *_PRIMARY_KEY_RULES,
        one_of(
            "tipo_movimentacao invalido",
            "tipo_movimentacao",
            [
                "admissao",
                "promocao",
                "transferencia",
                "alteracao_salarial",
                "desligamento",
                "afastamento",
                "retorno_afastamento",
            ],
        ),
        _required_parsed_value("data_movimentacao"),
        _not_negative("salario_anterior negativo", "salario_anterior"),
        _not_negative("salario_novo negativo", "salario_novo"),
        *_required_foreign_key("colaborador_id", EMPLOYEES.name),
        _optional_foreign_key("cargo_anterior_id", JOBS.name),
        _optional_foreign_key("cargo_novo_id", JOBS.name),
        _optional_foreign_key("departamento_origem_id", DEPARTMENTS.name),
        _optional_foreign_key("departamento_destino_id", DEPARTMENTS.name),
    ),
)

ATTENDANCE = SourceTable(
    "participacao_treinamento",
    export="rh_evento",
    columns={
        "id": identifier,
        "colaborador_id": identifier,
        "treinamento_id": identifier,
        "status": clean_code,
        "data_realizacao": _parse_source_date,
        "data_validade": _parse_source_date,
        "nota": _parse_small_decimal,
        "observacao": clean_text,
    },
    derived={"flag_treinamento_vencido": "(data_validade < {as_of}) IS TRUE"},
    rules=(
        *_PRIMARY_KEY_RULES,
        one_of(
            "status invalido",
            "status",
            ["pendente", "concluido", "vencido", "cancelado"],
        ),
        _required_parsed_value("data_realizacao"),
        if_present("nota fora de 0 a 100", "nota", "nota BETWEEN 0 AND 100"),
        *_required_foreign_key("colaborador_id", EMPLOYEES.name),
        *_required_foreign_key("treinamento_id", COURSES.name),
        Unique(
            "participacao duplicada por colaborador, treinamento e data",
            ("colaborador_id", "treinamento_id", "data_realizacao"),
        ),
    ),
)

VACANCIES = SourceTable(
    "recrutamento_vaga",
    export="rh_vaga",
    columns={
        "id": identifier,
        "titulo": clean_text,
        "descricao": clean_text,
        "requisitos": clean_text,
        "data_abertura": _parse_source_date,
        "data_fechamento": _parse_source_date,
        "status": clean_code,
        "quantidade_vagas": parse_whole_number,
        "tipo_vinculo": clean_code,
        "salario_ofertado": _parse_money,
        "departamento_id": identifier,
        "turno_id": identifier,
    },
    derived={
        "dias_aberta": "datediff(coalesce(data_fechamento, {as_of}), data_abertura) + 1"
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        required("titulo obrigatorio", "titulo"),
        _required_parsed_value("data_abertura"),
        if_present(
            "data_fechamento menor que data_abertura",
            "data_fechamento",
            "data_fechamento >= data_abertura",
        ),
        one_of(
            "status invalido", "status", ["aberta", "pausada", "encerrada", "cancelada"]
        ),
        required(
            "quantidade_vagas deve ser maior que zero",
            "quantidade_vagas",
            "quantidade_vagas > 0",
        ),
        _EMPLOYMENT_TYPE_RULE,
        _not_negative("salario_ofertado negativo", "salario_ofertado"),
        *_required_foreign_key("departamento_id", DEPARTMENTS.name),
        _optional_foreign_key("turno_id", SHIFTS.name),
    ),
)

CANDIDATES = SourceTable(
    "candidato",
    export="rh_candidatura",
    columns={
        "id": identifier,
        "nome": clean_text,
        "email": clean_code,
        "telefone": _extract_digits,
        "data_cadastro": _parse_source_date,
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        required("nome obrigatorio", "nome"),
        required("email obrigatorio", "email"),
        _required_parsed_value("data_cadastro"),
    ),
)

APPLICATIONS = SourceTable(
    "candidatura",
    export="rh_candidatura",
    columns={
        "id": identifier,
        "vaga_id": identifier,
        "candidato_id": identifier,
        "data_candidatura": _parse_source_date,
        "origem_candidatura": clean_code,
        "status_candidatura": clean_code,
        "etapa_atual": clean_code,
        "observacao": clean_text,
        "pretensao_salarial": _parse_money,
    },
    rules=(
        *_PRIMARY_KEY_RULES,
        _required_parsed_value("data_candidatura"),
        one_of(
            "origem_candidatura invalida",
            "origem_candidatura",
            ["site", "indicacao", "redes_sociais", "presencial", "agencia", "outro"],
        ),
        one_of(
            "status_candidatura invalido",
            "status_candidatura",
            ["em_analise", "aprovada", "recusada", "desistente", "contratada"],
        ),
        one_of(
            "etapa_atual invalida",
            "etapa_atual",
            ["triagem", "entrevista", "teste", "documentacao", "finalizada"],
        ),
        _not_negative("pretensao_salarial negativa", "pretensao_salarial"),
        *_required_foreign_key("vaga_id", VACANCIES.name),
        *_required_foreign_key("candidato_id", CANDIDATES.name),
        Unique(
            "candidatura duplicada por vaga e candidato", ("vaga_id", "candidato_id")
        ),
    ),
)

# Topological order: parent tables precede the tables that reference them.
SOURCE_TABLES = (
    UNITS,
    DEPARTMENTS,
    JOBS,
    SHIFTS,
    COURSES,
    EMPLOYEES,
    ABSENCES,
    MOVES,
    ATTENDANCE,
    VACANCIES,
    CANDIDATES,
    APPLICATIONS,
)
EXPORTS = tuple(dict.fromkeys(table.export for table in SOURCE_TABLES))
