"""The nine personnel dimensions, built from valid rows. Tax IDs and contact details are always masked."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import ColumnOrName
from larder.functions.identity import mask_email, mask_middle
from larder.functions.keys import date_key, surrogate_key
from larder.operators.calendar import calendar_attributes, generate_calendar_days
from larder.operators.joins import lookup, union_all

# Date columns in each silver table that the date dimension must cover.
CALENDAR_DATE_COLUMNS = {
    "colaborador": ("data_admissao", "data_desligamento"),
    "ausencia": ("data_solicitacao", "data_inicio", "data_fim"),
    "movimentacao_colaborador": ("data_movimentacao", "data_efetivacao"),
    "participacao_treinamento": ("data_realizacao", "data_validade"),
    "recrutamento_vaga": ("data_abertura", "data_fechamento"),
    "candidato": ("data_cadastro",),
    "candidatura": ("data_candidatura",),
}


def _build_dimension(name: str, df: DataFrame, *attributes: ColumnOrName) -> DataFrame:
    return df.select(
        surrogate_key(name, "id").alias(f"{name}_sk"),
        F.col("id").alias(f"{name}_id"),
        *attributes,
    )


def calendar(as_of: date, *tables: DataFrame) -> DataFrame:
    """Build the daily date dimension for the full years spanning ``as_of`` and all dates in ``CALENDAR_DATE_COLUMNS``."""
    dates = union_all(
        df.select(F.explode(F.array(*columns)).alias("day"))
        for df, columns in zip(tables, CALENDAR_DATE_COLUMNS.values(), strict=True)
    )
    first_year = F.least(F.year(F.min("day")), F.lit(as_of.year))
    last_year = F.greatest(F.year(F.max("day")), F.lit(as_of.year))
    days = generate_calendar_days(
        dates,
        F.make_date(first_year, F.lit(1), F.lit(1)),
        F.make_date(last_year, F.lit(12), F.lit(31)),
    )
    enriched = days.withColumns(
        {"data_sk": date_key("data"), **calendar_attributes("data", weekday_format="E")}
    )
    return enriched.select(
        "data_sk",
        "data",
        "dia",
        "mes",
        "nome_mes",
        "trimestre",
        "ano",
        "ano_mes",
        "dia_semana",
    )


def unit(units: DataFrame) -> DataFrame:
    """Build the unit dimension, covering restaurants and other sites."""
    return _build_dimension(
        "unidade", units, "nome_unidade", "tipo_unidade", "cidade", "estado", "status"
    )


def department(departments: DataFrame, units: DataFrame) -> DataFrame:
    """Build the department dimension, including unit name and location."""
    unit_columns = ("nome_unidade", "cidade", "estado")
    enriched = lookup(departments, units, {"unidade_id": "id"}, *unit_columns)
    return _build_dimension(
        "departamento",
        enriched,
        "nome_departamento",
        "tipo_departamento",
        "ativo",
        "unidade_id",
        *unit_columns,
    )


def job(jobs: DataFrame) -> DataFrame:
    """Build the job dimension, including salary ranges."""
    salary_columns = ("salario_base", "faixa_salarial_min", "faixa_salarial_max")
    return _build_dimension(
        "cargo",
        jobs,
        "nome_cargo",
        "nivel",
        "tipo_cargo",
        "ativo",
        *salary_columns,
        "descricao",
    )


def shift(shifts: DataFrame) -> DataFrame:
    """Build the shift dimension, including working hours."""
    schedule_columns = ("hora_inicio", "hora_fim", "carga_horaria_semanal")
    return _build_dimension(
        "turno", shifts, "nome_turno", *schedule_columns, "ativo", "descricao"
    )


def course(courses: DataFrame) -> DataFrame:
    """Build the training course dimension."""
    attributes = (
        "nome_treinamento",
        "tipo_treinamento",
        "obrigatorio",
        "validade_meses",
        "ativo",
        "descricao",
    )
    return _build_dimension("treinamento", courses, *attributes)


def employee(
    employees: DataFrame, jobs: DataFrame, departments: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Build the employee dimension, including job, department, shift and manager names."""
    enriched = lookup(employees, employees, {"gerente_id": "id"}, nome_gerente="nome")
    enriched = lookup(enriched, jobs, {"cargo_id": "id"}, "nome_cargo")
    return _build_dimension(
        "colaborador",
        _with_department_and_shift(enriched, departments, shifts),
        "nome",
        "matricula",
        "status",
        "tipo_vinculo",
        "data_admissao",
        "data_desligamento",
        "cargo_id",
        "nome_cargo",
        "departamento_id",
        "nome_departamento",
        "turno_id",
        "nome_turno",
        "gerente_id",
        "nome_gerente",
        mask_middle("cpf").alias("cpf_mascarado"),
        mask_email("email").alias("email_mascarado"),
    )


def candidate(candidates: DataFrame) -> DataFrame:
    """Build the candidate dimension."""
    masked_email = mask_email("email").alias("email_mascarado")
    masked_phone = mask_middle("telefone", head=2).alias("telefone_mascarado")
    return _build_dimension(
        "candidato", candidates, "nome", masked_email, masked_phone, "data_cadastro"
    )


def vacancy(
    vacancies: DataFrame, departments: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Build the vacancy dimension, including department and shift names."""
    return _build_dimension(
        "vaga",
        _with_department_and_shift(vacancies, departments, shifts),
        "titulo",
        "status",
        "tipo_vinculo",
        "departamento_id",
        "nome_departamento",
        "turno_id",
        "nome_turno",
        "quantidade_vagas",
        "salario_ofertado",
    )


def _with_department_and_shift(
    df: DataFrame, departments: DataFrame, shifts: DataFrame
) -> DataFrame:
    enriched = lookup(df, departments, {"departamento_id": "id"}, "nome_departamento")
    return lookup(enriched, shifts, {"turno_id": "id"}, "nome_turno")
