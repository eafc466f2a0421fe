"""The six personnel fact tables, built from validated rows.

Validation guarantees referential integrity, and each surrogate key is derived from the id alone.
The facts therefore compute their keys directly and join only to look up additional columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import date_key, surrogate_key
from larder.functions.temporal import year_month
from larder.operators.calendar import explode_months
from larder.operators.joins import lookup


def _surrogate_keys(*dimensions: str, **roles: str) -> list[Column]:
    """Build ``<name>_sk`` keys from ``<name>_id`` columns; ``roles`` maps role names to role-playing dimensions."""
    dimension_by_role = {**{dimension: dimension for dimension in dimensions}, **roles}
    return [
        surrogate_key(dimension, f"{role}_id").alias(f"{role}_sk")
        for role, dimension in dimension_by_role.items()
    ]


def _date_keys(*columns: str) -> list[Column]:
    return [date_key(column).alias(f"{column}_sk") for column in columns]


def _flags(column: str, *codes: str) -> list[Column]:
    return [F.expr(f"int({column} = '{code}') AS flag_{code}") for code in codes]


def with_current_assignment(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the employee's current department and job ids to each event."""
    return lookup(
        events, employees, {"colaborador_id": "id"}, "departamento_id", "cargo_id"
    )


def staff_monthly(as_of: date, employees: DataFrame) -> DataFrame:
    """Return one row per employee and month, from the hire date to the termination date (``as_of`` if null)."""
    dimensions = ("colaborador", "cargo", "departamento", "turno")
    # Hash the surrogate keys once per employee, before exploding into monthly rows.
    keyed_df = employees.withColumnRenamed("id", "colaborador_id").select(
        "*", *_surrogate_keys(*dimensions)
    )
    monthly_df = keyed_df.withColumn(
        "month",
        explode_months("data_admissao", F.coalesce("data_desligamento", F.lit(as_of))),
    )
    return monthly_df.select(
        date_key("month").alias("data_sk"),
        year_month("month").alias("ano_mes"),
        *[f"{dimension}_sk" for dimension in dimensions],
        F.lit(1).alias("qtd_colaborador"),
        "salario_atual",
        F.expr("if(data_desligamento < last_day(month), 0, 1) AS flag_ativo"),
        F.expr("if(data_desligamento <= last_day(month), 1, 0) AS flag_desligado"),
    )


def absence(absences: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per absence, with employee dimension keys for the absent employee and the approver."""
    return with_current_assignment(absences, employees).select(
        F.col("id").alias("ausencia_id"),
        *_date_keys("data_inicio", "data_fim"),
        *_surrogate_keys("colaborador", aprovador="colaborador"),
        *_surrogate_keys("departamento", "cargo"),
        "tipo_ausencia",
        "status_aprovacao",
        F.lit(1).alias("qtd_ausencia"),
        "dias_ausencia",
        *_flags("status_aprovacao", "aprovada", "recusada", "pendente"),
    )


def move(moves: DataFrame) -> DataFrame:
    """Return one row per career move, with the previous and new job and department keys."""
    return moves.select(
        F.col("id").alias("movimentacao_id"),
        *_date_keys("data_movimentacao", "data_efetivacao"),
        *_surrogate_keys("colaborador", cargo_anterior="cargo", cargo_novo="cargo"),
        *_surrogate_keys(
            departamento_origem="departamento", departamento_destino="departamento"
        ),
        "tipo_movimentacao",
        F.lit(1).alias("qtd_movimentacao"),
        "salario_anterior",
        "salario_novo",
        "variacao_salarial",
    )


def attendance(attendances: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per training attendance. The expired flag depends on the expiry date, regardless of status."""
    return with_current_assignment(attendances, employees).select(
        F.col("id").alias("participacao_treinamento_id"),
        *_date_keys("data_realizacao", "data_validade"),
        *_surrogate_keys("colaborador", "treinamento", "departamento", "cargo"),
        F.col("status").alias("status_participacao"),
        F.lit(1).alias("qtd_participacao"),
        "nota",
        *_flags("status", "concluido"),
        F.expr("int(flag_treinamento_vencido) AS flag_vencido"),
        *_flags("status", "pendente"),
    )


def application(applications: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Return one row per job application, with the hiring department's key."""
    return lookup(applications, vacancies, {"vaga_id": "id"}, "departamento_id").select(
        F.col("id").alias("candidatura_id"),
        *_date_keys("data_candidatura"),
        *_surrogate_keys("vaga", "candidato", "departamento"),
        "origem_candidatura",
        "etapa_atual",
        "status_candidatura",
        F.lit(1).alias("qtd_candidatura"),
        "pretensao_salarial",
        *_flags(
            "status_candidatura",
            "em_analise",
            "aprovada",
            "recusada",
            "desistente",
            "contratada",
        ),
    )


def vacancy(vacancies: DataFrame) -> DataFrame:
    """Return one row per vacancy, with the number of days it has been open."""
    return vacancies.withColumnRenamed("id", "vaga_id").select(
        "vaga_id",
        *_date_keys("data_abertura", "data_fechamento"),
        *_surrogate_keys("vaga", "departamento", "turno"),
        F.col("status").alias("status_vaga"),
        "quantidade_vagas",
        "salario_ofertado",
        "dias_aberta",
        *_flags("status", "aberta", "encerrada", "cancelada"),
    )
