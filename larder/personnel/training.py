"""Mandatory training gaps for current employees."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every mandatory course applies to every employee, so the course IDs are inlined in the query as literals.
MAX_MANDATORY_COURSES = 10_000


def find_training_gaps(
    as_of: date, employees: DataFrame, courses: DataFrame, attendances: DataFrame
) -> DataFrame:
    """Return one row per current employee and mandatory course that was never completed or has expired."""
    mandatory_ids = [
        row.id
        for row in courses.filter("obrigatorio AND ativo")
        .select("id")
        .take(MAX_MANDATORY_COURSES + 1)
    ]
    if len(mandatory_ids) > MAX_MANDATORY_COURSES:
        raise ValueError(
            f"more than {MAX_MANDATORY_COURSES} courses are marked as mandatory for everyone"
        )
    as_of_col = F.lit(as_of)
    join_keys = ["colaborador_id", "treinamento_id"]
    status = F.col("status")

    current_employees = employees.filter(
        (F.col("data_admissao") <= as_of_col)
        & (F.coalesce("data_desligamento", as_of_col) >= as_of_col)
    )
    course_id = F.explode(F.lit(mandatory_ids).cast("array<bigint>")).alias(
        "treinamento_id"
    )
    required_training = current_employees.select(
        F.col("id").alias("colaborador_id"), course_id, "departamento_id"
    )

    is_completion = status.isin("concluido", "vencido") & (
        F.col("data_realizacao") <= as_of_col
    )
    is_valid = (status == "concluido") & (
        F.coalesce("data_validade", as_of_col) >= as_of_col
    )
    completions = (
        attendances.filter(is_completion & F.col("treinamento_id").isin(mandatory_ids))
        .groupBy(*join_keys)
        .agg(
            F.max("data_realizacao").alias("last_completed"),
            F.bool_or(is_valid).alias("is_valid"),
        )
    )
    gap_type = (
        F.when(F.isnull("last_completed"), "never_completed")
        .otherwise("expired")
        .alias("gap")
    )
    training_gaps = required_training.join(completions, join_keys, "left").filter(
        "is_valid IS NOT TRUE"
    )
    return training_gaps.select(
        *join_keys, "departamento_id", gap_type, "last_completed"
    )
