"""First-year attrition risk scoring for new hires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup
from larder.operators.scoring import train_and_score
from larder.session import materialize

FIRST_YEAR_DAYS = 365
# Salaries are normalized against this baseline, so the model treats a missing salary as typical.
_TYPICAL_SALARY = 2500


def score_attrition(
    employees: DataFrame, jobs: DataFrame, departments: DataFrame, hiring_year: int
) -> DataFrame:
    """Score attrition risk for employees hired in ``hiring_year``, using a model trained on earlier hires.

    Only job-related features are used: employment type, salary, job type, department type and shift.
    """
    employees_with_jobs = lookup(employees, jobs, {"cargo_id": "id"}, "tipo_cargo")
    features_df = lookup(
        employees_with_jobs, departments, {"departamento_id": "id"}, "tipo_departamento"
    ).selectExpr(
        "id AS colaborador_id",
        "year(data_admissao) AS hired",
        f"if(datediff(data_desligamento, data_admissao) <= {FIRST_YEAR_DAYS}, 1, 0) AS label",
        "tipo_vinculo",
        "tipo_cargo",
        "tipo_departamento",
        "string(turno_id) AS turno",
        f"log((salario_atual + 1D) / {_TYPICAL_SALARY}) AS relative_pay",
    )
    features = [
        "tipo_vinculo",
        "tipo_cargo",
        "tipo_departamento",
        "turno",
        "relative_pay",
    ]
    samples = materialize(features_df, "employee-cases")
    train_df = samples.filter(F.col("hired") < hiring_year)
    scoring_df = samples.filter(F.col("hired") == hiring_year)
    return train_and_score(train_df, scoring_df, features).select(
        "colaborador_id", "label", "score"
    )
