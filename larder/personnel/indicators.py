"""The seven personnel KPI tables.

They reconcile with the fact tables but are computed from valid silver rows, where joins use integer
ids instead of 64-character surrogate keys. Headcount and payroll are derived from hire and termination
dates, so the monthly employee snapshot fact, by far the largest table, is never read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import ratio
from larder.functions.temporal import year_month
from larder.operators.calendar import Span, aggregate_monthly_totals
from larder.operators.joins import drill_across, lookup
from larder.personnel.facts import with_current_assignment

SITE = ("nome_unidade", "nome_departamento")


def _with_site(df: DataFrame, departments: DataFrame, units: DataFrame) -> DataFrame:
    with_department = lookup(
        df, departments, {"departamento_id": "id"}, "nome_departamento", "unidade_id"
    )
    return lookup(with_department, units, {"unidade_id": "id"}, "nome_unidade")


def _with_site_and_job(
    df: DataFrame, departments: DataFrame, units: DataFrame, jobs: DataFrame
) -> DataFrame:
    return lookup(
        _with_site(df, departments, units), jobs, {"cargo_id": "id"}, "nome_cargo"
    )


def _month_of(date_column: str) -> Column:
    return year_month(date_column).alias("ano_mes")


def employment_span(as_of: date, **measures: str) -> Span:
    """Return the span from hire date to termination date, or to ``as_of`` for current employees."""
    return Span(
        "data_admissao",
        f"coalesce(data_desligamento, DATE '{as_of}')",
        {"headcount": "1", **measures},
    )


def _aggregate_headcount_and_payroll(
    as_of: date, employees: DataFrame, group_columns: Sequence[str], *extra_spans: Span
) -> DataFrame:
    payroll_span = employment_span(
        as_of, pay="salario_atual", salaries="int(salario_atual IS NOT NULL)"
    )
    totals = aggregate_monthly_totals(
        employees, group_columns, [payroll_span, *extra_spans]
    )
    salary_columns = {
        "salario_total": F.expr("if(salaries > 0, pay, NULL)"),
        "salario_medio": ratio("pay", "salaries"),
    }
    return totals.withColumns(salary_columns).drop("pay", "salaries")


def _aggregate_headcount_changes(
    as_of: date, employees: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    hires = Span("data_admissao", "data_admissao", {"admissoes": "1"})
    terminations = Span(
        "data_desligamento", "data_desligamento", {"desligamentos": "1"}
    )
    return aggregate_monthly_totals(
        employees, group_columns, [employment_span(as_of), hires, terminations]
    )


def headcount(
    as_of: date,
    employees: DataFrame,
    departments: DataFrame,
    units: DataFrame,
    jobs: DataFrame,
) -> DataFrame:
    """Aggregate headcount and payroll by month, unit, department, job and current status.

    ``active_headcount`` counts only those still employed on the last day of the month.
    """
    last_month_end = "date_sub(trunc(date_add(data_desligamento, 1), 'month'), 1)"
    active_span = Span(
        "data_admissao",
        f"coalesce({last_month_end}, DATE '{as_of}')",
        {"active_headcount": "1"},
    )
    enriched = _with_site_and_job(employees, departments, units, jobs)
    return _aggregate_headcount_and_payroll(
        as_of, enriched, [*SITE, "nome_cargo", "status"], active_span
    )


def staff_cost(
    as_of: date,
    employees: DataFrame,
    departments: DataFrame,
    units: DataFrame,
    jobs: DataFrame,
) -> DataFrame:
    """Estimate staff cost by month, unit, department and job using current salaries."""
    costs = _aggregate_headcount_and_payroll(
        as_of,
        _with_site_and_job(employees, departments, units, jobs),
        [*SITE, "nome_cargo"],
    )
    return costs.withColumnRenamed("salario_total", "salario_total_estimado")


def turnover(
    as_of: date, employees: DataFrame, departments: DataFrame, units: DataFrame
) -> DataFrame:
    """Compute hires, terminations and turnover rate by month, unit and department."""
    headcount_changes = _aggregate_headcount_changes(
        as_of, _with_site(employees, departments, units), SITE
    )
    with_turnover = headcount_changes.withColumn(
        "turnover", ratio("desligamentos", "headcount")
    )
    return with_turnover.withColumnRenamed("headcount", "headcount_medio")


def absenteeism(
    absences: DataFrame, employees: DataFrame, departments: DataFrame, units: DataFrame
) -> DataFrame:
    """Aggregate absences and days lost by month, unit, department and type. All days count toward the start month."""
    return (
        _with_site(with_current_assignment(absences, employees), departments, units)
        .groupBy(_month_of("data_inicio"), *SITE, "tipo_ausencia")
        .agg(
            F.count("*").alias("qtd_ausencias"),
            F.sum("dias_ausencia").alias("dias_ausencia"),
            F.avg("dias_ausencia").alias("media_dias_por_ausencia"),
        )
    )


def training_compliance(
    attendances: DataFrame,
    courses: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    units: DataFrame,
    jobs: DataFrame,
) -> DataFrame:
    """Count completed, expired and pending training by unit, department, job, course and status."""
    enriched = _with_site_and_job(
        with_current_assignment(attendances, employees), departments, units, jobs
    )
    status = F.col("status")
    return (
        lookup(enriched, courses, {"treinamento_id": "id"}, "nome_treinamento")
        .groupBy(
            *SITE, "nome_cargo", "nome_treinamento", status.alias("status_participacao")
        )
        .agg(
            F.count("*").alias("qtd_participacoes"),
            F.count_if(status == "concluido").alias("qtd_concluidos"),
            F.count_if("flag_treinamento_vencido").alias("qtd_vencidos"),
            F.count_if(status == "pendente").alias("qtd_pendentes"),
            ratio(F.sum("nota"), F.count("nota")).alias("nota_media"),
        )
    )


def recruitment_funnel(
    applications: DataFrame, vacancies: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count applications and hires by vacancy, source, stage and status."""
    funnel_columns = ("origem_candidatura", "etapa_atual", "status_candidatura")
    counts = applications.groupBy("vaga_id", *funnel_columns).agg(
        F.count("*").alias("qtd_candidaturas"),
        F.count_if(F.col("status_candidatura") == "contratada").alias(
            "qtd_contratadas"
        ),
    )
    with_vacancy = lookup(
        counts, vacancies, {"vaga_id": "id"}, "titulo", "departamento_id"
    )
    return lookup(
        with_vacancy, departments, {"departamento_id": "id"}, "nome_departamento"
    ).select(
        "vaga_id",
        "titulo",
        "nome_departamento",
        *funnel_columns,
        "qtd_candidaturas",
        "qtd_contratadas",
        ratio("qtd_contratadas", "qtd_candidaturas").alias("taxa_contratacao"),
    )


def executive_panel(
    as_of: date,
    employees: DataFrame,
    absences: DataFrame,
    attendances: DataFrame,
    applications: DataFrame,
) -> DataFrame:
    """Combine headcount, absence, training and recruitment metrics into one row per month."""
    event_metrics = [
        absences.select(
            _month_of("data_inicio"), F.lit(1).alias("qtd_ausencias"), "dias_ausencia"
        ),
        attendances.select(
            _month_of("data_realizacao"),
            F.expr("int(status = 'concluido') AS qtd_treinamentos_concluidos"),
            F.expr("int(flag_treinamento_vencido) AS qtd_treinamentos_vencidos"),
        ),
        applications.select(
            _month_of("data_candidatura"),
            F.lit(1).alias("qtd_candidaturas"),
            F.expr("int(status_candidatura = 'contratada') AS qtd_contratacoes"),
        ),
    ]
    monthly_metrics = drill_across(
        [_aggregate_headcount_changes(as_of, employees), *event_metrics], ["ano_mes"]
    )
    headcount_columns = ["ano_mes", "headcount", "admissoes", "desligamentos"]
    other_columns = [
        name for name in monthly_metrics.columns if name not in headcount_columns
    ]
    return monthly_metrics.select(
        *headcount_columns,
        ratio("desligamentos", "headcount").alias("turnover"),
        *other_columns,
    )
