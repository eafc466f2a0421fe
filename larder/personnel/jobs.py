"""Job entry points for the personnel domain.

Jobs read the raw exports in ``source_dir``. Those that write tables take the lake root as
``lake_dir``, which defaults to a new directory in shared scratch space. The silver jobs return
both valid and quarantined rows; ``motivo_erro`` is null for valid rows.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder import DEFAULT_AS_OF
from larder.functions.temporal import parse_time_of_day
from larder.functions.text import parse_flag
from larder.operators.cleaning import AS_IS, clean
from larder.operators.joins import union_all
from larder.operators.validation import ERROR_COLUMN
from larder.personnel import attrition, organisation, quality, training
from larder.personnel.plan import QUALITY_REPORT, plan
from larder.personnel.source_tables import EMPLOYEES, EXPORTS, SOURCE_TABLES
from larder.plans.domain import Plan, StepFailed
from larder.plans.steps import HashedBronze
from larder.sources.jdbc import Database
from larder.sources.lake import Lake, read_export

# Long free-text and PII columns that are stored in silver but excluded from job output.
_REPORT_EXCLUDED_COLUMNS = (
    "descricao",
    "observacao",
    "motivo",
    "requisitos",
    "data_nascimento",
)


def daily_run(
    spark: SparkSession,
    source_dir: str | None = None,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    database: Database | None = None,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run a full refresh of the personnel domain from its exports or database, and return row counts per table.

    Dimensions are published before facts so that readers never see orphaned foreign keys.
    If a gold table is rejected, a ``strict`` run publishes the others and then fails.
    """
    personnel = plan(spark, source_dir, lake_dir, as_of)
    if database:
        personnel.start_from_database(database, schema)
    personnel.run(personnel.keys("bronze", "silver"))
    *product_keys, report_key = personnel.keys("gold")
    for prefix in ("gold.dim_", "gold.fato_", "gold.gold_"):
        personnel.run([key for key in product_keys if key.startswith(prefix)])
    report = personnel.produce(report_key)
    if strict and personnel.left_out():
        raise StepFailed(
            f"not every table was stored: {', '.join(personnel.left_out())}"
        )
    # The quality report runs last, so reuse its row counts for all tables upstream of gold.
    return quality.get_layer_row_counts(report).unionByName(
        personnel.report("gold").drop("status")
    )


def load_csv_delivery(
    spark: SparkSession,
    csv_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest CSV files into bronze as strings, validate them into silver and quarantine, and list every record.

    Files must have headers. Each table can be ``<table>.csv``, numbered files or a directory named after the table.
    """
    personnel = plan(spark, None, lake_dir, as_of, csv_dir)
    results = personnel.run(personnel.keys("bronze", "silver"))
    return union_all(
        results[f"silver.{table.name}"].all_rows.selectExpr(
            f"'{table.name}' AS tabela", "id", ERROR_COLUMN
        )
        for table in SOURCE_TABLES
    )


def rebuild_product(
    spark: SparkSession, lake_dir: str, product: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish one product, such as gold_painel_rh_executivo, from stored silver, without validating anything again."""
    return (
        plan(spark, None, lake_dir, as_of)
        .start_from("silver")
        .produce(f"gold.{product}")
    )


def ingest_exports(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the five exports unchanged into bronze, adding row hashes and lineage, and return the hashes."""
    steps = [
        HashedBronze(name, partial(read_export, spark, source_dir, name), source=name)
        for name in EXPORTS
    ]
    results = Plan(Lake(spark, lake_dir), "rh", steps).run([step.key for step in steps])
    return union_all(
        results[step.key].rows.selectExpr(
            f"'{step.name}' AS source", "id", "hash_linha"
        )
        for step in steps
    )


def cleaned_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cleaned employee text, code, date, salary and identifier columns before validation."""
    base_columns = ("id", "nome", "matricula", "observacao", "status", "email")
    parsed_columns = (
        "data_admissao",
        "data_nascimento",
        "salario_atual",
        "cpf",
        "telefone",
    )
    cleaners = {
        name: EMPLOYEES.columns[name] for name in (*base_columns, *parsed_columns)
    }
    return clean(read_export(spark, source_dir, EMPLOYEES.export), cleaners)


def flags_and_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the parsed boolean flags and times of day from the reference tables."""
    flag_parsers = dict.fromkeys(("ativo", "obrigatorio"), parse_flag)
    time_parsers = dict.fromkeys(("hora_inicio", "hora_fim"), parse_time_of_day)
    return clean(
        read_export(spark, source_dir, "rh_cadastro"),
        {"tabela": AS_IS, "id": AS_IS, **flag_parsers, **time_parsers},
    )


def _validate(personnel: Plan, *tables: str) -> list[DataFrame]:
    """Write tables to silver and quarantine, and return each table's valid and quarantined rows."""
    results = personnel.run([f"silver.{table}" for table in tables])
    return [
        results[f"silver.{table}"].all_rows.drop(*_REPORT_EXCLUDED_COLUMNS)
        for table in tables
    ]


def _validate_and_union(
    personnel: Plan, renames: dict[str, dict[str, str]]
) -> DataFrame:
    """Run :func:`_validate` and union the results, renaming equivalent columns to a common name."""
    combined = union_all(
        df.withColumnsRenamed(renames[table]).selectExpr(f"'{table}' AS tabela", "*")
        for table, df in zip(renames, _validate(personnel, *renames), strict=True)
    )
    return combined.select(*combined.drop(ERROR_COLUMN).columns, ERROR_COLUMN)


def silver_sites(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the restaurant units and then their departments."""
    renames = {
        "unidade_restaurante": {"nome_unidade": "nome", "tipo_unidade": "tipo"},
        "departamento": {"nome_departamento": "nome", "tipo_departamento": "tipo"},
    }
    return _validate_and_union(plan(spark, source_dir, lake_dir), renames)


def silver_shifts_and_courses(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the shift and course reference tables."""
    renames = {
        "turno": {"nome_turno": "nome"},
        "treinamento": {"nome_treinamento": "nome"},
    }
    return _validate_and_union(plan(spark, source_dir, lake_dir), renames)


def silver_jobs(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the job reference table and its salary ranges."""
    return _validate(plan(spark, source_dir, lake_dir), "cargo")[0]


def silver_employees(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate employees, their identifiers and their foreign keys to job, department, shift and manager."""
    return _validate(plan(spark, source_dir, lake_dir), "colaborador")[0].drop(
        "telefone"
    )


def silver_absences(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate absences and compute their duration."""
    return _validate(plan(spark, source_dir, lake_dir), "ausencia")[0]


def silver_moves(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate employee movements and compute the salary change."""
    movements = _validate(
        plan(spark, source_dir, lake_dir), "movimentacao_colaborador"
    )[0]
    trailing_columns = (
        "cargo_anterior_id",
        "cargo_novo_id",
        "departamento_origem_id",
        "departamento_destino_id",
        ERROR_COLUMN,
    )
    return movements.select(
        *movements.drop(*trailing_columns).columns, *trailing_columns
    )


def silver_attendance(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate course attendance and flag expired training."""
    return _validate(
        plan(spark, source_dir, lake_dir, as_of), "participacao_treinamento"
    )[0]


def silver_vacancies(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate vacancies and compute how long each has been open."""
    return _validate(plan(spark, source_dir, lake_dir, as_of), "recrutamento_vaga")[0]


def silver_candidates(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate candidates; conflicting records with the same id are all quarantined."""
    return _validate(plan(spark, source_dir, lake_dir), "candidato")[0]


def silver_applications(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate applications; rows with the same candidate and vacancy are all quarantined."""
    return _validate(plan(spark, source_dir, lake_dir), "candidatura")[0]


def calendar_dimension(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish a date dimension of full calendar years covering every date in the fact tables."""
    return plan(spark, source_dir, lake_dir, as_of).produce("gold.dim_data")


def catalogue_dimensions(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the unit, job, shift and course dimensions, and return their keys, names and types."""
    type_exprs = {
        "unidade": "tipo_unidade",
        "cargo": "tipo_cargo",
        "turno": "NULL",
        "treinamento": "tipo_treinamento",
    }
    results = plan(spark, source_dir, lake_dir).run(
        [f"gold.dim_{name}" for name in type_exprs]
    )
    return union_all(
        results[f"gold.dim_{name}"].rows.selectExpr(
            f"'{name}' AS dimensao",
            f"{name}_id AS id",
            f"{name}_sk AS sk",
            f"nome_{name} AS nome",
            f"{type_expr} AS tipo",
        )
        for name, type_expr in type_exprs.items()
    )


def department_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the department dimension with unit name and location."""
    return plan(spark, source_dir, lake_dir).produce("gold.dim_departamento")


def employee_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the employee dimension with assignment and manager names, and masked PII."""
    return plan(spark, source_dir, lake_dir).produce("gold.dim_colaborador")


def candidate_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the candidate dimension with masked contact details."""
    return plan(spark, source_dir, lake_dir).produce("gold.dim_candidato")


def vacancy_dimension(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the vacancy dimension with department and shift names."""
    return plan(spark, source_dir, lake_dir).produce("gold.dim_vaga")


def staff_monthly_fact(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the monthly snapshot fact table, with one row per employee and month of employment."""
    return plan(spark, source_dir, lake_dir, as_of).produce(
        "gold.fato_quadro_colaboradores_mensal"
    )


def absence_fact(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the absence fact table with employee, approver, department and job keys."""
    return plan(spark, source_dir, lake_dir).produce("gold.fato_ausencia")


def move_fact(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the employee movement fact table with previous and new job and department keys."""
    return plan(spark, source_dir, lake_dir).produce(
        "gold.fato_movimentacao_colaborador"
    )


def attendance_fact(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the course attendance fact table with grades and completed, expired and pending flags."""
    return plan(spark, source_dir, lake_dir, as_of).produce(
        "gold.fato_participacao_treinamento"
    )


def application_fact(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the application fact table with vacancy, candidate and hiring department keys."""
    return plan(spark, source_dir, lake_dir).produce(
        "gold.fato_recrutamento_candidatura"
    )


def vacancy_fact(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the vacancy fact table with days open and status flags."""
    return plan(spark, source_dir, lake_dir, as_of).produce(
        "gold.fato_recrutamento_vaga"
    )


def monthly_headcount(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish headcount and payroll by month, unit, department, job and status."""
    return plan(spark, source_dir, lake_dir, as_of).produce(
        "gold.gold_headcount_mensal"
    )


def monthly_turnover(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish hires, terminations and turnover by month, unit and department."""
    return plan(spark, source_dir, lake_dir, as_of).produce("gold.gold_turnover_mensal")


def monthly_absenteeism(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish absences and days lost by month, unit, department and absence type."""
    return plan(spark, source_dir, lake_dir).produce("gold.gold_absenteismo_mensal")


def training_compliance(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish completed, expired and pending training by unit, department, job and course."""
    return plan(spark, source_dir, lake_dir, as_of).produce(
        "gold.gold_treinamentos_conformidade"
    )


def recruitment_funnel(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish applications and hires per vacancy by source, stage and status."""
    return plan(spark, source_dir, lake_dir).produce("gold.gold_recrutamento_funil")


def monthly_staff_cost(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish an estimate of staff cost by month, unit, department and job."""
    return plan(spark, source_dir, lake_dir, as_of).produce(
        "gold.gold_custo_pessoal_estimado"
    )


def executive_panel(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish headcount, absence, training and recruitment metrics, one row per month."""
    return plan(spark, source_dir, lake_dir, as_of).produce(
        "gold.gold_painel_rh_executivo"
    )


def quality_report(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write bronze, silver and quarantine for all twelve tables, then publish their data quality report."""
    personnel = plan(spark, source_dir, lake_dir, as_of)
    personnel.run(personnel.keys("bronze", "silver"))
    return personnel.produce(f"gold.{QUALITY_REPORT}").drop("data_validacao")


def quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank validation errors in the employee and event tables by rejected row count, to prioritise fixes."""
    tables = (
        "colaborador",
        "ausencia",
        "movimentacao_colaborador",
        "participacao_treinamento",
    )
    results = plan(spark, source_dir).run(
        [], view=[f"silver.{table}" for table in tables]
    )
    return quality.rank_errors(
        {table: results[f"silver.{table}"].all_rows for table in tables}
    )


def business_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find employees, absences and movements that pass validation but violate a business rule."""
    tables = plan(spark, source_dir).view(
        "silver.colaborador", "silver.ausencia", "silver.movimentacao_colaborador"
    )
    return quality.find_business_rule_violations(*tables)


def shared_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count valid employees and candidates with a duplicate tax id (CPF), employee number or email address."""
    return quality.find_duplicate_identifiers(
        *plan(spark, source_dir).view("silver.colaborador", "silver.candidato")
    )


def mandatory_training_gaps(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the mandatory courses that each current employee has never completed or must renew."""
    tables = (
        "silver.colaborador",
        "silver.treinamento",
        "silver.participacao_treinamento",
    )
    return training.find_training_gaps(
        as_of, *plan(spark, source_dir, as_of=as_of).view(*tables)
    )


def reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each employee's reporting chain to its root and depth, flagging broken chains and cycles."""
    return organisation.resolve_reporting_chains(
        read_export(spark, source_dir, EMPLOYEES.export)
    )


def team_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up headcount and payroll over each manager's direct and indirect reports."""
    return organisation.aggregate_team_totals(
        *plan(spark, source_dir).view("silver.colaborador")
    )


def score_early_attrition(
    spark: SparkSession, source_dir: str, hiring_year: int = 2024
) -> DataFrame:
    """Score twelve-month attrition risk for employees hired in ``hiring_year``, training on earlier hires."""
    tables = plan(spark, source_dir).view(
        "silver.colaborador", "silver.cargo", "silver.departamento"
    )
    return attrition.score_attrition(*tables, hiring_year)
