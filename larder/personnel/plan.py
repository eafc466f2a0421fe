"""Dependency graph for the personnel tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import DEFAULT_AS_OF
from larder.governance.contracts import packaged_contracts
from larder.personnel import bronze, dimensions, facts, indicators, quality, silver
from larder.personnel.source_tables import EXPORTS, SOURCE_TABLES, UNITS, SourceTable
from larder.plans.domain import Plan
from larder.plans.steps import (
    Bronze,
    DetailGold,
    HashedBronze,
    Gold,
    Raw,
    Step,
    Validated,
)
from larder.sources.csv_files import build_table_glob, read_as_text
from larder.sources.lake import Lake, read_export

QUALITY_REPORT = "gold_qualidade_dados"

# Spark cannot estimate the size of a validated lookup table. Materializing it first lets Spark broadcast it.
_LOOKUP_TABLES = ("silver.departamento", "silver.cargo", "silver.turno")
# The same applies to a large table's few duplicate keys, so flagging them does not shuffle the table.
_DUPLICATE_KEY_TABLES = tuple(
    f"work.{table.name}_repeats"
    for table in SOURCE_TABLES
    if table.export != UNITS.export
)
# Foreign key checks need only these parents' valid ids. While those can be broadcast, the child table is not shuffled.
_VALID_ID_TABLES = {
    parent: f"work.{parent}_ids" for parent in ("recrutamento_vaga", "candidato")
}
_PII_COLUMNS = {
    "silver.colaborador": (
        "nome",
        "telefone",
        "email",
        "cpf",
        "matricula",
        "data_nascimento",
        "observacao",
    ),
    "silver.candidato": ("nome", "telefone", "email"),
    "silver.ausencia": ("motivo", "observacao"),
}


def plan(
    spark: SparkSession,
    source_dir: str | None,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    csv_dir: str | None = None,
) -> Plan:
    """Build the personnel plan for ``as_of``, reading the CSV files in ``csv_dir`` if given, otherwise the exports."""

    def build_bronze_step(table: SourceTable) -> Bronze:
        if csv_dir:
            path_glob = build_table_glob(csv_dir, table.name)
            return Bronze(
                table.name,
                partial(read_as_text, spark, path_glob),
                source=F.col("arquivo"),
            )
        return HashedBronze(
            table.name,
            partial(bronze.source_rows, table),
            f"raw.{table.export}",
            source=table.export,
        )

    lake = Lake(spark, lake_dir)
    steps: list[Step] = [
        Raw(export, partial(read_export, spark, source_dir, export))
        for export in EXPORTS
    ]
    for table in SOURCE_TABLES:
        cleaned_key = f"work.{table.name}"
        parents = [
            _VALID_ID_TABLES.get(parent, f"silver.{parent}") for parent in table.parents
        ]
        steps += [
            build_bronze_step(table),
            Step(
                table.name,
                partial(silver.cleaned, table, as_of),
                f"bronze.{table.name}",
            ),
            Step(f"{table.name}_repeats", partial(silver.repeats, table), cleaned_key),
            Validated(
                table.name,
                partial(silver.validated, table),
                cleaned_key,
                f"{cleaned_key}_repeats",
                *parents,
            ),
        ]
        if table.name in _VALID_ID_TABLES:
            steps.append(
                Step(
                    f"{table.name}_ids",
                    lambda valid_df: valid_df.select("id"),
                    f"silver.{table.name}",
                )
            )
    materialize_first = (
        *_LOOKUP_TABLES,
        *_DUPLICATE_KEY_TABLES,
        *_VALID_ID_TABLES.values(),
    )
    return Plan(
        lake,
        "rh",
        [*steps, *_build_product_steps(lake, as_of)],
        materialize_first,
        _PII_COLUMNS,
    )


def _build_gold_step(
    name: str,
    transform: Callable[..., DataFrame],
    *silver_tables: str,
    cache: bool = True,
) -> Gold:
    inputs = [f"silver.{table}" for table in silver_tables]
    return Gold(packaged_contracts(__package__)[name], transform, *inputs, cache=cache)


def _build_detail_step(
    name: str, transform: Callable[..., DataFrame], *silver_tables: str
) -> Gold:
    return DetailGold(
        packaged_contracts(__package__)[name],
        transform,
        *[f"silver.{table}" for table in silver_tables],
    )


def _build_product_steps(lake: Lake, as_of: date) -> list[Gold]:
    site_tables = ("departamento", "unidade_restaurante")
    assignment_tables = ("colaborador", *site_tables, "cargo")
    attendance = "participacao_treinamento"
    vacancies = "recrutamento_vaga"
    event_tables = ("ausencia", attendance, "candidatura")
    return [
        _build_gold_step(
            "dim_data",
            partial(dimensions.calendar, as_of),
            *dimensions.CALENDAR_DATE_COLUMNS,
        ),
        _build_gold_step("dim_unidade", dimensions.unit, "unidade_restaurante"),
        _build_gold_step("dim_departamento", dimensions.department, *site_tables),
        _build_gold_step("dim_cargo", dimensions.job, "cargo"),
        _build_gold_step("dim_turno", dimensions.shift, "turno"),
        _build_gold_step(
            "dim_colaborador",
            dimensions.employee,
            "colaborador",
            "cargo",
            "departamento",
            "turno",
        ),
        _build_gold_step("dim_treinamento", dimensions.course, "treinamento"),
        _build_detail_step("dim_candidato", dimensions.candidate, "candidato"),
        _build_gold_step(
            "dim_vaga", dimensions.vacancy, vacancies, "departamento", "turno"
        ),
        _build_gold_step(
            "fato_quadro_colaboradores_mensal",
            partial(facts.staff_monthly, as_of),
            "colaborador",
            cache=False,
        ),
        _build_detail_step("fato_ausencia", facts.absence, "ausencia", "colaborador"),
        _build_detail_step(
            "fato_movimentacao_colaborador", facts.move, "movimentacao_colaborador"
        ),
        _build_detail_step(
            "fato_participacao_treinamento", facts.attendance, attendance, "colaborador"
        ),
        _build_detail_step(
            "fato_recrutamento_candidatura", facts.application, "candidatura", vacancies
        ),
        _build_detail_step("fato_recrutamento_vaga", facts.vacancy, vacancies),
        _build_gold_step(
            "gold_headcount_mensal",
            partial(indicators.headcount, as_of),
            *assignment_tables,
        ),
        _build_gold_step(
            "gold_turnover_mensal",
            partial(indicators.turnover, as_of),
            "colaborador",
            *site_tables,
        ),
        _build_gold_step(
            "gold_absenteismo_mensal",
            indicators.absenteeism,
            "ausencia",
            "colaborador",
            *site_tables,
        ),
        _build_gold_step(
            "gold_treinamentos_conformidade",
            indicators.training_compliance,
            attendance,
            "treinamento",
            *assignment_tables,
        ),
        _build_gold_step(
            "gold_recrutamento_funil",
            indicators.recruitment_funnel,
            "candidatura",
            vacancies,
            "departamento",
        ),
        _build_gold_step(
            "gold_custo_pessoal_estimado",
            partial(indicators.staff_cost, as_of),
            *assignment_tables,
        ),
        _build_gold_step(
            "gold_painel_rh_executivo",
            partial(indicators.executive_panel, as_of),
            "colaborador",
            *event_tables,
        ),
        # The report depends on every silver table for ordering only; it reads all three layers directly from the lake.
        _build_gold_step(
            QUALITY_REPORT,
            lambda *_: quality.build_quality_report(lake),
            *[table.name for table in SOURCE_TABLES],
        ),
    ]
