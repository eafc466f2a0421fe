"""Cross-domain jobs for finance, marketing and personnel."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import DEFAULT_AS_OF
from larder.finance import jobs as finance
from larder.functions.numbers import ratio
from larder.functions.temporal import year_month
from larder.governance.catalogue import describe_products, write_column_catalogue
from larder.governance.contracts import Contract, packaged_contracts
from larder.governance.service_levels import audit_product
from larder.marketing import jobs as marketing
from larder.marketing.gold import CONVERTED
from larder.operators.calendar import aggregate_monthly_totals
from larder.operators.joins import drill_across
from larder.personnel import jobs as personnel
from larder.personnel.indicators import employment_span
from larder.session import create_local_df, run_concurrently
from larder.sources.lake import Lake

_DOMAIN_JOBS = {"fin": finance, "mkt": marketing, "rh": personnel}


def list_products() -> list[tuple[str, Contract]]:
    """Return a ``(domain, contract)`` pair for every declared gold data product."""
    contracts_by_domain = {
        domain: packaged_contracts(jobs.__package__)
        for domain, jobs in _DOMAIN_JOBS.items()
    }
    return [
        (domain, contract)
        for domain, contracts in contracts_by_domain.items()
        for contract in contracts.values()
    ]


def monthly_overview(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly revenue, net income, leads and headcount, plus revenue per employee and per converted lead."""
    sources = [
        (finance.plan(spark, source_dir), "gold.fato_dre_mensal"),
        (marketing.plan(spark, source_dir), "silver.lead"),
        (personnel.plan(spark, source_dir, as_of=as_of), "silver.colaborador"),
    ]
    income_statement, leads, employees = run_concurrently(
        spark, lambda source: source[0].view(source[1])[0], sources
    )
    converted_flag = (F.col("status") == CONVERTED).cast("int")
    monthly_totals = drill_across(
        [
            income_statement.select("ano_mes", "receita", "resultado_liquido"),
            leads.select(year_month("data_entrada"), F.lit(1), converted_flag).toDF(
                "ano_mes", "leads", "leads_convertidos"
            ),
            aggregate_monthly_totals(employees, [], [employment_span(as_of)]),
        ],
        ["ano_mes"],
    )
    return monthly_totals.withColumns(
        {
            "receita_por_colaborador": ratio("receita", "headcount"),
            "receita_por_lead_convertido": ratio("receita", "leads_convertidos"),
        }
    )


def audit_lake(lake: Lake, now: datetime | None = None) -> DataFrame:
    """Audit every declared data product against its contract, returning one row per product, check and column."""
    audit_time = now or datetime.now(UTC)

    def collect_findings(product: tuple[str, Contract]) -> list[tuple]:
        domain, contract = product
        findings = audit_product(
            lake.table(domain, "gold", contract.name), contract, audit_time
        )
        return [(domain, contract.name, *finding) for finding in findings.collect()]

    return create_local_df(
        lake.spark,
        [
            finding
            for findings in run_concurrently(
                lake.spark, collect_findings, list_products()
            )
            for finding in findings
        ],
        "dominio string, tabela string, check_name string, coluna string, violations bigint, passed boolean",
    )


def catalogue_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the column catalogue for all data products and return a summary of each product's data in the lake."""
    lake = Lake(spark, lake_dir)
    write_column_catalogue(lake, list_products())
    return describe_products(lake, list_products())


def _publish_all(
    spark: SparkSession, source_dir: str, lake_dir: str | None, as_of: date
) -> Lake:
    lake = Lake(spark, lake_dir)
    daily_jobs = [
        lambda: finance.daily_run(spark, source_dir, lake.root),
        lambda: marketing.daily_run(spark, source_dir, lake.root),
        lambda: personnel.daily_run(spark, source_dir, lake.root, as_of),
    ]
    run_concurrently(spark, lambda job: job(), daily_jobs)
    return lake


def publish_and_audit(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish all three domains to one lake, then audit every data product against its contract."""
    return audit_lake(_publish_all(spark, source_dir, lake_dir, as_of))


def publish_and_catalogue(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish all three domains to one lake, then catalogue their data products."""
    return catalogue_products(
        spark, _publish_all(spark, source_dir, lake_dir, as_of).root
    )
