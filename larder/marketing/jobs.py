"""Marketing job entry points.

Jobs read the raw exports in ``source_dir``. Jobs that write tables take the lake root as
``lake_dir``, which defaults to a new directory in shared scratch space.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.governance.contracts import packaged_contracts
from larder.governance.privacy import mask_for_group
from larder.marketing import audits, bronze, conversion, erasure, gold, reach, silver
from larder.operators.joins import union_all
from larder.plans.domain import Plan
from larder.plans.steps import Bronze, Gold, StepResult, Raw, SharedStep, Silver
from larder.session import create_local_df
from larder.sources.jdbc import Database, create_embedded_database, export_table
from larder.sources.lake import Lake, read_export

SCORECARD = "fato_performance_campanha"
FUNNEL = "fato_funil_conversao"
CLIENT_PROFILE = "dim_perfil_cliente_segmento"

# The column summed as each product's control total, used to verify that an export is complete.
_CONTROL_COLUMNS = {
    SCORECARD: "total_interacoes",
    FUNNEL: "total_leads",
    CLIENT_PROFILE: "total_interacoes",
}

_CLEANERS = {
    "cliente": silver.clients,
    "segmento": silver.segments,
    "lead": silver.leads,
    "interacao": silver.interactions,
    "campanha": silver.campaigns,
    "anuncio": silver.ads,
    "email_marketing": silver.mailings,
    "rede_social": silver.posts,
}
_PII_COLUMNS = {
    "silver.cliente": ("nome", "email", "telefone", "cidade"),
    "silver.lead": ("observacoes",),
    "silver.interacao": ("descricao",),
}
_REACH_SKETCHES = "silver.alcance_mensal"


def plan(
    spark: SparkSession, source_dir: str | None, lake_dir: str | None = None
) -> Plan:
    """Build the pipeline plan for all marketing tables."""
    contracts = packaged_contracts(__package__)
    read = partial(read_export, spark, source_dir)
    channel_tables = [f"silver.{name}" for name in (*bronze.MEDIA_COLUMNS, "interacao")]
    shared_inputs = ("work.contacted_leads", "silver.cliente")

    def build_funnel(leads: DataFrame, clients: DataFrame) -> DataFrame:
        return gold.build_conversion_funnel(leads, None, clients)

    def build_profile(
        leads: DataFrame, clients: DataFrame, memberships: DataFrame
    ) -> DataFrame:
        return gold.build_client_profile(clients, memberships, leads, None)

    steps = [
        Raw("mkt_cliente", partial(read, "mkt_cliente")),
        Raw("mkt_midia", partial(read, "mkt_midia")),
        Bronze("cliente", bronze.clients, "raw.mkt_cliente", source="mkt_cliente"),
        Bronze(
            "cliente_segmento",
            bronze.memberships,
            "raw.mkt_cliente",
            source="mkt_cliente",
        ),
        Bronze("segmento", partial(read, "mkt_segmento"), source="mkt_segmento"),
        Bronze("lead", partial(read, "mkt_lead"), source="mkt_lead"),
        Bronze("interacao", partial(read, "mkt_interacao"), source="mkt_interacao"),
        Bronze("campanha", partial(read, "mkt_campanha"), source="mkt_campanha"),
        *[
            Bronze(
                name,
                partial(bronze.media_table, table=name),
                "raw.mkt_midia",
                source="mkt_midia",
            )
            for name in bronze.MEDIA_COLUMNS
        ],
        *[
            Silver(name, cleaner, f"bronze.{name}")
            for name, cleaner in _CLEANERS.items()
        ],
        Silver(
            "cliente_segmento",
            silver.memberships,
            "bronze.cliente_segmento",
            "bronze.segmento",
        ),
        Silver("alcance_mensal", reach.monthly_sketches, "silver.interacao"),
        SharedStep(
            "contacted_leads", gold.with_contacts, "silver.lead", "silver.interacao"
        ),
        Gold(
            contracts[SCORECARD],
            gold.campaign_performance,
            "silver.campanha",
            *channel_tables,
        ),
        Gold(contracts[FUNNEL], build_funnel, *shared_inputs),
        Gold(
            contracts[CLIENT_PROFILE],
            build_profile,
            *shared_inputs,
            "silver.cliente_segmento",
        ),
    ]
    return Plan(Lake(spark, lake_dir), "mkt", steps, personal=_PII_COLUMNS)


def _list_daily_tables(marketing: Plan) -> list[str]:
    return [
        key
        for key in marketing.keys("bronze", "silver", "gold")
        if key != _REACH_SKETCHES
    ]


def daily_run(
    spark: SparkSession,
    source_dir: str | None = None,
    lake_dir: str | None = None,
    database: Database | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild the marketing domain from its exports or database, and report each table's status and row count.

    A failed or refused table keeps its previous version and blocks only its downstream tables.
    """
    marketing = plan(spark, source_dir, lake_dir)
    if database:
        marketing.start_from_database(database, schema)
    marketing.run(_list_daily_tables(marketing), keep_going=True)
    return marketing.report()


def erase_clients(spark: SparkSession, lake_dir: str, requests: DataFrame) -> DataFrame:
    """Erase the clients in ``requests`` (by ``id_cliente``) from the domain's lake tables and report on each table."""
    marketing = plan(spark, None, lake_dir)
    return erasure.erase_clients(
        marketing.lake,
        requests,
        [tuple(key.split(".")) for key in _list_daily_tables(marketing)],
    )


def silver_clients(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write clients with a valid e-mail address, phone number and origin to silver."""
    return plan(spark, source_dir, lake_dir).produce("silver.cliente")


def silver_memberships(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write cleaned client segment memberships to silver."""
    return plan(spark, source_dir, lake_dir).produce("silver.cliente_segmento")


def silver_segments(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the segment catalogue to silver with normalised names, descriptions and criteria."""
    return plan(spark, source_dir, lake_dir).produce("silver.segmento")


def silver_leads(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write leads to silver with parsed dates and normalised status, stage and source."""
    return plan(spark, source_dir, lake_dir).produce("silver.lead")


def silver_interactions(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write cleaned lead interactions to silver."""
    return plan(spark, source_dir, lake_dir).produce("silver.interacao")


def silver_campaigns(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write campaigns to silver with parsed dates, budget and spend."""
    return plan(spark, source_dir, lake_dir).produce("silver.campanha")


def silver_ads(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write cleaned paid ads to silver."""
    return plan(spark, source_dir, lake_dir).produce("silver.anuncio")


def silver_mailings(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write cleaned e-mail mailings to silver."""
    return plan(spark, source_dir, lake_dir).produce("silver.email_marketing")


def silver_posts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write cleaned social media posts to silver."""
    return plan(spark, source_dir, lake_dir).produce("silver.rede_social")


def _run_all_layers(marketing: Plan, *products: str) -> list[StepResult]:
    """Write the given gold products and their upstream bronze and silver tables."""
    gold_keys = [f"gold.{product}" for product in products]
    results = marketing.run(
        set(marketing.needed_for(gold_keys)) - set(marketing.keys("raw", "work"))
    )
    return [results[key] for key in gold_keys]


def campaign_performance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process campaigns and their channels through bronze and silver, and publish the campaign scorecard."""
    return _run_all_layers(plan(spark, source_dir, lake_dir), SCORECARD)[0].rows


def conversion_funnel(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process leads, interactions and clients through bronze and silver, and publish the daily lead funnel."""
    return _run_all_layers(plan(spark, source_dir, lake_dir), FUNNEL)[0].rows


def client_profile(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process clients, segments, leads and interactions through bronze and silver, and publish the client profile."""
    return _run_all_layers(plan(spark, source_dir, lake_dir), CLIENT_PROFILE)[0].rows


def serve_products(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Publish the three products, load them into the dashboard database and report its row counts and totals.

    Without a ``database``, do a trial run against an embedded one. This works in local mode only.
    """
    marketing = plan(spark, source_dir, lake_dir)
    results = marketing.run(marketing.keys("gold"))
    refused = [
        product
        for product in _CONTROL_COLUMNS
        if results[f"gold.{product}"].status != "ok"
    ]
    return export_products(
        marketing.lake, database or create_embedded_database(spark), refused=refused
    )


def export_products(
    lake: Lake, database: Database, schema: str = "gold", refused: Collection[str] = ()
) -> DataFrame:
    """Overwrite the serving tables with the published products, then query their row counts and control totals.

    The serving table is left unchanged if its product was ``refused`` or never published.
    """

    def export_product(product: str) -> tuple:
        gold_table = lake.table("mkt", "gold", product)
        serving_table = f"{schema}.{product}"
        status = "ok" if gold_table.exists() and product not in refused else "refused"
        if status == "ok":
            export_table(database, gold_table.read(), serving_table)
        elif not database.has_table(lake.spark, serving_table):
            return product, status, 0, 0
        agg_sql = f'count(*) AS served, coalesce(sum("{_CONTROL_COLUMNS[product]}"), 0) AS control'
        row_count, control_total = database.query(
            lake.spark, f"SELECT {agg_sql} FROM {serving_table}"
        ).collect()[0]
        return product, status, row_count, int(control_total)

    totals = [export_product(product) for product in _CONTROL_COLUMNS]
    return create_local_df(
        lake.spark,
        totals,
        "tabela string, status string, registros bigint, control_total bigint",
    )


def code_list_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cleaned values outside the source database's allowed codes, and duplicate client e-mail addresses."""
    tables = plan(spark, source_dir).view(
        *[f"silver.{table}" for table in audits.CODE_LISTS]
    )
    return audits.count_code_list_violations(dict(zip(audits.CODE_LISTS, tables)))


def source_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cleaned rows that violate source database constraints, such as having more clicks than impressions."""
    tables = plan(spark, source_dir).view(
        "silver.anuncio", "silver.email_marketing", "silver.campanha", "silver.lead"
    )
    return audits.constraint_violations(*tables)


def null_policy_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the leads each null-handling policy would retain, per traffic source."""
    return audits.count_leads_by_null_policy(read_export(spark, source_dir, "mkt_lead"))


def estimate_campaign_reach(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches of leads per campaign and month, and estimate monthly and overall reach from them."""
    return reach.estimate_reach(
        plan(spark, source_dir, lake_dir).produce(_REACH_SKETCHES)
    )


def score_leads(
    spark: SparkSession, source_dir: str, since: date = date(2025, 7, 1)
) -> DataFrame:
    """Score the conversion likelihood of leads that entered on or after ``since``, training on earlier leads."""
    leads, interactions = plan(spark, source_dir).view(
        "silver.lead", "silver.interacao"
    )
    return conversion.score_lead_conversion(leads, interactions, since)


def clients_by_reader_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each client's city and e-mail address under the administrator and analyst masking policies."""
    contract = packaged_contracts(__package__)[CLIENT_PROFILE]
    clients = (
        read_export(spark, source_dir, "mkt_cliente")
        .select("id_cliente", "cidade", "email")
        .distinct()
    )
    views = {
        group: mask_for_group(clients, contract, group)
        for group in (*contract.privileged_groups, "analyst")
    }
    return union_all(
        view.select("id_cliente", F.lit(group).alias("reader_group"), "cidade", "email")
        for group, view in views.items()
    )
