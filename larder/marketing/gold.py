"""Gold-layer transformations for the three marketing data products.

Tables with many rows per campaign, lead or client are aggregated before joining. This prevents
join fan-out between channels and avoids data skew from the always-on campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import ratio_or_zero, rounded_ratio
from larder.operators.joins import drill_across, lookup

CONVERTED = "convertido"
LOST = "perdido"

# Dashboard placeholders for a lead with no traffic source or campaign, and a client with no source.
NO_TRAFFIC_SOURCE = "Não Informado"
NO_CAMPAIGN = 0
NO_CLIENT_SOURCE = "Não Informada"


def campaign_performance(
    campaigns: DataFrame,
    ads: DataFrame,
    mailings: DataFrame,
    posts: DataFrame,
    interactions: DataFrame,
) -> DataFrame:
    """Return one row per campaign with channel totals, click-through rate, open rate and cost per lead."""
    interactions_per_lead = interactions.groupBy("id_campanha", "id_lead").count()
    channel_metrics = [
        ads.selectExpr(
            "id_campanha",
            "impressoes AS total_impressoes",
            "cliques AS total_cliques",
            "custo AS custo_anuncios",
        ),
        mailings.selectExpr(
            "id_campanha",
            "total_enviados AS total_emails_enviados",
            "total_abertos AS total_emails_abertos",
            "total_cliques AS total_cliques_emails",
            "descadastros AS total_emails_descadastrados",
        ),
        posts.selectExpr(
            "id_campanha",
            "curtidas AS total_curtidas",
            "comentarios AS total_comentarios",
            "compartilhamentos AS total_compartilhamentos",
            "alcance AS total_alcance",
        ),
        interactions_per_lead.selectExpr(
            "id_campanha", "count AS total_interacoes", "1 AS leads_gerados"
        ),
    ]
    campaign_attributes = campaigns.select(
        "id_campanha",
        "nome",
        "tipo",
        "objetivo",
        "status",
        "data_inicio",
        "data_fim",
        "orcamento",
        "gasto_real",
    )
    scorecard = campaign_attributes.join(
        drill_across(channel_metrics, ["id_campanha"]), "id_campanha", "left"
    ).fillna(0)
    return scorecard.withColumns(
        {
            "ctr_porcentagem": 100 * ratio_or_zero("total_cliques", "total_impressoes"),
            "taxa_abertura_email": 100
            * ratio_or_zero("total_emails_abertos", "total_emails_enviados"),
            "custo_por_lead": ratio_or_zero("gasto_real", "leads_gerados"),
        }
    )


def with_contacts(leads: DataFrame, interactions: DataFrame | None) -> DataFrame:
    """Add each lead's first-touch campaign and ``lead_contacts`` count; both are null if it has no interactions.

    The funnel and the client profile both build on this result. To reuse it, pass it to them as ``leads``
    with ``interactions=None``.
    """
    if interactions is None:
        return leads
    lead_stats = interactions.groupBy("id_lead").agg(
        F.min_by("id_campanha", F.struct("data_hora", "id_interacao")).alias(
            "id_campanha"
        ),
        F.count("*").alias("lead_contacts"),
    )
    return leads.select(
        "id_lead", "id_cliente", "status", "data_entrada", "fonte"
    ).join(lead_stats, "id_lead", "left")


def build_conversion_funnel(
    leads: DataFrame, interactions: DataFrame | None, clients: DataFrame
) -> DataFrame:
    """Aggregate lead counts and conversion metrics by entry date, traffic source and first-touch campaign."""
    attributed = with_contacts(leads, interactions).fillna(
        {"fonte": NO_TRAFFIC_SOURCE, "id_campanha": NO_CAMPAIGN}
    )
    # Most leads have no client. Salt their null join key with the lead ID to avoid skew.
    salted_leads = attributed.withColumn(
        "clientless", F.when(F.isnull("id_cliente"), F.col("id_lead"))
    )
    join_keys = {
        "id_cliente": "id_cliente",
        "clientless": "nullif(id_cliente, id_cliente)",
    }
    days_to_sign_up = F.datediff("data_cadastro", "data_entrada")
    funnel = (
        lookup(salted_leads, clients, join_keys, "data_cadastro")
        .groupBy(
            F.col("data_entrada").alias("data_referencia"),
            F.col("fonte").alias("fonte_trafego"),
            "id_campanha",
        )
        .agg(
            F.count("*").alias("total_leads"),
            F.count_if(F.col("status") == LOST).alias("leads_perdidos"),
            F.count_if(F.col("status") == CONVERTED).alias("leads_convertidos"),
            rounded_ratio(F.sum(days_to_sign_up), F.count(days_to_sign_up), 1).alias(
                "tempo_medio_conversao_dias"
            ),
        )
    )
    # Each daily window partition has only one row per source and campaign, regardless of lead volume.
    return (
        funnel.withColumn(
            "leads_of_day",
            F.sum("total_leads").over(Window.partitionBy("data_referencia")),
        )
        .withColumns(
            {
                "porcentagem_representacao_fonte": rounded_ratio(
                    100 * F.col("total_leads"), "leads_of_day", 2
                ),
                "taxa_conversao_fonte_porcentagem": rounded_ratio(
                    100 * F.col("leads_convertidos"), "total_leads", 2
                ),
            }
        )
        .drop("leads_of_day")
    )


def build_client_profile(
    clients: DataFrame,
    memberships: DataFrame,
    leads: DataFrame,
    interactions: DataFrame | None,
) -> DataFrame:
    """Return one row per client with the source of their first lead and their interaction and segment counts."""
    lead_summary = (
        with_contacts(leads, interactions)
        .filter("id_cliente IS NOT NULL")
        .groupBy("id_cliente")
        .agg(
            F.min_by("fonte", F.struct("data_entrada", "id_lead")).alias("fonte"),
            F.sum("lead_contacts").alias("total_interacoes"),
        )
    )
    segment_counts = memberships.groupBy("id_cliente").agg(
        F.count("nome_segmento").alias("quantidade_segmentos")
    )
    return (
        clients.select(
            "id_cliente",
            "nome",
            "email",
            "telefone",
            "cidade",
            "origem",
            "data_cadastro",
        )
        .join(lead_summary, "id_cliente", "left")
        .join(segment_counts, "id_cliente", "left")
        .fillna(
            {
                "fonte": NO_CLIENT_SOURCE,
                "total_interacoes": 0,
                "quantidade_segmentos": 0,
            }
        )
    )
