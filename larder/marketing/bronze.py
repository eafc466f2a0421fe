"""Split the marketing exports into their source tables without modifying any values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of each source table in the media export, with the name of its id column first.
MEDIA_COLUMNS = {
    "anuncio": (
        "id_anuncio",
        "plataforma",
        "formato",
        "titulo",
        "link_destino",
        "impressoes",
        "cliques",
        "custo",
    ),
    "email_marketing": (
        "id_email",
        "assunto",
        "template",
        "data_envio",
        "total_enviados",
        "total_abertos",
        "total_cliques",
        "descadastros",
    ),
    "rede_social": (
        "id_post",
        "plataforma",
        "tipo_conteudo",
        "descricao",
        "url_midia",
        "data_publicacao",
        "curtidas",
        "comentarios",
        "compartilhamentos",
        "alcance",
    ),
}


def media_table(media: DataFrame, table: str) -> DataFrame:
    """Extract one source table (ads, mailings or posts) from the media export."""
    id_column, *columns = MEDIA_COLUMNS[table]
    return media.filter(F.col("tabela") == table).selectExpr(
        f"id AS {id_column}", "id_campanha", *columns
    )


def clients(export: DataFrame) -> DataFrame:
    """Return the client records without their segments array."""
    return export.drop("segmentos")


def memberships(export: DataFrame) -> DataFrame:
    """Explode each client's segments array into one row per membership."""
    return export.select("id_cliente", F.inline("segmentos"))
