"""Parse, normalise and deduplicate the nine marketing tables.

Exports contain exact duplicate rows, so any row with a given ID can be kept. Deduplicating
by ID after cleaning shuffles only the rows and columns that are still needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from larder.functions.identity import usable_email, usable_phone
from larder.functions.numbers import parse_decimal, parse_integer, null_if_negative
from larder.functions.temporal import parse_date, parse_timestamp
from larder.functions.text import lower_trim, map_synonyms, replace_literal, slugify
from larder.operators.cleaning import AS_IS, clean_or_drop
from larder.operators.joins import lookup

# Map source system variants to canonical codes; 999 is their sentinel value for unknown.
ORIGIN_SYNONYMS = {"face": "facebook", "insta": "instagram", "999": None}
CONTACT_TYPE_SYNONYMS = {"reserva_feita": "reserva"}
CHANNEL_SYNONYMS = {"presencial_mesmo": "presencial"}


def _parse_count(column: str) -> Column:
    return null_if_negative(parse_integer(column))


def _parse_money(column: str) -> Column:
    return null_if_negative(parse_decimal(column))


def _normalize_segment_name(column: str) -> Column:
    return replace_literal(slugify(column), "/", "_")


def clients(rows: DataFrame) -> DataFrame:
    """Clean and deduplicate clients, keeping those with a valid e-mail address and phone number and a known origin."""
    cleaners = {
        "id_cliente": AS_IS,
        "nome": lower_trim,
        "email": usable_email,
        "telefone": usable_phone,
        "cidade": lower_trim,
        "data_cadastro": parse_date,
        "origem": lambda column: map_synonyms(lower_trim(column), ORIGIN_SYNONYMS),
    }
    return clean_or_drop(rows, cleaners).dropDuplicates(["id_cliente"])


def memberships(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Deduplicate and clean client segment memberships; the name is null for an unknown segment.

    The export includes segment names. Source database rows do not, so their names are looked up in ``catalogue``.
    """
    if "nome" not in rows.columns:
        rows = lookup(
            rows,
            catalogue.dropDuplicates(["id_segmento"]),
            {"id_segmento": "id_segmento"},
            "nome",
        )
    cleaners = {
        "id_cliente": AS_IS,
        "id_segmento": AS_IS,
        "data_inclusao": parse_date,
        "nome": _normalize_segment_name,
    }
    cleaned = clean_or_drop(
        rows.select(*cleaners).distinct(),
        cleaners,
        required=["id_segmento", "data_inclusao"],
    )
    return cleaned.withColumnRenamed("nome", "nome_segmento")


def segments(rows: DataFrame) -> DataFrame:
    """Clean and deduplicate the segment catalogue, normalising names, descriptions and membership criteria."""
    cleaners = {
        "id_segmento": AS_IS,
        "nome": _normalize_segment_name,
        "descricao": lambda column: slugify(replace_literal(column, "Segmento: ")),
        "criterio": slugify,
    }
    return clean_or_drop(rows, cleaners).dropDuplicates(["id_segmento"])


def leads(rows: DataFrame) -> DataFrame:
    """Clean and deduplicate leads. Client and conversion date are nullable, as open and lost leads have neither."""
    cleaners = {
        "id_lead": AS_IS,
        "id_cliente": AS_IS,
        "status": slugify,
        "etapa_funil": slugify,
        "data_entrada": parse_date,
        "data_conversao": parse_date,
        "fonte": slugify,
        "observacoes": AS_IS,
    }
    return clean_or_drop(
        rows, cleaners, required=["status", "etapa_funil", "data_entrada"]
    ).dropDuplicates(["id_lead"])


def interactions(rows: DataFrame) -> DataFrame:
    """Clean and deduplicate lead interactions from a batch or streaming DataFrame."""
    cleaners = {
        "id_interacao": AS_IS,
        "id_lead": AS_IS,
        "id_campanha": AS_IS,
        "tipo": slugify,
        "canal": slugify,
        "data_hora": parse_timestamp,
        "descricao": AS_IS,
    }
    cleaned = clean_or_drop(rows, cleaners).replace(
        CONTACT_TYPE_SYNONYMS, subset="tipo"
    )
    return cleaned.replace(CHANNEL_SYNONYMS, subset="canal").dropDuplicates(
        ["id_interacao"]
    )


def campaigns(rows: DataFrame) -> DataFrame:
    """Clean and deduplicate campaigns, parsing their dates, budget and spend."""
    cleaners = {
        "id_campanha": AS_IS,
        "nome": lambda column: slugify(replace_literal(column, " -")),
        "tipo": slugify,
        "objetivo": slugify,
        "data_inicio": parse_date,
        "data_fim": parse_date,
        "orcamento": _parse_money,
        "gasto_real": _parse_money,
        "status": slugify,
    }
    return clean_or_drop(rows, cleaners).dropDuplicates(["id_campanha"])


def ads(rows: DataFrame) -> DataFrame:
    """Clean and deduplicate paid ads."""
    cleaners = {
        "id_anuncio": AS_IS,
        "id_campanha": AS_IS,
        "plataforma": slugify,
        "formato": slugify,
        "titulo": slugify,
        "link_destino": AS_IS,
        "impressoes": _parse_count,
        "cliques": AS_IS,
        "custo": _parse_money,
    }
    return clean_or_drop(rows, cleaners).dropDuplicates(["id_anuncio"])


def mailings(rows: DataFrame) -> DataFrame:
    """Clean and deduplicate e-mail mailings."""
    cleaners = {
        "id_email": AS_IS,
        "id_campanha": AS_IS,
        "assunto": slugify,
        "template": slugify,
        "data_envio": parse_timestamp,
        "total_enviados": _parse_count,
        "total_abertos": AS_IS,
        "total_cliques": AS_IS,
        "descadastros": AS_IS,
    }
    return clean_or_drop(rows, cleaners).dropDuplicates(["id_email"])


def posts(rows: DataFrame) -> DataFrame:
    """Clean and deduplicate social media posts."""
    cleaners = {
        "id_post": AS_IS,
        "id_campanha": AS_IS,
        "plataforma": slugify,
        "tipo_conteudo": slugify,
        "descricao": slugify,
        "url_midia": AS_IS,
        "data_publicacao": parse_timestamp,
        "curtidas": _parse_count,
        "comentarios": _parse_count,
        "compartilhamentos": _parse_count,
        "alcance": _parse_count,
    }
    return clean_or_drop(rows, cleaners).dropDuplicates(["id_post"])
