"""Data quality audits of the cleaned marketing tables, and the effect of stricter or looser cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.temporal import parse_date
from larder.functions.text import lower_trim
from larder.operators.joins import union_all

# Allowed values in the source database, by table and column.
_TRAFFIC_SOURCES = (
    "instagram",
    "facebook",
    "indicacao",
    "indicação",
    "site",
    "google",
    "whatsapp",
    "tiktok",
)
CODE_LISTS = {
    "cliente": {"origem": _TRAFFIC_SOURCES},
    "lead": {
        "fonte": _TRAFFIC_SOURCES,
        "status": ("novo", "em_contato", "convertido", "perdido", "inativo"),
        "etapa_funil": (
            "prospeccao",
            "interesse",
            "qualificacao",
            "proposta",
            "conversao",
            "perdido",
        ),
    },
    "campanha": {
        "tipo": ("paga", "organica", "email", "social", "influencer"),
        "objetivo": ("awareness", "conversao", "engajamento", "retencao", "trafego"),
        "status": ("ativa", "encerrada", "pausada", "rascunho"),
    },
    "interacao": {
        "tipo": ("ligacao", "email", "whatsapp", "visita", "reserva", "reclamacao"),
        "canal": ("telefone", "email", "whatsapp", "presencial", "app", "site"),
    },
    "anuncio": {
        "plataforma": ("meta_ads", "google_ads", "tiktok_ads", "linkedin_ads"),
        "formato": ("imagem", "video", "carrossel", "story", "reels", "banner"),
    },
    "rede_social": {
        "plataforma": ("instagram", "facebook", "tiktok", "twitter/x", "youtube"),
        "tipo_conteudo": ("post", "reels", "story", "carrossel", "live", "video"),
    },
    "email_marketing": {
        "template": (
            "promocional",
            "newsletter",
            "boas-vindas",
            "reengajamento",
            "aniversario",
        )
    },
}


def count_code_list_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count cleaned rows with a value outside its code list, or an email address shared by multiple clients."""

    def find_candidate_violations(table: str) -> DataFrame:
        values = {
            name: F.when(~F.col(name).isin(*codes), F.col(name))
            for name, codes in CODE_LISTS[table].items()
        }
        if table == "cliente":
            values["email"] = F.col("email")
        unpivoted = (
            tables[table]
            .withColumns(values)
            .unpivot([], list(values), "coluna", "valor")
        )
        return unpivoted.dropna().select(F.lit(table).alias("tabela"), "*")

    by_value = union_all(map(find_candidate_violations, CODE_LISTS)).groupBy(
        "tabela", "coluna", "valor"
    )
    return by_value.agg(F.count("*").alias("registros")).filter(
        "coluna <> 'email' OR registros > 1"
    )


def constraint_violations(
    ads: DataFrame, mailings: DataFrame, campaigns: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return one row per cleaned record and source database constraint it violates, with the ``excess``."""
    mailing_rules = {
        "opens_above_sent": "bigint(total_abertos) - total_enviados",
        "clicks_above_opens": "bigint(total_cliques) - total_abertos",
        "unsubscribes_above_sent": "bigint(descadastros) - total_enviados",
    }
    return union_all(
        [
            _find_rule_violations(
                ads,
                "id_anuncio",
                {"clicks_above_impressions": "bigint(cliques) - impressoes"},
            ),
            _find_rule_violations(mailings, "id_email", mailing_rules),
            _find_rule_violations(
                campaigns,
                "id_campanha",
                {"ends_before_start": "datediff(data_inicio, data_fim)"},
            ),
            _find_rule_violations(
                leads,
                "id_lead",
                {"converted_before_entry": "datediff(data_entrada, data_conversao)"},
            ),
        ]
    )


def _find_rule_violations(
    df: DataFrame, id_column: str, rules: Mapping[str, str]
) -> DataFrame:
    evaluated = df.selectExpr(
        f"{id_column} AS id",
        *[f"bigint({expr}) AS {rule}" for rule, expr in rules.items()],
    )
    unpivoted = evaluated.unpivot("id", list(rules), "rule_name", "excess")
    return unpivoted.filter("excess > 0").select("rule_name", "id", "excess")


def count_leads_by_null_policy(raw_leads: DataFrame) -> DataFrame:
    """Count the leads that each null-handling policy would keep, per traffic source."""
    not_null = {
        name: F.isnotnull(name) for name in raw_leads.columns if name != "id_lead"
    }
    has_required = (
        not_null["status"] & not_null["etapa_funil"] & not_null["data_entrada"]
    )
    has_all = F.least(*not_null.values())
    has_valid_entry_date = parse_date("data_entrada").isNotNull()
    policies = {
        "kept_unless_all_null": F.greatest(*not_null.values()),
        "kept_required": has_required,
        "kept_required_parsed": has_required & has_valid_entry_date,
        "kept_no_nulls": has_all,
        "kept_no_nulls_parsed": has_all
        & has_valid_entry_date
        & parse_date("data_conversao").isNotNull(),
    }
    policy_flags = raw_leads.select(
        "id_lead",
        lower_trim("fonte").alias("fonte"),
        *[condition.alias(name) for name, condition in policies.items()],
    )
    return (
        policy_flags.distinct()
        .groupBy("fonte")
        .agg(
            F.count("*").alias("leads"),
            *[F.count_if(name).alias(name) for name in policies],
        )
    )
