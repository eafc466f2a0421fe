"""DuckDB SQL equivalents of the marketing jobs, run against the raw exports."""

from functools import partial

from larder.functions.duckdb_sql import (
    to_date,
    integer,
    to_timestamp,
    money,
    rounded_ratio,
    slug,
    statement,
    trim,
)


def _distinct_non_null_sql(columns: str, source: str, condition: str = "true") -> str:
    return f"""
        SELECT * FROM (SELECT {columns} FROM (SELECT DISTINCT * FROM {source}))
        WHERE COLUMNS(*) IS NOT NULL AND {condition}"""


def _layer_row_counts_sql(table: str, bronze_source: str, silver_source: str) -> str:
    return f"""SELECT 'bronze', '{table}', 'ok', count(*) FROM {bronze_source}
        UNION ALL SELECT 'silver', '{table}', 'ok', count(*) FROM {silver_source}"""


DEFINITIONS = {
    "clean_clients": _distinct_non_null_sql(
        rf"""id_cliente, lower({trim("nome")}) AS nome, lower({trim("email")}) AS email,
            regexp_replace(telefone, '[()\t\n\v\f\r -]', '', 'g') AS telefone, lower({trim("cidade")}) AS cidade,
            {to_date("data_cadastro")} AS data_cadastro,
            CASE lower({trim("origem")}) WHEN 'face' THEN 'facebook' WHEN 'insta' THEN 'instagram'
                WHEN '999' THEN NULL ELSE lower({trim("origem")}) END AS origem""",
        "mkt_cliente",
        r"regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') AND length(telefone) IN (10, 11)",
    ),
    "raw_memberships": """
        SELECT id_cliente, unnest(entry)
        FROM (SELECT DISTINCT id_cliente, unnest(segmentos) AS entry FROM mkt_cliente)""",
    "clean_memberships": f"""
        SELECT * FROM (
            SELECT id_cliente, id_segmento, {to_date("data_inclusao")} AS data_inclusao,
                replace({slug("nome")}, '/', '_') AS nome_segmento
            FROM raw_memberships)
        WHERE id_segmento IS NOT NULL AND data_inclusao IS NOT NULL""",
    "clean_segments": f"""
        SELECT DISTINCT * FROM (
            SELECT id_segmento, replace({slug("nome")}, '/', '_') AS nome,
                {slug("replace(descricao, 'Segmento: ', '')")} AS descricao, {slug("criterio")} AS criterio
            FROM mkt_segmento)
        WHERE COLUMNS(*) IS NOT NULL""",
    "clean_leads": f"""
        SELECT * FROM (
            SELECT DISTINCT id_lead, id_cliente, {slug("status")} AS status, {slug("etapa_funil")} AS etapa_funil,
                {to_date("data_entrada")} AS data_entrada, {to_date("data_conversao")} AS data_conversao,
                {slug("fonte")} AS fonte, observacoes
            FROM mkt_lead)
        WHERE data_entrada IS NOT NULL AND status IS NOT NULL AND etapa_funil IS NOT NULL""",
    "clean_interactions": _distinct_non_null_sql(
        f"""id_interacao, id_lead, id_campanha, regexp_replace({slug("tipo")}, '^reserva_feita$', 'reserva') AS tipo,
            regexp_replace({slug("canal")}, '^presencial_mesmo$', 'presencial') AS canal,
            {to_timestamp("data_hora")} AS data_hora, descricao""",
        "mkt_interacao",
    ),
    "clean_campaigns": _distinct_non_null_sql(
        f"""id_campanha, {slug("replace(nome, ' -', '')")} AS nome, {slug("tipo")} AS tipo,
            {slug("objetivo")} AS objetivo, {to_date("data_inicio")} AS data_inicio, {to_date("data_fim")} AS data_fim,
            {money("orcamento")} AS orcamento, {money("gasto_real")} AS gasto_real, {slug("status")} AS status""",
        "mkt_campanha",
        "orcamento >= 0 AND gasto_real >= 0",
    ),
    "clean_ads": _distinct_non_null_sql(
        f"""id AS id_anuncio, id_campanha, {slug("plataforma")} AS plataforma, {slug("formato")} AS formato,
            {slug("titulo")} AS titulo, link_destino, {integer("impressoes")} AS impressoes, cliques,
            {money("custo")} AS custo""",
        "mkt_midia WHERE tabela = 'anuncio'",
        "impressoes >= 0 AND custo >= 0",
    ),
    "clean_mailings": _distinct_non_null_sql(
        f"""id AS id_email, id_campanha, {slug("assunto")} AS assunto, {slug("template")} AS template,
            {to_timestamp("data_envio")} AS data_envio, {integer("total_enviados")} AS total_enviados, total_abertos,
            total_cliques, descadastros""",
        "mkt_midia WHERE tabela = 'email_marketing'",
        "total_enviados >= 0",
    ),
    "clean_posts": _distinct_non_null_sql(
        f"""id AS id_post, id_campanha, {slug("plataforma")} AS plataforma, {slug("tipo_conteudo")} AS tipo_conteudo,
            {slug("descricao")} AS descricao, url_midia, {to_timestamp("data_publicacao")} AS data_publicacao,
            {integer("curtidas")} AS curtidas, {integer("comentarios")} AS comentarios,
            {integer("compartilhamentos")} AS compartilhamentos, {integer("alcance")} AS alcance""",
        "mkt_midia WHERE tabela = 'rede_social'",
        "least(curtidas, comentarios, compartilhamentos, alcance) >= 0",
    ),
    "scorecard": """
        SELECT *, if(total_impressoes > 0, 100.0 * total_cliques / total_impressoes, 0) AS ctr_porcentagem,
            if(total_emails_enviados > 0, 100.0 * total_emails_abertos / total_emails_enviados, 0)
                AS taxa_abertura_email,
            if(leads_gerados > 0, gasto_real / leads_gerados, 0) AS custo_por_lead
        FROM (
            SELECT id_campanha, nome, tipo, objetivo, status, data_inicio, data_fim, orcamento::DOUBLE AS orcamento,
                gasto_real::DOUBLE AS gasto_real, coalesce(COLUMNS('^total_(impressoes|cliques)$'), 0)::BIGINT,
                coalesce(custo, 0)::DOUBLE AS custo_anuncios,
                coalesce(COLUMNS('emails|curtidas|comentarios|compartilhamentos|alcance|interacoes|gerados'), 0)::BIGINT
            FROM clean_campaigns
            LEFT JOIN (
                SELECT id_campanha, sum(impressoes) AS total_impressoes, sum(cliques) AS total_cliques,
                    sum(custo) AS custo
                FROM clean_ads GROUP BY ALL) USING (id_campanha)
            LEFT JOIN (
                SELECT id_campanha, sum(total_enviados) AS total_emails_enviados,
                    sum(total_abertos) AS total_emails_abertos, sum(total_cliques) AS total_cliques_emails,
                    sum(descadastros) AS total_emails_descadastrados
                FROM clean_mailings GROUP BY ALL) USING (id_campanha)
            LEFT JOIN (
                SELECT id_campanha, sum(curtidas) AS total_curtidas, sum(comentarios) AS total_comentarios,
                    sum(compartilhamentos) AS total_compartilhamentos, sum(alcance) AS total_alcance
                FROM clean_posts GROUP BY ALL) USING (id_campanha)
            LEFT JOIN (
                SELECT id_campanha, count(*) AS total_interacoes, count(DISTINCT id_lead) AS leads_gerados
                FROM clean_interactions GROUP BY ALL) USING (id_campanha))""",
    "funnel": f"""
        SELECT * EXCLUDE (gap_sum, gaps, of_day), {rounded_ratio("gap_sum", "gaps", 1)} AS tempo_medio_conversao_dias,
            {rounded_ratio("100 * total_leads", "of_day", 2)} AS porcentagem_representacao_fonte,
            {rounded_ratio("100 * leads_convertidos", "total_leads", 2)} AS taxa_conversao_fonte_porcentagem
        FROM (
            SELECT data_entrada AS data_referencia, coalesce(fonte, 'Não Informado') AS fonte_trafego,
                coalesce(campaign, 0) AS id_campanha, count(*) AS total_leads,
                count(*) FILTER (status = 'perdido') AS leads_perdidos,
                count(*) FILTER (status = 'convertido') AS leads_convertidos,
                sum(data_cadastro - data_entrada) AS gap_sum, count(data_cadastro) AS gaps,
                sum(count(*)) OVER (PARTITION BY data_entrada) AS of_day
            FROM clean_leads
            LEFT JOIN clean_clients USING (id_cliente)
            LEFT JOIN (
                SELECT id_lead, first(id_campanha ORDER BY data_hora, id_interacao) AS campaign
                FROM clean_interactions GROUP BY id_lead) USING (id_lead)
            GROUP BY 1, 2, 3)""",
    "client_profile": """
        SELECT id_cliente, nome, email, telefone, cidade, origem, data_cadastro,
            coalesce((SELECT fonte FROM clean_leads l WHERE l.id_cliente = c.id_cliente
                ORDER BY data_entrada, id_lead LIMIT 1), 'Não Informada') AS fonte,
            (SELECT count(*) FROM clean_leads l JOIN clean_interactions USING (id_lead)
                WHERE l.id_cliente = c.id_cliente) AS total_interacoes,
            (SELECT count(nome_segmento) FROM clean_memberships m WHERE m.id_cliente = c.id_cliente)
                AS quantidade_segmentos
        FROM clean_clients c""",
}
_statement = partial(statement, DEFINITIONS)

CLIENTS = _statement("FROM clean_clients")
MEMBERSHIPS = _statement("FROM clean_memberships")
SEGMENTS = _statement("FROM clean_segments")
LEADS = _statement("FROM clean_leads")
INTERACTIONS = _statement("FROM clean_interactions")
CAMPAIGNS = _statement("FROM clean_campaigns")
ADS = _statement("FROM clean_ads")
MAILINGS = _statement("FROM clean_mailings")
POSTS = _statement("FROM clean_posts")
CAMPAIGN_PERFORMANCE = _statement("FROM scorecard")
CONVERSION_FUNNEL = _statement("FROM funnel")
CLIENT_PROFILE = _statement("FROM client_profile")

DAILY_RUN_REPORT = _statement(
    f"""
    WITH products(tabela, size) AS (
        SELECT 'fato_performance_campanha', if(min(least(UNPACK(COLUMNS('^total_')))) < 0, 0, count(*)) FROM scorecard
        UNION ALL SELECT 'fato_funil_conversao', count(*) FROM funnel
        UNION ALL SELECT 'dim_perfil_cliente_segmento', count(*) FROM client_profile)
    SELECT 'gold' AS camada, tabela, if(size > 0, 'ok', 'refused') AS status, size AS registros FROM products
    UNION ALL {_layer_row_counts_sql("cliente", "mkt_cliente", "clean_clients")}
    UNION ALL {_layer_row_counts_sql("cliente_segmento", "(SELECT unnest(segmentos) FROM mkt_cliente)", "clean_memberships")}
    UNION ALL {_layer_row_counts_sql("segmento", "mkt_segmento", "clean_segments")}
    UNION ALL {_layer_row_counts_sql("lead", "mkt_lead", "clean_leads")}
    UNION ALL {_layer_row_counts_sql("interacao", "mkt_interacao", "clean_interactions")}
    UNION ALL {_layer_row_counts_sql("campanha", "mkt_campanha", "clean_campaigns")}
    UNION ALL {_layer_row_counts_sql("anuncio", "mkt_midia WHERE tabela = 'anuncio'", "clean_ads")}
    UNION ALL {_layer_row_counts_sql("email_marketing", "mkt_midia WHERE tabela = 'email_marketing'", "clean_mailings")}
    UNION ALL {_layer_row_counts_sql("rede_social", "mkt_midia WHERE tabela = 'rede_social'", "clean_posts")}"""
)

SERVED_TOTALS = _statement("""
    SELECT tabela, if(size > 0, 'ok', 'refused') AS status, size AS registros,
        if(size > 0, control, 0)::BIGINT AS control_total
    FROM (
        SELECT 'fato_performance_campanha', if(min(least(UNPACK(COLUMNS('^total_')))) < 0, 0, count(*)),
            sum(total_interacoes) FROM scorecard
        UNION ALL SELECT 'fato_funil_conversao', count(*), sum(total_leads) FROM funnel
        UNION ALL SELECT 'dim_perfil_cliente_segmento', count(*), sum(total_interacoes) FROM client_profile
    ) products(tabela, size, control)""")


def _invalid_codes_sql(
    table: str, silver_source: str, column: str, allowed_codes: str
) -> str:
    return f"""SELECT '{table}', '{column}', {column}, count(*) FROM {silver_source}
        WHERE NOT list_contains(string_split('{allowed_codes}', ' '), {column}) GROUP BY {column}"""


_SOURCES = "instagram facebook indicacao indicação site google whatsapp tiktok"
_ALLOWED_CODES = [
    ("cliente", "clean_clients", "origem", _SOURCES),
    ("lead", "clean_leads", "fonte", _SOURCES),
    ("lead", "clean_leads", "status", "novo em_contato convertido perdido inativo"),
    (
        "lead",
        "clean_leads",
        "etapa_funil",
        "prospeccao interesse qualificacao proposta conversao perdido",
    ),
    ("campanha", "clean_campaigns", "tipo", "paga organica email social influencer"),
    (
        "campanha",
        "clean_campaigns",
        "objetivo",
        "awareness conversao engajamento retencao trafego",
    ),
    ("campanha", "clean_campaigns", "status", "ativa encerrada pausada rascunho"),
    (
        "interacao",
        "clean_interactions",
        "tipo",
        "ligacao email whatsapp visita reserva reclamacao",
    ),
    (
        "interacao",
        "clean_interactions",
        "canal",
        "telefone email whatsapp presencial app site",
    ),
    (
        "anuncio",
        "clean_ads",
        "plataforma",
        "meta_ads google_ads tiktok_ads linkedin_ads",
    ),
    ("anuncio", "clean_ads", "formato", "imagem video carrossel story reels banner"),
    (
        "rede_social",
        "clean_posts",
        "plataforma",
        "instagram facebook tiktok twitter/x youtube",
    ),
    (
        "rede_social",
        "clean_posts",
        "tipo_conteudo",
        "post reels story carrossel live video",
    ),
    (
        "email_marketing",
        "clean_mailings",
        "template",
        "promocional newsletter boas-vindas reengajamento aniversario",
    ),
]
CODE_LIST_VIOLATIONS = _statement(
    f"""
    SELECT 'cliente' AS tabela, 'email' AS coluna, email AS valor, count(*) AS registros
    FROM clean_clients GROUP BY email HAVING count(*) > 1
    UNION ALL {" UNION ALL ".join(_invalid_codes_sql(*rule) for rule in _ALLOWED_CODES)}"""
)

CONSTRAINT_VIOLATIONS = _statement("""
    SELECT * FROM (
        SELECT 'clicks_above_impressions', id_anuncio, cliques::BIGINT - impressoes FROM clean_ads
        UNION ALL SELECT 'opens_above_sent', id_email, total_abertos::BIGINT - total_enviados FROM clean_mailings
        UNION ALL SELECT 'clicks_above_opens', id_email, total_cliques::BIGINT - total_abertos FROM clean_mailings
        UNION ALL SELECT 'unsubscribes_above_sent', id_email, descadastros::BIGINT - total_enviados FROM clean_mailings
        UNION ALL SELECT 'ends_before_start', id_campanha, data_inicio - data_fim FROM clean_campaigns
        UNION ALL SELECT 'converted_before_entry', id_lead, data_entrada - data_conversao FROM clean_leads
    ) t(rule_name, id, excess) WHERE excess > 0""")

NULL_POLICY_ROW_COUNTS = f"""
    SELECT lower({trim("fonte")}) AS fonte, count(*) AS leads, count(*) FILTER (filled > 0) AS kept_unless_all_null,
        count(*) FILTER (usable) AS kept_required,
        count(*) FILTER (usable AND entered IS NOT NULL) AS kept_required_parsed,
        count(*) FILTER (filled = 7) AS kept_no_nulls,
        count(*) FILTER (filled = 7 AND entered IS NOT NULL AND converted IS NOT NULL) AS kept_no_nulls_parsed
    FROM (
        SELECT DISTINCT *, {to_date("data_entrada")} AS entered, {to_date("data_conversao")} AS converted,
            status || etapa_funil || data_entrada IS NOT NULL AS usable,
            list_count([id_cliente::VARCHAR, status, etapa_funil, data_entrada, data_conversao, fonte, observacoes])
                AS filled
        FROM mkt_lead)
    GROUP BY 1"""

CLIENTS_BY_READER_GROUP = """
    SELECT id_cliente, reader_group, cidade,
        CASE WHEN reader_group = 'analyst' AND mailbox >= 3 THEN email[:2] || '****' || email[mailbox + 1:]
            ELSE email END AS email
    FROM (
        SELECT DISTINCT id_cliente, cidade, email, length(split_part(email, '@', 1)) AS mailbox,
            unnest(['marketing_admin', 'analyst']) AS reader_group
        FROM mkt_cliente)"""
