"""DuckDB SQL equivalent of the company-wide monthly overview, computed from the raw exports."""

from larder.finance.duckdb_sql import DEFINITIONS as FINANCE
from larder.functions.duckdb_sql import month, statement
from larder.marketing.duckdb_sql import DEFINITIONS as MARKETING
from larder.personnel.duckdb_sql import DEFINITIONS as PERSONNEL

MONTHLY_OVERVIEW = statement(
    {**FINANCE, **MARKETING, **PERSONNEL},
    f"""
    SELECT *, receita / nullif(headcount, 0) AS receita_por_colaborador,
        receita / nullif(leads_convertidos, 0) AS receita_por_lead_convertido
    FROM (
        SELECT ano_mes, coalesce(COLUMNS(* EXCLUDE (ano_mes)), 0)
        FROM (SELECT ano_mes, receita, resultado_liquido FROM income_statement)
        FULL JOIN (
            SELECT {month("data_entrada")} AS ano_mes, count(*) AS leads,
                count(*) FILTER (status = 'convertido') AS leads_convertidos
            FROM clean_leads GROUP BY ALL) USING (ano_mes)
        FULL JOIN (SELECT ano_mes, count(*) AS headcount FROM staff_months GROUP BY ALL) USING (ano_mes))""",
)
