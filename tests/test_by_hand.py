"""Tests for the main data products, using small inputs with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from larder.finance import gold as finance
from larder.finance.reports import open_accounts_ageing
from larder.marketing import gold as marketing
from larder.marketing.silver import segments
from larder.personnel.indicators import turnover
from larder.personnel.training import find_training_gaps
from larder.session import create_local_df
from tests.support import collect_sorted

DAY = date(2025, 3, 1)


@pytest.fixture
def table(spark):
    return lambda schema, *rows: create_local_df(spark, rows, schema)


def test_campaign_performance_aggregates_channels_without_join_fanout(table):
    campaigns = table(
        "id_campanha long, gasto_real int, nome string, tipo string, objetivo string, status string, "
        "data_inicio date, data_fim date, orcamento int",
        (1, 90),
        (2, 50),
    )
    ads = table(
        "id_campanha long, impressoes int, cliques int, custo int",
        (1, 150, 5, 7),
        (1, 50, 5, 3),
        (9, 1, 1, 1),
    )
    mailings = table(
        "id_campanha long, total_enviados int, total_abertos int, total_cliques int, descadastros int",
        (1, 40, 10, 2, 1),
    )
    posts = table(
        "id_campanha long, curtidas int, comentarios int, compartilhamentos int, alcance int",
        (1, 4, 3, 2, 80),
    )
    contacts = table("id_campanha long, id_lead long", (1, 5), (1, 5), (1, 6))
    scorecard = marketing.campaign_performance(
        campaigns, ads, mailings, posts, contacts
    )
    total_cols = (
        "custo_anuncios",
        "total_alcance",
        "total_interacoes",
        "leads_gerados",
    )
    rate_cols = ("ctr_porcentagem", "taxa_abertura_email", "custo_por_lead")
    assert collect_sorted(scorecard.select("id_campanha", *total_cols, *rate_cols)) == [
        (1, 10, 80, 3, 2, 5, 25, 45),
        (2, *[0] * 7),
    ]


def test_funnel_uses_first_touch_attribution(table):
    leads = table(
        "id_lead long, id_cliente long, status string, fonte string, data_entrada date",
        (1, 10, "convertido", "site", DAY),
        (2, None, "perdido", "site", DAY),
        (10, None, "novo", None, DAY),
    )
    contacts = table(
        "id_interacao long, id_lead long, id_campanha long, data_hora timestamp_ntz",
        (1, 1, 8, datetime(2025, 3, 2)),
        (2, 1, 7, datetime(2025, 3, 1)),
        (3, 2, 7, datetime(2025, 3, 1)),
    )
    clients = table("id_cliente long, data_cadastro date", (10, date(2025, 3, 5)))
    assert collect_sorted(
        marketing.build_conversion_funnel(leads, contacts, clients)
    ) == [
        (DAY, "Não Informado", 0, 1, 0, 0, None, 33.33, 0.0),
        (DAY, "site", 7, 2, 1, 1, 4.0, 66.67, 50.0),
    ]


def test_segments_strips_prefix_and_drops_incomplete_rows(table):
    valid_row = (
        1,
        "Família/Kids",
        "Segmento: Famílias com crianças",
        " Mais de 3 visitas",
    )
    raw_df = table(
        "id_segmento long, nome string, descricao string, criterio string",
        valid_row,
        valid_row,
        (2, "VIP", "N/A", "x"),
    )
    assert collect_sorted(segments(raw_df)) == [
        (1, "familia_kids", "familias_com_criancas", "mais_de_3_visitas")
    ]


def test_income_statement_aggregates_by_month(table):
    march_entries = [(finance.REVENUE, 10)] * 30 + [
        (finance.COST, 100),
        (finance.STAFF_EXPENSE, 80),
        (finance.OTHER, 999),
    ]
    movements = table(
        "data date, ano_mes string, grupo_dre string, valor int",
        *[
            (DAY, "2025-03", *entry)
            for entry in [*march_entries, (finance.OPERATING_EXPENSE, 20)]
        ],
        (date(2025, 4, 1), "2025-04", finance.COST, 5),
        (None, None, finance.REVENUE, 1),
    )
    assert collect_sorted(finance.income_statement(movements)) == [
        ("2025-03", 300, 100, 80, 20, 200, 100, 33.33, True),
        ("2025-04", 0, 5, 0, 0, 5, -5, None, False),
    ]


def test_account_moves_through_ageing_buckets_until_settled(table):
    issue_date = date(2025, 1, 15)
    due_date = date(2025, 1, 31)
    accounts = table(
        "tabela string, valor decimal(18,2), data_emissao date, data_vencimento date, data_baixa date, status string",
        ("t", Decimal(10), issue_date, due_date, None, None),
        ("t", Decimal(-1), issue_date, due_date, date(2025, 3, 31), "pago"),
        ("t", Decimal(500), issue_date, due_date, None, "pago"),
        ("t", Decimal(500), issue_date, due_date, None, "cancelado"),
    )
    assert collect_sorted(
        open_accounts_ageing(accounts, date(2025, 6, 29)).drop("tabela")
    ) == [
        (date(2025, 1, 31), "not_due", 2, 9),
        (date(2025, 2, 28), "1_30", 2, 9),
        (date(2025, 3, 31), "31_60", 1, 10),
        (date(2025, 4, 30), "61_90", 1, 10),
        (date(2025, 5, 31), "over_90", 1, 10),
    ]


def test_turnover_counts_employee_in_termination_month(table):
    employees = table(
        "departamento_id long, data_admissao date, data_desligamento date",
        (1, date(2025, 1, 31), None),
        (1, date(2025, 1, 1), date(2025, 2, 1)),
    )
    departments = table(
        "id long, nome_departamento string, unidade_id long", (1, "Bar", 1)
    )
    turnover_df = turnover(
        DAY,
        employees,
        departments,
        table("id long, nome_unidade string", (1, "Centro")),
    )
    assert collect_sorted(
        turnover_df.select(
            "ano_mes", "headcount_medio", "admissoes", "desligamentos", "turnover"
        )
    ) == [
        ("2025-01", 2, 2, 0, 0.0),
        ("2025-02", 2, 0, 1, 0.5),
        ("2025-03", 1, 0, 0, 0.0),
    ]


def test_training_gap_is_reported_without_valid_completion(table):
    old_date = date(2020, 1, 1)
    last_year = date(2024, 1, 1)
    employees = table(
        "id long, departamento_id long, data_admissao date, data_desligamento date",
        *[
            (1, 9, old_date, None),
            (2, 9, old_date, DAY),
            (3, 9, old_date, None),
            (4, 9, old_date, last_year),
        ],
    )
    courses = table(
        "id long, obrigatorio boolean, ativo boolean",
        (5, True, True),
        (6, True, False),
        (7, False, True),
    )
    attendances = table(
        "colaborador_id long, treinamento_id long, status string, data_realizacao date, data_validade date",
        *[(1, 5, "vencido", last_year, None), (1, 5, "concluido", old_date, DAY)],
        *[
            (2, 5, "concluido", old_date, last_year),
            (3, 5, "pendente", last_year, None),
        ],
    )
    gaps = find_training_gaps(DAY, employees, courses, attendances)
    assert collect_sorted(gaps) == [
        (2, 5, 9, "expired", old_date),
        (3, 5, 9, "never_completed", None),
    ]
