"""Tests comparing sketch estimates with exact results and model predictions with held-out outcomes."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from larder.finance import duckdb_sql as finance_sql
from larder.finance import jobs as finance
from larder.finance.forecast import forecast_revenue
from larder.finance.reports import PERCENTILES, movement_percentiles
from larder.marketing import duckdb_sql as marketing_sql
from larder.marketing import jobs as marketing
from larder.marketing.conversion import score_lead_conversion
from larder.operators.scoring import train_and_score
from larder.personnel import jobs as personnel
from larder.session import create_local_df
from tests.support import connect, data_dir, collect_sorted


@pytest.fixture(scope="module")
def large_exports():
    return data_dir("sf0.1")


def area_under_curve(scored_df):
    pdf = scored_df.toPandas()
    assert len(pdf) >= 500 and pdf.score.between(0, 1).all()
    num_positives = pdf.label.sum()
    rank_sum = pdf.score.rank()[pdf.label == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(pdf) - num_positives)
    )


def test_estimated_reach_is_close_to_exact_distinct_count(spark, large_exports):
    exact = connect(large_exports).sql(f"""
        SELECT id_campanha, period, count(*), count(DISTINCT id_lead)
        FROM (SELECT *, unnest([strftime(data_hora, '%Y-%m'), 'all']) AS period FROM ({marketing_sql.INTERACTIONS}))
        GROUP BY ALL ORDER BY ALL""")
    estimates = collect_sorted(marketing.estimate_campaign_reach(spark, large_exports))
    for estimated_row, exact_row in zip(estimates, exact.fetchall(), strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert abs(estimated_row[3] - exact_row[3]) <= max(1, 0.05 * exact_row[3])


def assert_percentiles(actual, amounts):
    assert (actual.movements, actual.min_valor, actual.max_valor) == (
        len(amounts),
        amounts[0],
        amounts[-1],
    )
    for name, quantile in PERCENTILES.items():
        ranks = range(
            bisect_left(amounts, actual[name]) + 1,
            bisect_right(amounts, actual[name]) + 1,
        )
        assert any(
            abs(rank - quantile * len(amounts)) <= 0.01 * len(amounts) + 1
            for rank in ranks
        )


def test_cash_percentiles_are_within_rank_tolerance(spark, spoiled_exports):
    exact = connect(spoiled_exports).sql(f"""
        SELECT ano_mes, grupo_dre, list(valor::DECIMAL(18,2) ORDER BY valor) FROM ({finance_sql.CASH_FACT})
        WHERE data IS NOT NULL AND valor IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    estimates = sorted(finance.cash_percentiles(spark, spoiled_exports).collect())
    for actual, (*group_key, amounts) in zip(estimates, exact.fetchall(), strict=True):
        assert list(actual[:2]) == group_key
        assert_percentiles(actual, amounts)


def test_percentiles_for_group_much_larger_than_sketch(spark):
    movements = spark.range(200_000).selectExpr(
        "current_date() AS data",
        "'m' AS ano_mes",
        "'g' AS grupo_dre",
        "cast(id * id AS decimal(18,2)) AS valor",
    )
    assert_percentiles(
        movement_percentiles(movements).first(), [n * n for n in range(200_000)]
    )


def test_lead_scores_meet_held_out_auc_threshold(spark, large_exports):
    assert area_under_curve(marketing.score_leads(spark, large_exports)) >= 0.72


def test_attrition_scores_meet_held_out_auc_threshold(spark, large_exports):
    assert (
        area_under_curve(personnel.score_early_attrition(spark, large_exports)) >= 0.68
    )


def test_lead_scores_have_no_label_leakage(spark, spoiled_exports):
    cutoff_date = date(2025, 7, 1)
    leads, interactions = marketing.plan(spark, spoiled_exports).view(
        "silver.lead", "silver.interacao"
    )
    masked_leads = leads.withColumn(
        "status",
        F.when(F.col("data_entrada") < cutoff_date, F.col("status")).otherwise("novo"),
    )
    scores, masked_scores = (
        score_lead_conversion(df, interactions, cutoff_date).drop("label")
        for df in (leads, masked_leads)
    )
    assert dict(scores.collect()) == pytest.approx(dict(masked_scores.collect()))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 1.0), ([0], 0.0), ([0, 1], 0.5)]
)
def test_scores_with_minimal_training_data(spark, labels, score):
    train_df = create_local_df(
        spark, [("a", label) for label in labels], "kind string, label int"
    )
    test_df = create_local_df(spark, [("unseen",), (None,)], "kind string")
    assert [
        row.score for row in train_and_score(train_df, test_df, ["kind"]).collect()
    ] == pytest.approx([score] * 2, abs=1e-3)


def test_forecast_outperforms_historical_mean_baseline(spark, large_exports):
    backtest = finance.revenue_backtest(spark, large_exports).toPandas()
    assert sorted(backtest.data) == [
        date(2025, 12, 4) + timedelta(n) for n in range(28)
    ]
    assert (backtest.forecast - backtest.actual).abs().mean() <= 0.65 * (
        backtest.baseline - backtest.actual
    ).abs().mean()


def test_forecast_follows_weekday_trends_and_ignores_future_data(spark):
    start = date(2024, 1, 1)
    rising_rows = [
        (start + timedelta(n), "1_receita", 100.0 + n) for n in range(0, 28, 7)
    ]
    falling_rows = [
        (start + timedelta(n), "1_receita", 23.0 - n) for n in range(1, 28, 7)
    ]
    future_rows = [(start + timedelta(28), "1_receita", 5000.0)]
    movements = create_local_df(
        spark,
        rising_rows + falling_rows + future_rows,
        "data date, grupo_dre string, valor double",
    )
    forecast_rows = collect_sorted(
        forecast_revenue(movements, start, start + timedelta(27), 3)
    )
    assert [row[1:] for row in forecast_rows] == [
        pytest.approx((a, 488 / 28, f)) for a, f in [(5000, 128), (0, 0), (0, 0)]
    ]
