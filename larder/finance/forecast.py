"""Forecast daily revenue from its trend and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.finance.gold import REVENUE
from larder.operators.joins import drill_across
from larder.session import materialize


def daily_revenue(movements: DataFrame, start: date, end: date) -> DataFrame:
    """Return total ``revenue`` for each date (``data``) in the inclusive range, filling missing days with 0."""
    days = movements.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("data")
    )
    revenue_entries = movements.filter(
        (F.col("grupo_dre") == REVENUE) & F.col("data").between(start, end)
    )
    totals = drill_across([days, revenue_entries.select("data", "valor")], ["data"])
    return totals.selectExpr("data", "cast(valor AS double) AS revenue")


def forecast_revenue(
    movements: DataFrame, history_start: date, history_end: date, days_ahead: int
) -> DataFrame:
    """Forecast revenue after ``history_end``, alongside ``actual`` revenue and the historical mean as ``baseline``.

    Fits a separate least-squares linear trend for each weekday, because a growing chain gains more
    revenue on busy days than on quiet ones.
    """
    daily = materialize(
        daily_revenue(movements, history_start, history_end + timedelta(days_ahead)),
        "daily-revenue",
    )
    features = daily.withColumns(
        {"weekday": F.weekday("data"), "ahead": F.datediff("data", F.lit(history_end))}
    )
    history = features.filter("ahead <= 0")
    baseline = F.lit(history.agg(F.avg("revenue")).first()[0] or 0.0)
    weekday_trends = history.groupBy("weekday").agg(
        F.regr_intercept("revenue", "ahead").alias("level"),
        F.regr_slope("revenue", "ahead").alias("growth"),
    )
    prediction = F.coalesce(F.expr("level + growth * ahead"), baseline)
    return (
        features.filter("ahead > 0")
        .join(weekday_trends, "weekday", "left")
        .select(
            "data",
            F.col("revenue").alias("actual"),
            baseline.alias("baseline"),
            F.greatest(prediction, F.lit(0.0)).alias("forecast"),
        )
    )
