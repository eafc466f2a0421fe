"""Date dimension helpers and monthly aggregation over date ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import ColumnOrName
from larder.functions.temporal import year_month


def generate_calendar_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return one row per day (``data``) between two aggregates over ``df``, inclusive; empty if either is null."""
    return df.agg(F.sequence(start, end).alias("days")).select(
        F.explode("days").alias("data")
    )


def calendar_attributes(
    date_col: ColumnOrName, weekday_format: str
) -> dict[str, Column]:
    """Return the date dimension columns that reports group by. Month and day names are English in every locale."""
    return {
        "ano": F.year(date_col),
        "mes": F.month(date_col),
        "dia": F.dayofmonth(date_col),
        "ano_mes": year_month(date_col),
        "trimestre": F.quarter(date_col),
        "nome_mes": F.date_format(date_col, "MMMM"),
        "dia_semana": F.date_format(date_col, weekday_format),
    }


def explode_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Explode an inclusive date range into the first day of each month; no rows if the months are reversed."""
    start_month = F.trunc(start, "month")
    end_month = F.trunc(end, "month")
    return F.explode(
        F.when(
            start_month <= end_month,
            F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH")),
        )
    )


class Span(NamedTuple):
    """Amounts that apply to every month from ``first`` to ``last``, inclusive. All values are SQL expressions."""

    first: str
    last: str
    amounts: Mapping[str, str]


def aggregate_monthly_totals(
    df: DataFrame, keys: Sequence[str], spans: Sequence[Span]
) -> DataFrame:
    """Sum span amounts by month (``ano_mes``) and key, for months covered by at least one span.

    Instead of being exploded into months, each span emits a positive delta at its start and a negative
    delta after its end, and a running sum gives the monthly totals. The cost is thus independent of span
    length, and each key's window partition has at most one pre-aggregated row per calendar month.
    """
    amount_cols = list(dict.fromkeys(name for span in spans for name in span.amounts))

    def build_delta(span: Span, month: str, sign: int) -> Column:
        amounts_sql = ", ".join(
            f"{sign} * zeroifnull({span.amounts.get(name, 0)}) AS {name}"
            for name in amount_cols
        )
        is_valid_span = f"trunc({span.first}, 'month') <= {span.last}"
        return F.expr(
            f"if({is_valid_span}, struct({month} AS month, {sign} AS open_spans, {amounts_sql}), NULL)"
        )

    start_deltas = [
        build_delta(span, f"trunc({span.first}, 'month')", 1) for span in spans
    ]
    end_deltas = [
        build_delta(span, f"date_add(last_day({span.last}), 1)", -1) for span in spans
    ]
    deltas = df.select(*keys, F.inline(F.array(*start_deltas, *end_deltas))).filter(
        "month IS NOT NULL"
    )
    window = Window.partitionBy(*keys).orderBy("month")
    running_totals = deltas.groupBy(*keys, "month").agg(
        F.date_sub(F.lead("month").over(window), 1).alias("until"),
        *[
            F.sum(F.sum(name)).over(window).alias(name)
            for name in ("open_spans", *amount_cols)
        ],
    )
    monthly_totals = running_totals.filter("open_spans > 0").withColumn(
        "month", explode_months("month", "until")
    )
    return monthly_totals.select(
        year_month("month").alias("ano_mes"), *keys, *amount_cols
    )
