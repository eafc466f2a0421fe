"""Streaming aggregation of cash book entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.finance import gold, silver
from larder.functions.numbers import total
from larder.session import persisted
from larder.sources.lake import Lake
from larder.streaming.arrivals import FileStreamSource

CASH_BOOK_SCHEMA = (
    "id_fluxo bigint, data_movimento date, tipo_movimento string, tipo_referencia string, categoria string, "
    "valor decimal(18,2), id_referencia string, descricao string, criado_em timestamp_ntz"
)
DAILY_TABLE = "fato_caixa_diario"


def aggregate_daily_totals(entries_df: DataFrame) -> DataFrame:
    """Aggregate raw entries, batch or streaming, into counts and amounts per day and income statement group."""
    # Drop entries that cannot be aggregated before deduplication, to keep their IDs out of the state store.
    valid_df = entries_df.dropna(subset=["data_movimento", "tipo_referencia"])
    return (
        gold.cash_movements(silver.cash_flow(valid_df))
        .groupBy("data", "grupo_dre")
        .agg(
            F.count("*").alias("movements"),
            total("valor").alias("valor"),
            total("valor_sinalizado").alias("valor_sinalizado"),
            F.count_if(F.to_date("criado_em") > F.col("data")).alias("late_movements"),
        )
    )


def cash_days(lake: Lake, arrivals: FileStreamSource) -> StreamingQuery:
    """Start a query that upserts daily cash totals. Each entry counts once, on its movement date, even if late.

    Each micro-batch contains the full updated totals for the affected days, so replays are idempotent.
    """
    table = lake.table("fin", "gold", DAILY_TABLE)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with persisted(batch_df):
            table.upsert(batch_df, ["data", "grupo_dre"])

    daily_totals_df = aggregate_daily_totals(
        arrivals.read(lake.spark, CASH_BOOK_SCHEMA)
    )
    return arrivals.start(daily_totals_df, table, upsert_batch, output_mode="update")
