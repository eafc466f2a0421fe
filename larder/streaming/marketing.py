"""Streaming jobs over the lead interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.temporal import parse_timestamp, year_month
from larder.functions.text import lower_trim
from larder.marketing import silver
from larder.operators.cleaning import AS_IS, clean_or_drop
from larder.operators.joins import split_by_keys
from larder.session import persisted
from larder.sources.lake import Lake, with_ingestion_metadata
from larder.streaming.arrivals import FileStreamSource, append_idempotently

INTERACTION_SCHEMA = (
    "id_interacao bigint, id_lead bigint, id_campanha bigint, tipo string, canal string, data_hora string, "
    "descricao string"
)
HOURLY_TABLE = "fato_campanha_hora"
_HOURLY_KEYS = ("id_campanha", "hour_start")


def interactions_to_silver(lake: Lake, arrivals: FileStreamSource) -> StreamingQuery:
    """Append cleaned interactions to the silver table, dropping duplicates no matter how late they arrive."""
    table = lake.table("mkt", "silver", "interacao")
    cleaned_df = silver.interactions(arrivals.read(lake.spark, INTERACTION_SCHEMA))
    return arrivals.start(
        cleaned_df,
        table,
        lambda batch_df, batch_id: append_idempotently(
            table, with_ingestion_metadata(batch_df, "silver"), batch_id
        ),
    )


def campaign_hours(
    lake: Lake, arrivals: FileStreamSource, split_by_day: bool = True
) -> StreamingQuery:
    """Upsert hourly counts of interactions, distinct leads and reservations per campaign, with no late-data cutoff.

    An exact distinct count cannot be updated from the previous count, and keeping every hour's leads
    in streaming state would grow it without bound. Instead, a narrow projection of the interactions is
    appended to daily partitions, from which the hours affected by a micro-batch are recomputed. The
    aggregation deduplicates its input, so replaying a batch is idempotent. Each batch reads and rewrites
    only the affected partitions. If batches span years, set `split_by_day=False` to partition by month;
    the partitioning cannot be changed later.
    """
    partition_expr = (
        F.to_date("hour_start").cast("string")
        if split_by_day
        else year_month("hour_start")
    )
    hourly_table = lake.partitioned_table("mkt", "gold", HOURLY_TABLE, partition_expr)
    interactions_path = f"{hourly_table.path}/contacts"

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with persisted(batch_df):
            partitioned_df = batch_df.withColumn("part", partition_expr).hint(
                "rebalance", "part"
            )
            partitioned_df.write.mode("append").partitionBy("part").parquet(
                interactions_path
            )
            partition_paths = [
                f"{interactions_path}/part={partition}"
                for partition in hourly_table.partitions_of(batch_df)
            ]
            history_df = lake.spark.read.schema(batch_df.schema).parquet(
                *partition_paths
            )
            affected_df, _ = split_by_keys(
                history_df, batch_df.select(*_HOURLY_KEYS).distinct()
            )
            with persisted(_count_per_hour(affected_df)) as hourly_counts_df:
                hourly_table.upsert(hourly_counts_df, _HOURLY_KEYS)

    return arrivals.start(
        _bucket_by_hour(arrivals.read(lake.spark, INTERACTION_SCHEMA)),
        hourly_table,
        upsert_batch,
    )


def _bucket_by_hour(interactions_df: DataFrame) -> DataFrame:
    cleaners = {
        "id_interacao": AS_IS,
        "id_lead": AS_IS,
        "id_campanha": AS_IS,
        "tipo": lower_trim,
        "data_hora": parse_timestamp,
    }
    # Avoid date_trunc, which would convert the wall-clock time through the session time zone.
    return clean_or_drop(
        interactions_df, cleaners, required=["id_campanha", "data_hora"]
    ).selectExpr(
        "id_campanha",
        "timestampadd(HOUR, hour(data_hora), cast(date(data_hora) AS timestamp_ntz)) AS hour_start",
        "id_lead",
        "id_interacao",
        "tipo IN ('reserva', 'reserva feita') AS is_reservation",
    )


def _count_per_hour(interactions_df: DataFrame) -> DataFrame:
    return (
        interactions_df.distinct()
        .groupBy(*_HOURLY_KEYS)
        .agg(
            F.count("*").alias("interactions"),
            F.count_distinct("id_lead").alias("leads"),
            F.count_if("is_reservation").alias("reservations"),
        )
    )
