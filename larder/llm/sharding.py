"""Shuffle rows uniformly into evenly sized shards with a single exchange (after Gustedt, 2003).

The input is split into partitions. A communication matrix of hypergeometric draws determines how many
rows each partition sends to each shard. Each partition permutes its rows and sends contiguous ranges
of them, and each shard permutes the rows it receives.

Rows are identified by file path and row index, and both permutations are computed per row. As a result,
no task holds a whole partition or shard, no value can be a hot key, and task retries are deterministic.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columns import integer_divide, array_prefix_sums
from larder.llm.documents import broadcast_if_small
from larder.llm.draws import allocate_to_shards, permute_index
from larder.session import materialize

# The matrix is broadcast at 16 bytes per cell. Files are grouped into as many partitions as this limit allows.
MAX_CELLS = 1 << 21
_MAX_PARTITIONS = 256


def _with_file_positions(df: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Return each ``row`` with its ``file`` and ``index``, and per-file row counts; None unless ``df`` reads whole files."""
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(
            metadata.file_path.alias("file"),
            metadata.row_index.alias("index"),
            F.struct("*").alias("row"),
        )
    except AnalysisException:
        return None
    is_contiguous = (F.count_distinct("index") == F.count("*")) & (
        F.max("index") + 1 == F.count("*")
    )
    files = materialize(
        indexed.groupBy("file").agg(
            F.count("*").alias("rows"), is_contiguous.alias("gapless")
        ),
        "files",
    )
    return (indexed, files) if files.filter(~F.col("gapless")).isEmpty() else None


def _assign_file_partitions(files: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each file a ``partition`` and a row offset (``before``) within that partition."""
    grouped = files.withColumn(
        "partition", F.ntile(num_partitions).over(Window.orderBy("file")) - 1
    )
    row_offset = F.sum("rows").over(
        Window.partitionBy("partition").orderBy("file")
    ) - F.col("rows")
    return grouped.select("file", "rows", "partition", row_offset.alias("before"))


def _communication_matrix(files: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Compute the source offset (``leaves``) and target offset (``arrives``) for each ``partition`` and shard."""
    sizes = files.groupBy("partition").agg(F.sum("rows").alias("rows"))
    totals = sizes.agg(
        F.sort_array(F.collect_list(F.struct("partition", "rows"))).rows.alias("counts")
    )
    allocated = allocate_to_shards(totals, num_shards, seed).withColumn(
        "ends", array_prefix_sums(F.col("counts"))
    )
    cells = allocated.select(
        "shard",
        F.posexplode(F.arrays_zip("counts", "starts", "ends")).alias(
            "partition", "cell"
        ),
    )
    source_offset = F.col("cell.starts")
    target_offset = F.col("cell.ends") - F.col("cell.counts")
    offsets = F.sort_array(
        F.collect_list(
            F.struct(
                "shard", source_offset.alias("leaves"), target_offset.alias("arrives")
            )
        )
    )
    return cells.groupBy("partition").agg(
        F.sum("cell.counts").alias("partition_rows"),
        offsets.leaves.alias("leaves"),
        offsets.arrives.alias("arrives"),
    )


def shard_rows(
    df: DataFrame, num_shards: int, seed: int = 0, rows_per_task: int = 8192
) -> DataFrame:
    """Shuffle ``df`` uniformly and add each row's ``shard`` and ``slot``, a contiguous 0-based index in the shard.

    Shard sizes differ by at most one row. Each output partition holds at most ``rows_per_task``
    consecutive slots of one shard, in order. Any input other than a plain read of whole Parquet files is
    first materialized to shared scratch space. The result is deterministic for the same files and seed.

    Column values are never inspected, so nulls, empty or long texts and ties have no effect, and each
    duplicate row gets its own slot. Empty input gives empty output, and with fewer rows than shards the
    last shards are empty. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    """
    if not 1 <= num_shards <= MAX_CELLS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_CELLS}")
    df = df.drop("shard", "slot")
    indexed, files = _with_file_positions(df) or _with_file_positions(
        materialize(df, "unsharded")
    )
    total_rows = files.agg(F.sum("rows")).first()[0] or 0
    files = materialize(
        _assign_file_partitions(files, min(_MAX_PARTITIONS, MAX_CELLS // num_shards)),
        "partitions",
    )
    matrix = materialize(_communication_matrix(files, num_shards, seed), "matrix")

    shard = F.col("shard")
    rank = F.col("rank")
    source_offsets = F.col("leaves")
    permutation_key = F.xxhash64(F.lit(seed), F.lit("send"), "partition")
    sizes = matrix.select("partition", "partition_rows", permutation_key.alias("key"))
    sent = (
        indexed.join(broadcast_if_small(files), "file")
        .join(F.broadcast(sizes), "partition")
        .withColumn(
            "rank",
            permute_index(
                F.col("before") + F.col("index"), F.col("partition_rows"), F.col("key")
            ),
        )
        .select("row", "partition", "rank", F.lit(0).alias("shard"))
        .join(F.broadcast(matrix), "partition")
    )
    # Binary search for the last shard whose source offset is at most the row's rank.
    for bit in reversed(range((num_shards - 1).bit_length())):
        candidate = shard + (1 << bit)
        sent = sent.withColumn(
            "shard",
            F.when(F.get(source_offsets, candidate) <= rank, candidate).otherwise(
                shard
            ),
        )

    received = sent.select(
        "row",
        "shard",
        (F.get("arrives", shard) + rank - F.get(source_offsets, shard)).alias(
            "arrival"
        ),
        (
            total_rows // num_shards + (shard < total_rows % num_shards).cast("long")
        ).alias("shard_rows"),
        F.xxhash64(F.lit(seed), F.lit("receive"), shard).alias("key"),
    )
    slot = permute_index(F.col("arrival"), F.col("shard_rows"), F.col("key"))
    with_slots = received.select("row", "shard", slot.alias("slot"))
    tasks_per_shard = max(1, math.ceil(total_rows / num_shards / rows_per_task))
    partition_id = (
        shard * tasks_per_shard + integer_divide(F.col("slot"), rows_per_task)
    ).cast("int")
    shuffled = with_slots.repartitionById(
        num_shards * tasks_per_shard, partition_id
    ).sortWithinPartitions("shard", "slot")
    return shuffled.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shard_rows`` as Parquet to a new directory, partitioned by shard and in slot order."""
    sharded.write.partitionBy("shard").parquet(path)
