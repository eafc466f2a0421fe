"""Weighted mixing of data sources, with exact quotas and evenly mixed output shards.

Each source is treated as a stream of words: its documents in a seeded random order, repeated for as
many epochs as its target requires. The stream is truncated at the target and split into blocks. A tree of
multivariate hypergeometric draws allocates each source's block count across the shards. Each shard takes
its slice of a permutation of those blocks and then shuffles its documents.

Planning uses only narrow metadata rows; the text is not shuffled until the plan is applied.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columns import NOT_SPACE, SPACE, bigint, integer_divide, text_or_empty
from larder.llm.documents import with_row_key, row_key
from larder.llm.draws import allocate_to_shards, permute_index
from larder.operators.joins import lookup
from larder.session import materialize

# Limits the sources in a training mix: their table is broadcast, and every tree node stores a count per source.
MAX_SOURCES = 50_000
_MIN_SHARDS, _SHARD_WORDS = 16, 1 << 22
_MAX_REPEATS_PER_CHUNK = 1 << 12


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for a data mix.

    A document is identified by its ``key`` and ``repeat``, a zero-based index among rows with the same key.
    ``documents`` holds each one's ``source``, ``size``, ``source_size`` and ``target``. ``draws`` has one row
    per sampled copy: its ``size``, the number of ``words`` sampled, its ``shard`` and its ``order`` in that shard.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int
    has_repeats: bool

    def report(self) -> DataFrame:
        """Report the words ``taken``, number of ``copies`` and output ``shards`` of every document, sampled or not."""
        draw_stats = self.draws.groupBy("key", "repeat").agg(
            F.sum("words").alias("taken"),
            F.count("*").alias("copies"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        return self.documents.join(draw_stats, ["key", "repeat"], "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", bigint(0)).alias("taken"),
            "source",
            F.coalesce("copies", bigint(0)).alias("copies"),
            F.coalesce("shards", F.array()).alias("shards"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the ``docs`` it was built from, keeping their columns, with one partition per shard."""
        row_num = F.row_number().over(
            Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
        )
        deduped = (
            with_row_key(docs, "source")
            .withColumn("copy", row_num)
            .filter(F.col("copy") == 1)
            .drop("copy")
        )
        sampled = deduped.join(self.draws.filter(F.col("repeat") == 0), "key")
        if self.has_repeats:
            # Only draws of duplicate rows can share a hot key, so use the skew-aware join for those alone.
            dupes = deduped.join(
                self.documents.filter(F.col("repeat") == 1), "key", "left_semi"
            )
            sampled = sampled.unionByName(
                lookup(
                    self.draws.filter(F.col("repeat") > 0), dupes, {"key": "key"}, "row"
                )
            )
        text, n_words = F.col("row.text"), F.col("words")
        prefix = F.array_join(
            F.slice(
                F.regexp_extract_all(text, F.lit(f"{SPACE}*+{NOT_SPACE}*"), 0),
                1,
                n_words,
            ),
            "",
        )
        row = F.col("row").withField(
            "text", F.when(n_words < F.col("size"), prefix).otherwise(text)
        )
        assigned = sampled.select("shard", "order", row.alias("row"))
        return (
            assigned.repartitionById(self.shards, "shard")
            .sortWithinPartitions("order")
            .select("row.*")
        )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Build an expression that maps source names to weights, defaulting to 0 for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _repeat_rows(key_counts: DataFrame) -> DataFrame:
    """Explode each row into ``count`` copies, indexed from 0 in ``repeat``, in chunks to avoid task skew."""
    count = F.col("count")
    chunk_start = F.col("first")
    chunks = key_counts.withColumn(
        "first",
        F.explode(F.sequence(bigint(0), count - 1, bigint(_MAX_REPEATS_PER_CHUNK))),
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + _MAX_REPEATS_PER_CHUNK, count) - 1
    )
    return (
        chunks.repartition("key", "first")
        .withColumn("repeat", F.explode(indices))
        .drop("first")
    )


def _allocate_word_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess.

    This is water-filling. As sources are capped in order of exhaustion, the remaining words per unit of
    weight rise to the correct level and then fall, so that level is the maximum over all sources.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    exhaustion_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    capped = F.coalesce(
        F.sum(cap).over(exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    uncapped_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(exhaustion_order)
        + weight
    )
    level = F.when(
        weight > 0,
        (F.sum("source_size").over(global_window) * float(share) - capped)
        / uncapped_weight,
    )
    words_per_weight = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    target = F.least(cap, weight * words_per_weight)
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def _with_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's word offset within its source's stream.

    The prefix sum over n documents uses about sqrt(n) buckets of sqrt(n) rows, so no task processes a whole source.
    """
    sort_hash = F.xxhash64(F.lit(seed), "key", "repeat")
    bucketed = documents.withColumn(
        "bucket", F.pmod(sort_hash, F.ceil(F.sqrt("documents")))
    )
    bucket_sizes = bucketed.groupBy("kind", "bucket").agg(F.sum("size").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("kind").orderBy("bucket")
    ) - F.col("words")
    bucket_window = Window.partitionBy("kind", "bucket").orderBy(
        sort_hash, "key", "repeat"
    )
    offset_in_bucket = F.sum("size").over(bucket_window) - F.col("size")
    joined = bucketed.join(
        bucket_sizes.select("kind", "bucket", bucket_offset.alias("before")),
        ["kind", "bucket"],
    )
    return joined.withColumn("offset", F.col("before") + offset_in_bucket)


def _assign_blocks_to_shards(
    sources: DataFrame, block_words: int, shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of each source, identified by its index ``kind``."""
    quotas = sources.select(
        "kind",
        integer_divide(F.col("quota") + block_words - 1, block_words).alias("blocks"),
    )
    totals = quotas.agg(
        F.sort_array(F.collect_list(F.struct("kind", "blocks"))).blocks.alias("counts")
    )
    allocations = allocate_to_shards(totals, shards, seed).repartition(shards, "shard")
    ranges = allocations.select(
        "shard", F.posexplode(F.arrays_zip("counts", "starts")).alias("kind", "part")
    )
    start = F.col("part.starts")
    count = F.col("part.counts")
    ranks = ranges.filter(count > 0).withColumn(
        "rank", F.explode(F.sequence(start, start + count - 1))
    )
    block = permute_index(
        F.col("rank"), F.col("blocks"), F.xxhash64(F.lit(seed), "kind")
    )
    return ranks.join(F.broadcast(quotas), "kind").select(
        "kind", block.alias("block"), "shard"
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    whole_documents: bool = False,
    shards: int | None = None,
    block_words: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, allocated across ``source`` values by ``weight``.

    ``weight`` is an expression over ``source`` and ``source_size``, such as ``weights_by_name(...)`` or
    ``pow("source_size", 0.7)``; null and negative weights count as 0. No document is sampled more than
    ``max_epochs`` times. Each source meets its word target exactly, because the draw that crosses it is
    truncated; with ``whole_documents`` that draw is instead kept or dropped, whichever is closer to the target.
    By default a shard holds about four million words.

    A null source is treated as its own source. Documents without words are never sampled, and a long document
    is assigned unsplit to the block where it starts. Duplicate rows count as separate documents, and null
    ids are treated like any other id. Empty input gives an empty mix. Extra columns pass through
    ``MixPlan.apply`` regardless of name; rows with the same id, source and text all take their extra
    values from one of those rows. The plan depends on the rows and the seed, not on partitioning.
    """
    size = F.regexp_count(text_or_empty(), F.lit(f"{NOT_SPACE}+")).cast("long")
    doc_sizes = docs.select(
        row_key("source").alias("key"), "source", size.alias("size")
    )
    counts = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).count(), "document-sizes"
    )

    source_stats = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.sum("count").alias("documents"),
        F.bool_or(F.col("count") > 1).alias("has_repeats"),
    )
    weighted = source_stats.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    extra_cols = {
        "kind": F.row_number().over(Window.orderBy("source")) - 1,
        "quota": F.round("target").cast("long"),
    }
    sources = materialize(
        _allocate_word_targets(weighted, share, max_epochs).withColumns(extra_cols),
        "source-targets",
    )
    n_sources, total_words, has_repeats = sources.agg(
        F.count("*"), F.sum("quota"), F.bool_or("has_repeats")
    ).first()
    if n_sources > MAX_SOURCES:
        raise ValueError(
            f"{n_sources} sources are more than the {MAX_SOURCES} that a mix can weigh; group them"
        )
    shards = shards or max(_MIN_SHARDS, math.ceil((total_words or 0) / _SHARD_WORDS))

    expanded = (
        materialize(_repeat_rows(counts), "repeats")
        if has_repeats
        else counts.withColumn("repeat", bigint(0))
    )
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    documents = expanded.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))
    size = F.col("size")
    start = F.col("start")
    quota = F.col("quota")
    epochs = _with_offsets(documents.filter(size > 0), seed).withColumn(
        "epoch", F.explode(F.lit([*range(max_epochs)]))
    )
    candidates = epochs.withColumn(
        "start", F.col("epoch") * F.col("source_size") + F.col("offset")
    )
    if whole_documents:
        sampled = candidates.filter(start + size / 2 < quota).withColumn("words", size)
    else:
        sampled = candidates.filter(start < quota).withColumn(
            "words", F.least(size, quota - start)
        )
    sort_hash = F.xxhash64(F.lit(seed), "epoch", "key", "repeat")
    draws = (
        sampled.withColumn("block", integer_divide(start, block_words))
        .join(
            _assign_blocks_to_shards(sources, block_words, shards, seed),
            ["kind", "block"],
        )
        .select("key", "repeat", "size", "words", "shard", sort_hash.alias("order"))
    )
    doc_metadata = documents.select(
        "key", "repeat", "source", "size", "source_size", "target"
    )
    return MixPlan(
        doc_metadata,
        materialize(draws, "draws") if has_repeats else draws,
        shards,
        bool(has_repeats),
    )
