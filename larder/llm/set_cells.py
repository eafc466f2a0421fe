"""Partition shingle sets into small overlapping cells so that any two similar sets share a cell.

A single R-tree over the corpus would not fit in a task or prune well, so each cell gets its own.
Cells are based on prefix filtering: under any global shingle order, similar sets share several prefix
shingles (Wang et al., 2012). Each prefix shingle routes its sets to the cell of one leader, so a group
of near-duplicates lands in a few cells instead of one per shingle. Common shingles sort last, so
boilerplate shared by many documents does not put them in the same cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.batches import Batches, map_text_batches, lengths_to_offsets
from larder.llm.columns import integer_divide
from larder.llm.shingles import set_digests, shingle_sets

# A shingle is common if it occurs in at least this many distinct sets of a batch. The most common are
# sent to every task, at 24 bytes each. Both limits only affect cell size, never which pairs are found.
_COMMON_SHINGLE_THRESHOLD = 4
MAX_COMMON_SHINGLES = 250_000
# Extend each prefix by size // _SURPLUS shingles beyond the length that guarantees a match. Similar
# sets then share that many more, which filters out sets that overlap in a few shingles by chance.
_SURPLUS = 32


@dataclass(frozen=True)
class SetBatch:
    """The distinct non-empty shingle sets of a text batch, concatenated, each with a 64-bit id."""

    ids: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray], digests: np.ndarray) -> SetBatch:
        indices = [
            index
            for index in np.unique(digests, axis=0, return_index=True)[1]
            if len(sets[index])
        ]
        sizes = np.array([len(sets[index]) for index in indices], np.int64)
        shingles = np.concatenate(
            [np.zeros(0, np.int64), *(sets[index] for index in indices)]
        )
        return cls(digests[indices, 0], sizes, shingles)

    def common(self) -> pa.StructArray:
        """Return each common ``shingle``, the number of ``sets`` containing it, and their minimum id as ``leader``."""
        sorted_shingles = np.sort(self.shingles)
        lag = _COMMON_SHINGLE_THRESHOLD - 1
        shingles = pc.unique(
            sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]]
        )
        common_indices = pc.index_in(self.shingles, shingles).fill_null(-1).to_numpy()
        positions = np.flatnonzero(common_indices >= 0)
        leaders = np.full(len(shingles), np.iinfo(np.int64).max)
        np.minimum.at(
            leaders,
            common_indices[positions],
            np.repeat(self.ids, self.sizes)[positions],
        )
        set_counts = np.bincount(common_indices[positions], minlength=len(shingles))
        return pa.StructArray.from_arrays(
            [shingles, set_counts, leaders], ["shingle", "sets", "leader"]
        )


def most_common_shingles(batch_counts: DataFrame) -> pa.Table:
    """Aggregate ``SetBatch.common`` across batches and return the top shingles and leaders, most common last."""
    totals = batch_counts.groupBy("shingle").agg(
        F.sum("sets").alias("sets"), F.min("leader").alias("leader")
    )
    top = totals.orderBy(F.desc("sets"), "shingle").limit(MAX_COMMON_SHINGLES).toArrow()
    return top.sort_by([("sets", "ascending"), ("shingle", "ascending")])


def _prefix_postings(
    texts: DataFrame, common: pa.Table, width: int, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix as its ``rare`` shingles and the ``leaders`` of its common shingles."""
    common_shingles = common["shingle"].combine_chunks()
    common_leaders = common["leader"].to_numpy()
    list_type = pa.list_(pa.int64())

    def build_postings(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            distinct_sets = SetBatch.of(sets, set_digests(sets))
            ranks = (
                pc.index_in(distinct_sets.shingles, common_shingles)
                .fill_null(-1)
                .to_numpy()
            )
            rare, leaders = [], []
            for start, size in zip(
                lengths_to_offsets(distinct_sets.sizes).tolist(),
                distinct_sets.sizes.tolist(),
            ):
                prefix_len = size - math.ceil(threshold * size) + 1 + size // _SURPLUS
                set_ranks = ranks[start : start + size]
                prefix = distinct_sets.shingles[start : start + size][set_ranks < 0][
                    :prefix_len
                ]
                rare.append(prefix)
                leaders.append(
                    common_leaders[np.sort(set_ranks)[len(prefix) : prefix_len]]
                    if len(prefix) < prefix_len
                    else []
                )
            columns = [
                distinct_sets.ids,
                pa.array(rare, list_type),
                pa.array(leaders, list_type),
            ]
            yield pa.record_batch(columns, names=["set_id", "rare", "leaders"])

    return map_text_batches(
        texts, build_postings, "set_id long, rare array<long>, leaders array<long>"
    )


def _assign_leaders(postings: DataFrame) -> DataFrame:
    """Return one row per set and ``leader``, with the set's ``home`` and its count of ``shared`` prefix shingles.

    ``home`` is the leader with the most shingles. ``at_stake`` is the running total of the set's shingles
    over its leaders, in ascending order of shingle count.

    The leader of a rare shingle is the minimum id of the sets with it in their prefix. Leaders of common
    shingles are precomputed, so their rows are partitioned by set id in the window, which avoids hot keys.
    """
    common = F.when(
        F.size("leaders") > 0,
        F.array(F.struct(F.col("set_id").alias("rare"), "leaders")),
    )
    rare = F.arrays_zip("rare", F.array().cast("array<array<long>>").alias("leaders"))
    exploded = postings.select(
        "set_id",
        F.inline(F.when(common.isNull(), rare).otherwise(F.concat(rare, common))),
    )
    shingle_window = Window.partitionBy("rare")
    min_id = F.min("set_id").over(shingle_window)
    max_id = F.max("set_id").over(shingle_window)
    with_leaders = exploded.select(
        "set_id",
        F.coalesce("leaders", F.when(min_id < max_id, F.array(min_id))).alias(
            "leaders"
        ),
    )
    leader_counts = (
        with_leaders.select("set_id", F.explode("leaders").alias("leader"))
        .groupBy("set_id", "leader")
        .count()
    )
    running_window = Window.partitionBy("set_id").orderBy("count", "leader")
    set_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return leader_counts.select(
        "set_id",
        "leader",
        F.last("leader").over(set_window).alias("home"),
        F.sum("count").over(set_window).alias("shared"),
        F.sum("count").over(running_window).alias("at_stake"),
    )


def assign_cells(
    texts: DataFrame, sets: DataFrame, common: pa.Table, width: int, threshold: Fraction
) -> DataFrame:
    """Expand ``sets`` (``set_id``, ``size``) to one row per assigned ``cell``, with ``leader`` and ``home``.

    Each leader has one cell per power-of-two size band. A set is assigned to its own band, where it is
    ``native``, and to every smaller band that could contain a similar set.

    As the corpus grows, sets gain more leaders through chance overlaps of one or two shingles. A set's
    lowest-count leaders are pruned as long as they cover at most half of its surplus (extra prefix)
    shingles. Similar sets share more shingles than the surplus, so they still have a leader in common.
    """
    size = F.col("size")
    min_match_size = integer_divide(
        size * threshold.numerator + threshold.denominator - 1, threshold.denominator
    )
    surplus = integer_divide(min_match_size, _SURPLUS)
    native_band = F.length(F.bin(size))
    return (
        sets.join(
            _assign_leaders(_prefix_postings(texts, common, width, threshold)), "set_id"
        )
        .filter((F.col("shared") > surplus) & (2 * F.col("at_stake") > surplus))
        .withColumn(
            "band", F.explode(F.sequence(F.length(F.bin(min_match_size)), native_band))
        )
        .withColumns(
            {
                "cell": F.xxhash64("leader", "band"),
                "native": F.col("band") == native_band,
            }
        )
        .drop("set_id", "shared", "at_stake", "band")
    )
