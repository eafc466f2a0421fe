"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Identical shingle sets are deduplicated, so exact duplicates add no further work.
2. ``set_cells`` partitions the sets into cells; large cells are split into tiles of bounded size.
3. In each tile, an R-tree over count vectors (``count_tree``) generates candidate pairs.
4. Only sets in a candidate pair are fetched, and their exact overlaps are computed.
5. Each tile emits link counts and a spanning forest instead of all pairs; ``components`` merges the forests.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import (
    Batches,
    annotate,
    valid_utf8_text,
    strings_to_buffers,
    map_text_batches,
)
from larder.llm.columns import bigint, integer_divide
from larder.llm.components import connected_components, local_components
from larder.llm.count_tree import (
    vectors_to_points,
    find_candidate_pairs,
    count_vector,
    is_similar,
)
from larder.llm.documents import broadcast_if_small, with_row_key, row_key, exclude_keys
from larder.llm.set_cells import SetBatch, assign_cells, most_common_shingles
from larder.llm.shingles import set_digests, shingle_sets
from larder.operators.joins import lookup
from larder.session import BUILD_SETTINGS, defaults, materialize

_KEY_TYPE = "struct<doc_id long, content long>"
_CHUNK_SHINGLES = 1 << 19
_MATRIX_CELLS = 1 << 22


def _profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each shingle set's digest, ``size`` and count ``vector``, and emit ``common`` shingles once per batch."""

    def profile_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            digests = set_digests(sets)
            common = SetBatch.of(sets, digests).common()
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "set_id": digests[:, 0],
                    "set_check": digests[:, 1],
                    "size": [len(shingles) for shingles in sets],
                    "vector": [count_vector(shingles) for shingles in sets],
                    "common": pa.ListArray.from_arrays(
                        [0] + [len(common)] * len(sets), common
                    ),
                }
            )

    common_type = "array<struct<shingle long, sets long, leader long>>"
    return map_text_batches(
        texts,
        profile_batches,
        f"key {_KEY_TYPE}, set_id long, set_check long, size long, vector binary, common {common_type}",
    )


def _assign_tiles(members: DataFrame, chunk_sets: int) -> DataFrame:
    """Split each cell into chunks and replicate its members to each of their tiles (a chunk or a pair of chunks).

    In a two-chunk ``tile``, ``far_side`` flags the members of the higher-numbered chunk.
    """
    num_chunks = 1 + F.greatest(
        integer_divide(F.count("*") - 1, chunk_sets),
        integer_divide(F.sum("size"), _CHUNK_SHINGLES),
    )
    has_eligible_homes = (F.min("home") < F.max("home")) | F.bool_or(
        F.col("home") == F.col("leader")
    )
    may_have_pairs = (F.count("*") > 1) & F.bool_or("native") & has_eligible_homes
    cells = members.groupBy("cell").agg(
        F.least(num_chunks, F.count("*")).alias("chunks"),
        may_have_pairs.alias("useful"),
    )
    with_chunks = lookup(
        members, cells.filter("useful"), {"cell": "cell"}, "chunks"
    ).filter(F.col("chunks").isNotNull())
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    other_chunk = F.col("other")
    return with_chunks.withColumn(
        "other", F.explode(F.sequence(bigint(0), F.col("chunks") - 1))
    ).select(
        *members.columns,
        (
            F.least(chunk, other_chunk) * F.col("chunks")
            + F.greatest(chunk, other_chunk)
        ).alias("tile"),
        (chunk != other_chunk).alias("two_sided"),
        (chunk > other_chunk).alias("far_side"),
    )


def _find_candidates(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return members of R-tree candidate pairs, each with an index (``slot``) and a bitmap of its ``partners``' slots.

    Among a leader's cells, a pair is assigned to the one where the smaller set is ``native``. Sets with
    the same ``home`` are paired only under that leader.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        points = vectors_to_points(tile["vector"].to_pylist(), tile["size"].to_numpy())
        if tile["two_sided"][0].as_py():
            is_right = tile["far_side"].to_numpy()
            left = np.flatnonzero(~is_right)
            right = np.flatnonzero(is_right)
            left_matches, right_matches = find_candidate_pairs(
                points[left], points[right], threshold
            )
            left = left[left_matches]
            right = right[right_matches]
        else:
            left, right = find_candidate_pairs(points, None, threshold)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        native = tile["native"].to_numpy()
        home = tile["home"].to_numpy()
        is_eligible = (home[left] != home[right]) | (
            home[left] == tile["leader"][0].as_py()
        )
        adjacency[left, right] = is_eligible & (native[left] | native[right])
        candidate_indices = np.flatnonzero(
            adjacency.any(axis=0) | adjacency.any(axis=1)
        )
        bitmaps = [
            row.tobytes()
            for row in np.packbits(
                adjacency[candidate_indices][:, candidate_indices], axis=1
            )
        ]
        candidates = tile.select(
            ["cell", "tile", "leader", "home", "node", "copies"]
        ).take(candidate_indices)
        slots = pa.array(np.arange(len(candidate_indices)))
        return candidates.append_column("slot", slots).append_column(
            "partners", pa.array(bitmaps, pa.binary())
        )

    schema = f"cell long, tile long, leader long, home long, node {_KEY_TYPE}, copies long, slot long, partners binary"
    return tiles.groupBy("cell", "tile").applyInArrow(search_tile, schema)


def _pairwise_overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = values[1:] == values[:-1]
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    set_indices = set_indices[equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    block_size = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, columns[-1] + 1 if len(columns) else 0, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros((len(sizes), columns[block][-1] + 1 - start), np.float32)
        incidence[set_indices[block], columns[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return, per tile, each ``node``'s verified document count (``links``) and its component's minimum node (``root``).

    Sets with different ``home`` values can share several leaders. Their link is counted only under the smallest.
    """

    def serialize_sets(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [shingles.tobytes() for shingles in shingle_sets(batch, width)],
                pa.binary(),
            )
        ]

    def verify_tile(tile: pa.Table) -> pa.Table:
        num_nodes = len(tile)
        leader = tile["leader"][0].as_py()
        home = tile["home"].to_numpy()
        nodes = tile["node"].combine_chunks()
        copies = tile["copies"].to_numpy()
        bitmaps = strings_to_buffers(tile["partners"].combine_chunks())[0].reshape(
            num_nodes, -1
        )
        adjacency = np.unpackbits(bitmaps, axis=1)[:, tile["slot"].to_numpy()].astype(
            bool
        )
        smaller_leaders = [
            [other for other in leaders if other < leader]
            for leaders in tile["leaders"].to_pylist()
        ]
        if any(smaller_leaders):
            shares_smaller_leader = (
                _pairwise_overlaps(
                    np.array([*chain(*smaller_leaders)]),
                    np.array([*map(len, smaller_leaders)]),
                )
                > 0
            )
            adjacency &= ~shares_smaller_leader | (home[:, None] == home)
        if adjacency.any():
            data, offsets = strings_to_buffers(tile["shingles"].combine_chunks())
            sizes = np.diff(offsets) // 8
            adjacency &= is_similar(
                _pairwise_overlaps(data.view(np.int64), sizes),
                sizes[:, None] + sizes,
                threshold,
            )
        link_counts = (adjacency | adjacency.T) @ copies
        linked = np.flatnonzero(link_counts)
        roots = local_components(num_nodes, *np.nonzero(adjacency))
        return pa.table(
            {
                "node": nodes.take(linked),
                "root": nodes.take(roots[linked]),
                "links": link_counts[linked],
            }
        )

    leaders = materialize(
        candidates.groupBy("node").agg(F.collect_set("leader").alias("leaders")),
        "candidate-sets",
    )
    candidate_texts = texts.join(
        broadcast_if_small(leaders.select(F.col("node").alias("key"))),
        "key",
        "left_semi",
    )
    # Materialized keys have nullable fields. Cast up front, as a cast in the join would shuffle the sets again.
    node = F.col("key").cast(_KEY_TYPE).alias("node")
    sets = annotate(
        candidate_texts, [node], serialize_sets, "shingles binary"
    ).dropDuplicates(["node"])
    members = candidates.join(sets.join(leaders, "node"), "node")
    return members.groupBy("cell", "tile").applyInArrow(
        verify_tile, f"node {_KEY_TYPE}, root {_KEY_TYPE}, links long"
    )


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, chunk_sets: int = 512
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), ``n_links`` (the number of directly linked rows), ``key`` and ``root`` (the component's smallest
    key). There are no false negatives; shingles are compared by 64-bit hash. ``chunk_sets`` only affects how
    the work is partitioned. Cost is quadratic in the number of distinct near duplicates of a text.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is one
    shingle, and long texts are not truncated. Null, empty and blank texts are never linked. Duplicate rows
    are preserved and linked to each other, and null ids sort first. Empty input yields an empty result, and
    extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(row_key().alias("key"), valid_utf8_text())
    with defaults(docs.sparkSession, BUILD_SETTINGS):
        profiles = materialize(_profile_shingle_sets(texts, width), "set-profiles")
        common = most_common_shingles(profiles.select(F.inline("common")))
        sets = profiles.filter(F.col("size") > 0).groupBy(
            "set_id", "set_check", "size", "vector"
        )
        sets = materialize(
            sets.agg(F.min("key").alias("node"), F.count("*").alias("copies")),
            "distinct-sets",
        )

        members = materialize(
            assign_cells(
                texts.select("text"), sets.drop("set_check"), common, width, ratio
            ),
            "cells",
        )
        candidates = materialize(
            _find_candidates(_assign_tiles(members, chunk_sets), ratio), "candidates"
        )
        forests = materialize(
            _verify_candidates(candidates, texts, width, ratio), "forests"
        )

        edges = forests.filter("node <> root").selectExpr(
            "greatest(node, root) AS node", "least(node, root) AS parent"
        )
        link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
        linked_sets = sets.join(link_counts, "node", "left").join(
            connected_components(edges), "node", "left"
        )
        join_keys = {"set_id": "set_id", "set_check": "set_check"}
        lookup_exprs = {
            "root": "coalesce(parent, node)",
            "links": "coalesce(links, 0) + copies - 1",
        }
        rows = lookup(
            profiles.select("key", "size", *join_keys),
            linked_sets,
            join_keys,
            **lookup_exprs,
        )
        root = F.coalesce("root", "key")
        report = rows.select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            root.doc_id.alias("component_id"),
            F.coalesce("links", bigint(0)).alias("n_links"),
            "key",
            root.alias("root"),
        )
        return materialize(report, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one row, the one with the smallest id, per ``find_near_duplicates`` component, preserving all columns.

    Rows with no words are never linked and are all kept.
    """
    near_duplicates = find_near_duplicates(docs, threshold, width).filter(
        F.col("n_links") > 0
    )
    is_root = F.col("key") == F.col("root")
    root_counts = near_duplicates.filter(is_root).groupBy("key").count()
    duplicate_roots = materialize(
        root_counts.filter(F.col("count") > 1).select("key"), "repeated-rows"
    )
    survivors = exclude_keys(
        docs, near_duplicates.filter(~is_root).select("key").union(duplicate_roots)
    )
    if duplicate_roots.isEmpty():
        return survivors
    deduped_roots = (
        with_row_key(docs)
        .join(broadcast_if_small(duplicate_roots), "key", "left_semi")
        .dropDuplicates(["key"])
    )
    return survivors.union(deduped_roots.select("row.*"))
