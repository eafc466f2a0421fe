"""Local and distributed connected components algorithms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup
from larder.session import materialize


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "end")
    )
    is_unconverged = (F.min("is_parent") == 0) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias("child")).agg(
        F.min("parent").alias("least")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as its ``parent``.

    Input edges must link a ``node`` to a smaller ``parent``. Component roots have no output row.
    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge
    count and converge in a polylogarithmic number of iterations. A node's neighbours are aggregated rather
    than collected, and each iteration is materialized in shared scratch storage.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    edges_df = materialize(edges_df.select("node", "parent").distinct(), "edges")
    while not _is_star_forest(edges_df):
        large_star_df = lookup(
            edges_df, _min_parents(edges_df), {"parent": "child"}, "least"
        )
        large_star_df = materialize(
            large_star_df.select(
                "node", F.coalesce(min_parent, parent).alias("parent")
            ),
            "edges",
        )
        small_star_df = lookup(
            large_star_df, _min_parents(large_star_df), {"node": "child"}, "least"
        )
        small_star_df = small_star_df.select(
            F.when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
        )
        edges_df = materialize(small_star_df.distinct(), "edges")
    return edges_df
