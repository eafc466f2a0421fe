"""Traversal of parent-child hierarchies of arbitrary depth that may contain cycles.

Both operators take one row per node, with columns ``id`` and ``parent``. They use pointer doubling,
so a chain of length n takes about log2(n) iterations, each over one row per node; the transitive
closure is never built. Every iteration is materialized to shared scratch storage, so losing an
executor costs at most the current iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.grouping import with_preceding_max
from larder.operators.joins import lookup, union_all
from larder.session import materialize


def _materialize_and_count(nodes: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Materialize one iteration and count the nodes that match a SQL condition."""
    materialized = materialize(nodes, "hierarchy")
    return materialized, materialized.filter(condition).count()


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's root by following parent links until the parent is null or does not exist.

    Returns ``id``, the root (``top_id``), the distance to it (``depth``) and the root's dangling parent
    reference, if any (``missing_parent``). The last three are null for nodes in or below a cycle.
    """
    state, unresolved_count = _materialize_and_count(
        lookup(nodes, nodes, {"parent": "id"}, known_parent="id").selectExpr(
            "id",
            "coalesce(known_parent, id) AS reached",
            "if(known_parent IS NULL, 0L, 1L) AS steps",
            "known_parent IS NULL AS arrived",
            "if(known_parent IS NULL, parent, NULL) AS missing_parent",
        ),
        "NOT arrived",
    )
    # If an iteration resolves no new nodes, all remaining nodes are in or below a cycle.
    prev_unresolved_count = None
    while unresolved_count not in (0, prev_unresolved_count):
        unresolved = state.filter("NOT arrived").selectExpr(
            "id", "reached AS stop", "steps AS steps_to_stop"
        )
        advanced = lookup(
            unresolved,
            state,
            {"stop": "id"},
            "reached",
            "steps",
            "arrived",
            "missing_parent",
        ).selectExpr(
            "id",
            "reached",
            "steps_to_stop + steps AS steps",
            "arrived",
            "missing_parent",
        )
        prev_unresolved_count = unresolved_count
        state, unresolved_count = _materialize_and_count(
            state.filter("arrived").unionByName(advanced), "NOT arrived"
        )
    return state.selectExpr(
        "id",
        "if(arrived, reached, NULL) AS top_id",
        "if(arrived, steps, NULL) AS depth",
        "missing_parent",
    )


def aggregate_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum non-null ``measures`` over each node's descendants.

    Returns ``id``, the sums, and ``levels``: the shortest-path distance from the farthest descendant,
    0 for a leaf. Each descendant is counted once, and a node in a cycle is not its own descendant.
    """
    subtrees, cycle_node_count = _aggregate_subtrees(nodes, measures)
    totals = subtrees.filter("NOT growing").select("id", "levels", *measures)
    if cycle_node_count:
        totals = totals.unionByName(_aggregate_cycles(nodes, subtrees, measures))
    own_measures = nodes.selectExpr(
        "id", *[f"{name} AS _own_{name}" for name in measures]
    )
    return totals.join(own_measures, "id").selectExpr(
        "id", "levels", *[f"{name} - _own_{name} AS {name}" for name in measures]
    )


def _aggregate_subtrees(
    nodes: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, int]:
    """Sum ``measures`` over each node's subtree, including the node itself, and count the nodes in cycles.

    Before each iteration, a node's total covers the nodes fewer than ``stride`` levels below it, and
    its ``ancestor`` is exactly ``stride`` levels up. Propagating the total to that ancestor doubles the
    stride. Only nodes in a cycle never stop ``growing``; their totals count nodes more than once.
    """
    state = nodes.selectExpr(
        "id", "parent", "parent AS ancestor", "0L AS levels", *measures
    )
    stride, prev_growing_count = 1, None
    while True:
        advanced = lookup(
            state, state, {"ancestor": "id"}, further="ancestor"
        ).selectExpr(
            "id",
            "parent",
            "further AS ancestor",
            "levels",
            *measures,
            "true AS is_node",
        )
        contributions = state.filter("ancestor IS NOT NULL").selectExpr(
            "ancestor AS id",
            f"levels + {stride} AS levels",
            *measures,
            "false AS is_node",
        )
        merged = (
            union_all([advanced, contributions])
            .groupBy("id")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("parent", "ancestor", "levels", "is_node")
                ],
                *[F.sum(name).alias(name) for name in measures],
            )
        )
        state, growing_count = _materialize_and_count(
            merged.filter("is_node").withColumn(
                "growing", F.col("levels") == 2 * stride - 1
            ),
            "growing",
        )
        if growing_count in (0, prev_growing_count):
            return state, growing_count
        stride = 2 * stride
        prev_growing_count = growing_count


def _aggregate_cycles(
    nodes: DataFrame, subtrees: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute totals for nodes in cycles. Each total covers the whole cycle and all subtrees attached to it."""
    cycle_nodes = subtrees.filter("growing").select("id", "parent")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    own_measures = nodes.selectExpr("id", "0L AS levels", *measures)
    child_subtrees = subtrees.filter("NOT growing").selectExpr(
        "parent AS id", "levels + 1 AS levels", *measures
    )
    acyclic_totals = (
        union_all([own_measures, child_subtrees])
        .groupBy("id")
        .agg(F.max("levels").alias("levels"), *sum_exprs)
    )
    positioned_nodes = materialize(
        _assign_cycle_positions(cycle_nodes)
        .join(acyclic_totals, "id")
        .withColumn("farthest", F.expr("position + levels")),
        "cycles",
    )
    cycle_totals = positioned_nodes.groupBy("cycle").agg(
        F.count("*").alias("length"), F.max("farthest").alias("overall"), *sum_exprs
    )
    # Paths that enter the cycle at an earlier position must wrap around to reach the current node.
    positions = with_preceding_max(
        positioned_nodes.drop(*measures), "cycle", "position", "farthest", "earlier"
    )
    return lookup(
        positions, cycle_totals, {"cycle": "cycle"}, "length", "overall", *measures
    ).selectExpr(
        "id", "greatest(overall, earlier + length) - position AS levels", *measures
    )


def _assign_cycle_positions(cycle_nodes: DataFrame) -> DataFrame:
    """Label each node with the minimum id in its cycle (``cycle``) and its distance to that id (``position``)."""
    state = cycle_nodes.selectExpr(
        "id",
        "parent AS ahead",
        "least(id, parent) AS cycle",
        "if(parent < id, 1L, 0L) AS position",
    )
    stride, updated_count = 1, None
    while updated_count != 0:
        joined = lookup(
            state,
            state,
            {"ahead": "id"},
            further="ahead",
            least_beyond="cycle",
            steps_beyond="position",
        )
        state, updated_count = _materialize_and_count(
            joined.selectExpr(
                "id",
                "further AS ahead",
                "least_beyond < cycle AS improved",
                f"if(least_beyond < cycle, {stride} + steps_beyond, position) AS position",
                "least(cycle, least_beyond) AS cycle",
            ),
            "improved",
        )
        stride *= 2
    return state.select("id", "cycle", "position")
