"""Uniqueness and referential integrity audits across many tables in one job.

The key columns of all checks are unioned and aggregated together. The number of shuffles is
independent of the number of checks, and each shuffle carries one pre-aggregated row per key value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import total
from larder.operators.joins import union_all
from larder.session import create_local_df


class UniqueKey(NamedTuple):
    """Columns that should uniquely identify a row in a table."""

    table: str
    columns: tuple[str, ...]


class Relationship(NamedTuple):
    """A foreign key column whose non-null values should exist in a column of a parent table."""

    table: str
    column: str
    parent: str
    parent_column: str


def audit_keys(tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey]) -> DataFrame:
    """Count the duplicated values (``bad_keys``) and affected rows (``bad_rows``) for each unique key.

    Nulls compare equal. ``tabela`` and ``colunas`` identify the key; ``checked_rows`` is the table's row count.
    """

    def select_key_values(check_id: int, key: UniqueKey) -> DataFrame:
        dtypes = dict(tables[key.table].dtypes)
        key_exprs = [
            f"{name} AS `part {position} {dtypes[name]}`"
            for position, name in enumerate(key.columns)
        ]
        return tables[key.table].selectExpr(f"{check_id} AS check", *key_exprs)

    unioned = union_all(
        select_key_values(check_id, key) for check_id, key in enumerate(keys)
    )
    key_counts = (
        unioned.groupBy(unioned.columns).count().withColumn("bad", F.col("count") > 1)
    )
    return _summarize_checks(
        key_counts,
        [(key.table, ",".join(key.columns)) for key in keys],
        "tabela string, colunas string",
    )


def audit_relationships(
    tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]
) -> DataFrame:
    """Count the orphaned foreign key values (``bad_keys``) and affected rows (``bad_rows``) for each relationship.

    ``tabela``, ``colunas`` and ``parent`` identify the relationship; ``checked_rows`` is the table's row count.
    Each table is scanned once for all its foreign and referenced keys, which are matched in one aggregation.
    """
    # Encode parent columns as integers to avoid hashing and shuffling their names with every value. Relationships to the
    # same parent column get consecutive ids: the first identifies the column (target), and slot is the offset from it.
    relationships = sorted(
        relationships, key=lambda rel: (rel.parent, rel.parent_column)
    )
    parent_keys = [(rel.parent, rel.parent_column) for rel in relationships]
    exprs_by_table = defaultdict(list)
    for check_id, (rel, parent_key) in enumerate(zip(relationships, parent_keys)):
        target_id = parent_keys.index(parent_key)
        exprs_by_table[rel.table].append(
            f"struct({target_id} AS target, {check_id - target_id} AS slot, {rel.column} AS value)"
        )
        if check_id == target_id:
            exprs_by_table[rel.parent].append(
                f"struct({target_id} AS target, NULL AS slot, {rel.parent_column} AS value)"
            )
    unioned = union_all(
        tables[table].selectExpr(f"inline(array({', '.join(exprs)}))")
        for table, exprs in exprs_by_table.items()
    )
    reference_counts = [
        F.count_if(F.col("slot") == slot)
        for slot in range(max(map(parent_keys.count, parent_keys)))
    ]
    key_counts = (
        unioned.groupBy("target", "value")
        .agg(
            F.bool_or(F.isnull("slot")).alias("found"),
            F.array(*reference_counts).alias("uses"),
        )
        .select("*", F.posexplode("uses").alias("slot", "count"))
        .filter("count > 0")
        .selectExpr(
            "target + slot AS check", "count", "value IS NOT NULL AND NOT found AS bad"
        )
    )
    labels = [(rel.table, rel.column, rel.parent) for rel in relationships]
    return _summarize_checks(
        key_counts, labels, "tabela string, colunas string, parent string"
    )


def _summarize_checks(
    key_counts: DataFrame, labels: Sequence[tuple[str, ...]], label_schema: str
) -> DataFrame:
    """Aggregate the counts per check. Checks on empty tables produce a row of zeros."""
    label_rows = [(check_id, *label) for check_id, label in enumerate(labels)]
    totals = key_counts.groupBy("check").agg(
        F.sum("count").alias("checked_rows"),
        F.count_if("bad").alias("bad_keys"),
        total("count", F.col("bad")).alias("bad_rows"),
    )
    labels_df = create_local_df(
        key_counts.sparkSession, label_rows, f"check int, {label_schema}"
    )
    return labels_df.join(totals, "check", "left").fillna(0).drop("check")
