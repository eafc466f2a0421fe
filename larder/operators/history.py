"""Attribute history tracking as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import split_by_keys


def merge_versions(
    history: DataFrame | None,
    changes: DataFrame,
    key: str,
    sequence_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Merge changes into an SCD2 history with one version per ``key`` and day.

    ``history`` is None on the initial load. A change takes effect on its ``valid_from``, same-day
    changes are ordered by ``sequence_col``, and a null attribute keeps its previous value. Each version
    records in ``set_by`` which of that day's changes set each attribute. This makes the merge idempotent
    and lets a backdated change be inserted and forward-filled without replaying earlier changes.

    Only keys present in ``changes`` are recomputed. They are first aggregated to one row per day, so
    even a hot key's window is bounded by the number of days.
    """
    change_structs = [
        F.when(
            F.isnotnull(name),
            F.struct(F.col(sequence_col).alias("change"), F.col(name).alias("value")),
        ).alias(name)
        for name in attributes
    ]
    updates = changes.select(key, "valid_from", *change_structs)
    if history is None:
        return _build_versions(updates, key, attributes)
    affected, unchanged = split_by_keys(history, changes.select(key).distinct())
    existing_updates = affected.select(key, "valid_from", "set_by.*")
    return unchanged.unionByName(
        _build_versions(existing_updates.unionByName(updates), key, attributes)
    )


def _build_versions(
    updates: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    version_window = Window.partitionBy(key).orderBy("valid_from")
    next_valid_from = F.lead("valid_from").over(version_window)
    set_by = F.struct(*[F.max(name).alias(name) for name in attributes])
    return (
        updates.groupBy(key, "valid_from")
        .agg(set_by.alias("set_by"))
        .select(
            key,
            "valid_from",
            F.date_sub(next_valid_from, 1).alias("valid_to"),
            next_valid_from.isNull().alias("is_current"),
            *[
                F.last(f"set_by.{name}.value", ignorenulls=True)
                .over(version_window)
                .alias(name)
                for name in attributes
            ],
            "set_by",
        )
    )
