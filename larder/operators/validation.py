"""Declarative row validation that reports every error in a row, so it can be quarantined and fixed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup

ERROR_COLUMN = "motivo_erro"
ERROR_SEPARATOR = " | "


@dataclass(frozen=True)
class Check:
    """A row-level SQL condition. A row is invalid if the condition is false or null."""

    fault: str
    condition: str
    required_column: str | None = None


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint. All rows that share a key are invalid, and nulls compare equal."""

    fault: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A column that must reference an ``id`` in the ``parent`` table; if optional, it may be null."""

    fault: str
    column: str
    parent: str
    optional: bool = False


Rule = Check | Unique | ForeignKey


def required(error: str, column: str, condition: str = "true") -> Check:
    """Build a check that ``column`` is not null and ``condition`` holds."""
    return Check(error, f"{column} IS NOT NULL AND ({condition})", column)


def one_of(error: str, column: str, allowed_values: Iterable[str]) -> Check:
    """Build a check that ``column`` is one of ``allowed_values``."""
    return required(
        error, column, f"{column} IN ({', '.join(map(repr, allowed_values))})"
    )


def if_present(error: str, column: str, condition: str) -> Check:
    """Build a check that ``condition`` holds whenever ``column`` is not null."""
    return Check(error, f"{column} IS NULL OR ({condition})")


def implies(error: str, precondition: str, condition: str) -> Check:
    """Build a check that ``condition`` holds whenever ``precondition`` is true or null."""
    return Check(error, f"NOT ({precondition}) OR ({condition})")


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], flag_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Add ``flag_col``, indicating whether the row's key is duplicated in ``df`` (or in ``among``, if given).

    Keys are counted and only the duplicates are joined back. A window would send all rows with the
    same key, such as every row with a null id, to one task.
    """
    duplicate_keys = (
        (df if among is None else among).groupBy(*keys).count().filter("count > 1")
    )
    return _flag_matches(df, duplicate_keys, {key: key for key in keys}, flag_col)


def flag_parent_exists(
    df: DataFrame, column: str, parent: DataFrame, flag_col: str, key: str = "id"
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` matches a key in ``parent``.

    ``parent`` must have one row per key. The flag is false for null values.
    """
    return _flag_matches(
        df, parent.filter(f"{key} IS NOT NULL"), {column: key}, flag_col
    )


def _flag_matches(
    df: DataFrame, table: DataFrame, on: Mapping[str, str], flag_col: str
) -> DataFrame:
    return lookup(df, table, on, **{flag_col: "true"}).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def find_duplicate_keys(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Find the keys that violate any ``Unique`` rule in one scan, tagged with the rule's index (``_position``)."""
    columns_by_rule = {
        position: rule.columns
        for position, rule in enumerate(rules)
        if isinstance(rule, Unique)
    }
    key_columns = list(
        dict.fromkeys(name for columns in columns_by_rule.values() for name in columns)
    )

    def build_key_struct(position: int) -> Column:
        fields = [
            F.when(F.lit(name in columns_by_rule[position]), F.col(name)).alias(name)
            for name in key_columns
        ]
        return F.struct(F.lit(position).alias("_position"), *fields)

    return (
        df.select(F.inline(F.array(*map(build_key_struct, columns_by_rule))))
        .groupBy("_position", *key_columns)
        .count()
        .filter("count > 1")
    )


def validate(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Mapping[str, DataFrame] | None = None,
    duplicate_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a ``motivo_erro`` column listing each row's validation errors in rule order, or null if it is valid.

    ``parents`` maps names to the tables referenced by foreign keys, each with one row per id.
    ``duplicate_keys`` optionally supplies the materialized result of :func:`find_duplicate_keys`;
    if it is small enough to broadcast, the uniqueness checks do not shuffle ``df``.
    """
    flagged, error_exprs = df, []
    for position, rule in enumerate(rules):
        flag_col = f"_rule_{position}"
        if isinstance(rule, Unique):
            if duplicate_keys is None:
                flagged = flag_duplicates(flagged, rule.columns, flag_col, among=df)
            else:
                rule_duplicates = duplicate_keys.filter(f"_position = {position}")
                flagged = _flag_matches(
                    flagged,
                    rule_duplicates,
                    {name: name for name in rule.columns},
                    flag_col,
                )
            valid_condition = f"NOT {flag_col}"
        elif isinstance(rule, ForeignKey):
            flagged = flag_parent_exists(
                flagged, rule.column, (parents or {})[rule.parent], flag_col
            )
            valid_condition = (
                f"{flag_col} OR {rule.column} IS NULL" if rule.optional else flag_col
            )
        else:
            valid_condition = rule.condition
        error_exprs.append(
            F.when(F.expr(f"({valid_condition}) IS NOT TRUE"), rule.fault)
        )
    return flagged.select(
        *df.columns,
        F.nullif(F.concat_ws(ERROR_SEPARATOR, *error_exprs), F.lit("")).alias(
            ERROR_COLUMN
        ),
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the error column."""
    return validated.filter(F.isnull(ERROR_COLUMN)).drop(ERROR_COLUMN)


def get_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with at least one validation error."""
    return validated.filter(F.isnotnull(ERROR_COLUMN))
