"""SCD2 history of each employee's job, department and salary, updated incrementally from career moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.history import merge_versions
from larder.operators.joins import split_by_keys
from larder.session import persisted
from larder.sources.lake import Lake
from larder.sources.tables import PartitionedTable

# Maps each assignment attribute to its source column in the career moves table.
_ATTRIBUTE_SOURCE_COLUMNS = {
    "tipo_movimentacao": "tipo_movimentacao",
    "cargo_id": "cargo_novo_id",
    "departamento_id": "departamento_destino_id",
    "salario": "salario_novo",
}


def get_assignment_history(lake: Lake) -> PartitionedTable:
    """Return the history table, with current versions in one partition and closed ones partitioned by end quarter."""
    partition_expr = F.coalesce(
        F.date_format("valid_to", "yyyy-'Q'Q"), F.lit("current")
    )
    return lake.partitioned_table("rh", "gold", "historico_lotacao", partition_expr)


def merge_moves(history: PartitionedTable, moves: DataFrame) -> DataFrame:
    """Merge a batch of valid career moves into the history table and return all versions.

    Batches may arrive out of order, contain backdated moves, or be replayed after an interrupted run.
    Only partitions with changed versions are rewritten.
    """
    changes = moves.selectExpr(
        "id",
        "colaborador_id",
        "coalesce(data_efetivacao, data_movimentacao) AS valid_from",
        *[
            f"{column} AS {attribute}"
            for attribute, column in _ATTRIBUTE_SOURCE_COLUMNS.items()
        ],
    )
    if not history.exists():
        return history.write(
            merge_versions(
                None, changes, "colaborador_id", "id", list(_ATTRIBUTE_SOURCE_COLUMNS)
            )
        ).drop("set_by")
    existing, _ = split_by_keys(
        history.read(), changes.select("colaborador_id").distinct()
    )
    with persisted(existing), persisted(
        merge_versions(
            existing, changes, "colaborador_id", "id", list(_ATTRIBUTE_SOURCE_COLUMNS)
        )
    ) as merged:
        history.upsert(
            merged.subtract(existing),
            ["colaborador_id", "valid_from"],
            replaced=existing.subtract(merged),
        )
    return history.read().drop("set_by")
