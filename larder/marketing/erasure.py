"""Process right-to-erasure requests across all layers of the marketing domain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.operators.joins import union_all
from larder.operators.profiling import count_table_rows
from larder.session import persisted, run_concurrently
from larder.sources.lake import Lake

TableRef = tuple[str, str]

_LEAD_TABLES = [("bronze", "lead"), ("silver", "lead")]
_TABLES_BY_LEAD_ID = [("bronze", "interacao"), ("silver", "interacao")]
_TABLES_BY_CLIENT_ID = [
    *[
        (layer, name)
        for layer in ("bronze", "silver")
        for name in ("cliente", "cliente_segmento")
    ],
    *_LEAD_TABLES,
    ("gold", "dim_perfil_cliente_segmento"),
]


def erase_clients(
    lake: Lake, requests: DataFrame, report_tables: Sequence[TableRef]
) -> DataFrame:
    """Erase the clients in ``requests`` (by ``id_cliente``), their leads and interactions from all table versions.

    Interactions are purged first, while the leads linking them to clients still exist, so an interrupted
    run is safe to retry. The ID lists are never written out. Return, for each layer and table in
    ``report_tables``, the number of rows ``erased`` from its current version and the number remaining.
    """

    def filter_existing(tables: Sequence[TableRef]) -> list[TableRef]:
        return [ref for ref in tables if lake.table("mkt", *ref).exists()]

    def purge_tables(
        tables: Sequence[TableRef], keys: DataFrame
    ) -> dict[TableRef, int]:
        counts = run_concurrently(
            lake.spark, lambda ref: lake.table("mkt", *ref).purge(keys), tables
        )
        return {
            ref: counts_by_version[max(counts_by_version)]
            for ref, counts_by_version in zip(tables, counts)
        }

    erased_counts = {}
    with persisted(requests.select("id_cliente").dropna().distinct()) as client_ids:
        lead_dfs = [
            lake.table("mkt", *ref).read_all_versions()
            for ref in filter_existing(_LEAD_TABLES)
        ]
        if lead_dfs:
            client_leads = union_all(lead_dfs).join(
                client_ids, "id_cliente", "left_semi"
            )
            with persisted(
                client_leads.select("id_lead").dropna().distinct()
            ) as lead_ids:
                erased_counts |= purge_tables(
                    filter_existing(_TABLES_BY_LEAD_ID), lead_ids
                )
        erased_counts |= purge_tables(filter_existing(_TABLES_BY_CLIENT_ID), client_ids)
    remaining = {
        (*ref, erased_counts.get(ref, 0)): lake.read_or_empty("mkt", *ref, "id bigint")
        for ref in report_tables
    }
    return count_table_rows(remaining, "camada string, tabela string, erased bigint")
