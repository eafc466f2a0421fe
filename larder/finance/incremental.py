"""Update the income statement incrementally between full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.finance import gold, silver
from larder.governance.contracts import cast_to_contract, packaged_contracts
from larder.session import persisted
from larder.sources.lake import Lake
from larder.sources.tables import PartitionedTable

_UNDATED = "undated"


class IncrementalIncomeStatement:
    """Maintain the cash fact table, partitioned by month, and the income statement derived from it.

    The cost of a load depends only on the affected partitions, not on the length of the history.
    """

    def __init__(self, lake: Lake) -> None:
        month = F.coalesce("ano_mes", F.lit(_UNDATED))
        self.fact = PartitionedTable(
            lake.spark,
            lake.path("fin", "gold", "fato_movimento_caixa_incremental"),
            month,
        )
        self.statement = lake.table("fin", "gold", "fato_dre_mensal_incremental")

    def apply(self, entries: DataFrame) -> list[str]:
        """Merge a batch of raw cash entries and return the affected months.

        Posted entries are immutable, so the merge only appends new ids. The affected months are then
        recomputed from the stored fact table. This makes the load idempotent, even when it is retried
        after an interruption between the two steps.
        """
        with persisted(gold.cash_movements(silver.cash_flow(entries))) as movements:
            affected_partitions = self.fact.partitions_of(movements)
            new_movements = movements
            if self.fact.exists():
                new_movements = movements.join(
                    self.fact.read_partitions(affected_partitions),
                    "id_fluxo",
                    "left_anti",
                )
            self.fact.append(new_movements)
        recomputed = gold.income_statement(
            self.fact.read_partitions(affected_partitions)
        )
        with persisted(
            cast_to_contract(
                recomputed, packaged_contracts(__package__)["fato_dre_mensal"]
            )
        ) as updates:
            self.statement.upsert(updates, ["ano_mes"])
        return [month for month in affected_partitions if month != _UNDATED]
