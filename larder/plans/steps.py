"""Plan steps. Each step defines a table's name, build function and input tables.

The step type determines how the table is written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from larder.functions import quoted
from larder.functions.keys import row_hash
from larder.governance.contracts import Contract, cast_to_contract, publish
from larder.operators.joins import union_all
from larder.operators.validation import get_valid_rows, get_invalid_rows
from larder.session import defaults, persisted
from larder.sources.lake import Lake, with_ingestion_metadata, with_processing_metadata
from larder.sources.tables import Table

log = logging.getLogger(__name__)

# Compression costs more than it saves when narrow rows are cached for only two reads.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class StepResult:
    """The result of a step. ``status`` is ``ok``, ``refused`` (contract violation), ``failed`` or ``skipped``.

    ``rows`` is the DataFrame passed downstream, without audit columns; it is None if the step failed
    or was skipped. Validated tables also set ``all_rows``: valid and invalid rows with their errors.
    ``counts`` holds the number of rows written to bronze, silver or quarantine, by layer.
    ``impersonal_rows`` is a copy without PII columns, if the plan materialized one to avoid recomputation.
    """

    status: str
    rows: DataFrame | None = None
    all_rows: DataFrame | None = None
    error: Exception | None = None
    counts: Mapping[str, int] = field(default_factory=dict)
    impersonal_rows: DataFrame | None = None


def _write(
    table: Table, df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Overwrite a table with ``df``, audit columns included; return the stored ``columns`` and the row count."""
    observation = Observation()
    stored_df = table.write(df.observe(observation, F.count("*").alias("rows")))
    log.info("stored %d rows in %s", observation.get["rows"], table.path)
    return stored_df.selectExpr(*map(quoted, columns)), observation.get["rows"]


class Step:
    """An intermediate table that feeds downstream steps and is never written to the lake."""

    layer = "work"
    reads_personal_data = False

    def __init__(
        self, name: str, build: Callable[..., DataFrame], *inputs: str
    ) -> None:
        self.name = name
        self.key = f"{self.layer}.{name}"
        self.build = build
        self.inputs = inputs

    @property
    def stored_layers(self) -> tuple[str, ...]:
        return (self.layer,)

    def on_stored_inputs(self) -> Step:
        """Return the step to run when all inputs are stored in the lake and therefore cheap to re-read."""
        return self

    def view(self, df: DataFrame) -> StepResult:
        """Pass the DataFrame to downstream steps without writing it."""
        return StepResult("ok", df)

    def store(self, df: DataFrame, lake: Lake, domain: str) -> StepResult:
        """Write the table and pass the stored rows to downstream steps."""
        raise TypeError(f"{self.key} is not a table of the lake")


class Raw(Step):
    """A source system export."""

    layer = "raw"


class SharedStep(Step):
    """An intermediate table that is materialized once when a run builds more than one of its consumers.

    The copy is written to scratch space, so it must not contain PII columns.
    """


class PartitionedStep(Step):
    """An intermediate table partitioned by the ``parts`` columns, where each consumer reads its own partition.

    When a run writes several consumers, the table is materialized once in a partitioned scratch
    directory, which is deleted when the run ends.
    """

    def __init__(
        self,
        name: str,
        build: Callable[..., DataFrame],
        *inputs: str,
        parts: Sequence[str],
    ) -> None:
        super().__init__(name, build, *inputs)
        self.parts = parts


class Bronze(Step):
    """An unmodified source table, written with its ingestion timestamp and ``source``."""

    layer = "bronze"

    def __init__(
        self,
        name: str,
        build: Callable[..., DataFrame],
        *inputs: str,
        source: Column | str,
    ) -> None:
        super().__init__(name, build, *inputs)
        self.source = source

    def store(self, df: DataFrame, lake: Lake, domain: str) -> StepResult:
        table = lake.table(domain, self.layer, self.name)
        stored_df, row_count = _write(
            table, with_ingestion_metadata(df, self.layer, self.source), df.columns
        )
        return StepResult("ok", stored_df, counts={self.layer: row_count})


class HashedBronze(Bronze):
    """A source table written with a row hash (``hash_linha``) for tracing rows across loads."""

    def store(self, df: DataFrame, lake: Lake, domain: str) -> StepResult:
        return super().store(
            df.withColumn("hash_linha", row_hash(df.schema)), lake, domain
        )


class Quarantine(Bronze):
    """Input that could not be loaded, quarantined for manual review."""

    layer = "quarantine"


class Silver(Step):
    """A cleaned table, written with its ingestion timestamp."""

    layer = "silver"

    def store(self, df: DataFrame, lake: Lake, domain: str) -> StepResult:
        table = lake.table(domain, self.layer, self.name)
        stored_df, row_count = _write(
            table, with_ingestion_metadata(df, self.layer), df.columns
        )
        return StepResult("ok", stored_df, counts={self.layer: row_count})


class Validated(Step):
    """A table annotated with validation errors. Valid rows are written to silver, invalid rows to quarantine."""

    layer = "silver"
    stored_layers = ("silver", "quarantine")

    def view(self, df: DataFrame) -> StepResult:
        return StepResult("ok", get_valid_rows(df), all_rows=df)

    def store(self, df: DataFrame, lake: Lake, domain: str) -> StepResult:
        def write_layer(layer: str) -> tuple[DataFrame, int]:
            layer_df = get_valid_rows(df) if layer == "silver" else get_invalid_rows(df)
            return _write(
                lake.table(domain, layer, self.name),
                with_processing_metadata(layer_df, self.name, layer),
                layer_df.columns,
            )

        # The first write populates the cache. A concurrent second write would block on it or repeat the validation.
        with defaults(lake.spark, _UNCOMPRESSED_CACHE_SETTINGS), persisted(df):
            stored_dfs, row_counts = zip(*map(write_layer, self.stored_layers))
        return StepResult(
            "ok",
            stored_dfs[0],
            all_rows=union_all(stored_dfs),
            counts=dict(zip(self.stored_layers, row_counts)),
        )


class Gold(Step):
    """A data product whose name and types come from its contract. It is written only if it satisfies the contract."""

    layer = "gold"

    def __init__(
        self,
        contract: Contract,
        build: Callable[..., DataFrame],
        *inputs: str,
        cache: bool = True,
    ) -> None:
        super().__init__(contract.name, build, *inputs)
        self.contract = contract
        self.cache = cache
        self.reads_personal_data = bool(contract.personal_data)

    def view(self, df: DataFrame) -> StepResult:
        return StepResult("ok", cast_to_contract(df, self.contract))

    def store(self, df: DataFrame, lake: Lake, domain: str) -> StepResult:
        table = lake.table(domain, self.layer, self.name)
        product_df, violations = publish(
            cast_to_contract(df, self.contract), self.contract, table, self.cache
        )
        return StepResult("refused" if violations else "ok", product_df)


class DetailGold(Gold):
    """A wide data product at the grain of its first input, such as a fact table with several surrogate keys.

    Re-reading the few validated columns from stored inputs is cheaper than caching the whole table until the write.
    """

    def on_stored_inputs(self) -> Step:
        return Gold(self.contract, self.build, *self.inputs, cache=False)
