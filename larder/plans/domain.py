"""Build some or all of a domain's tables, starting each as soon as its dependencies are ready."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import replace
from functools import partial
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from larder.operators.profiling import count_table_rows
from larder.plans.steps import StepResult, SharedStep, PartitionedStep, Step
from larder.session import (
    BUILD_SETTINGS,
    defaults,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from larder.sources.filesystem import FileSystem
from larder.sources.jdbc import Database
from larder.sources.lake import AUDIT_COLUMNS, Lake

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a table cannot be built or written."""


class Plan:
    """A domain's DAG of steps, listed in topological order, and the lake they write to.

    A run writes only the requested tables. Their inputs are inlined into the same Spark query,
    which allows column pruning. Some inputs are instead materialized once in scratch space: silver
    and shared tables with multiple consumers, and those listed in ``compute_first``. A table that
    this plan has already written is read back rather than rebuilt.

    Data erasure does not cover scratch space, so a table's ``personal`` (PII) columns are dropped
    from its materialized copy.
    """

    def __init__(
        self,
        lake: Lake,
        domain: str,
        steps: Iterable[Step],
        compute_first: Collection[str] = (),
        personal: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.lake = lake
        self.domain = domain
        self.steps = {step.key: step for step in steps}
        self._compute_first = compute_first
        self._personal = personal or {}
        self._outcomes: dict[str, StepResult] = {}

    def keys(self, *layers: str) -> list[str]:
        """Return the keys, such as ``silver.lead``, of all steps in the given layers."""
        return [key for key, step in self.steps.items() if step.layer in layers]

    def start_from(self, layer: str) -> Plan:
        """Reuse a layer's existing lake tables as inputs instead of rebuilding them."""
        for key in self.keys(layer):
            table = self.lake.table(self.domain, layer, self.steps[key].name)
            if table.exists():
                self._outcomes[key] = StepResult(
                    "ok", table.read().drop(*AUDIT_COLUMNS)
                )
        return self

    def start_from_database(
        self, database: Database, schema: str | None = None
    ) -> Plan:
        """Load each bronze table from the source database table of the same name instead of from the exports.

        Tables are read sequentially to stay within the database's connection limit.
        """
        database.check_connection(self.lake.spark)
        for key in self.keys("bronze"):
            step = self.steps[key]
            table = f"{schema}.{step.name}" if schema else step.name
            self.steps[key] = type(step)(
                step.name, partial(database.read, self.lake.spark, table), source=table
            )
            self.run([key])
        return self

    def needed_for(self, keys: Iterable[str]) -> list[str]:
        """Return the given step keys and their required upstream dependencies, in topological order."""
        required_keys = set(keys)
        if unknown_keys := required_keys - set(self.steps):
            raise ValueError(
                f"{self.domain} has no table {', '.join(sorted(unknown_keys))}"
            )
        for step in reversed(self.steps.values()):
            if step.key in required_keys and not self._is_stored(step.key):
                required_keys.update(step.inputs)
        return [key for key in self.steps if key in required_keys]

    def produce(self, key: str) -> DataFrame:
        """Write one table and return its rows, even if a contract violation blocks the write."""
        return self.run([key])[key].rows

    def view(self, *keys: str) -> list[DataFrame]:
        """Return DataFrames for the given tables without writing to the lake."""
        results = self.run([], view=keys)
        return [results[key].rows for key in keys]

    def run(
        self,
        store: Collection[str],
        view: Collection[str] = (),
        keep_going: bool = False,
    ) -> dict[str, StepResult]:
        """Write the ``store`` tables and prepare the ``view`` tables for reading; independent steps run concurrently.

        A step is skipped if one of its inputs failed or violated its contract. The first failure aborts
        the run with :class:`StepFailed`, unless ``keep_going`` is set to let unaffected tables finish.
        """
        spark = self.lake.spark
        required_keys = self.needed_for([*store, *view])
        pending_steps = [
            self.steps[key] for key in required_keys if not self._is_stored(key)
        ]
        futures: dict[str, Future[StepResult]] = {}
        stop_event = Event()

        def build_table(step: Step, input_results: Sequence[StepResult]) -> StepResult:
            df = step.build(
                *[_get_authorized_rows(step, result) for result in input_results]
            )
            if step.key in store:
                all_inputs_stored = all(
                    key in store or self._is_stored(key) for key in step.inputs
                )
                return (step.on_stored_inputs() if all_inputs_stored else step).store(
                    df, self.lake, self.domain
                )
            consumers = [
                consumer for consumer in pending_steps if step.key in consumer.inputs
            ]
            if (
                isinstance(step, PartitionedStep)
                and len(consumers) > 1
                and step.key not in view
            ):
                if all(consumer.key in store for consumer in consumers):
                    return step.view(_materialize_partitioned(df, step, cleanup_stack))
            return self._shared(step, df, consumers, step.key in view)

        def run_step(step: Step) -> StepResult:
            if self._is_stored(step.key):
                return self._outcomes[step.key]
            input_results = [futures[key].result() for key in step.inputs]
            if stop_event.is_set() or any(
                result.status != "ok" for result in input_results
            ):
                return StepResult("skipped")
            try:
                return build_table(step, input_results)
            except Exception as error:
                log.error("%s.%s failed: %s", self.domain, step.key, error)
                if not keep_going:
                    stop_event.set()
                return StepResult("failed", error=error)

        with ExitStack() as cleanup_stack, defaults(
            spark, BUILD_SETTINGS
        ), ThreadPoolExecutor(len(self.steps)) as pool:
            for key in required_keys:
                futures[key] = pool.submit(
                    inheritable_thread_target(spark)(run_step), self.steps[key]
                )
        results = {key: future.result() for key, future in futures.items()}
        self._outcomes.update({key: results[key] for key in store})
        for key, result in results.items():
            if result.error and not keep_going:
                raise StepFailed(
                    f"{self.domain}.{key} failed: {result.error}"
                ) from result.error
        return results

    def report(self, *layers: str) -> DataFrame:
        """Return ``camada``, ``tabela``, ``status`` and the lake row count for each of this plan's target tables.

        If ``layers`` is given, only tables in those layers are read and reported.
        """
        labels = [
            (layer, self.steps[key].name, result.status)
            for key, result in self._outcomes.items()
            for layer in self.steps[key].stored_layers
            if layer in layers or not layers
        ]
        stored_dfs = run_concurrently(
            self.lake.spark,
            lambda label: self.lake.read_or_empty(self.domain, *label[:2], "id bigint"),
            labels,
        )
        return count_table_rows(
            dict(zip(labels, stored_dfs)), "camada string, tabela string, status string"
        )

    def left_out(self) -> list[str]:
        """Return the key and status of each target table that was not written."""
        return [
            f"{key} ({result.status})"
            for key, result in self._outcomes.items()
            if result.status != "ok"
        ]

    def _is_stored(self, key: str) -> bool:
        return key in self._outcomes and self._outcomes[key].status == "ok"

    def _shared(
        self, step: Step, df: DataFrame, consumers: Sequence[Step], is_viewed: bool
    ) -> StepResult:
        """Return the result of a step not written to the lake, materializing it where that avoids recomputation."""
        if step.key in self._personal:
            if sum(not consumer.reads_personal_data for consumer in consumers) < 2:
                return step.view(df)
            non_pii_df = materialize(df.drop(*self._personal[step.key]), step.name)
            return replace(step.view(df), impersonal_rows=step.view(non_pii_df).rows)
        is_expensive = step.layer == "silver" or isinstance(step, SharedStep)
        if step.key in self._compute_first or (
            is_expensive and len(consumers) + is_viewed > 1
        ):
            df = materialize(df, step.name)
        return step.view(df)


def _get_authorized_rows(consumer: Step, result: StepResult) -> DataFrame:
    return (
        result.rows
        if consumer.reads_personal_data or result.impersonal_rows is None
        else result.impersonal_rows
    )


def _materialize_partitioned(
    df: DataFrame, step: PartitionedStep, cleanup_stack: ExitStack
) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, step.name)
    cleanup_stack.callback(FileSystem(spark, path).remove_folder, path)
    df.write.partitionBy(*step.parts).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
