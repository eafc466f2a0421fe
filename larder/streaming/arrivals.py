"""Stream files from a landing directory and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.session import BUILD_SETTINGS, defaults
from larder.sources.tables import Table, UnsafeAppend

# Late data is never dropped, so deduplication state is unbounded. Use RocksDB to keep it on disk, off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a landing directory of Parquet files.

    ``interval`` is the trigger interval, such as ``'5 minutes'``. Without it, the query processes the
    available files and stops. ``files_per_batch`` bounds the work per micro-batch, including for hot keys.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.schema(schema).parquet(self.folder)

    def start(
        self,
        df: DataFrame,
        table: Table,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``df`` to ``write_batch``.

        The checkpoint is stored under the table path, so a restarted query resumes from it.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        with defaults(df.sparkSession, {**BUILD_SETTINGS, **_STATE_STORE_SETTINGS}):
            return writer.start(checkpointLocation=f"{table.path}/_progress")


def append_idempotently(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch, unless it was already committed and is being replayed after a restart.

    Raises ``UnsafeAppend`` if a batch job wrote the table last: those rows are not in the stream's
    state and would be duplicated.
    """
    if table.exists() and table.version().batch is None:
        raise UnsafeAppend(
            f"{table.path} was filled by a batch job; a stream would repeat its rows"
        )
    if table.exists() and table.version().batch == batch_id:
        # Spark only commits streaming state if the micro-batch is fully consumed.
        batch_df.write.format("noop").mode("overwrite").save()
    else:
        table.append(batch_df, batch_id)
