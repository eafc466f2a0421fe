"""Incremental exact deduplication of a directory of documents, using stateful streaming.

Each incoming document is recorded in a ledger with its text digest and a locator (source file and row
index). An on-disk state store keeps the id and locator of the surviving document per digest, with no
expiry. Neither stores text: when digests match, the texts are fetched by locator and compared in full.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.llm.columns import SPACE, bigint, integer_divide, text_or_empty
from larder.llm.documents import broadcast_if_small
from larder.operators.joins import lookup
from larder.session import BUILD_SETTINGS, defaults, materialize, new_scratch_path
from larder.sources.filesystem import FileSystem

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
    f"{_ROCKSDB}.allowFAllocate": "false",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.maxMemoryUsageMB": "256",
}
_DOCUMENT_SCHEMA = "doc_id bigint, text string"
# The field order makes the survivor sort first: most code points, then smallest id, then file and row position.
_ENTRY_TYPE = (
    "struct<shortness int, no_id boolean, doc_id bigint, file string, position bigint>"
)
_LEDGER_SCHEMA = f"digest binary, entry {_ENTRY_TYPE}"
_SURVIVOR_SCHEMA = f"digest binary, arrivals bigint, keeper {_ENTRY_TYPE}"
_DUPLICATES_PER_TASK = 256


def normalise_text(text: Column) -> Column:
    """Remove all ASCII whitespace from the text for comparison."""
    return F.regexp_replace(text, f"{SPACE}+", "")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates the Parquet file or directory ``source``. Source files must be immutable once written.

    ``state_dir`` is a shared directory for the ledger, state and streaming checkpoints. Call ``ingest``
    when new files arrive or to recover from a crash; each document is counted exactly once.
    """

    spark: SparkSession
    source: str
    state_dir: str
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int = 10_000

    def ingest(self) -> None:
        """Ingest the files added since the last call."""
        text = text_or_empty()
        entry = F.struct(
            -F.length(text),
            F.isnull("doc_id"),
            "doc_id",
            "_metadata.file_path",
            "_metadata.row_index",
        )
        # Use a glob pattern so that the source can also be a single file.
        parent_dir, _, name = self.source.rstrip("/").rpartition("/")
        new_docs = self._stream(f"{parent_dir or '.'}/{{{name}}}", _DOCUMENT_SCHEMA)
        entries = new_docs.select(
            self.digest(normalise_text(text)).alias("digest"),
            entry.cast(_ENTRY_TYPE).alias("entry"),
        )
        self._drain(
            entries.writeStream.format("parquet").option("path", self._path("ledger")),
            "ledger",
        )

        def append_updates(updates: DataFrame, _: int) -> None:
            updates.write.mode("append").parquet(self._path("keepers"))

        by_digest = self._stream(self._path("ledger"), _LEDGER_SCHEMA).groupBy("digest")
        survivors = by_digest.agg(
            F.count("*").alias("arrivals"), F.min("entry").alias("keeper")
        )
        self._drain(
            survivors.writeStream.outputMode("update").foreachBatch(append_updates),
            "keepers",
        )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the hex ``digest`` for each ingested row.

        Texts are duplicates if they match ignoring whitespace. The one with the most code points survives,
        with ties broken by smallest id, nulls last. Among identical rows, only one can be ``kept``.
        Null, empty and blank texts are all equal, long texts are compared in full, and hash collisions are
        not treated as duplicates. Empty input yields an empty result, and other columns are never read.
        """
        return self._groups().select(
            "entry.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("arrivals").alias("group_size"),
            (F.col("entry") == F.col("keeper")).alias("kept"),
            F.lower(F.hex("digest")).alias("digest"),
        )

    def kept_documents(self) -> DataFrame:
        """Return the rows that ``decisions`` keeps, with all columns. Files not yet ingested are excluded.

        Rows are fetched by locator, so ids may be null or duplicated. The source must contain at least one file.
        """
        survivors = self._groups().filter(F.col("entry") == F.col("keeper"))
        return _lookup_rows(self.spark.read.parquet(self.source), survivors).select(
            "row.*"
        )

    def _groups(self) -> DataFrame:
        """Return each ``entry`` with its ``digest`` and its group's survivor (``keeper``) and size (``arrivals``)."""
        # Counts only increase, so the max is a digest's latest state. This makes batch replays idempotent.
        latest = F.max(F.struct("arrivals", "keeper")).alias("latest")
        state = (
            self._stored("keepers", _SURVIVOR_SCHEMA)
            .groupBy("digest")
            .agg(latest)
            .select("digest", "latest.*")
        )
        with defaults(self.spark, BUILD_SETTINGS):
            matched = lookup(
                self._stored("ledger", _LEDGER_SCHEMA),
                state,
                {"digest": "digest"},
                "arrivals",
                "keeper",
            )
            matched = materialize(matched, "digest-matches")
        collisions = self._collisions(matched.filter(F.col("arrivals") > 1))
        return (
            matched
            if collisions.isEmpty()
            else _resolve_hash_collisions(matched, collisions)
        )

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return matches whose ``content`` differs from their survivor's. Salting spreads large groups across tasks."""
        with_content = materialize(self._with_content(matches), "hit-texts")
        entry = F.col("entry")
        survivor = F.col("keeper")
        num_salts = integer_divide(F.col("arrivals"), _DUPLICATES_PER_TASK) + 1
        survivors = with_content.filter(entry == survivor).select(
            "keeper",
            F.col("content").alias("original"),
            F.explode(F.sequence(bigint(0), num_salts - 1)).alias("salt"),
        )
        candidates = with_content.filter(entry != survivor).withColumn(
            "salt", F.pmod(F.xxhash64(entry), num_salts)
        )
        mismatches = candidates.join(survivors, ["keeper", "salt"]).filter(
            F.col("content") != F.col("original")
        )
        return materialize(
            mismatches.select("digest", "entry", "content"), "collisions"
        )

    def _with_content(self, matches: DataFrame) -> DataFrame:
        """Add a ``content`` column with the normalised text at each entry's locator."""
        rows = _lookup_rows(
            self.spark.read.schema("text string").parquet(self.source), matches
        )
        texts = rows.select(
            "file",
            "position",
            normalise_text(text_or_empty("row.text")).alias("content"),
        )
        missing_error = F.raise_error(
            F.concat(F.lit("an ingested file is gone or has changed: "), F.col("file"))
        )
        joined = matches.select("*", "entry.file", "entry.position").join(
            texts, ["file", "position"], "left"
        )
        return joined.select(
            *matches.columns, F.coalesce("content", missing_error).alias("content")
        )

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _stream(self, path: str, schema: str) -> DataFrame:
        # Effectively disable maxFileAge so that old files are never skipped.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        with defaults(self.spark, _STATE_STORE_CONF):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=self._path(f"progress/{name}")
            )
            query.awaitTermination()

    def _stored(self, name: str, schema: str) -> DataFrame:
        paths = [
            path
            for path in [self._path(name)]
            if FileSystem(self.spark, path).exists(path)
        ]
        return self.spark.read.schema(schema).parquet(*paths)


def _lookup_rows(source_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Fetch the ``row`` at each entry's ``file`` and ``position``, using a bitmap to filter out other rows early."""
    block_key = [
        F.xxhash64("file").alias("file_hash"),
        F.shiftright("position", 6).alias("block"),
    ]
    bit_mask = F.call_function(
        "shiftleft", bigint(1), (F.col("position") % 64).cast("int")
    )
    locators = entries.select("entry.file", "entry.position")
    bitmap = materialize(
        locators.groupBy(*block_key).agg(F.bit_or(bit_mask).alias("wanted")),
        "row-bitmap",
    )
    metadata = source_df.metadataColumn("_metadata")
    return (
        source_df.select(
            metadata.file_path.alias("file"),
            metadata.row_index.alias("position"),
            F.struct("*").alias("row"),
        )
        .select("*", *block_key)
        .join(broadcast_if_small(bitmap), ["file_hash", "block"])
        .filter(F.col("wanted").bitwiseAND(bit_mask) != 0)
        .select("file", "position", "row")
    )


def _resolve_hash_collisions(matched: DataFrame, collisions: DataFrame) -> DataFrame:
    """Remove hash collisions from their digest groups and regroup them by full content."""
    collision_counts = collisions.groupBy("digest").agg(F.count("*").alias("strangers"))
    members = lookup(
        matched.join(collisions, "entry", "left_anti"),
        collision_counts,
        {"digest": "digest"},
        "strangers",
    )
    members = members.withColumn(
        "arrivals", F.col("arrivals") - F.coalesce("strangers", F.lit(0))
    ).drop("strangers")
    content_groups = collisions.groupBy("content").agg(
        F.count("*").alias("arrivals"), F.min("entry").alias("keeper")
    )
    regrouped = lookup(
        collisions, content_groups, {"content": "content"}, "arrivals", "keeper"
    )
    return members.unionByName(regrouped.drop("content"))


def _ingest_with_temp_state(spark: SparkSession, source: str) -> Deduplicator:
    deduplicator = Deduplicator(spark, source, new_scratch_path(spark, "dedup-state"))
    deduplicator.ingest()
    return deduplicator


def _stage_to_files(docs: DataFrame) -> str:
    staging_path = new_scratch_path(docs.sparkSession, "dedup-source")
    casts = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": F.col("text").cast("string"),
    }
    docs.withColumns(casts).write.parquet(staging_path)
    return staging_path


def find_duplicates_in_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``Deduplicator.decisions`` for a Parquet source, using temporary state."""
    return _ingest_with_temp_state(spark, source).decisions()


def drop_duplicates_in_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``Deduplicator.kept_documents`` for a Parquet source, using temporary state."""
    return _ingest_with_temp_state(spark, source).kept_documents()


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``Deduplicator.decisions`` for any DataFrame, staging it to Parquet first so that rows have locators."""
    return find_duplicates_in_files(
        docs.sparkSession, _stage_to_files(docs.select("doc_id", "text"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names."""
    return drop_duplicates_in_files(docs.sparkSession, _stage_to_files(docs))
