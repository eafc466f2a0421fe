"""Corpus processing jobs that run on stored tables with production settings.

``data_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables as ``<name>.parquet``, and chat
records as ``chats.jsonl``. Each may be a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.chat_template import format_chats
from larder.llm.columns import text_or_empty
from larder.llm.decontamination import cut_contaminated_spans, find_contamination
from larder.llm.documents import in_fold, read_table, table_path
from larder.llm.exact_dedup import drop_duplicates_in_files, find_duplicates_in_files
from larder.llm.jaccard_join import find_near_duplicates
from larder.llm.language_id import identify_languages, train_language_model
from larder.llm.mixing import plan_mix
from larder.llm.packing import SequenceFormat, write_packed
from larder.llm.secret_scan import BASE_RULES, find_secrets, redact_secrets
from larder.llm.sharding import shard_rows
from larder.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from larder.llm.toxicity_model import ToxicityModel
from larder.llm.vocabulary import vocabulary_file
from larder.session import new_scratch_path

SHARDS = 24
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.tiktoken"
_RECORD_HEADER_BYTES = 8


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format chat records as training text with loss masks, keeping unrecognised lines in ``unmapped``."""
    lines = spark.read.text(f"{data_dir.rstrip('/')}/chats.jsonl").withColumnRenamed(
        "value", "record"
    )
    chats = format_chats(lines.filter(F.trim("record") != ""))
    return chats.withColumn(
        "unmapped", F.when(F.isnull("layout"), F.col("record"))
    ).drop("record")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, with the count and hash of the benchmark items it matches."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def decontaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with spans that match a benchmark item removed."""
    return cut_contaminated_spans(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_weights() -> Column:
    """Return mixing weights that cycle through 1, 2, 3 over the sources sorted by name, nulls last."""
    return (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target, for a mix the size of the corpus."""
    report = plan_mix(
        read_table(spark, data_dir, "documents"), source_weights()
    ).report()
    return report.withColumn(
        "shards", F.concat_ws(",", F.col("shards").cast("array<string>"))
    )


def language_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and flagging the rest ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(1, 3)
    model = train_language_model(
        docs.filter(~is_holdout), vocabulary_file(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    return identify_languages(docs, model, ["doc_id", is_holdout.alias("held_out")])


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_duplicates_in_files(
        spark, table_path(data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping one full row per group."""
    return drop_duplicates_in_files(spark, table_path(data_dir, "documents"))


def _is_toxicity_holdout() -> Column:
    return in_fold(2, 4)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on three quarters of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was ``held_out`` from training."""
    keep_cols = ["doc_id", _is_toxicity_holdout().alias("held_out")]
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"),
        toxicity_model(spark, data_dir),
        keep_cols,
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", "held_out", "score", predicted, "n_windows")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into 2,048-token training sequences and write them to a new directory, ``output_dir``."""
    fmt = SequenceFormat.of(vocabulary_file(TRAINING_VOCABULARY, tokenizer_dir))
    return write_packed(
        read_table(spark, data_dir, "documents"),
        fmt,
        output_dir or new_scratch_path(spark, "packed"),
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, with its record size and text checksum computed after sharding."""
    text = text_or_empty()
    return shard_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of edges in the similarity graph."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "key", "root"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per base rule and the spans of all detected secrets."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with their secrets redacted."""
    return redact_secrets(read_table(spark, data_dir, "documents"))
