"""Read source CSV files as strings, without schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.delimited import sanitize_column_names, table_name_from_path
from larder.operators.joins import lookup
from larder.sources.lake import Lake, with_ingestion_metadata


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each CSV line under ``folder`` as file path (``arquivo``), line number (``linha``) and text (``texto``).

    Large files are split into blocks. A line number is the position within the block plus the line count
    of the preceding blocks, so the per-file window shuffles one row per block rather than every line.
    """
    lines_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("texto"),
    )
    preceding_blocks = (
        Window.partitionBy("arquivo")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_number = F.zeroifnull(F.sum(F.count("*")).over(preceding_blocks)) + 1
    block_offsets_df = lines_df.groupBy("arquivo", "block").agg(
        (first_line_number - F.min("serial")).alias("shift")
    )
    joined_df = lookup(
        lines_df, block_offsets_df, {"arquivo": "arquivo", "block": "block"}, "shift"
    )
    return joined_df.selectExpr("arquivo", "serial + shift AS linha", "texto")


def build_table_glob(folder: str, table: str) -> str:
    """Build a glob matching a table's source files, e.g. ``cargo.csv``, ``03_cargo.csv`` or ``cargo/``."""
    numbered_patterns = [f"{'[0-9]' * digits}_{table}.csv" for digits in range(1, 7)]
    return f"{folder.rstrip('/')}/{{{','.join([table, f'{table}.csv', *numbered_patterns])}}}"


def read_as_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files with a common header as strings, with sanitized column names and the file path in ``arquivo``.

    Values are not trimmed or parsed as null: an empty field is ``''`` and ``NULL`` stays a literal string.
    Quoted fields may span lines. ``options``, such as ``sep`` and ``encoding``, are passed to Spark's reader.
    """
    df = spark.read.options(**options).csv(
        path, header=True, escape='"', multiLine=True, recursiveFileLookup=True
    )
    return with_safe_names(
        df.select(F.col("_metadata.file_path").alias("arquivo"), "*")
    ).fillna("")


def ingest_csv_folder(
    lake: Lake, domain: str, folder: str, **options: str
) -> dict[str, DataFrame]:
    """Ingest CSV files with headers into all-string bronze tables and return them keyed by table name.

    Files whose paths differ only in directory and numeric prefix, like ``a/01_lead.csv`` and
    ``b/lead.csv``, are loaded into the same table.
    """
    files_df = lake.spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    # Replace each prefix digit with a wildcard so a table needs only a few globs, regardless of its file count.
    file_glob = F.regexp_replace(
        F.substring_index("path", "/", -1), r"\G\d(?=\d*_)", "[0-9]"
    )
    bronze_tables = {}
    for table, patterns in (
        files_df.groupBy(table_name_from_path("path"))
        .agg(F.collect_set(file_glob))
        .collect()
    ):
        raw_df = read_as_text(
            lake.spark, folder, pathGlobFilter=f"{{{','.join(patterns)}}}", **options
        )
        bronze_df = with_ingestion_metadata(raw_df, "bronze", F.col("arquivo")).drop(
            "arquivo"
        )
        bronze_tables[table] = lake.table(domain, "bronze", table).write(bronze_df)
    return bronze_tables


def with_safe_names(df: DataFrame) -> DataFrame:
    """Rename columns to unique names of ASCII letters, digits and underscores, as strict file formats require."""
    sanitized_names = (
        df.sparkSession.range(1)
        .select(sanitize_column_names(F.lit(df.columns)))
        .first()[0]
    )
    return df.toDF(*sanitized_names)
