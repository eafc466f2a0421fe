"""Table exports and backups, each read back to verify completeness."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import quoted
from larder.functions.numbers import total
from larder.operators.profiling import count_null_columns
from larder.session import create_local_df, new_scratch_path, run_concurrently
from larder.sources.filesystem import get_size_in_bytes
from larder.sources.lake import Lake, read_export
from larder.sources.tables import Table

log = logging.getLogger(__name__)

FORMATS = ("parquet", "orc", "json", "csv")

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# RFC 4180 with whitespace preserved. Null is written as an empty field and the empty string as "".
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_LOSSLESS_TIMESTAMP_OPTIONS,
}
_WRITE_OPTIONS = {"csv": _LOSSLESS_CSV_OPTIONS, "json": _LOSSLESS_TIMESTAMP_OPTIONS}
# Spark also reads "" as null unless nullValue is overridden, so use a random sentinel that no file contains.
_READ_OPTIONS = {
    "csv": {**_LOSSLESS_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex},
    "json": _LOSSLESS_TIMESTAMP_OPTIONS,
}


def write_copy(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write ``df`` losslessly in the given format and read it back with the original schema.

    Supports any format installed on the cluster, such as Avro or Delta.
    """
    df.write.mode("overwrite").format(file_format).options(
        **_WRITE_OPTIONS.get(file_format, {})
    ).save(path)
    reader = df.sparkSession.read.schema(df.schema).format(file_format)
    return reader.options(**_READ_OPTIONS.get(file_format, {})).load(path)


def _null_aware_row_hash(df: DataFrame) -> Column:
    """Return a row hash that, unlike plain ``xxhash64``, also depends on which columns are null."""
    hash_inputs = [
        expr for name in df.columns for expr in (F.isnull(quoted(name)), quoted(name))
    ]
    return F.xxhash64(*hash_inputs).cast("decimal(19,0)")


def export_formats(
    df: DataFrame, target_dir: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Export ``df`` in each format under ``target_dir`` and return each export's read-back metrics and size.

    Raises ``RuntimeError`` if an export's checksum does not match the source.
    """
    spark = df.sparkSession
    expected_checksum = df.agg(total(_null_aware_row_hash(df))).first()[0]
    string_columns = [
        quoted(name) for name, data_type in df.dtypes if data_type == "string"
    ]

    def export_and_verify(file_format: str) -> tuple:
        path = f"{target_dir}/{file_format}"
        grouped = write_copy(df, path, file_format).groupBy(*map(quoted, df.columns))
        occurrences = F.col("_copies")
        *metrics, actual_checksum = (
            grouped.agg(F.count("*").alias("_copies"))
            .agg(
                total(occurrences),
                F.count("*"),
                total(occurrences * count_null_columns(df)),
                total(occurrences * F.length(F.concat_ws("", *string_columns))),
                total(occurrences * _null_aware_row_hash(df)),
            )
            .first()
        )
        if actual_checksum != expected_checksum:
            raise RuntimeError(
                f"the {file_format} copy at {path} differs from the original rows"
            )
        return file_format, *metrics, get_size_in_bytes(spark, path)

    return create_local_df(
        spark,
        run_concurrently(spark, export_and_verify, formats),
        "file_format string, registros bigint, distinct_rows bigint, null_cells bigint, text_chars bigint, "
        "size_bytes bigint",
    )


def export_interactions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare file formats by exporting the largest table, the raw interaction log, in each of them."""
    return export_formats(
        read_export(spark, source_dir, "mkt_interacao"),
        target_dir or new_scratch_path(spark, "export"),
    )


def _back_up(
    spark: SparkSession, table: Table | str, backup_path: str, codec: str
) -> tuple[int, int, int, int]:
    """Back up one table and return ``(source_rows, backup_rows, source_bytes, backup_bytes)``."""
    if isinstance(table, Table):
        source_df = table.read()
        source_bytes = table.size_bytes()
    else:
        source_df = spark.read.parquet(table)
        source_bytes = get_size_in_bytes(spark, table)
    output_df = source_df.withColumns(
        {"_data_ingestao": F.current_timestamp(), "_data_exportacao": F.current_date()}
    )
    output_df.write.mode("overwrite").parquet(backup_path, compression=codec)
    backup_df = spark.read.schema(output_df.schema).parquet(backup_path)
    return (
        source_df.count(),
        backup_df.count(),
        source_bytes,
        get_size_in_bytes(spark, backup_path),
    )


def back_up_tables(
    spark: SparkSession,
    sources: Mapping[str, Table | str],
    target_dir: str,
    codec: str = "snappy",
) -> DataFrame:
    """Back up named lake tables or Parquet paths to ``<target_dir>/<codec>/<name>`` and reconcile row counts.

    A table that fails is reported with its ``error`` and does not stop the others. ``status`` is
    ``OK`` if the row counts match, ``VAZIO`` if both are zero, and ``FALHA`` otherwise.
    """

    def try_back_up(name: str) -> tuple:
        try:
            return (
                name,
                *_back_up(spark, sources[name], f"{target_dir}/{codec}/{name}", codec),
                None,
            )
        except Exception as error:
            log.warning("could not back up %s: %s", name, error)
            return name, 0, 0, 0, 0, str(error)

    results_df = create_local_df(
        spark,
        run_concurrently(spark, try_back_up, sources),
        "tabela string, source_rows bigint, backup_rows bigint, source_bytes bigint, backup_bytes bigint, error string",
    )
    return results_df.selectExpr(
        "tabela",
        "source_rows",
        "backup_rows",
        "CASE WHEN source_rows <> backup_rows THEN 'FALHA' WHEN source_rows = 0 THEN 'VAZIO' ELSE 'OK' END AS status",
        "error IS NOT NULL AS failed",
        "source_bytes",
        "backup_bytes",
        "error",
    )


def back_up_layer(
    spark: SparkSession,
    lake_dir: str,
    domain: str,
    layer: str,
    tables: Sequence[str],
    target_dir: str,
    codec: str = "snappy",
) -> DataFrame:
    """Back up the current version of the given tables as plain Parquet and verify each backup."""
    lake = Lake(spark, lake_dir)
    return back_up_tables(
        spark,
        {name: lake.table(domain, layer, name) for name in tables},
        target_dir,
        codec,
    )
