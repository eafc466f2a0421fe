from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from larder.session import create_local_df
from larder.sources import exports as copies
from larder.sources.jdbc import (
    Database,
    create_embedded_database,
    export_table,
    ingest_tables,
)
from larder.sources.lake import export_path
from tests.support import connect, collect_sorted

# Synthetic strings that exercise edge cases in writers and readers.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a,"b"',
    "x\ny",
    "x\r\ny",
    "\r",
    "\\",
    "\\N",
    "NULL",
    "#",
    "🍕é",
]
EDGE_CASE_STRINGS += ["z" * 40_000]


@pytest.fixture
def awkward(spark):
    timestamp = datetime(2018, 11, 4, 0, 30, 5, 123456)
    rows = [
        (n, text, date(2024, 2, 29), timestamp, Decimal("-0.01"), text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema = "id bigint, text string, day date, time timestamp_ntz, amount decimal(18,2), last string"
    return create_local_df(spark, [*rows, rows[1], (None,) * 6], schema)


@pytest.mark.parametrize("file_format", copies.FORMATS)
def test_every_format_round_trips_losslessly(awkward, tmp_path, file_format):
    copy_df = copies.write_copy(awkward, str(tmp_path / "copy"), file_format)
    assert Counter(copy_df.collect()) == Counter(awkward.collect())


def test_interaction_export_metrics_match_across_formats(spark, exports):
    expected = connect(exports).sql("""
        SELECT count(*), count(DISTINCT t), sum(7 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])),
            sum(length(concat(tipo, canal, data_hora, descricao)))
        FROM mkt_interacao t""")
    report = (
        copies.export_interactions(spark, exports)
        .filter("size_bytes > 0")
        .drop("size_bytes")
    )
    assert collect_sorted(report) == [
        (name, *expected.fetchall()[0]) for name in sorted(copies.FORMATS)
    ]


def test_export_raises_when_copy_differs_from_source(awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(
        copies, "write_copy", lambda df, path, file_format: df.fillna("")
    )
    with pytest.raises(RuntimeError, match="differs"):
        copies.export_formats(awkward, str(tmp_path), ["csv"])


def test_backup_continues_after_failure_and_is_idempotent(spark, exports, tmp_path):
    spark.range(0).write.parquet(str(tmp_path / "empty"))
    sources = {
        "gone": f"{tmp_path}/gone",
        "empty": f"{tmp_path}/empty",
        "leads": export_path(exports, "mkt_lead"),
    }
    row_count = spark.read.parquet(sources["leads"]).count()
    for _ in range(2):
        report = copies.back_up_tables(spark, sources, str(tmp_path), codec="zstd")
        assert collect_sorted(
            report.select("tabela", "source_rows", "backup_rows", "status", "failed")
        ) == [
            ("empty", 0, 0, "VAZIO", False),
            ("gone", 0, 0, "VAZIO", True),
            ("leads", row_count, row_count, "OK", False),
        ]
    files = list((tmp_path / "zstd" / "leads").glob("*.zstd.parquet"))
    assert report.filter("tabela = 'leads'").first().backup_bytes == sum(
        file.stat().st_size for file in files
    )


def test_partitioned_jdbc_read_loads_table_into_bronze_unchanged(spark, lake, awkward):
    database = create_embedded_database(spark)
    for _ in range(2):
        export_table(database, awkward, "source.things")
        bronze_df = ingest_tables(database, lake, "mkt", ["things"], schema="source")[
            "things"
        ]
        assert Counter(bronze_df.collect()) == Counter(awkward.collect())
    assert bronze_df.dtypes == awkward.dtypes
    assert (
        database.read(spark, "source.things").rdd.getNumPartitions()
        == database.connections
    )


def test_jdbc_export_raises_when_rows_are_duplicated(spark):
    class DuplicatingDatabase(Database):
        def overwrite(self, df, table):
            super().overwrite(df.union(df), table)

    with pytest.raises(RuntimeError, match="does not hold"):
        export_table(
            DuplicatingDatabase(create_embedded_database(spark).url),
            spark.range(3),
            "things",
        )


def test_unknown_domain_is_rejected_before_connecting(lake):
    # The URL and password are fake.
    database = Database("jdbc:nowhere://host", {"password": "made-up"})
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="unknown domain"):
        ingest_tables(database, lake, "sales", ["things"])


def test_layer_backup_excludes_previous_table_versions(spark, lake, tmp_path):
    for row_count in (5, 2):
        lake.table("mkt", "bronze", "lead").write(spark.range(row_count))
    report = copies.back_up_layer(
        spark, lake.root, "mkt", "bronze", ["lead", "never"], str(tmp_path / "backup")
    )
    assert collect_sorted(
        report.selectExpr(
            "tabela", "backup_rows", "status", "failed", "source_bytes > 0"
        )
    ) == [
        ("lead", 2, "OK", False, True),
        ("never", 0, "VAZIO", True, False),
    ]


def test_jdbc_read_without_integer_column_partitions_by_decimal_date_or_timestamp(
    spark, awkward
):
    database = create_embedded_database(spark)
    source_df = awkward.selectExpr(
        "amount * int(id) AS amount",
        "day + int(id) AS day",
        "timestampadd(HOUR, id, time) AS time",
    )
    for column in source_df.columns:
        database.overwrite(source_df.select(column), "things")
        jdbc_df = database.read(spark, "things")
        assert collect_sorted(jdbc_df) == collect_sorted(source_df.select(column))
        assert jdbc_df.selectExpr("spark_partition_id()").distinct().count() > 1
