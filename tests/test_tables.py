import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.governance.privacy import erase_subjects
from larder.session import defaults, create_local_df, new_scratch_path
from larder.sources.lake import Lake
from larder.sources.sql_names import list_tables
from larder.sources.tables import (
    VersionNotFound,
    PartitionedTable,
    Table,
    UnsafeAppend,
    Version,
)
from tests.support import collect_sorted


@pytest.fixture
def table(lake):
    return lake.table("fin", "gold", "things")


def ids(df):
    return sorted(row.id for row in df.collect())


def read_ids_from_all_files(table):
    return {
        row_id
        for file in Path(table.path).rglob("*.parquet")
        for row_id in pq.read_table(file)["id"].to_pylist()
    }


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_unknown_domain_or_version_raises(spark, lake, table):
    with pytest.raises(ValueError, match="unknown domain"):
        lake.table("sales", "gold", "things")
    with pytest.raises(VersionNotFound):
        table.read()
    table.write(spark.range(1))
    for version in (1, -1):
        with pytest.raises(VersionNotFound):
            table.read(version)


def test_each_version_keeps_its_rows_and_schema(spark, table):
    table.write(spark.range(3))
    table.write(spark.range(0).selectExpr("'x' AS name"))
    assert table.read().columns == ["name"]
    table.restore(0)
    assert (ids(table.read()), ids(table.read(0)), table.read(1).count()) == (
        [0, 1, 2],
        [0, 1, 2],
        0,
    )
    history_df = table.history().drop("committed_at")
    assert collect_sorted(history_df) == [
        (0, "WRITE", False),
        (1, "WRITE", False),
        (2, "RESTORE", True),
    ]
    assert table.obsolete_folders(keep=1) == [f"{table.path}/v00000001"]


def test_failed_write_is_not_committed_and_retry_adds_no_duplicates(spark, table):
    table.write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(make_failing_df(spark))
    assert ids(table.read()) == [0, 1]
    table.write(spark.range(3))
    assert (ids(table.read()), len(table.versions())) == ([0, 1, 2], 2)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    partitioned_table = PartitionedTable(spark, table.path, F.col("month"))
    for changes in (
        [(1, "01", "a"), (2, "02", "a"), (3, "02", "a")],
        [],
        [(2, "02", "b"), (4, "03", "b")],
    ):
        partitioned_table.upsert(
            create_local_df(spark, changes, "id int, month string, value string"),
            ["id"],
        )
    assert collect_sorted(table.read()) == [
        (1, "01", "a"),
        (2, "02", "b"),
        (3, "02", "a"),
        (4, "03", "b"),
    ]
    assert sorted(partitioned_table.version().folders) == [
        "v00000000/part=01",
        "v00000002/part=02",
        "v00000002/part=03",
    ]
    assert ids(partitioned_table.read_partitions(["01", "09"])) == [1]


def test_compaction_preserves_rows_and_last_batch_id(spark, table):
    for batch_id in range(2):
        table.append(spark.range(batch_id + 1, batch_id + 2), batch_id)
    table.compact()
    assert (ids(table.read()), len(table.version().folders), table.version().batch) == (
        [1, 2],
        1,
        1,
    )
    totals_df = table.history_with_total("id").select(
        "version", "registros", "id_total"
    )
    assert collect_sorted(totals_df) == [(0, 1, 1), (1, 2, 3), (2, 2, 3)]


def test_erasure_removes_subjects_from_all_files_and_versions(spark, table):
    table.write(spark.range(3))
    table.append(spark.range(3, 6))
    table.write(spark.range(1, 2).withColumn("name", F.lit("x")))
    table.restore(1)
    requests_df = create_local_df(
        spark, [(1,), (1,), (4,), (99,), (None,)], "id bigint"
    )

    assert collect_sorted(erase_subjects(table, requests_df, "id")) == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 2),
    ]
    assert [ids(table.read(version)) for version in range(4)] == [
        [0, 2],
        [0, 2, 3, 5],
        [],
        [0, 2, 3, 5],
    ]
    assert read_ids_from_all_files(table) == {0, 2, 3, 5}
    assert collect_sorted(erase_subjects(table, requests_df, "id")) == [
        (version, 0) for version in range(4)
    ]


def test_interrupted_purge_preserves_unmatched_rows(spark, table, monkeypatch):
    table.write(spark.range(4))

    def fail_during_copy_back(self, folder, schema):
        self._overwrite(folder, make_failing_df(spark))

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(Table, "_copy_back", fail_during_copy_back)
        table.purge(spark.range(1))
    assert ids(table.read()) == [1, 2, 3]
    table.purge(spark.range(2))
    assert ids(table.read()) == sorted(read_ids_from_all_files(table)) == [2, 3]


def test_purge_raises_on_uncommitted_files(spark, table):
    table.write(spark.range(2))
    spark.range(2).write.parquet(f"{table.path}/v00000001")
    with pytest.raises(RuntimeError, match="unfinished write"):
        table.purge(spark.range(1))


def test_erasure_works_after_old_versions_have_expired(spark, table):
    table.write(spark.range(3))
    table.write(spark.range(4))
    for folder in table.obsolete_folders(keep=1):
        shutil.rmtree(folder)
    assert collect_sorted(erase_subjects(table, spark.range(2), "id")) == [
        (0, None),
        (1, 2),
    ]
    assert collect_sorted(table.read_all_versions()) == [(1, 2), (1, 3)]
    with pytest.raises(VersionNotFound, match="expired"):
        table.restore(0)


def test_append_enforces_schema_and_tracks_folders_as_version_range(spark, table):
    for i in range(3):
        table.append(spark.range(i, i + 1))
    with pytest.raises(UnsafeAppend):
        table.append(spark.range(1).withColumn("name", F.lit("x")))
    assert (ids(table.read()), ids(table.read(1)), table.version().folders) == (
        [0, 1, 2],
        [0, 1],
        [],
    )
    version_with_many_appends = Version(
        210, "APPEND", "", {}, ["v00000007"], appended_since=89
    )
    assert [*version_with_many_appends.folder_patterns()] == [
        "v00000007",
        "v00000089",
        "v0000009?",
        "v000001??",
        "v0000020?",
        "v00000210",
    ]


def test_sql_name_resolves_to_current_version(spark, lake, table, tmp_path):
    def query_by_name():
        return collect_sorted(spark.sql("SELECT * FROM fin_gold.things"))

    table.write(spark.range(2))
    assert query_by_name() == [(0,), (1,)]
    table.append(spark.range(5, 6))
    assert query_by_name() == [(0,), (1,), (5,)]
    table.purge(spark.range(1))
    assert query_by_name() == [(1,), (5,)]
    table.write(spark.range(1).withColumn("name", F.lit("x")))
    assert query_by_name() == [(0, "x")]

    Lake(spark, str(tmp_path / "another")).name_tables()
    assert list_tables(spark, "fin_gold") == []
    lake.name_tables()
    assert (list_tables(spark, "fin_gold"), query_by_name()) == (["things"], [(0, "x")])


def test_overlapping_defaults_keep_config_until_last_context_exits(spark):
    key = "spark.sql.files.minPartitionNum"
    first_context = defaults(spark, {key: "3"})
    second_context = defaults(spark, {key: "3"})
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "3"
    assert spark.conf.get(key, None) is None
