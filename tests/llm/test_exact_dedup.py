import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.llm import duckdb_sql, jobs
from larder.llm.exact_dedup import (
    Deduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.samples import documents, get_query_plan, runs_python
from tests.support import assert_matches_sql, data_dir, collect_sorted


def write_documents(directory, filename, rows):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), names=["doc_id", "text"]),
        directory / filename,
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_id(spark):
    long_text = "word " * 200_000
    rows = [
        (1, "a b"),
        (3, " a\tb"),
        (2, "ab \n"),
        (4, "a b"),
        (5, None),
        (6, ""),
        (7, " "),
        (8, "twice"),
        (8, "twice"),
    ]
    decisions = collect_sorted(
        find_exact_duplicates(
            documents(
                spark,
                [*rows, (None, "twice"), (9, long_text + "x"), (10, long_text + "y")],
            )
        )
    )
    assert [row[:4] for row in decisions] == [
        (None, 8, 3, False),
        *[(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True)],
        *[(5, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True)],
        *[(8, 8, 3, False), (8, 8, 3, True), (9, 9, 1, True), (10, 10, 1, True)],
    ]
    assert decisions[1][4] == hashlib.sha256(b"ab").hexdigest()


def test_state_persists_across_restarts_and_stores_locators_without_text(
    spark, tmp_path
):
    source_dir = tmp_path / "in box"
    state_dir = str(tmp_path / "state")
    write_documents(
        source_dir,
        "first.parquet",
        [(1, "old"), *[(doc_id, "hot") for doc_id in range(100, 700)]],
    )
    Deduplicator(spark, str(source_dir), state_dir).ingest()
    write_documents(source_dir, "second.parquet", [(2, "o l d"), (3, "new")])
    restarted = Deduplicator(spark, str(source_dir), state_dir)
    restarted.ingest()
    restarted.ingest()
    hot_key_rows = [(doc_id, 100, 600, doc_id == 100) for doc_id in range(100, 700)]
    assert collect_sorted(restarted.decisions().drop("digest")) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        *hot_key_rows,
    ]
    assert [*(tmp_path / "state").rglob("*.changelog")]


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    write_documents(
        tmp_path / "in",
        "all.parquet",
        [(1, "apple"), (2, "app le"), (3, "ant"), (4, "an t"), (5, "axe"), (6, "bee")],
    )
    deduplicator = Deduplicator(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "state"),
        lambda text: F.left(text, F.lit(1)).cast("binary"),
    )
    deduplicator.ingest()
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]
    assert collect_sorted(deduplicator.decisions().drop("digest")) == expected
    write_documents(tmp_path / "in", "not_yet_ingested.parquet", [(7, "bee")])
    assert collect_sorted(deduplicator.kept_documents()) == [
        (2, "app le"),
        (4, "an t"),
        (5, "axe"),
        (6, "bee"),
    ]


def test_deduplication_preserves_columns_with_duplicate_or_null_ids(spark, capsys):
    retained_rows = [
        (None, "no id"),
        (1, "a b"),
        (1, "other"),
        (2, None),
        (4, "twice"),
        (5, "word " * 200_000),
    ]
    duplicate_rows = [
        (1, "ab"),
        (3, ""),
        (4, "twice"),
        (None, "twice"),
        (6, "word" * 200_000),
    ]
    docs_df = documents(spark, duplicate_rows + retained_rows).withColumn(
        "_metadata", F.lit("own")
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df) == [
        (*row, "own") for row in collect_sorted(documents(spark, retained_rows))
    ]
    plan = get_query_plan(deduplicated_df, capsys)
    assert "Exchange hashpartitioning" not in plan and not runs_python(plan)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        jobs.exact_copy_report(spark, input_dir),
        input_dir,
        duckdb_sql.EXACT_COPY_REPORT,
    )
