import pytest

from larder.llm import decontamination, duckdb_sql, jobs
from larder.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from larder.session import create_local_df
from tests.llm.samples import documents, get_query_plan, generate_text, runs_python
from tests.support import assert_matches_sql, data_dir, collect_sorted

BENCHMARK_ITEMS = [
    (7, "One two three four five"),
    (10, "two three four"),
    (2, "Élan vital"),
    (3, ""),
    (4, None),
    (None, "no id here"),
]
DOCS = [
    (1, "Say: ONE, two-three; four! Then stop."),
    (2, "one two four five"),
    (3, "(élan vital) or Élan VITAL?"),
    (4, None),
    (5, ""),
    (6, generate_text(1, 60_000) + " three four five"),
    (7, "no id here"),
    (7, "no id here"),
    (7, "same id, clean"),
    (None, "two three four"),
]


@pytest.fixture
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 700])
def test_finds_complete_matches_with_single_or_chunked_broadcast(
    spark, benchmark, max_broadcast_bytes
):
    contamination_df = find_contamination(
        documents(spark, DOCS), benchmark, 3, max_broadcast_bytes
    ).drop("key")
    assert collect_sorted(contamination_df) == [
        (None, 3, 3, [7, 10], [(0, 3)]),
        (1, 7, 4, [7, 10], [(1, 5)]),
        (2, 4, 0, [], []),
        (3, 5, 2, [2], [(3, 5)]),
        (4, 0, 0, [], []),
        (5, 0, 0, [], []),
        (6, 60_003, 3, [7], [(60_000, 60_003)]),
        (7, 3, 0, [], []),
        (7, 3, 3, [], [(0, 3)]),
        (7, 3, 3, [], [(0, 3)]),
    ]


def test_plan_uses_broadcast_join_and_no_python_operators(
    spark, benchmark, monkeypatch, capsys
):
    monkeypatch.setattr(decontamination, "materialize", lambda df, _: df)
    plan = get_query_plan(
        find_contamination(documents(spark, DOCS), benchmark, 3), capsys
    )
    assert "BroadcastHashJoin" in plan and not runs_python(plan)


def test_reports_every_copy_of_heavily_duplicated_row(spark, benchmark):
    docs_df = spark.range(30_000).selectExpr(
        "1L AS doc_id", "'so two three four' AS text"
    )
    contamination_df = find_contamination(docs_df, benchmark, 3)
    assert collect_sorted(
        contamination_df.groupBy("n_words", "n_hit", "items").count()
    ) == [(4, 3, [7, 10], 30_000)]


def test_removes_only_contaminated_documents_or_spans(spark, benchmark):
    docs_df = documents(spark, DOCS)
    filtered_df = drop_contaminated(docs_df, benchmark, 3)
    spans_removed_df = cut_contaminated_spans(docs_df, benchmark, 3)
    assert filtered_df.columns == spans_removed_df.columns == docs_df.columns
    assert collect_sorted(filtered_df.select("doc_id", "text")) == [
        DOCS[1],
        DOCS[3],
        DOCS[4],
        DOCS[8],
    ]
    texts = [
        text for _, text in collect_sorted(spans_removed_df.select("doc_id", "text"))
    ]
    assert texts == [
        "",
        "Say: Then stop.",
        DOCS[1][1],
        "(élan vital) or ",
        None,
        "",
        generate_text(1, 60_000) + " ",
        "",
        "",
        DOCS[8][1],
    ]


def test_handles_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    assert collect_sorted(
        find_contamination(documents(spark, DOCS[:1]), benchmark.limit(0)).select(
            "n_words", "n_hit"
        )
    ) == [(7, 0)]


def test_report_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        jobs.contamination_report(spark, input_dir),
        input_dir,
        duckdb_sql.CONTAMINATION_REPORT,
    )
