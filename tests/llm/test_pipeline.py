from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from larder.llm.documents import read_table
from larder.session import materialize
from tests.llm.samples import documents
from tests.support import data_dir


def test_each_stage_processes_previous_stage_output(spark):
    input_dir = data_dir("sf0.01")
    labelled_df = read_table(spark, input_dir, "documents").join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    toxic_text = " ".join(
        row.text for row in labelled_df.filter("toxic = 1").orderBy("doc_id").take(5)
    )
    benchmark_text = read_table(spark, input_dir, "benchmark").first().text
    clean_rows = [
        (
            doc_id,
            " ".join(f"q{doc_id}x{word_index}" for word_index in range(40)),
            f"s{doc_id % 2}",
        )
        for doc_id in range(100)
    ]
    long_row = (105, " ".join(f"z{word_index}" for word_index in range(30_000)), None)
    edge_case_rows = [
        (100, toxic_text, "s0"),
        (101, clean_rows[0][1] + " q", "s1"),
        (102, benchmark_text, "s0"),
        (103, None, None),
        (104, "", "s0"),
        long_row,
        clean_rows[1],
    ]
    docs_df = documents(spark, clean_rows + edge_case_rows, ", source string")
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["toxicity"] == Counter(
        [*range(100), 1, 101, 102, 103, 104, 105]
    )
    assert ids_by_stage["near_duplicates"] == Counter([*range(100), 102, 103, 104, 105])
    assert ids_by_stage["decontamination"] == Counter([*range(100), 103, 104, 105])
    assert (
        ids_by_stage["mixing"]
        == ids_by_stage["sharding"]
        == Counter([*range(100)] * 3 + [105])
    )
    assert docs_df.columns == [*columns, "shard", "slot"]
    assert {row["count"] for row in docs_df.groupBy("shard").count().collect()} == {
        12,
        13,
    }


def test_empty_input_returns_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
