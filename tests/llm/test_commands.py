import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm.__main__ import main


@pytest.fixture
def folders(tmp_path):
    # The password is a dummy value.
    docs = pa.table(
        {"doc_id": [1, 2, 3], "text": ["password = notarealone", "ka lo", None]}
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    return ["--data-dir", str(tmp_path), "--output-dir", str(tmp_path / "out")]


def test_job_writes_result_and_does_not_overwrite_existing_output(spark, folders):
    main(["secret_report", *folders])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["packed_sequences", *folders])
    assert pq.read_table(folders[-1]).sort_by("doc_id")["spans"].to_pylist() == [
        "assign:0:22",
        "",
        "",
    ]


@pytest.mark.parametrize(
    ("job", "texts"),
    [
        ("redacted_documents", ["token: [SECRET]", "ka lo mi", "kalomi", None]),
        ("decontaminated_documents", ["token: notarealone", "ka mi", "kalomi", None]),
        ("distinct_documents", ["token: notarealone", "ka lo mi", None]),
    ],
)
def test_cleaning_jobs_write_documents_with_all_columns(
    spark, folders, tmp_path, job, texts
):
    # The token is a dummy value.
    docs = {
        "doc_id": [1, 2, 3, 4],
        "text": ["token: notarealone", "ka lo mi", "kalomi", None],
        "source": ["web"] * 4,
    }
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": ["Lo"]}), tmp_path / "benchmark.parquet"
    )
    main([job, *folders])
    output_table = pq.read_table(folders[-1]).sort_by("doc_id")
    assert (
        output_table.column_names == [*docs]
        and output_table["text"].to_pylist() == texts
    )


def test_formats_chat_files_and_preserves_unmapped_lines(spark, folders, tmp_path):
    # The chat is synthetic.
    (tmp_path / "chats.jsonl").write_text(
        json.dumps({"prompt": "ka?", "completion": "lo"}) + "\n\n{cut short\n"
    )
    main(["formatted_chats", *folders])
    chat, unmapped_row = pq.read_table(folders[-1]).sort_by("layout").to_pylist()
    assert [
        chat["formatted"][span["start"] : span["end"]] for span in chat["loss_mask"]
    ] == ["lo"]
    assert (chat["unmapped"], unmapped_row["unmapped"], unmapped_row["formatted"]) == (
        None,
        "{cut short",
        None,
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, folders, tmp_path, monkeypatch
):
    calls = []

    def filter_documents(_spark, docs_df, _input_dir):
        calls.append("filtering")
        return docs_df.filter("doc_id > 1")

    def fail_once(_spark, docs_df, _input_dir):
        calls.append("failing_once")
        return docs_df.withColumn(
            "shard",
            F.lit(0) if len(calls) > 2 else F.raise_error("stopped").cast("int"),
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("filtering", filter_documents), ("failing_once", fail_once)],
    )
    argv = [*folders, "--work-dir", str(tmp_path / "work")]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert calls == ["filtering", "failing_once", "failing_once"]
    assert sorted(pq.read_table(f"{folders[-1]}/shard=0")["doc_id"].to_pylist()) == [
        2,
        3,
    ]
