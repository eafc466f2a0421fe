import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.llm import jobs
from larder.llm.sharding import shard_rows, write_shards
from tests.llm.samples import documents
from tests.support import data_dir, collect_sorted


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = [
        len(assignments) // num_shards + (shard < len(assignments) % num_shards)
        for shard in range(num_shards)
    ]
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_edge_case_and_duplicate_rows_each_get_a_slot(spark):
    rows = [(1, "same")] * 40 + [(None, None), (2, ""), (3, "x" * 500_000)]
    docs = documents(spark, rows)
    sharded_rows = shard_rows(docs.withColumn("slot", F.lit("old")), 5).collect()
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in sharded_rows], 5)
    assert Counter(row[:-2] for row in sharded_rows) == Counter(
        map(tuple, docs.collect())
    )


def test_parquet_input_is_shuffled_uniformly_regardless_of_partitioning(
    spark, tmp_path, settings
):
    spark.range(0, 6000, 1, 3).write.parquet(str(tmp_path / "in"))
    source_df = spark.read.parquet(str(tmp_path / "in"))
    sharded_df = shard_rows(source_df, 4, rows_per_task=400)
    ids, shards, slots = np.array(collect_sorted(sharded_df)).T
    assert ids.tolist() == [*range(6000)]
    assert_balanced_and_contiguous([*zip(shards, slots)], 4)
    assert all(80 < count < 170 for count in Counter(zip(ids // 500, shards)).values())
    assert (
        abs(np.corrcoef(ids, slots)[0, 1]) < 0.05
        and 0.22 < (shards[1:] == shards[:-1]).mean() < 0.28
    )

    settings({"spark.sql.files.maxPartitionNum": "1"})
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=2").glob("*.parquet"))
    written_ids = [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert (
        len(files) == 4
        and written_ids == ids[shards == 2][np.argsort(slots[shards == 2])].tolist()
    )

    filtered_df = shard_rows(source_df.filter("id % 2000 = 7"), 4)
    assert_balanced_and_contiguous(
        collect_sorted(filtered_df.select("shard", "slot")), 4
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_rows(documents(spark, []), 1).collect() == []


def test_shard_report_covers_every_document(spark):
    source_dir = data_dir("sf0.001")
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{source_dir}/documents.parquet").to_pylist()
    }
    report = jobs.shard_report(spark, source_dir).collect()
    assert sorted(row[:4] for row in report) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in sorted(texts.items())
    ]
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in report], 24)
