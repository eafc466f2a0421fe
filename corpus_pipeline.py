"""Build a filtered, mixed and shuffled training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All input columns are preserved regardless of name, and
the last stage adds ``shard`` and ``slot``. Null and empty texts pass the three filters but are dropped during
mixing because they contain no words. Long texts are never truncated. Duplicate rows are reduced to one,
although mixing may then deliberately upsample documents. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.llm import jobs
from larder.llm.decontamination import drop_contaminated
from larder.llm.documents import read_table
from larder.llm.jaccard_join import drop_near_duplicates
from larder.llm.mixing import plan_mix
from larder.llm.resuming import load_or_build
from larder.llm.sharding import shard_rows, write_shards
from larder.llm.toxicity import drop_toxic
from larder.session import build_session, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the stored documents and labels."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold of 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of the word count."""
    return plan_mix(docs, jobs.source_weights(), whole_documents=True).apply(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return shard_rows(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory ``work_dir``.

    Reusing the ``work_dir`` of an interrupted run resumes after the last completed stage, so new input
    requires a new directory. Defaults to a new scratch directory.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_build(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output-dir", required=True, help="a new folder for the shards"
    )
    parser.add_argument(
        "--work-dir",
        help="where stages are kept; give it again to go on with a stopped run",
    )
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.data_dir, args.work_dir), args.output_dir)


if __name__ == "__main__":
    main()
