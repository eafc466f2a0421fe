"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "words",
    "start",
    "size",
    "count",
    "score",
    "node",
    "digest",
    "file",
    "index",
    "_text",
    "a.b",
)


def documents(
    spark: SparkSession, rows: list[tuple], extra_fields: str = ""
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, with an extra column for each conflicting name."""
    docs_df = create_local_df(spark, rows, f"doc_id long, text string{extra_fields}")
    return docs_df.select(
        "*", *[F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def runs_python(plan: str) -> bool:
    return any(name in plan for name in ("Python", "Pandas", "Arrow", "ExistingRDD"))
