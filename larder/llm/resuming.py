"""Checkpointing for long-running steps, so that an interrupted job can resume without recomputing them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.sources.filesystem import FileSystem


def load_or_build(
    spark: SparkSession, checkpoint_dir: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the Parquet checkpoint in ``checkpoint_dir``, calling ``build`` to create it if no attempt has completed.

    Each attempt writes to its own subdirectory, so output from an interrupted attempt is neither read nor deleted.
    """
    fs = FileSystem(spark, checkpoint_dir)
    marker_path = f"{checkpoint_dir}/_finished"
    if not fs.exists(marker_path):
        attempt_id = uuid.uuid4().hex
        build().write.parquet(f"{checkpoint_dir}/{attempt_id}")
        fs.publish_text(marker_path, attempt_id)
    return spark.read.parquet(f"{checkpoint_dir}/{fs.read_text(marker_path)}")
