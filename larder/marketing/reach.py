"""Estimate campaign reach (distinct leads) using HyperLogLog sketches.

Monthly distinct counts are not additive, but their sketches can be merged. Once the monthly
sketches are stored, reach over any period can be estimated without rescanning the interactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.temporal import year_month

WHOLE_PERIOD = "all"

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.1 %.
_LOG2_REGISTERS = 13


def monthly_sketches(interactions: DataFrame) -> DataFrame:
    """Return the interaction count and a sketch of distinct ``leads`` per campaign and month (``period``)."""
    return interactions.groupBy(
        "id_campanha", year_month("data_hora").alias("period")
    ).agg(
        F.count("*").alias("interactions"),
        F.hll_sketch_agg("id_lead", _LOG2_REGISTERS).alias("leads"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each campaign's distinct leads per month and across all months."""
    merged_sketches = sketches.groupBy("id_campanha").agg(
        F.lit(WHOLE_PERIOD).alias("period"),
        F.sum("interactions").alias("interactions"),
        F.hll_union_agg("leads").alias("leads"),
    )
    return sketches.unionByName(merged_sketches).select(
        "id_campanha",
        "period",
        "interactions",
        F.hll_sketch_estimate("leads").alias("leads_estimate"),
    )
