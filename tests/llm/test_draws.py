from collections import Counter
from itertools import accumulate
from math import comb, sqrt

import numpy as np
from pyspark.sql import functions as F

from larder.llm.columns import bigint, array_prefix_sums
from larder.llm.draws import allocate_to_shards, hypergeometric, permute_index
from tests.support import evaluate, collect_sorted


def draws(spark, num_samples, *distribution_params):
    return [
        row[0]
        for row in spark.range(num_samples)
        .select(hypergeometric(*map(bigint, distribution_params), F.col("id")))
        .collect()
    ]


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(draws(spark, 20_000, 20, 7, 15))
    assert set(observed) <= set(range(2, 8))
    for outcome in range(2, 8):
        expected = 20_000 * comb(7, outcome) * comb(13, 15 - outcome) / comb(20, 15)
        assert abs(observed[outcome] - expected) < 4 * sqrt(expected)


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    samples = np.array(draws(spark, 500, 10**12, 10**11, 10**4))
    assert abs(samples.mean() - 1000) < 6 and 26 < samples.std() < 34


def test_shard_allocation_preserves_row_and_column_totals(spark):
    totals_df = spark.range(1).select(
        F.lit([500, 0, 1, 230]).cast("array<long>").alias("counts")
    )
    shards, counts, offsets = map(
        np.array, zip(*collect_sorted(allocate_to_shards(totals_df, 70, seed=1)))
    )
    assert shards.tolist() == [*range(70)]
    assert counts.sum(axis=0).tolist() == [500, 0, 1, 230] and counts.min() == 0
    assert counts.sum(axis=1).tolist() == [11] * 31 + [10] * 39
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_permutations_are_bijective_and_uniformly_distributed(spark):
    permutations_df = spark.range(3000).select(
        *[permute_index(F.lit(index), F.lit(3), F.col("id")) for index in range(3)]
    )
    observed = Counter(map(tuple, permutations_df.collect()))
    assert all(
        sorted(permutation) == [0, 1, 2] and 420 < count < 580
        for permutation, count in observed.items()
    )
    assert collect_sorted(
        spark.range(1001).select(permute_index(F.col("id"), F.lit(1001), F.lit(5)))
    ) == [(n,) for n in range(1001)]


def test_array_prefix_sums(spark):
    arrays = [[*range(1, size + 1)] for size in (0, 1, 2, 8, 9, 100)]
    assert evaluate(spark, array_prefix_sums(F.col("v")), arrays, "array<int>") == [
        [*accumulate(array)] for array in arrays
    ]
