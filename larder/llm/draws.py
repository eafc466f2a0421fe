"""Column expressions for hypergeometric sampling and random permutations.

All randomness comes from hashing a key, so results are deterministic across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import array_sum, bigint, bind, integer_divide

# Truncate the distribution this many standard deviations from the mean, plus a margin for skewed
# distributions. The remaining tail probability is below double precision.
_DEVIATIONS, _MARGIN = 9, 30
_SHUFFLE_ROUNDS = 64


def _uniform(*key: Column) -> Column:
    """Hash ``key`` to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 12) + 0.5) / float(2**52)


def hypergeometric(
    population: Column, successes: Column, sample_size: Column, key: Column
) -> Column:
    """Sample the number of successes in a draw without replacement, for any population size.

    Uses the Gumbel-max trick: the argmax of log-probability plus Gumbel noise follows the target
    distribution exactly. Consecutive probabilities differ by a simple ratio, so one pass is enough.
    """
    divisor = F.greatest(population, F.lit(1))
    mean = sample_size * (successes / divisor)
    radius = (
        _DEVIATIONS
        * F.sqrt(mean * (1 - successes / divisor) * (1 - sample_size / divisor))
        + _MARGIN
    )
    lower = F.greatest(
        bigint(0), sample_size + successes - population, F.floor(mean - radius)
    )
    upper = F.least(successes, sample_size, F.ceil(mean + radius))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"),
            score.alias("score"),
            outcome.alias("outcome"),
        )

    def update(acc: Column, outcome: Column) -> Column:
        remaining_failures = population - successes - sample_size + outcome
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (sample_size - outcome)
            / (remaining_failures + 1)
        )
        score = acc.log_weight - F.log(-F.log(_uniform(key, outcome)))
        best_outcome = F.when(score > acc.score, outcome).otherwise(acc.outcome)
        return make_state(
            acc.log_weight + F.log(pmf_ratio),
            F.greatest(score, acc.score),
            best_outcome,
        )

    return F.aggregate(
        F.sequence(lower, upper),
        make_state(F.lit(0.0), F.lit(float("-inf")), bigint(0)),
        update,
    ).outcome


def multivariate_hypergeometric(
    counts: Column, sample_size: Column, key: Column
) -> Column:
    """Sample per-category counts without replacement, given an array of category sizes."""

    def make_state(taken: Column, population: Column, remaining: Column) -> Column:
        return F.struct(
            taken.alias("taken"),
            population.alias("population"),
            remaining.alias("wanted"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        sampled = hypergeometric(
            acc.population, count, acc.wanted, F.xxhash64(key, F.size(acc.taken))
        )
        return bind(
            sampled,
            lambda n: make_state(
                F.array_append(acc.taken, n), acc.population - count, acc.wanted - n
            ),
        )

    return F.aggregate(
        counts,
        make_state(F.array().cast("array<long>"), array_sum(counts), sample_size),
        sample_category,
    ).taken


def allocate_to_shards(totals: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Allocate each category's items to shards as a uniform shuffle would. Shard sizes differ by at most one.

    ``totals`` has a single row whose ``counts`` array holds the item count per category. The result has
    one row per ``shard`` with its ``counts`` and ``starts``, the cumulative per-category counts of all
    preceding shards. The shard range is bisected recursively, with one multivariate draw per split.
    """
    shard, width, counts, starts, left = map(
        F.col, ("shard", "width", "counts", "starts", "left")
    )
    left_width = integer_divide(width + 1, 2)
    num_items = array_sum(counts)
    left_items = integer_divide(num_items, width) * left_width + F.least(
        num_items % width, left_width
    )

    def make_node(*fields: Column) -> Column:
        return F.struct(
            *[
                field.alias(name)
                for field, name in zip(fields, ("shard", "width", "counts", "starts"))
            ]
        )

    right = F.zip_with(counts, left, lambda total, left_count: total - left_count)
    right_starts = F.zip_with(
        starts, left, lambda start, left_count: start + left_count
    )
    children = F.array(
        make_node(shard, left_width, left, starts),
        make_node(shard + left_width, width - left_width, right, right_starts),
    )
    left_sample = multivariate_hypergeometric(
        counts, left_items, F.xxhash64(F.lit(seed), shard, width)
    )

    root = make_node(
        bigint(0), bigint(num_shards), counts, F.array_repeat(bigint(0), F.size(counts))
    )
    nodes = totals.select(F.inline(F.array(root)))
    for level in range((num_shards - 1).bit_length()):
        if level and level % 6 == 0:
            nodes = nodes.repartition(min(2**level, 4096), "shard")
        nodes = (
            nodes.withColumn("left", left_sample)
            .select(F.inline(children))
            .filter(width > 0)
        )
    return nodes.select(shard.cast("int").alias("shard"), "counts", "starts")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed random permutation of ``0 .. size - 1``, without sorting.

    Implements the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), size) - position, size)
        return F.when(
            F.xxhash64(key, round_num, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )
