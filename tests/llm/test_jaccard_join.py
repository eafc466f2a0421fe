import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import duckdb_sql, jaccard_join, jobs
from larder.llm.components import connected_components
from larder.llm.count_tree import find_candidate_pairs
from larder.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from larder.llm.shingles import shingle_sets
from larder.session import create_local_df, materialize
from tests.llm.samples import documents, generate_text
from tests.support import assert_matches_sql, data_dir, collect_sorted


def brute_force(texts, threshold, width):
    tokenized_texts = [text.encode().lower().split() if text else [] for text in texts]
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenized_texts
    ]
    components, link_counts = [*range(len(texts))], [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted([components[left], components[right]])
            components = [
                low if component == high else component for component in components
            ]
    return [*zip(range(len(texts)), map(len, shingles), components, link_counts)]


def make_near_duplicate_texts():
    """Generate near-duplicate clusters around the threshold and power-of-two sizes, a chain, and edge cases."""
    rng, texts = random.Random(0), []
    for cluster, (length, cluster_size) in enumerate(
        [(70, 90), (36, 30), (135, 25), (9, 8), (520, 6)]
    ):
        for _ in range(cluster_size):
            words = generate_text(cluster, length).split()[
                : length - rng.randrange(length // 5)
            ]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y"])
            texts.append(" ".join(words))
    chain_words = generate_text(50, 400).split()
    shared_prefix = generate_text(51, 60)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{shared_prefix} {generate_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(1, 40, 2)
    ]
    texts += [
        None,
        "",
        " \n",
        "Few words",
        "few\tWORDS ",
        "words few",
        "É",
        "é",
        "a " * 50,
        "a " * 5,
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        generate_text(60, 30_000),
        generate_text(60, 29_000),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "chunk_sets"), [(0.75, 5, 16), (0.375, 2, 512)]
)
def test_components_and_link_counts_match_brute_force(
    spark, threshold, width, chunk_sets
):
    texts = make_near_duplicate_texts()
    result_df = find_near_duplicates(
        documents(spark, [*enumerate(texts)]), threshold, width, chunk_sets
    )
    assert collect_sorted(result_df.drop("key", "root")) == brute_force(
        texts, threshold, width
    )


@pytest.fixture
def steps(monkeypatch):
    """Capture the join's intermediate DataFrames by label, before and after materialization."""
    captured = {}

    def materialize_and_capture(df, label):
        captured[label] = df, materialize(df, label)
        return captured[label][1]

    monkeypatch.setattr(jaccard_join, "materialize", materialize_and_capture)
    return captured


def test_incidental_word_overlap_does_not_replicate_sets_to_extra_cells(spark, steps):
    texts = []
    for cluster in range(8):
        cluster_words = [f"own{cluster}x{word_index}" for word_index in range(700)]
        shared_words = [
            f"both{min(cluster, other_cluster)}x{max(cluster, other_cluster)}"
            for other_cluster in range(8)
        ]
        texts += [
            " ".join([*cluster_words, *shared_words, f"end{cluster}x{copy_index}"])
            for copy_index in range(2)
        ]
    result_df = find_near_duplicates(
        documents(spark, [*enumerate(texts)]).repartition(16, "doc_id"), width=1
    )
    assert collect_sorted(result_df.drop("key", "root")) == brute_force(texts, 0.75, 1)
    assert steps["cells"][1].count() == len(texts)


def test_finds_pairs_at_threshold_when_all_leaders_are_weak(spark):
    texts = [None, ""]
    for cluster in range(6):
        # Words unique to the longer text sort first by hash, which minimizes the pair's prefix overlap.
        words = [f"word{cluster}x{word_index}" for word_index in range(256)]
        hashes = np.concatenate(shingle_sets(pa.array(words), 1))
        words = [words[index] for index in np.argsort(hashes)]
        texts += [" ".join(words), " ".join(words[64:]), *words[60:120]]
    rows = [*enumerate(texts), (2, texts[2]), (None, None)]
    expected = brute_force([text for _, text in rows], 0.75, 1)
    result_df = find_near_duplicates(documents(spark, rows), width=1).drop(
        "key", "root"
    )
    assert Counter(collect_sorted(result_df)) == Counter(
        [*expected[:-2], expected[2], (None, 0, None, 0)]
    )


def test_fetched_sets_are_shuffled_once_for_candidate_join(
    spark, steps, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = generate_text(1, 100)
    result_df = find_near_duplicates(
        documents(
            spark, [(None, text), (1, f"{text} more"), (1, f"{text} more"), (2, None)]
        )
    )
    assert collect_sorted(result_df.select("doc_id", "n_links")) == [
        (None, 2),
        (1, 2),
        (1, 2),
        (2, 0),
    ]
    steps["forests"][0].explain()
    # Expect four shuffles: the sets, their leaders and the candidates by node, then the joined rows by tile.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 4


def test_count_tree_returns_exactly_the_pairs_satisfying_overlap_bound():
    rng = np.random.default_rng(0)
    count_vectors = rng.poisson(4, (12, 16))[rng.integers(12, size=150)] + rng.poisson(
        0.7, (150, 16)
    )
    overlap_bound = np.minimum(count_vectors[:, None], count_vectors).sum(axis=2)
    sizes = count_vectors.sum(axis=1)
    is_candidate = 4 * overlap_bound >= 3 * (sizes[:, None] + sizes - overlap_bound)
    self_join_pairs = sorted(
        map(sorted, zip(*find_candidate_pairs(count_vectors, None, Fraction(3, 4))))
    )
    cross_pairs = sorted(
        map(
            list,
            zip(
                *find_candidate_pairs(
                    count_vectors[:5], count_vectors[5:], Fraction(3, 4)
                )
            ),
        )
    )
    assert (
        self_join_pairs == np.argwhere(np.triu(is_candidate, 1)).tolist()
        and cross_pairs == np.argwhere(is_candidate[:5, 5:]).tolist()
    )


def test_connected_components_of_long_shuffled_path(spark):
    path = random.Random(0).sample(range(1, 40), 39)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, parent long")
    )
    assert collect_sorted(components_df) == [
        *[(node, 1) for node in range(2, 40)],
        (51, 50),
    ]


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (3, "same id, other text"),
        (4, None),
        (5, ""),
        (None, "no id"),
        (6, "No id"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        rows[6],
        rows[0],
        rows[3],
        rows[4],
        rows[5],
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        jobs.near_duplicate_report(spark, input_dir),
        input_dir,
        duckdb_sql.NEAR_DUPLICATE_REPORT,
    )
