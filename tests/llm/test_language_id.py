from math import prod

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import jobs
from larder.llm.documents import read_table
from larder.llm.language_id import identify_languages, train_language_model
from larder.llm.piece_lattice import Lattice, build_trie
from larder.llm.vocabulary import vocabulary_file
from tests.llm.samples import documents, generate_text
from tests.support import data_dir, collect_sorted

PIECES = [
    b" ",
    b"a",
    b"b",
    b"ab",
    b" a",
    b"ba",
    b"abab",
    b"\xc3",
    b"\xa9",
    "é".encode(),
]
# Syllables for two synthetic languages.
SOFT = "la li lo mé mu na"
HARSH = "krz sch pft gr tz ck"


def enumerate_segmentations(text):
    if not text:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "a", "ébaé", "bb"]
    word_counts = np.array([2, 1, 5, 3])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, word_counts):
        segmentations = enumerate_segmentations(f" {word}".encode())
        likelihoods.append(
            sum(prod(piece_probs[segmentation]) for segmentation in segmentations)
        )
        for segmentation in segmentations:
            np.add.at(
                expected_counts,
                segmentation,
                count * prod(piece_probs[segmentation]) / likelihoods[-1],
            )
    lattice = Lattice(pa.array(words), build_trie(PIECES))
    assert np.exp(lattice.log_likelihoods(np.log(piece_probs))) == pytest.approx(
        likelihoods
    )
    assert lattice.expected_counts(np.log(piece_probs), word_counts) == pytest.approx(
        expected_counts
    )


def test_scores_full_text_and_handles_edge_cases(spark):
    training_rows = [
        (1, generate_text(1, 300, SOFT), "soft"),
        (2, generate_text(2, 300, HARSH), "harsh"),
        (3, None, "soft"),
        (4, "zzz", None),
    ]
    model = train_language_model(
        documents(spark, training_rows, ", lang string"),
        vocabulary_file(jobs.LANGUAGE_VOCABULARY),
    )
    mixed_language_text = (
        generate_text(3, 5_000, SOFT) + " " + generate_text(4, 50_000, HARSH)
    )
    rows = [
        (None, "Lalimé"),
        (1, None),
        (2, ""),
        (3, "12 + 34!"),
        (4, mixed_language_text),
        (5, "lamuna" * 50_000),
        (6, "krz"),
        (6, "krz"),
    ]
    predictions = collect_sorted(identify_languages(documents(spark, rows), model))
    assert [row[1] for row in predictions] == [
        "soft",
        "und",
        "und",
        "und",
        "harsh",
        "soft",
        "harsh",
        "harsh",
    ]
    assert all(
        score == 0 if language == "und" else 0.5 < score <= 1
        for _, language, score in predictions
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    model = train_language_model(
        documents(spark, [], ", lang string"), vocabulary_file(jobs.LANGUAGE_VOCABULARY)
    )
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0)]


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    held_out_df = (
        jobs.language_report(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "documents"), "doc_id")
    )
    is_correct = [
        row.lang == row.lang_pred
        for row in held_out_df.select("lang", "lang_pred").collect()
    ]
    assert 280 < len(is_correct) < 390 and np.mean(is_correct) > 0.95
