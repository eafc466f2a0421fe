import numpy as np
import pyarrow as pa
import pytest

from larder.llm import jobs, recurrent, toxicity
from larder.llm.batches import EncodedWords
from larder.llm.documents import read_table
from larder.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from larder.llm.toxicity_model import STRIDE, WINDOW, Windows
from larder.session import create_local_df
from tests.llm.samples import documents, generate_text
from tests.support import data_dir, collect_sorted

# Made-up insults.
INSULTS = ["grobnik", "snarfle", "blighter"]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            n,
            f"{generate_text(n, 40)} {'' if n % 4 else INSULTS[n % 3]} {generate_text(n + 1000, 40)}",
        )
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_labels = [(1, None), (None, 1), (900, 1), (401, 1), (0, 0)]
    return train_toxicity_model(
        documents(spark, [*texts, texts[0], (401, None)]),
        labels(spark, label_rows + edge_case_labels),
        max_documents=300,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in recurrent.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = (np.arange(5)[:, None] < [5, 2]).astype(float)
    targets = np.array([1, 0])
    weight_grads, input_grads = recurrent.gradients(weights, inputs, mask, targets)

    def compute_loss():
        logits = recurrent.logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for values, gradient in [
        (inputs, input_grads),
        *[(weights[name], weight_grads[name]) for name in weights],
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    for num_words in (1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 200):
        ids, mask = Windows.over(
            EncodedWords.of(pa.array([" ".join(map(str, range(num_words))), ""]))
        ).take(slice(None))
        windows = [
            set(window[window_mask > 0]) for window, window_mask in zip(ids.T, mask.T)
        ]
        assert set().union(*windows) == set(range(num_words))
        assert all(
            len(left & right) == WINDOW - STRIDE
            for left, right in zip(windows, windows[1:])
        )


def test_flags_single_insult_at_any_position_but_not_edge_case_texts(spark, model):
    long_text = generate_text(7, 60_000)
    rows = [
        (None, "SNARFLE!"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, long_text + " grobnik"),
        (6, "ka blighters lo"),
        (7, "ka lo"),
    ]
    docs = documents(spark, [*rows, rows[-1], (8, "z" * 200_000)])
    scores = collect_sorted(score_toxicity(docs, model))
    assert [doc_id for doc_id, score, _ in scores if score >= THRESHOLD] == [None, 5, 6]
    assert [row[1:] for row in scores[1:4]] == [(0.0, 0)] * 3
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and [
        row[0] for row in collect_sorted(non_toxic_df)
    ] == [1, 2, 3, 4, 7, 7, 8]
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_training_sample_respects_max_documents_with_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, *_: texts.to_pylist())
    docs = documents(spark, [(n % 2, f"text {n:03}") for n in range(200)] + [(1, None)])
    sample = train_toxicity_model(
        docs, labels(spark, [(0, 0), (1, 1)]), max_documents=2
    )
    assert sorted(sample) == ["text 000", "text 001"]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained_model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert (
        score_toxicity(documents(spark, [(1, "grobnik")]), untrained_model)
        .first()
        .score
        < 0.01
    )


def test_held_out_accuracy(spark):
    source_dir = data_dir("sf0.1")
    held_out_df = (
        jobs.toxicity_report(spark, source_dir)
        .filter("held_out")
        .join(read_table(spark, source_dir, "labels"), "doc_id")
    )
    toxic, predicted = np.array(held_out_df.select("toxic", "predicted").collect()).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.03
