"""Toxicity classifier over sliding windows of word and character features, trained on document labels.

Each word's input to the recurrent network is its embedding concatenated with its max-pooled character
n-gram embeddings, which covers unseen spellings of a known stem. A text's score is its maximum window score.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm import recurrent
from larder.llm.batches import (
    EncodedWords,
    wrap_strings,
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    slices_within_budget,
    buffers_to_strings,
)

WINDOW, STRIDE = 32, 24
_NGRAM_SIZES = (5, 6)
_EMBEDDING, _UNITS = 8, 8
_WINDOWS_AT_ONCE = 1024
_WORD_BYTES_AT_ONCE = 1 << 16
_MIN_DOCUMENT_FREQUENCY = 3
_EPOCHS, _STEPS, _BATCH = 3, 50, 128
_RATE, _EMBEDDING_RATE = 0.02, 1.0
# Word dropout forces the network to use n-grams too, and input noise keeps it from overfitting to weak signals.
_WORD_DROPOUT, _INPUT_NOISE = 0.3, 0.25
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words on whitespace and ASCII punctuation."""
    data, offsets = strings_to_buffers(texts)
    words = EncodedWords.of(
        buffers_to_strings(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)
    )
    lowered = pc.utf8_lower(words.distinct).dictionary_encode()
    return EncodedWords(
        lowered.dictionary, lowered.indices.to_numpy().take(words.ids), words.offsets
    )


def _byte_ngrams(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the byte n-grams of space-padded words, packed into integers, and the per-word offsets."""
    data, offsets = strings_to_buffers(
        wrap_strings(words, " ", " " * max(_NGRAM_SIZES))
    )
    position_counts = np.maximum(np.diff(offsets) - max(_NGRAM_SIZES) - 1, 1)
    starts = concat_ranges(offsets[:-1], position_counts)
    code = np.int64(1)
    codes = []
    for size in range(1, max(_NGRAM_SIZES) + 1):
        code = code << 8 | data[size - 1 :].take(starts)
        if size in _NGRAM_SIZES:
            codes.append(code)
    return pa.array(np.stack(codes, axis=1).ravel()), lengths_to_offsets(
        position_counts * len(_NGRAM_SIZES)
    )


def _encode_ngrams(words: pa.Array) -> EncodedWords:
    """Dictionary-encode each word's n-grams, as ``EncodedWords`` does a text's words. Works in small chunks."""
    chunks = [
        words[span]
        for span in slices_within_budget(
            pc.binary_length(words).to_numpy() + 1, _WORD_BYTES_AT_ONCE
        )
    ] or [words]
    ngrams = np.concatenate(
        [_distinct(_byte_ngrams(chunk)[0]).copy() for chunk in chunks]
    )
    ngrams.sort()
    ngrams = np.append(ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]])
    encoded = [
        (np.searchsorted(ngrams, codes).astype(np.int32), np.diff(offsets))
        for codes, offsets in map(_byte_ngrams, chunks)
    ]
    ids, counts = map(np.concatenate, zip(*encoded))
    return EncodedWords(pa.array(ngrams), ids, lengths_to_offsets(counts))


def _embedding_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the embedding row of each value. Out-of-vocabulary values map to the last row, which stays zero."""
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()


@dataclass(frozen=True)
class Windows:
    """Overlapping word windows covering every text. Text ``i`` has windows ``offsets[i]:offsets[i + 1]``."""

    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, words: EncodedWords) -> Windows:
        counts = np.where(
            words.counts > 0, 1 + -(-np.maximum(words.counts - WINDOW, 0) // STRIDE), 0
        )
        starts = np.repeat(words.offsets[:-1], counts) + STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        lengths = np.minimum(np.repeat(words.offsets[1:], counts) - starts, WINDOW)
        return cls(words.ids, starts, lengths, lengths_to_offsets(counts))

    def take(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word ids, shaped (position, window), and a mask that is 0 for padding."""
        positions = np.arange(WINDOW)[:, None]
        lengths = self.lengths[indices]
        word_indices = self.starts[indices] + np.minimum(positions, lengths - 1)
        return self.word_ids.take(word_indices), (positions < lengths).astype(
            np.float32
        )

    def rated(
        self, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score all windows in batches by applying ``score_fn`` to the output of ``take``."""
        scores = np.empty(len(self.starts), np.float32)
        for start in range(0, len(scores), _WINDOWS_AT_ONCE):
            span = slice(start, start + _WINDOWS_AT_ONCE)
            scores[span] = score_fn(*self.take(span))
        return scores

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words."""
        counts = np.diff(self.offsets)
        starts = self.offsets[:-1][counts > 0]
        counts = counts[counts > 0]
        max_indices = np.flatnonzero(
            scores == np.repeat(np.maximum.reduceat(scores, starts), counts)
        )
        return max_indices[np.searchsorted(max_indices, starts)]


@dataclass(frozen=True)
class ToxicityModel:
    """The ``words`` and ``grams`` vocabularies, their embeddings, and the network ``weights``."""

    words: pa.Array
    grams: pa.Array
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: recurrent.Weights

    def embed(self, words: pa.Array) -> np.ndarray:
        vectors = np.empty((len(words), 2 * _EMBEDDING), np.float32)
        vectors[:, :_EMBEDDING] = self.word_vectors.take(
            _embedding_indices(words, self.words), axis=0
        )
        for span in slices_within_budget(
            pc.binary_length(words).to_numpy() + 1, _WORD_BYTES_AT_ONCE
        ):
            ngrams, offsets = _byte_ngrams(words[span])
            ngram_vectors = self.gram_vectors.take(
                _embedding_indices(ngrams, self.grams), axis=0
            )
            vectors[span, _EMBEDDING:] = np.maximum.reduceat(
                ngram_vectors, offsets[:-1]
            )
        return vectors

    def window_logits(self, windows: Windows, vectors: np.ndarray) -> np.ndarray:
        return windows.rated(
            lambda ids, mask: recurrent.logits(
                self.weights, vectors.take(ids, axis=0), mask
            )
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window probability (0 if it has no words) and its window count."""
        words = _tokenize(texts)
        windows = Windows.over(words)
        logits = self.window_logits(windows, self.embed(words.distinct))
        counts = np.diff(windows.offsets)
        scores = np.zeros(len(texts))
        scores[counts > 0] = recurrent.init_weights(
            logits[windows.worst(logits)].astype(np.float64)
        )
        return scores, counts


def _init_embeddings(
    get_features: Callable[[int], np.ndarray], toxic: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features that meet the minimum document frequency, and their initial embeddings.

    An extra last row is reserved for out-of-vocabulary features.

    Document labels do not identify the toxic window, so the first dimension is initialized from the odds
    that a document with the feature is toxic. A toxic document's contribution to a feature is discounted
    when a stronger feature explains it, which down-weights benign words in toxic documents and their duplicates.
    """
    toxic_counts, benign_counts = np.zeros((2, num_features), np.int32)
    for doc_index, is_toxic in enumerate(toxic):
        (toxic_counts if is_toxic else benign_counts)[get_features(doc_index)] += 1
    in_vocab = toxic_counts + benign_counts >= _MIN_DOCUMENT_FREQUENCY
    rows = np.cumsum(in_vocab, dtype=np.int32) - 1
    toxic_counts = toxic_counts[in_vocab]
    benign_counts = benign_counts[in_vocab]
    toxic_doc_rows = [
        rows[features[in_vocab[features]]]
        for features in map(get_features, np.flatnonzero(toxic))
    ]
    odds = toxic_counts / (1 + benign_counts)
    for _ in range(2):
        weighted_counts = np.zeros(len(odds))
        for doc_rows in toxic_doc_rows:
            doc_odds = odds[doc_rows]
            weighted_counts[doc_rows] += np.minimum(
                1, 2 * doc_odds / doc_odds.max(initial=1)
            )
        odds = weighted_counts / (1 + benign_counts)
    vectors = np.zeros((len(odds) + 1, _EMBEDDING), np.float32)
    vectors[:-1, 0] = 2 * odds / (odds + np.sqrt(odds.max(initial=1)))
    return in_vocab, vectors


def fit(
    texts: pa.Array, toxic: np.ndarray, toxic_prior: float, seed: int = 0
) -> ToxicityModel:
    """Fit to document labels by multiple-instance learning: each epoch trains on every text's top-scoring window.

    Batches are class-balanced, and the intercept is then corrected to the true class prior, ``toxic_prior``.
    If either class has no examples, training is skipped and the model scores every text near 0.
    """
    rng = np.random.default_rng(seed)
    words = _tokenize(texts)
    # Arrow's pool would otherwise retain the memory used for tokenization, leaving it unavailable to NumPy.
    pa.default_memory_pool().release_unused()
    windows, toxic = Windows.over(words), toxic[words.counts > 0]
    ngrams = _encode_ngrams(words.distinct)
    ngrams_per_word = ngrams.counts
    documents = [ids for ids in np.split(words.ids, words.offsets[1:]) if len(ids)]

    def get_doc_words(doc_index: int) -> np.ndarray:
        return _distinct(documents[doc_index])

    def get_word_ngrams(word_ids: np.ndarray) -> np.ndarray:
        return ngrams.ids.take(
            concat_ranges(ngrams.offsets[word_ids], ngrams_per_word[word_ids])
        )

    def get_doc_ngrams(doc_index: int) -> np.ndarray:
        return _distinct(get_word_ngrams(get_doc_words(doc_index)))

    word_in_vocab, word_vectors = _init_embeddings(
        get_doc_words, toxic, len(words.distinct)
    )
    ngram_in_vocab, ngram_vectors = _init_embeddings(
        get_doc_ngrams, toxic, len(ngrams.distinct)
    )
    weights = recurrent.initial_weights(2 * _EMBEDDING, _UNITS, rng)
    model = ToxicityModel(
        words.distinct.filter(word_in_vocab),
        ngrams.distinct.filter(ngram_in_vocab),
        word_vectors,
        ngram_vectors,
        weights,
    )
    if toxic.all() or not toxic.any():
        weights["intercept"] -= 10
        return model

    word_rows = _embedding_indices(words.distinct, model.words)
    ngram_rows = _embedding_indices(ngrams.distinct, model.grams)
    optimiser = recurrent.Adam(_RATE)
    labels = np.repeat(np.float32([1, 0]), _BATCH // 2)
    initial_word_scores = model.embed(words.distinct).sum(axis=1)
    window_scores = windows.rated(
        lambda ids, _: initial_word_scores.take(ids).max(axis=0)
    )
    for epoch in range(_EPOCHS):
        if epoch:
            window_scores = model.window_logits(windows, model.embed(words.distinct))
        top_windows = windows.worst(window_scores)
        for _ in range(_STEPS):
            sampled = np.concatenate(
                [
                    rng.choice(top_windows[class_mask], _BATCH // 2)
                    for class_mask in (toxic, ~toxic)
                ]
            )
            ids, mask = windows.take(sampled)
            unique_ids, inverse = np.unique(ids, return_inverse=True)
            rows = np.where(
                rng.random(len(unique_ids)) < _WORD_DROPOUT,
                len(model.words),
                word_rows[unique_ids],
            )
            batch = _Batch(
                rows,
                ngram_rows.take(get_word_ngrams(unique_ids)),
                ngrams_per_word[unique_ids],
                inverse,
                mask,
                labels,
            )
            _train_step(model, batch, optimiser, rng)
    weights["intercept"] += np.log(toxic_prior / (1 - toxic_prior))
    return model


def _distinct(ids: np.ndarray) -> np.ndarray:
    return pc.unique(ids).to_numpy()


@dataclass(frozen=True)
class _Batch:
    """A batch of labelled windows: the embedding rows of its distinct words, and the word index at each position."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    grams_per_word: np.ndarray
    places: np.ndarray
    present: np.ndarray
    labels: np.ndarray


def _train_step(
    model: ToxicityModel,
    batch: _Batch,
    optimiser: recurrent.Adam,
    rng: np.random.Generator,
) -> None:
    """Run one training step. Embeddings use plain SGD so that rare words cannot memorize documents."""
    ngram_vectors = model.gram_vectors.take(batch.gram_rows, axis=0)
    pooled = np.maximum.reduceat(
        ngram_vectors, lengths_to_offsets(batch.grams_per_word)[:-1]
    )
    vectors = np.hstack([model.word_vectors[batch.word_rows], pooled])
    inputs = vectors.take(batch.places, axis=0)
    inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
    weight_grads, input_grads = recurrent.gradients(
        model.weights, inputs, batch.present, batch.labels
    )
    optimiser.step(model.weights, weight_grads)

    updates = np.zeros_like(vectors)
    _scatter_add(updates, batch.places.ravel(), -_EMBEDDING_RATE * input_grads)
    is_max = ngram_vectors == np.repeat(pooled, batch.grams_per_word, axis=0)
    tie_counts = np.add.reduceat(
        is_max, lengths_to_offsets(batch.grams_per_word)[:-1], dtype=np.float32
    )
    ngram_updates = np.repeat(
        updates[:, _EMBEDDING:] / tie_counts, batch.grams_per_word, axis=0
    )
    _scatter_add(model.word_vectors, batch.word_rows, updates[:, :_EMBEDDING])
    _scatter_add(model.gram_vectors, batch.gram_rows, is_max * ngram_updates)
    model.word_vectors[-1] = model.gram_vectors[-1] = 0


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values`` in place, accumulating over duplicate row indices."""
    width = table.shape[1]
    np.add.at(
        table.ravel(),
        (rows[:, None].astype(np.int64) * width + np.arange(width)).ravel(),
        values.ravel(),
    )
