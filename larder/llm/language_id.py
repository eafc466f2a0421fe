"""Language identification with one unigram model per language over a fixed public vocabulary.

A text's likelihood in a language is summed over all its segmentations into subword pieces, so each language
can segment words differently. Spark counts the words in all labelled documents and runs
expectation-maximisation (EM) on those counts; only one value per language and piece is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import (
    Batches,
    EncodedWords,
    annotate,
    valid_utf8_text,
    map_text_batches,
    segment_sums,
    slices_within_budget,
)
from larder.llm.piece_lattice import Lattice, build_trie
from larder.llm.vocabulary import read_pieces
from larder.session import materialize

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes four bytes per (language, piece) pair.
MAX_LANGUAGES = 512
# Fraction of each language's probability mass spread uniformly, so that no piece has zero probability.
_SMOOTHING = 1e-3
_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models with a log prior per language and a log-probability per language and piece in ``trie``."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probability: np.ndarray
    trie: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per language and one column per text."""
        words = EncodedWords.of(texts)
        word_scores = np.zeros((len(self.languages), len(words.distinct)), np.float32)
        for chunk, lattice in _iter_lattices(words.distinct, self.trie):
            word_scores[:, chunk] = [
                lattice.log_likelihoods(row) for row in self.log_probability
            ]
        return np.array(
            [
                segment_sums(row.astype(np.float64).take(words.ids), words.offsets)
                for row in word_scores
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
        log_joint = self.log_likelihoods(texts) + self.log_prior[:, None]
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predicted = pa.array(self.languages).take(log_joint.argmax(axis=0))
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return pc.if_else(
            has_letter, predicted, UNDETERMINED
        ), posterior * has_letter.to_numpy(zero_copy_only=False)


def _iter_lattices(
    words: pa.Array, trie: np.ndarray
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slices_within_budget(
        pc.binary_length(words).to_numpy() + 1, _LATTICE_BYTES
    ):
        yield chunk, Lattice(words[chunk], trie)


def _word_counts(labelled_docs: DataFrame) -> DataFrame:
    """Count occurrences (``uses``) per ``language`` and ``word``, pre-aggregating each batch before the shuffle."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            words = EncodedWords.of(batch["text"])
            language_ids = np.repeat(
                batch["language"].to_numpy().astype(np.int64), words.counts
            )
            pair_keys, counts = np.unique(
                language_ids * len(words.distinct) + words.ids, return_counts=True
            )
            language_ids, word_ids = np.divmod(pair_keys, len(words.distinct))
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "word": words.distinct.take(word_ids),
                    "uses": counts,
                }
            )

    partial_counts = map_text_batches(
        labelled_docs, count_words, "language long, word string, uses long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses"))


def _expected_counts(
    word_counts: DataFrame, trie: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language under the current model (the E-step)."""

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = np.zeros(log_probs.shape)
        for batch in batches:
            for language_id in batch["language"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["language"], language_id))
                for chunk, lattice in _iter_lattices(rows["word"], trie.value):
                    counts[language_id] += lattice.expected_counts(
                        log_probs[language_id], rows["uses"][chunk].to_numpy()
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "expected": counts.ravel()[flat_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell long, expected double"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    counts = np.zeros(log_probs.size)
    counts[totals["cell"].to_numpy()] = totals["expected"].to_numpy()
    return counts.reshape(log_probs.shape)


def train_language_model(
    docs: DataFrame, vocabulary_path: str, iterations: int = 3
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows."""
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
        "lang", valid_utf8_text()
    )
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    pieces = read_pieces(vocabulary_path)
    trie = build_trie(pieces)
    log_probs = np.full(
        (len(doc_counts), len(pieces)), -np.log(len(pieces)), np.float32
    )
    if not doc_counts:
        return LanguageModel((), np.zeros(0), log_probs, trie)

    language_id = F.array_position(F.lit([*doc_counts]), F.col("lang")) - 1
    unsorted_counts = _word_counts(
        labelled_docs.select(language_id.alias("language"), "text")
    )
    word_counts = materialize(
        unsorted_counts.sortWithinPartitions("language"), "word-counts"
    )
    broadcast_trie = docs.sparkSession.sparkContext.broadcast(trie)
    for _ in range(iterations):
        counts = _expected_counts(word_counts, broadcast_trie, log_probs)
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(pieces)).astype(
            np.float32
        )
    class_sizes = np.array([*doc_counts.values()])
    return LanguageModel(
        tuple(doc_counts), np.log(class_sizes / class_sizes.sum()), log_probs, trie
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols``, ``lang_pred`` and its probability ``score``, predicted only from each row's full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model was
    trained without labels. Ties are broken by language name. Duplicate rows are preserved, empty
    input gives empty output, and other columns are ignored.
    """
    return annotate(docs, keep_cols, model.predict, "lang_pred string, score double")
