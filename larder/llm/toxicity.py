"""Score and filter out toxic documents.

Spark draws a bounded, class-balanced sample of the labelled documents to train the classifier in
``toxicity_model``. Each task then scores all windows of its own documents, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.batches import annotate, valid_utf8_text
from larder.llm.documents import row_key, exclude_keys
from larder.llm.toxicity_model import ToxicityModel, fit
from larder.operators.joins import union_all
from larder.session import materialize

THRESHOLD = 0.3


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a seeded sample of whole texts, capped at ``max_documents`` and ``max_bytes``, with half
    of each budget per class. Identical texts are deduplicated, and if several texts share an id, the first
    in sort order is used. Conflicting labels resolve to toxic. Null labels, null ids and labels with no
    matching document are dropped. Other columns are ignored.
    """
    labelled = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("luck", F.xxhash64(F.lit(seed), "doc_id"))
    )
    labelled = materialize(labelled, "labelled-ids")
    sampled_ids = union_all(
        labelled.filter(F.col("toxic") == label)
        .orderBy("luck")
        .limit(max_documents // 2)
        for label in (False, True)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    texts = (
        texts.groupBy("toxic", "luck")
        .agg(F.min("text").alias("text"))
        .withColumn("text", valid_utf8_text())
    )
    texts = materialize(
        texts.withColumn("digest", F.xxhash64("text")), "labelled-texts"
    )

    sizes = texts.groupBy("digest").agg(
        F.max("toxic").alias("toxic"),
        F.min("luck").alias("luck"),
        F.max(F.octet_length("text")).alias("bytes"),
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("luck", "digest")
    )
    candidates = sizes.filter(F.col("bytes") <= max_bytes // 2).withColumn(
        "so_far", cumulative_bytes
    )
    within_budget = candidates.filter(F.col("so_far") <= max_bytes // 2).select(
        "digest", "luck", "toxic"
    )
    sample = (
        texts.drop("toxic")
        .join(F.broadcast(within_budget), ["digest", "luck"])
        .toArrow()
    )
    sample = sample.sort_by([("luck", "ascending"), ("digest", "ascending")])
    toxic_prior = labelled.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    return fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), toxic_prior, seed
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``passthrough_cols``, the ``score`` of its most toxic window, and ``n_windows``.

    The text is the only model input and is never truncated. Null texts and texts with no words score 0.
    Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    return annotate(docs, passthrough_cols, model.score, "score double, n_windows long")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns and duplicates."""
    scores = score_toxicity(docs, model, [row_key().alias("key")])
    return exclude_keys(
        docs,
        materialize(scores.filter(F.col("score") >= threshold).select("key"), "toxic"),
    )
