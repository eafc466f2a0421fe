"""Binary classifier training and scoring with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import new_scratch_path

_NUM_HASH_FEATURES = 2**12
_MAX_ITERATIONS = 30
# L2 regularization strength, expressed as a sample count. Keeps scores for rare categories near the mean.
_PRIOR_SAMPLE_SIZE = 5.0


def train_and_score(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add ``score``, the probability of ``label`` 1, to ``scoring_df``.

    String features are categorical. They are hashed, so model size is independent of cardinality, and
    null or unseen categories do not contribute to the score. Unless the training data contains both
    classes, every score is its mean label, or 0.5 if it is empty.
    """
    num_samples, mean_label = train_df.agg(F.count("*"), F.avg("label")).first()
    if mean_label in (None, 0, 1):
        return scoring_df.withColumn(
            "score", F.lit(0.5 if mean_label is None else mean_label)
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        regParam=_PRIOR_SAMPLE_SIZE / num_samples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    # Score with a reloaded model: a freshly fitted one retains its training summary, which references the SparkSession.
    model_dir = new_scratch_path(train_df.sparkSession, "model")
    regression.fit(hasher.transform(train_df)).save(model_dir)
    scored = LogisticRegressionModel.load(model_dir).transform(
        hasher.transform(scoring_df)
    )
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )
