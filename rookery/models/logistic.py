"""Multinomial logistic regression over low-cardinality features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LogisticModel(NamedTuple):
    """Per-class logit expressions for the numeric features, and per-category logit offsets."""

    logits: list[Column]
    category_weights: list[list[float]]

    def probabilities(self, logit_offsets: Column | None = None) -> list[Column]:
        """Return the softmax probability of each class.

        ``logit_offsets``, if given, holds the ``category_weights`` entry for each row's category.
        """
        exp_logits = [
            F.exp(
                logit
                if logit_offsets is None
                else logit + F.coalesce(logit_offsets[index], F.lit(0.0))
            )
            for index, logit in enumerate(self.logits)
        ]
        total = sum(exp_logits[1:], exp_logits[0])
        return [exp_logit / total for exp_logit in exp_logits]


def fit_logistic(
    weighted_examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    classes: int,
    category: Column | None = None,
) -> LogisticModel:
    """Fit ``label`` (0 to ``classes - 1``) on numeric features and a zero-based ``category``.

    Each row of ``weighted_examples`` represents ``count`` identical examples, which gives the same
    fit at a cost independent of that count. Each class gets one pseudo-observation with all-zero
    features, so unseen classes have a small but nonzero probability. Categories use sparse one-hot
    encoding, so high cardinality is supported.
    """
    examples = weighted_examples.select(
        label.cast("bigint").alias("label"),
        F.array(*features).alias("numbers"),
        (F.lit(0) if category is None else category).alias("category"),
        "count",
    )
    prior = weighted_examples.sparkSession.range(classes, numPartitions=1).select(
        "id", F.array_repeat(F.lit(0.0), len(features)), F.lit(0), F.lit(1)
    )
    # Sort so that the floating-point sums, and therefore the model, are deterministic.
    sorted_examples = examples.union(prior).orderBy(*examples.columns)
    train_df = sorted_examples.withColumn("numbers", array_to_vector(F.col("numbers")))
    features_col = "numbers"
    if category is not None:
        encoder = OneHotEncoder(inputCol="category", outputCol="flags", dropLast=False)
        assembler = VectorAssembler(inputCols=["numbers", "flags"], outputCol="both")
        train_df = assembler.transform(encoder.fit(train_df).transform(train_df))
        features_col = "both"
    model = LogisticRegression(
        featuresCol=features_col,
        family="multinomial",
        weightCol="count",
        regParam=1e-3,
        tol=1e-5,
    ).fit(train_df)
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    logits = [
        sum((x * weight for x, weight in zip(features, coefficients)), F.lit(intercept))
        for coefficients, intercept in zip(weights.tolist(), intercepts.tolist())
    ]
    return LogisticModel(logits, weights[:, len(features) :].T.tolist())
