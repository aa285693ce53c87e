"""Shared feature engineering and model training helpers."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions.measures import PLAUSIBLE_RANGES, null_if_implausible
from skymart.scratch import cached

Model = GeneralizedLinearRegressionModel

_PRIOR_WEIGHT = 1e-3


def measure_features(measures: Iterable[str]) -> list[Column]:
    """Build two features per measure: its value scaled by its plausible range, and a missing flag.

    Implausible values are treated as missing, so features stay in [-0.5, 1] even for faulty readings.
    """
    features = []
    for name in measures:
        low, high = PLAUSIBLE_RANGES[name]
        scaled = (null_if_implausible(name) - low) / (high - low) - 0.5
        features += [F.coalesce(scaled, F.lit(0.0)), scaled.isNull().cast("double")]
    return features


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the `features` vector column. The size hint avoids an MLlib job to infer its size."""
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    size_hint = VectorSizeHint(
        inputCol="features", size=len(features), handleInvalid="optimistic"
    )
    return size_hint.transform(df.withColumn("features", vector))


def fit_linear(df: DataFrame, features: Sequence[Column], label: Column) -> Model:
    """Fit a lightly regularised linear regression in a single pass using the normal equations."""
    regression = GeneralizedLinearRegression(regParam=1e-4, weightCol="weight")
    return regression.fit(_build_training_set(df, features, label, prior_labels=1))


def fit_logistic(df: DataFrame, features: Sequence[Column], label: Column) -> Model:
    """Fit a lightly regularised logistic regression that predicts the positive-class probability."""
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-2, weightCol="weight"
    )
    with cached(_build_training_set(df, features, label, prior_labels=2)) as examples:
        return regression.fit(examples)


def _build_training_set(
    df: DataFrame, features: Sequence[Column], label: Column, prior_labels: int
) -> DataFrame:
    """Build the training set, adding a low-weight prior example per label in `range(prior_labels)`.

    The priors ensure that empty or single-class training data produces a neutral model
    instead of an error.
    """
    observed = with_features(df, features).select(
        "features", label.cast("double").alias("label"), F.lit(1.0).alias("weight")
    )
    labels = df.sparkSession.range(prior_labels, numPartitions=1)
    priors = with_features(labels, [F.lit(0.0)] * len(features)).select(
        "features", F.col("id").cast("double"), F.lit(_PRIOR_WEIGHT)
    )
    return observed.union(priors)
