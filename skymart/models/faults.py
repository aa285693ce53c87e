"""Unsupervised anomaly detection for station faults.

Each reading is represented by the deviations of its ten measures from its city's typical values.
The model is the covariance of these deviations over all cities, which captures both the variance
of each measure and the correlations between them. A reading scores high if a value is extreme, or
if its values are individually normal but jointly inconsistent.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skymart.functions import utc
from skymart.functions.measures import (
    PLAUSIBLE_RANGES,
    null_if_implausible,
    is_plausible,
    mean_direction,
)
from skymart.operators.skew import salted_join
from skymart.schemas import DOUBLE, LONG, MEASURES, struct_of
from skymart.scratch import materialize
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import MODEL
from skymart.warehouse.tables import TableSpec

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TYPICAL_VALUES = TableSpec(
    MODEL,
    "typical_values",
    struct_of(city_id=LONG, typical=struct_of(**dict.fromkeys(MEASURES, DOUBLE))),
)
# A single row holding the flattened (row-major) matrix, indexed in MEASURES order.
DEVIATION_COVARIANCE = TableSpec(
    MODEL, "deviation_covariance", struct_of(cells=ArrayType(DOUBLE))
)

# Both thresholds are in standard deviations.
FAULT_SCORE_THRESHOLD = 7.0
_UNIVARIATE_THRESHOLD = 5.0
_NUM_MEASURES = len(MEASURES)
# Assume measurement noise of at least a thousandth of each measure's plausible range.
_NOISE_FLOOR = np.diag(
    [((high - low) / 1000) ** 2 for low, high in PLAUSIBLE_RANGES.values()]
)


def distinct_readings(silver: DataFrame) -> DataFrame:
    """Deduplicate readings with a non-null `city_id`, without validating their timestamps."""
    city_readings = silver.where(F.col("city_id").isNotNull())
    return city_readings.select("obs_id", "city_id", "dt", *MEASURES).distinct()


def train_fault_model(warehouse: Warehouse, readings: DataFrame) -> None:
    """Fit and store each city's typical values and the covariance of deviations from them.

    Faults would inflate the covariance and mask outliers, so implausible readings are excluded.
    A second pass also excludes the readings that the first-pass estimate flags as suspect.
    """
    means = [
        (mean_direction if name == "wind_deg" else F.avg)(
            null_if_implausible(name)
        ).alias(name)
        for name in MEASURES
    ]
    cities = readings.groupBy("city_id").agg(F.struct(*means).alias("typical"))
    warehouse.table(TYPICAL_VALUES).replace(cities)

    all_plausible = F.array_min(F.array(*map(is_plausible, MEASURES)))
    deviations = _with_deviations(warehouse, readings.where(all_plausible)).select(
        "deviations"
    )
    deviations = materialize(deviations, "deviations")
    initial_covariance = _covariance(deviations, None)
    cells = F.lit(_covariance(deviations, initial_covariance).ravel().tolist()).alias(
        "cells"
    )
    covariance_df = warehouse.spark.range(1, numPartitions=1).select(cells)
    warehouse.table(DEVIATION_COVARIANCE).replace(covariance_df)


def score_faults(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Score readings with the stored model.

    `fault_score` is the Mahalanobis distance over a reading's non-null measures, about 3 for a
    normal reading. `likely_cause` is the most extreme measure or, if none is extreme, the one with
    the largest standardised residual given the others.
    """
    covariance = np.reshape(
        warehouse.read(DEVIATION_COVARIANCE).first().cells,
        (_NUM_MEASURES, _NUM_MEASURES),
    )

    @F.pandas_udf("score double, cause int")
    def score_deviations(deviations: pd.DataFrame) -> pd.DataFrame:
        score, cause = _mahalanobis_distances(deviations.to_numpy(float), covariance)
        return pd.DataFrame({"score": score, "cause": cause})

    is_suspect = F.col("verdict.score") > FAULT_SCORE_THRESHOLD
    return (
        _with_deviations(warehouse, readings)
        .withColumn("verdict", score_deviations("deviations"))
        .select(
            "obs_id",
            "city_id",
            utc.epoch_to_timestamp("dt").alias("observed_at"),
            F.col("verdict.score").alias("fault_score"),
            is_suspect.alias("is_suspect"),
            F.when(is_suspect, F.lit(list(MEASURES))[F.col("verdict.cause")]).alias(
                "likely_cause"
            ),
        )
    )


def _with_deviations(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    def deviation(name: str) -> Column:
        # Without a typical value, fall back to the distance outside the plausible range.
        value, (low, high) = F.col(name).cast("double"), PLAUSIBLE_RANGES[name]
        nearest_limit = F.when(value < low, low).when(value > high, high)
        offset = value - F.coalesce(F.col("typical")[name], nearest_limit)
        if name == "wind_deg":
            wrapped_offset = F.pmod(offset + 180, F.lit(360)) - 180
            offset = F.when(is_plausible(name), wrapped_offset).otherwise(offset)
        return offset.alias(name)

    joined = salted_join(readings, warehouse.read(TYPICAL_VALUES), ["city_id"], "left")
    return joined.withColumn("deviations", F.struct(*map(deviation, MEASURES)))


def _covariance(
    deviations: DataFrame, initial_covariance: np.ndarray | None
) -> np.ndarray:
    """Compute the deviations' second moments, excluding outliers under `initial_covariance` if set."""

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products, counts = np.zeros((2, _NUM_MEASURES, _NUM_MEASURES))
        for batch in batches:
            values = batch.to_numpy(float)
            if initial_covariance is not None:
                values = values[
                    _mahalanobis_distances(values, initial_covariance)[0]
                    <= FAULT_SCORE_THRESHOLD
                ]
            present = (~np.isnan(values)).astype(float)
            values = np.nan_to_num(values)
            products += values.T @ values
            counts += present.T @ present
        cells = {"product": products.ravel(), "count": counts.ravel()}
        yield pd.DataFrame({"cell": np.arange(_NUM_MEASURES**2), **cells})

    cells = (
        deviations.select("deviations.*")
        .mapInPandas(partial_sums, "cell long, product double, count double")
        .groupBy("cell")
        .agg(F.try_divide(F.sum("product"), F.sum("count")))
    )
    moments = np.zeros((_NUM_MEASURES, _NUM_MEASURES))
    for cell, moment in cells.collect():
        moments.flat[cell] = moment or 0.0
    return _make_positive_definite(moments)


def _make_positive_definite(moments: np.ndarray) -> np.ndarray:
    """Make `moments` positive definite, which pairwise-complete estimation doesn't guarantee."""
    stddev = np.sqrt((moments + _NOISE_FLOOR).diagonal())
    scale = np.outer(stddev, stddev)
    eigenvalues, eigenvectors = np.linalg.eigh(moments / scale)
    return (eigenvectors * np.abs(eigenvalues)) @ eigenvectors.T * scale + _NOISE_FLOOR


def _mahalanobis_distances(
    values: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's Mahalanobis distance over non-NaN columns, and its most anomalous column."""
    distance = np.zeros(len(values))
    cause = np.zeros(len(values), np.int32)
    present = ~np.isnan(values)
    patterns = present @ (1 << np.arange(_NUM_MEASURES))
    for pattern in np.unique(patterns[patterns > 0]):
        rows = np.flatnonzero(patterns == pattern)
        columns = np.flatnonzero(present[rows[0]])
        precision = np.linalg.inv(covariance[np.ix_(columns, columns)])
        # Clip to avoid overflow when squaring; clipped readings still far exceed the threshold.
        observed = values[np.ix_(rows, columns)].clip(-1e12, 1e12)
        precision_weighted = observed @ precision
        distance[rows] = np.sqrt(np.abs((precision_weighted * observed).sum(axis=1)))
        marginal_z = np.abs(observed) / np.sqrt(covariance.diagonal()[columns])
        conditional_z = np.abs(precision_weighted) / np.sqrt(precision.diagonal())
        # Correlated faults (e.g. three temperatures in Celsius) mask each other's conditional z-scores.
        is_extreme = marginal_z.max(axis=1, keepdims=True) > _UNIVARIATE_THRESHOLD
        cause[rows] = columns[
            np.where(is_extreme, marginal_z, conditional_z).argmax(axis=1)
        ]
    return distance, cause
