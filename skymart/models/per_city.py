"""Per-city time series models. Each hourly series is bounded in size by the calendar range."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.schemas import DOUBLE, LONG, struct_of
from skymart.warehouse.layout import MODEL
from skymart.warehouse.tables import TableSpec

DAILY_CYCLES = TableSpec(
    MODEL,
    "daily_cycles",
    struct_of(
        city_id=LONG,
        hourly_rows=LONG,
        base_temp=DOUBLE,
        cos_weight=DOUBLE,
        sin_weight=DOUBLE,
        amplitude=DOUBLE,
        rmse=DOUBLE,
    ),
)

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))
# RMSEs within this tolerance are ties, broken in favour of the smallest weight.
_ERROR_TOLERANCE = 1e-9


def daily_cycles(hourly: DataFrame, min_rows: int = 24) -> DataFrame:
    """Fit an intercept plus a 24-hour sinusoid to each city's temperatures by least squares.

    At least three distinct hours of day are needed to determine the three coefficients.
    """
    city_window = Window.partitionBy("city_id")
    angle = utc.hour_of_day("hour") * (math.tau / 24)
    features = hourly.withColumns({"cos": F.cos(angle), "sin": F.sin(angle)})

    def covariance(a: str, b: str) -> Column:
        return F.covar_pop(a, b).over(city_window)

    def weight(feature: str, other: str) -> Column:
        cos_sin_cov = covariance("cos", "sin")
        return F.try_divide(
            covariance("temp", feature) * covariance(other, other)
            - covariance("temp", other) * cos_sin_cov,
            covariance("cos", "cos") * covariance("sin", "sin")
            - cos_sin_cov * cos_sin_cov,
        )

    level = (
        F.col("temp")
        - F.col("cos_weight") * F.col("cos")
        - F.col("sin_weight") * F.col("sin")
    )
    return (
        features.withColumns(
            {"cos_weight": weight("cos", "sin"), "sin_weight": weight("sin", "cos")}
        )
        .groupBy("city_id", "cos_weight", "sin_weight")
        .agg(
            F.count("*").alias("hourly_rows"),
            F.avg(level).alias("base_temp"),
            F.stddev_pop(level).alias("rmse"),
            F.count_distinct(utc.hour_of_day("hour")).alias("hours_of_day"),
        )
        .filter((F.col("hourly_rows") >= min_rows) & (F.col("hours_of_day") >= 3))
        .withColumn("amplitude", F.hypot("cos_weight", "sin_weight"))
        .select(*DAILY_CYCLES.schema.names)
    )


def exponential_smoothing(
    hourly: DataFrame, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Select each city's smoothing weight by one-step-ahead RMSE and forecast its next temperature."""

    def evaluate_alpha(alpha: Column) -> Column:
        def update(state: Column, temp: Column) -> Column:
            error = temp - state.level
            return _smoothing_state(
                state.level + alpha * error, state.squares + error * error
            )

        def finish(state: Column) -> Column:
            rmse = F.sqrt(state.squares / (F.col("hourly_rows") - 1))
            return F.struct(
                alpha.alias("alpha"),
                rmse.alias("rmse"),
                state.level.alias("forecast_temp"),
            )

        return F.aggregate(
            "temps", _smoothing_state(F.col("temps")[0], F.lit(0.0)), update, finish
        )

    min_rmse = F.array_min("trials.rmse")
    best = F.filter("trials", lambda trial: trial.rmse <= min_rmse + _ERROR_TOLERANCE)[
        0
    ]
    return (
        hourly.groupBy("city_id")
        .agg(
            F.count("*").alias("hourly_rows"),
            F.sort_array(F.collect_list(F.struct("hour", "temp"))).temp.alias("temps"),
        )
        .filter(F.col("hourly_rows") >= 2)
        .withColumn("trials", F.transform(F.lit(sorted(weights)), evaluate_alpha))
        .withColumn("best", best)
        .select("city_id", "hourly_rows", "best.*")
    )


def _smoothing_state(level: Column, sum_squared_errors: Column) -> Column:
    return F.struct(level.alias("level"), sum_squared_errors.alias("squares"))
