"""Forecast accuracy checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.plans.forecast import build_backtest_forecasts, with_typed_columns


def backtest(hourly: DataFrame) -> DataFrame:
    """Compute day-mean and persistence forecast errors per city and lead time."""
    error = F.col("forecast_temp") - F.col("actual_temp")
    return (
        build_backtest_forecasts(hourly)
        .filter(F.col("actual_temp").isNotNull())
        .groupBy("city_id", "lead_hours")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.col("temp") - F.col("actual_temp"))).alias("persistence_mae"),
        )
    )


def verify_stored_forecasts(fact: DataFrame) -> DataFrame:
    """Compare each forecast in an hourly fact table with the actual row for the same key."""
    keys = ["city_id", "date_key_id", "time_id"]

    def get_latest_record(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct("created_on", "obs_id", "temp")))

    forecast = F.col("forecast")
    actual = F.col("actual")
    return (
        with_typed_columns(fact)
        .groupBy(*keys)
        .agg(
            get_latest_record(F.col("is_forecast")).alias("forecast"),
            get_latest_record(~F.col("is_forecast")).alias("actual"),
        )
        .filter(forecast.isNotNull())
        .select(
            *keys,
            forecast.created_on.alias("issued_at"),
            forecast.temp.alias("forecast_temp"),
            actual.isNotNull().alias("matched"),
            actual.temp.alias("actual_temp"),
            (forecast.temp - actual.temp).alias("temp_error"),
        )
    )
