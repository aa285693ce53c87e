"""Modelling jobs that read from a directory of input tables.

Jobs that take a `split` train only on data before that time, so their results for later data
measure out-of-sample performance.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.calendar import DEFAULT_CALENDAR, Calendar
from skymart.models import climate, completion, faults, per_city, temperature, weather
from skymart.readings import hourly_temperatures
from skymart.scratch import materialize
from skymart.sources import inputs
from skymart.warehouse.catalog import Warehouse

SPLIT = datetime(2024, 12, 20, tzinfo=UTC)
# Only bronze has condition lists, and it holds later loads than silver.
BRONZE_SPLIT = datetime(2024, 12, 29, tzinfo=UTC)


def learned_temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Train a model to forecast one to five hours ahead, and return its predictions with actuals."""
    warehouse = warehouse or Warehouse(spark)
    readings = inputs.readings(spark, data_dir, warehouse.calendar)
    hourly = materialize(hourly_temperatures(readings), "hourly-temperatures")
    temperature.train_temperature_model(warehouse, hourly, split)
    forecasts = temperature.predict_temperature(warehouse, hourly, split)
    return forecasts.filter(F.col("actual_temp").isNotNull())


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Fit 90% prediction intervals for the day-mean forecast, and apply them to later forecasts."""
    warehouse = warehouse or Warehouse(spark)
    hourly = hourly_temperatures(inputs.readings(spark, data_dir, warehouse.calendar))
    temperature.fit_error_bands(warehouse, hourly, split)
    return temperature.with_error_bands(warehouse, hourly, split)


def exponential_smoothing_forecast(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast each city's next temperature using the smoothing weight with the lowest RMSE."""
    hourly = hourly_temperatures(inputs.readings(spark, data_dir, calendar))
    return per_city.exponential_smoothing(hourly)


def city_daily_cycle_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and store a model of the daily temperature cycle for every city."""
    warehouse = warehouse or Warehouse(spark)
    hourly = hourly_temperatures(inputs.readings(spark, data_dir, warehouse.calendar))
    cycles = warehouse.publish(per_city.DAILY_CYCLES, per_city.daily_cycles(hourly))
    return cycles.drop("cos_weight", "sin_weight")


def city_climate_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster cities into four climate types by mean temperature, humidity and wind speed."""
    warehouse = warehouse or Warehouse(spark)
    return climate.fit_climate_clusters(
        warehouse, inputs.readings(spark, data_dir, warehouse.calendar)
    )


def city_day_completion(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Impute missing days in the daily fact table from per-country city and day effects."""
    return completion.complete_city_days(inputs.SILVER.read(spark, data_dir), calendar)


def gust_imputation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    split: datetime = SPLIT,
) -> DataFrame:
    """Train a model on the other measures to impute wind gusts, which are often missing."""
    warehouse = warehouse or Warehouse(spark)
    wind_readings = weather.wind_readings(
        inputs.readings(spark, data_dir, warehouse.calendar)
    )
    weather.train_gust_model(warehouse, wind_readings, split)
    return weather.impute_gusts(warehouse, wind_readings)


def precipitation_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    split: datetime = BRONZE_SPLIT,
) -> DataFrame:
    """Train a rain-or-snow classifier on bronze condition labels, and score later readings."""
    warehouse = warehouse or Warehouse(spark)
    labelled = weather.labelled_readings(inputs.BRONZE.read(spark, data_dir))
    weather.train_precipitation_model(warehouse, labelled, split)
    holdout = labelled.filter(F.col("dt") >= int(split.timestamp()))
    scored = weather.score_precipitation(warehouse, holdout)
    return scored.select("obs_id", "is_wet", "wet_probability")


def learned_fault_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train an unsupervised model and score every reading for likely station faults."""
    warehouse = warehouse or Warehouse(spark)
    silver = inputs.SILVER.read(spark, data_dir)
    readings = materialize(faults.distinct_readings(silver), "readings")
    faults.train_fault_model(warehouse, readings)
    return faults.score_faults(warehouse, readings)
