"""Monitoring and data-quality jobs over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from skymart.functions.calendar import DEFAULT_CALENDAR, Calendar
from skymart.quality import (
    city_list,
    endpoint,
    forecasts,
    loads,
    neighbours,
    sensors,
    star,
)
from skymart.readings import get_city_points, hourly_temperatures
from skymart.schemas import MEASURES
from skymart.sources import inputs
from skymart.warehouse.catalog import Warehouse


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the endpoint's success, throttling and latency in each poll."""
    return endpoint.summarise_poll_health(inputs.RESPONSES.read(spark, data_dir))


def failed_poll_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed request to its city's latest successful response as of the request time."""
    return endpoint.find_fallback_responses(inputs.RESPONSES.read(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and value types in raw responses that the payload schema does not capture."""
    return endpoint.detect_schema_drift(inputs.RESPONSES.read(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log with the rows stored in bronze and silver."""
    bronze = inputs.BRONZE.read(spark, data_dir)
    silver = inputs.SILVER.read(spark, data_dir)
    return loads.reconcile(bronze, silver, inputs.loads(spark, data_dir))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event-time and load-time ranges of bronze, silver and the hourly fact."""
    layers = (inputs.BRONZE, inputs.SILVER, inputs.LEGACY_HOURLY)
    return loads.compute_layer_time_bounds(
        *[layer.read(spark, data_dir) for layer in layers]
    )


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table's loads per day: completions, durations and the longest gap."""
    return loads.summarise_log_health(inputs.loads(spark, data_dir))


def reading_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival latency per city, which shows how long late data can change the facts."""
    return loads.compute_arrival_latency(inputs.SILVER.read(spark, data_dir))


def city_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load coverage per city, including days with no loads."""
    return loads.compute_daily_coverage(inputs.SILVER.read(spark, data_dir))


def polling_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each city's polling interval and count its missed polls."""
    return loads.compute_load_cadence(inputs.SILVER.read(spark, data_dir))


def city_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city list entries whose name, country or position differs from the endpoint's."""
    cities = inputs.CITIES.read(spark, data_dir)
    return city_list.detect_city_list_drift(cities, inputs.SILVER.read(spark, data_dir))


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that were never observed, have gone stale or are no longer listed."""
    return loads.check_freshness(
        inputs.CITIES.read(spark, data_dir), inputs.SILVER.read(spark, data_dir)
    )


def unmatched_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the silver rows excluded from the fact tables, with the reason."""
    warehouse = warehouse or Warehouse(spark)
    unmatched = star.unmatched_readings(
        inputs.SILVER.read(spark, data_dir), warehouse.calendar
    )
    return warehouse.publish(star.UNMATCHED_READINGS, unmatched)


def hourly_fact_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the hourly fact for duplicate keys, unknown slots and cities, and invalid flags."""
    fact = inputs.LEGACY_HOURLY.read(spark, data_dir)
    return star.check_hourly_integrity(fact, inputs.CITIES.read(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ten measures per load day: nulls, implausible values, range and mean."""
    return sensors.profile_measures(inputs.SILVER.read(spark, data_dir))


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert temperatures reported in Celsius, null out invalid values and record the changes."""
    rows = sensors.clean_measures(inputs.SILVER.read(spark, data_dir))
    return rows.select("obs_id", "city_id", "dt", *MEASURES, "converted", "removed")


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find stations that report identical values across consecutive event times."""
    return sensors.find_stuck_runs(inputs.readings(spark, data_dir, calendar))


def temperature_anomalies(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Flag readings far from their city's typical temperature, using outlier-robust statistics."""
    return sensors.find_temperature_anomalies(
        inputs.readings(spark, data_dir, calendar)
    )


def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Flag hourly temperatures that deviate from those of nearby cities."""
    hourly = hourly_temperatures(inputs.readings(spark, data_dir, calendar))
    return neighbours.find_spatial_outliers(
        hourly, get_city_points(inputs.SILVER.read(spark, data_dir))
    )


def stratified_reading_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample for spot checks, of equal size for every city."""
    return sensors.draw_stratified_sample(
        inputs.SILVER.read(spark, data_dir), size, seed
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Backtest the day-mean forecast from every historical hour."""
    return forecasts.backtest(
        hourly_temperatures(inputs.readings(spark, data_dir, calendar))
    )


def stored_forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecasts stored in the hourly fact with the actual observations."""
    return forecasts.verify_stored_forecasts(inputs.LEGACY_HOURLY.read(spark, data_dir))
