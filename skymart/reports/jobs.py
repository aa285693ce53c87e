"""Report jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from skymart.functions.calendar import DEFAULT_CALENDAR, Calendar
from skymart.operators.spatial import find_nearest_neighbours
from skymart.readings import get_city_points
from skymart.reports import cities, countries, recent, series, usage
from skymart.sources import inputs
from skymart.warehouse.catalog import Warehouse


def city_daily_report(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the main report: daily weather averages per city."""
    return cities.build_daily_report(inputs.SILVER.read(spark, data_dir), calendar)


def city_hourly_report(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Report hourly weather per city, with the city name, date and time of day."""
    return cities.build_hourly_report(inputs.SILVER.read(spark, data_dir), calendar)


def degree_days(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum each city's heating and cooling degree days per month."""
    return cities.compute_degree_days(inputs.readings(spark, data_dir, calendar))


def partition_mean(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Join each reading to the means for its city and day."""
    return cities.with_daily_means(inputs.readings(spark, data_dir, calendar))


def local_hour_profile(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Average each city's weather by local hour, separately for weekdays and weekends."""
    return cities.build_local_hour_profile(inputs.readings(spark, data_dir, calendar))


def local_day_extremes(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each city's low and high temperatures and maximum gust per local day."""
    return cities.compute_local_day_extremes(inputs.readings(spark, data_dir, calendar))


def condition_frequency(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count how often each weather condition was reported per city and day."""
    return cities.count_conditions(inputs.BRONZE.read(spark, data_dir), calendar)


def wind_rose(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute wind frequency and speed per city and compass sector."""
    return cities.build_wind_rose(inputs.readings(spark, data_dir, calendar))


def nearest_reporting_cities(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Find each city's nearest neighbours, to use as fallbacks if its station fails."""
    return find_nearest_neighbours(
        get_city_points(inputs.SILVER.read(spark, data_dir)), "city_id", count
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current conditions."""
    return recent.get_current_conditions(inputs.SILVER.read(spark, data_dir))


def top_n_per_group(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the five most recent hourly readings per city."""
    return recent.get_recent_hours(inputs.readings(spark, data_dir, calendar))


def latest_batch(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the readings from the latest load for each city-day."""
    return recent.get_last_load_readings(inputs.readings(spark, data_dir, calendar))


def country_calendar_rollup(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Roll up daily temperatures by month, quarter, year and country."""
    return countries.build_calendar_rollup(
        inputs.SILVER.read(spark, data_dir), calendar
    )


def warmest_cities_daily(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rank the five warmest cities per country and day."""
    return countries.rank_warmest_cities(inputs.SILVER.read(spark, data_dir), calendar)


def approx_temperature_quantiles(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate temperature quantiles per country and day."""
    return countries.estimate_temperature_quantiles(
        inputs.readings(spark, data_dir, calendar)
    )


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Fill short gaps in each city's hourly temperatures by linear interpolation."""
    return series.interpolate_gaps(inputs.readings(spark, data_dir, calendar))


def rolling_day_stats(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute rolling 24-hour temperature stats and three-hour pressure change per city-hour."""
    return series.compute_rolling_stats(inputs.readings(spark, data_dir, calendar))


def frost_spells(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find each city's runs of at least three consecutive hours below freezing."""
    return series.find_frost_spells(inputs.readings(spark, data_dir, calendar))


def frost_regions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Group each day's freezing cities into connected regions."""
    points = get_city_points(inputs.SILVER.read(spark, data_dir))
    return series.find_frost_regions(inputs.readings(spark, data_dir, calendar), points)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish daily HyperLogLog sketches and use them to estimate distinct cities and readings."""
    warehouse = warehouse or Warehouse(spark)
    sketches = usage.daily_sketches(
        inputs.readings(spark, data_dir, warehouse.calendar)
    )
    return usage.estimate_distinct_counts(
        warehouse.publish(usage.DAILY_SKETCHES, sketches)
    )


def approx_overpolled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every city accounting for over 1% of all polls, and therefore of the request quota."""
    return usage.find_overpolled_cities(inputs.SILVER.read(spark, data_dir))
