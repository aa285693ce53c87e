"""Shared views over the silver table, used as input by most jobs.

Silver is never cleaned and can be heavily skewed towards one city, so each view either filters or
aggregates before it shuffles.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skymart.functions import geo, utc
from skymart.functions.calendar import Calendar
from skymart.operators.latest import latest_per_key

# Deduplication keeps the most recently loaded row, so a revision supersedes the original.
LOAD_ORDER = ("created_on", "dt", "obs_id")


def get_dated_readings(silver: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to rows with a city and a time within the calendar, adding UTC `day` and `hour`."""
    return silver.filter(
        F.col("city_id").isNotNull() & calendar.covers(F.col("dt"))
    ).withColumns({"day": utc.day("dt"), "hour": utc.hour("dt")})


def get_text_dated_readings(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Like `get_dated_readings`, but parse the time from `date_text`, as the legacy facts do."""
    epoch_seconds = utc.parse_epoch_seconds("date_text")
    day = utc.parse_date("date_text")
    return (
        df.filter(
            F.col("city_id").isNotNull() & calendar.covers_text(F.col("date_text"))
        )
        .withColumns({"dt": epoch_seconds, "day": day, "hour": utc.hour(epoch_seconds)})
        .filter(F.col("day").isNotNull())
    )


def collect_date_keys(readings: DataFrame) -> list[str]:
    """Collect the sorted distinct date keys of dated readings: at most one per calendar day."""
    keys = readings.select("day").distinct().select(utc.date_key("day"))
    return sorted(key for (key,) in keys.collect())


def with_date_key(df: DataFrame) -> DataFrame:
    """Replace the `day` column with `date_key_id`, preserving column order."""
    return df.withColumn("day", utc.date_key("day")).withColumnRenamed(
        "day", "date_key_id"
    )


def hourly_rows(readings: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Deduplicate dated readings to the last-loaded row per city and `hour`, keeping `columns`."""
    return latest_per_key(readings, ["city_id", "hour"], LOAD_ORDER, columns)


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Return `city_id`, `hour` and `temp` for hourly rows with a non-null temperature."""
    temps = hourly_rows(readings, ["temp"]).filter(F.col("temp").isNotNull())
    return temps.select("city_id", "hour", "temp")


def city_hour_window() -> WindowSpec:
    """Return a window over hourly rows, partitioned by city and ordered by hour.

    Partition size is bounded by the calendar, regardless of how often a city is polled.
    """
    return Window.partitionBy("city_id").orderBy("hour")


def value_at_hour_offset(column: Column | str, hours: int) -> Column:
    """Return `column` from the city's hourly row exactly `hours` later (earlier if negative)."""
    return F.first(column).over(city_hour_window().rangeBetween(hours, hours))


def current_cities(silver: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `columns` from each city's last-loaded row, regardless of its event time.

    The result grows with the city count, so jobs join it after aggregating and never broadcast it.
    """
    city_readings = silver.filter(F.col("city_id").isNotNull())
    return latest_per_key(city_readings, ["city_id"], LOAD_ORDER, columns)


def get_city_points(silver: DataFrame) -> DataFrame:
    """Return `city_id` and `point` for cities whose current coordinates are valid."""
    lat, lon = F.col("lat"), F.col("lon")
    valid_cities = current_cities(silver, ["lat", "lon"]).filter(
        geo.is_valid_coordinate(lat, lon)
    )
    return valid_cities.select("city_id", geo.point(lat, lon).alias("point"))
