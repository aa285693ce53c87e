"""Hourly time series reports per city: gap filling, rolling statistics and frost detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.measures import FREEZING_POINT
from skymart.operators.spatial import find_connected_regions
from skymart.readings import (
    city_hour_window,
    hourly_rows,
    hourly_temperatures,
    value_at_hour_offset,
    with_date_key,
)


def interpolate_gaps(readings: DataFrame, max_span_hours: int = 6) -> DataFrame:
    """Linearly interpolate hourly temperatures between readings at most `max_span_hours` apart."""
    span = F.lead("hour").over(city_hour_window()) - F.col("hour")
    temp_diff = F.lead("temp").over(city_hour_window()) - F.col("temp")
    step, is_filled = F.col("step"), F.col("step") > 0
    interpolated = F.col("temp") + F.col("rise") * step / F.col("span")
    return (
        hourly_temperatures(readings)
        .withColumns(
            {
                "span": F.when(span <= max_span_hours, span).otherwise(1),
                "rise": temp_diff,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "city_id",
            utc.hour_start(F.col("hour") + step).alias("hour_start"),
            F.when(is_filled, interpolated).otherwise(F.col("temp")).alias("temp"),
            is_filled.alias("filled"),
        )
    )


def compute_rolling_stats(
    readings: DataFrame, window_hours: int = 24, trend_hours: int = 3
) -> DataFrame:
    """Compute trailing-window temperature statistics and the pressure change per city-hour."""
    window = city_hour_window().rangeBetween(1 - window_hours, 0)
    pressure = F.col("pressure").cast("long")
    return hourly_rows(readings, ["temp", "pressure"]).select(
        "city_id",
        utc.hour_start("hour").alias("hour_start"),
        F.count("*").over(window).alias("hours_present"),
        F.avg("temp").over(window).alias("avg_temp"),
        F.min("temp").over(window).alias("min_temp"),
        F.max("temp").over(window).alias("max_temp"),
        (pressure - value_at_hour_offset(pressure, -trend_hours)).alias(
            "pressure_change"
        ),
    )


def find_frost_spells(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find each city's runs of at least `min_hours` consecutive hours below freezing."""
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    spell_id = F.col("hour") - F.row_number().over(city_hour_window())
    return (
        hourly_temperatures(readings)
        .filter(F.col("temp") < FREEZING_POINT)
        .withColumn("spell", spell_id)
        .groupBy("city_id", "spell")
        .agg(
            utc.hour_start(F.min("hour")).alias("first_hour"),
            utc.hour_start(F.max("hour")).alias("last_hour"),
            F.count("*").alias("length_hours"),
            F.min("temp").alias("low_temp"),
        )
        .filter(F.col("length_hours") >= min_hours)
        .drop("spell")
    )


def find_frost_regions(
    readings: DataFrame, points: DataFrame, radius_m: float = 30_000.0
) -> DataFrame:
    """Find connected components of each day's freezing cities, linking those within `radius_m`."""
    freezing = (
        readings.filter(F.col("temp") < FREEZING_POINT)
        .select("day", "city_id")
        .distinct()
    )
    regions = find_connected_regions(
        freezing.join(points, "city_id"), "day", "city_id", radius_m
    )
    return with_date_key(regions)
