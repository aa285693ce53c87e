"""The daily fact table and its variants."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.calendar import Calendar
from skymart.functions.measures import mean_direction, mean_aggregates
from skymart.plans.dimensions import filter_by_dimension_keys
from skymart.readings import get_dated_readings, hourly_rows, with_date_key
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import DAILY_FACT
from skymart.warehouse.run_log import FACT_LOAD, Load, logged_load
from skymart.warehouse.tables import TableSpec


def daily_fact(readings: DataFrame) -> DataFrame:
    """Compute means per city and day, weighting all readings equally, including duplicates."""
    return with_date_key(
        readings.groupBy("city_id", "day").agg(
            F.count("*").alias("readings"),
            *mean_aggregates(),
            F.max("created_on").alias("created_date"),
        )
    )


def load_daily_fact(
    warehouse: Warehouse,
    silver: DataFrame,
    run_id: str | None = None,
    spec: TableSpec = DAILY_FACT,
    *,
    check_cities: bool = True,
) -> Load:
    """Rebuild the daily fact table from all of silver, keeping rows with valid dimension keys."""
    with logged_load(warehouse, spec, FACT_LOAD, run_id) as load:
        readings = get_dated_readings(silver, warehouse.calendar)
        load.replace(
            filter_by_dimension_keys(
                warehouse, daily_fact(readings), readings, check_cities
            )
        )
    return load


def refresh_daily_partitions(
    warehouse: Warehouse,
    silver: DataFrame,
    date_keys: Collection[str],
    run_id: str | None = None,
) -> Load:
    """Recompute the daily fact for `date_keys` from `silver`, overwriting only those partitions.

    Overwriting a partition, unlike appending to it, is idempotent.
    """
    days = [date.fromisoformat(key) for key in date_keys]
    date_range = Calendar(min(days), max(days)) if days else warehouse.calendar
    with logged_load(warehouse, DAILY_FACT, FACT_LOAD, run_id) as load:
        readings = get_dated_readings(silver, date_range).filter(
            F.col("day").isin(days)
        )
        load.replace(daily_fact(readings), date_keys)
    return load


def compute_restatements(readings: DataFrame) -> DataFrame:
    """Compare each city-day's metrics at end of day (UTC) with those after late-arriving data."""
    is_on_time = (
        F.unix_seconds("created_on") < utc.day_start("day") + utc.SECONDS_PER_DAY
    )
    return with_date_key(
        readings.groupBy("city_id", "day").agg(
            F.count_if(is_on_time).alias("readings_at_close"),
            F.count("*").alias("readings_final"),
            F.avg(F.when(is_on_time, F.col("temp"))).alias("avg_temp_at_close"),
            F.avg("temp").alias("avg_temp_final"),
            F.max(F.when(~is_on_time, F.col("created_on"))).alias("last_restated"),
        )
    )


def build_hour_weighted_fact(readings: DataFrame) -> DataFrame:
    """Compute daily means with equal weight per hour, using a circular mean for wind direction."""
    measures = ["temp", "humidity", "wind_speed"]
    direction = F.when(F.col("wind_speed") > 0, F.col("wind_deg"))
    return with_date_key(
        hourly_rows(readings, [*measures, "wind_deg"])
        .groupBy("city_id", utc.epoch_hour_to_date("hour").alias("day"))
        .agg(
            F.count("*").alias("hourly_rows"),
            *mean_aggregates(measures),
            mean_direction(direction).alias("mean_wind_deg"),
        )
    )
