"""Build and load the hourly fact and finer-grained time slot facts."""

from dataclasses import replace
from datetime import time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.operators.latest import latest, latest_per_key, merge_latest
from skymart.operators.sequences import number_rows
from skymart.operators.skew import reduce_by_range
from skymart.plans.dimensions import (
    filter_by_dimension_keys,
    build_time_dimension,
    with_time_id,
)
from skymart.readings import (
    LOAD_ORDER,
    get_dated_readings,
    hourly_rows,
    collect_date_keys,
    with_date_key,
)
from skymart.schemas import MEASURES
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import HOURLY_FACT
from skymart.warehouse.run_log import FACT_LOAD, Load, logged_load

SLOT_FACT = replace(HOURLY_FACT, name="fact_slots")

_PASSTHROUGH_COLUMNS = [*MEASURES, "load_run_id"]


def hourly_fact(readings: DataFrame) -> DataFrame:
    """Return the most recently loaded reading per city and hour, with its source lineage."""
    return _to_fact_rows(hourly_rows(readings, _PASSTHROUGH_COLUMNS))


def build_partitioned_hourly_fact(readings: DataFrame) -> DataFrame:
    """Build `hourly_fact` range-partitioned with few days per task, to avoid a shuffle on write."""
    latest_readings = reduce_by_range(
        readings.select("day", "city_id", "hour", *LOAD_ORDER, *_PASSTHROUGH_COLUMNS),
        ["day", "city_id", "hour"],
        lambda df: latest_per_key(df, ["city_id", "hour", "day"], LOAD_ORDER),
    )
    return _to_fact_rows(latest_readings)


def merge_hourly_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming fact rows, using the same ordering as hourly deduplication.

    A stored forecast has no source load, so any reading for the same hour replaces it.
    """
    order = ["source_created_on", "observed_at", "obs_id"]
    return merge_latest(
        existing, incoming, ["city_id", "date_key_id", "time_id"], order, order
    )


def load_hourly_fact(
    warehouse: Warehouse, silver: DataFrame, *, check_cities: bool = True
) -> Load:
    """Rebuild the hourly fact table from all of silver, keeping rows with valid dimension keys."""
    with logged_load(warehouse, HOURLY_FACT, FACT_LOAD) as load:
        readings = get_dated_readings(silver, warehouse.calendar)
        fact = filter_by_dimension_keys(
            warehouse, build_partitioned_hourly_fact(readings), readings, check_cities
        )
        load.replace(fact, clustered=True)
    return load


def merge_hourly_fact(warehouse: Warehouse, new_rows: DataFrame) -> Load:
    """Upsert new silver rows into the hourly fact, reading and writing only affected partitions.

    Unchanged rows keep their lineage.
    """
    with logged_load(warehouse, HOURLY_FACT, FACT_LOAD) as load:
        readings = get_dated_readings(new_rows, warehouse.calendar)
        date_keys = collect_date_keys(readings)
        merged = merge_hourly_rows(
            load.table.read(date_keys), load.stamp(hourly_fact(readings))
        )
        load.written = load.table.rewrite(merged, date_keys)
    return load


def load_slot_fact(
    warehouse: Warehouse, silver: DataFrame, step: timedelta, start: time
) -> Load:
    """Rebuild the slot fact, which mirrors the hourly fact at the stored time dimension's grain.

    `step` and `start` must match the dimension. Readings outside its slots are dropped.
    """
    readings = with_time_id(get_dated_readings(silver, warehouse.calendar), step, start)
    latest_readings = latest_per_key(
        readings, ["city_id", "day", "time_id"], LOAD_ORDER, _PASSTHROUGH_COLUMNS
    )
    with logged_load(warehouse, SLOT_FACT, FACT_LOAD) as load:
        fact = with_date_key(
            latest_readings.select("city_id", "day", "time_id", *_reading_columns())
        )
        load.replace(filter_by_dimension_keys(warehouse, fact, readings))
    return load


def build_slot_fact(readings: DataFrame, step: timedelta) -> DataFrame:
    """Return the reading count and last-loaded reading per city, day and slot of length `step`."""
    slots = build_time_dimension(readings.sparkSession, step).select("time_id", "time")
    return (
        with_time_id(readings, step)
        .groupBy("city_id", "day", "time_id")
        .agg(
            F.count("*").alias("readings"), latest(LOAD_ORDER, ["temp"]).alias("winner")
        )
        .join(F.broadcast(slots), "time_id")
        .select(
            "city_id",
            utc.date_key("day").alias("date_key_id"),
            "time_id",
            "time",
            "readings",
            "winner.obs_id",
            "winner.temp",
        )
    )


def build_hourly_surrogate_keys(readings: DataFrame) -> DataFrame:
    """Assign a consecutive `fact_key` to each city-hour, ordered by hour and then city."""
    city_hours = readings.select("hour", "city_id").distinct()
    numbered = number_rows(city_hours, ["hour", "city_id"], "fact_key")
    return numbered.select(
        "fact_key", "city_id", utc.hour_start("hour").alias("hour_start")
    )


def _to_fact_rows(latest_readings: DataFrame) -> DataFrame:
    return latest_readings.select(
        "city_id", *utc.hour_keys("hour"), *_reading_columns()
    )


def _reading_columns() -> list[Column | str]:
    return [
        "obs_id",
        F.timestamp_seconds("dt").alias("observed_at"),
        *MEASURES,
        F.lit(False).alias("is_forecast"),
        F.col("load_run_id").alias("source_run_id"),
        F.col("created_on").alias("source_created_on"),
    ]
