"""Build the date, time and city dimensions, and look up dimension keys for fact tables."""

from datetime import time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.calendar import Calendar
from skymart.operators.latest import latest_per_key, merge_latest
from skymart.operators.sequences import versions
from skymart.parallel import run_concurrently
from skymart.readings import LOAD_ORDER, current_cities
from skymart.schemas import BOOLEAN, CITY_ATTRIBUTES, INT, LONG, TIMESTAMP, struct_of
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import DIM, DIM_CITY, DIM_DATE, DIM_TIME
from skymart.warehouse.tables import TableSpec

CITY_HISTORY = TableSpec(
    DIM,
    "dim_city_history",
    struct_of(
        city_id=LONG,
        version=INT,
        **CITY_ATTRIBUTES,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
)


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one row per calendar day. Weekdays are numbered from 1 (Monday) to 7 (Sunday)."""
    date = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    return spark.range(calendar.days, numPartitions=1).select(
        utc.date_key(date).alias("date_key_id"),
        date.alias("date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.quarter(date).alias("quarter"),
        F.date_format(date, "EEEE").alias("day_of_week"),
        (F.weekday(date) + 1).alias("day_of_week_number"),
        utc.is_weekend(date).alias("is_weekend"),
    )


def step_seconds(step: timedelta) -> int:
    """Return the slot length in seconds. Whole seconds cap the time dimension at 86,400 rows."""
    if step <= timedelta(0) or step.microseconds:
        raise ValueError(f"a slot lasts a positive whole number of seconds, not {step}")
    return int(step.total_seconds())


def second_of_day(time_of_day: time) -> int:
    """Convert a time of day to whole seconds since midnight."""
    return (
        time_of_day.hour * utc.SECONDS_PER_HOUR
        + time_of_day.minute * 60
        + time_of_day.second
    )


def build_time_dimension(
    spark: SparkSession,
    step: timedelta = timedelta(hours=1),
    start: time = time.min,
    end: time = time.max,
) -> DataFrame:
    """Build one row per time slot starting between `start` and `end` inclusive, numbered from 1."""
    start_second = second_of_day(start)
    end_second = second_of_day(end)
    slot_seconds = step_seconds(step)
    slot_start = F.col("id") * slot_seconds + start_second
    return spark.range(
        len(range(start_second, end_second + 1, slot_seconds)), numPartitions=1
    ).select(
        (F.col("id") + 1).cast("int").alias("time_id"),
        F.right(utc.format_epoch(slot_start), F.lit(8)).alias("time"),
        utc.hour(slot_start).cast("int").alias("hour"),
    )


def with_time_id(
    readings: DataFrame, step: timedelta, start: time = time.min
) -> DataFrame:
    """Add `time_id` to dated readings, for a time dimension with the given `step` and `start`."""
    offset_seconds = F.col("dt") - utc.day_start("day") - second_of_day(start)
    slot = F.floor(offset_seconds / step_seconds(step)) + 1
    return readings.withColumn("time_id", slot.cast("int"))


def build_city_history(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 city history. Each version is valid from the load that introduced it."""
    city_rows = silver.filter(F.col("city_id").isNotNull()).withColumn(
        "city", F.struct(*CITY_ATTRIBUTES)
    )
    per_load = latest_per_key(
        city_rows, ["city_id", "created_on"], ["dt", "obs_id"], ["city"]
    )
    changes = versions(
        per_load, "city_id", "created_on", "city", utc.timestamp_to_date("created_on")
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return changes.select(
        "city_id", "version", "city.*", "valid_from", "valid_to", is_current
    )


def load_date_dimension(warehouse: Warehouse) -> None:
    """Overwrite the date dimension with the days of the warehouse's calendar."""
    warehouse.table(DIM_DATE).replace(
        build_date_dimension(warehouse.spark, warehouse.calendar)
    )


def load_calendar_dimensions(warehouse: Warehouse) -> None:
    """Overwrite the date dimension and the hourly time dimension."""
    run_concurrently(
        warehouse.spark,
        lambda: load_date_dimension(warehouse),
        lambda: warehouse.table(DIM_TIME).replace(
            build_time_dimension(warehouse.spark)
        ),
    )


def load_city_dimension(warehouse: Warehouse, silver: DataFrame) -> None:
    """Overwrite the city dimension with each city's most recently loaded attributes."""
    warehouse.table(DIM_CITY).replace(current_cities(silver, CITY_ATTRIBUTES))


def load_dimensions(warehouse: Warehouse, silver: DataFrame) -> None:
    """Overwrite the city, date and time dimensions."""
    run_concurrently(
        warehouse.spark,
        lambda: load_city_dimension(warehouse, silver),
        lambda: load_calendar_dimensions(warehouse),
    )


def merge_city_dimension(warehouse: Warehouse, new_rows: DataFrame) -> None:
    """Upsert new, renamed and relocated cities into the city dimension without reading silver."""
    cities = warehouse.table(DIM_CITY)
    incoming = current_cities(new_rows, CITY_ATTRIBUTES)
    cities.rewrite(
        merge_latest(cities.read(), incoming, ["city_id"], LOAD_ORDER, CITY_ATTRIBUTES)
    )


def filter_by_dimension_keys(
    warehouse: Warehouse,
    fact: DataFrame,
    readings: DataFrame | None = None,
    check_cities: bool = True,
) -> DataFrame:
    """Return the rows of an aggregated fact whose foreign keys all exist in the stored dimensions.

    Uses inner joins on unique keys because semi-joins would be pushed below the aggregate, where
    the data is still skewed by city. The date and time dimensions are bounded in size, so they are
    broadcast. The city dimension grows, so it is joined only if it is missing a referenced city.
    Referenced cities are taken from the fact's source `readings`, if given. Callers that build the
    city dimension from the same rows can set `check_cities=False` to save a scan.
    """
    cities = (fact if readings is None else readings).select("city_id").distinct()
    for key, spec in (("date_key_id", DIM_DATE), ("time_id", DIM_TIME)):
        if key in fact.columns:
            fact = fact.join(F.broadcast(warehouse.read(spec).select(key)), key)
    if not check_cities:
        return fact
    known_cities = warehouse.read(DIM_CITY).select("city_id")
    return (
        fact
        if cities.exceptAll(known_cities).isEmpty()
        else fact.join(known_cities, "city_id")
    )
