"""Star schema integrity checks and reconciliation of the fact tables against silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.calendar import Calendar
from skymart.plans.forecast import filter_actuals
from skymart.plans.retention import ARCHIVE, read_full_history
from skymart.readings import get_dated_readings, with_date_key
from skymart.schemas import LONG, STRING, struct_of
from skymart.sources.city_list import get_listed_cities
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import (
    DAILY_FACT,
    DIM_DATE,
    HOURLY_FACT,
    LOAD_LOG,
    QUARANTINE,
    SILVER,
)
from skymart.warehouse.run_log import COMPLETED
from skymart.warehouse.tables import TableSpec

UNMATCHED_READINGS = TableSpec(
    QUARANTINE,
    "unmatched_readings",
    struct_of(
        obs_id=LONG,
        city_id=LONG,
        dt=LONG,
        load_run_id=STRING,
        reason=STRING,
        copies=LONG,
    ),
)


def unmatched_readings(silver: DataFrame, calendar: Calendar) -> DataFrame:
    """Return silver rows excluded from the fact tables, with the reason and occurrence count."""
    missing_city = F.col("city_id").isNull()
    missing_time = F.col("dt").isNull()
    reason = (
        F.when(missing_city, "no_city")
        .when(missing_time, "no_time")
        .when(F.col("dt") < utc.day_start(F.lit(calendar.first_day)), "before_calendar")
        .otherwise("after_calendar")
    )
    return (
        silver.filter(missing_city | missing_time | ~calendar.covers(F.col("dt")))
        .groupBy("obs_id", "city_id", "dt", "load_run_id", reason.alias("reason"))
        .agg(F.count("*").alias("copies"))
    )


def check_hourly_integrity(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Count duplicate keys, orphan keys and invalid flags per day in a text-layout hourly fact."""
    flag = F.col("forecast_flag")
    is_forecast = flag.eqNullSafe("True")
    actual_hour_count = F.count_distinct(F.when(~is_forecast, F.col("time_id")))
    city_days = fact.groupBy("date_key_id", "city_id").agg(
        F.count("*").alias("fact_rows"),
        F.count_if(is_forecast).alias("forecast_rows"),
        (F.count_if(~is_forecast) - actual_hour_count).alias("surplus_rows"),
        F.count_if(~F.col("time_id").between(1, 24)).alias("bad_slot_rows"),
        F.count_if(~flag.isin("True", "False")).alias("odd_flag_rows"),
    )
    unlisted_rows = F.when(F.col("entries").isNull(), F.col("fact_rows")).otherwise(0)
    metrics = ["fact", "forecast", "surplus", "bad_slot", "unlisted", "odd_flag"]
    return (
        city_days.join(get_listed_cities(cities), "city_id", "left")
        .withColumn("unlisted_rows", unlisted_rows)
        .groupBy("date_key_id")
        .agg(*[F.sum(f"{name}_rows").alias(f"{name}_rows") for name in metrics])
    )


def count_dimension_usage(
    dimension: DataFrame, key: str, readings: DataFrame
) -> DataFrame:
    """Add reading and distinct city counts per `key` to the date or time dimension."""
    usage = readings.groupBy(key).agg(
        F.count("*").alias("readings"), F.count_distinct("city_id").alias("cities")
    )
    return dimension.join(usage, key, "left").fillna({"readings": 0, "cities": 0})


def audit_city_days(warehouse: Warehouse) -> DataFrame:
    """Return silver and hourly fact row counts per city-day, with the main daily means.

    `new_readings` counts readings loaded by this warehouse, excluding those adopted from elsewhere.
    """
    join_keys = ["city_id", "date_key_id"]
    silver_counts = with_date_key(
        get_dated_readings(_read_silver_with_origin(warehouse), warehouse.calendar)
        .groupBy("city_id", "day")
        .agg(
            F.count("*").alias("readings"), F.count("loaded_here").alias("new_readings")
        )
    )
    hourly_counts = _count_actual_hours(warehouse, *join_keys)
    daily_means = warehouse.read(DAILY_FACT).select(
        *join_keys, "avg_temperature", "avg_pressure", "avg_wind_speed"
    )
    return silver_counts.join(hourly_counts, join_keys, "left").join(
        daily_means, join_keys, "left"
    )


def audit_cities(warehouse: Warehouse) -> DataFrame:
    """Return row counts per city for silver and both fact tables."""
    silver_counts = (
        _read_silver_with_origin(warehouse)
        .filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count("loaded_here").alias("loaded_rows"),
        )
    )
    daily_counts = (
        warehouse.read(DAILY_FACT)
        .groupBy("city_id")
        .agg(F.count("*").alias("daily_rows"))
    )
    return (
        silver_counts.join(_count_actual_hours(warehouse, "city_id"), "city_id", "left")
        .join(daily_counts, "city_id", "left")
        .fillna(0, ["hourly_rows", "daily_rows"])
    )


def audit_calendar(warehouse: Warehouse) -> DataFrame:
    """Return fact row counts per date, flagging dates `added` by the last calendar extension."""
    previous_calendar = warehouse.calendars[-2:][0]
    is_added = ~F.col("date").between(
        previous_calendar.first_day, previous_calendar.last_day
    )
    daily_stats = (
        warehouse.read(DAILY_FACT)
        .groupBy("date_key_id")
        .agg(
            F.count("*").alias("daily_rows"),
            F.avg("avg_temperature").alias("avg_temperature"),
        )
    )
    return (
        warehouse.read(DIM_DATE)
        .join(daily_stats, "date_key_id", "left")
        .join(_count_actual_hours(warehouse, "date_key_id"), "date_key_id", "left")
        .fillna(0, ["daily_rows", "hourly_rows"])
        .select(
            "date_key_id",
            is_added.alias("added"),
            "daily_rows",
            "hourly_rows",
            "avg_temperature",
        )
    )


def audit_retention(warehouse: Warehouse) -> DataFrame:
    """Return archive, silver and hourly fact row counts and the mean temperature per city-day."""
    join_keys = ["city_id", "date_key_id"]
    is_archived = F.col("is_archived")
    archived, current = (
        warehouse.read(spec).select(
            "city_id", "dt", F.lit(spec is ARCHIVE).alias("is_archived")
        )
        for spec in (ARCHIVE, SILVER)
    )
    row_counts = (
        archived.union(current)
        .groupBy("city_id", utc.day(utc.null_if_out_of_range("dt")).alias("day"))
        .agg(
            F.count_if(is_archived).alias("archived_rows"),
            F.count_if(~is_archived).alias("silver_rows"),
        )
    )
    return (
        with_date_key(row_counts)
        .join(_count_actual_hours(warehouse, *join_keys), join_keys, "left")
        .join(
            warehouse.read(DAILY_FACT).select(*join_keys, "avg_temperature"),
            join_keys,
            "left",
        )
        .fillna(0, "hourly_rows")
    )


def _count_actual_hours(warehouse: Warehouse, *keys: str) -> DataFrame:
    actuals = filter_actuals(warehouse.read(HOURLY_FACT))
    return actuals.groupBy(*keys).agg(F.count("*").alias("hourly_rows"))


def _read_silver_with_origin(warehouse: Warehouse) -> DataFrame:
    completed_runs = warehouse.read(LOAD_LOG).filter(F.col("status") == COMPLETED)
    is_logged = completed_runs.filter(
        F.col("id") == F.col("load_run_id").outer()
    ).exists()
    return read_full_history(warehouse).withColumn(
        "loaded_here", F.when(is_logged, True)
    )
