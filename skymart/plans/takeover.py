"""Migrate existing bronze, silver and run-log tables into a new warehouse."""

from dataclasses import replace
from datetime import time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.parallel import run_concurrently
from skymart.plans import daily, dimensions, hourly
from skymart.plans.silver import bootstrap_silver
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import (
    BRONZE,
    DAILY_FACT,
    DIM_CITY,
    DIM_DATE,
    DIM_TIME,
    LOAD_LOG,
    SILVER,
)
from skymart.warehouse.run_log import compact_log

DAY_FACT = replace(DAILY_FACT, name="fact_daily")

# Tables in a migrated warehouse, each with SQL expressions for its city ID and temperature.
_TABLES = (
    (BRONZE, "result.id", "result.main.temp"),
    (SILVER, "city_id", "temp"),
    (LOAD_LOG, "NULL", "NULL"),
    (DIM_DATE, "NULL", "NULL"),
    (DIM_TIME, "NULL", "NULL"),
    (DIM_CITY, "city_id", "NULL"),
    (DAY_FACT, "city_id", "avg_temperature"),
    (hourly.SLOT_FACT, "city_id", "temp"),
)


def migrate_warehouse(
    warehouse: Warehouse,
    bronze: DataFrame,
    silver: DataFrame,
    log: DataFrame,
    step: timedelta,
    start: time = time.min,
    end: time = time.max,
) -> None:
    """Copy bronze, silver and the run log, then build the dimensions and daily and slot facts."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda: warehouse.adopt(BRONZE, bronze),
        lambda: bootstrap_silver(warehouse, silver),
        lambda: warehouse.adopt(LOAD_LOG, log),
        lambda: dimensions.load_date_dimension(warehouse),
        lambda: warehouse.publish(
            DIM_TIME, dimensions.build_time_dimension(spark, step, start, end)
        ),
    )
    rows = warehouse.read(SILVER)
    dimensions.load_city_dimension(warehouse, rows)
    run_concurrently(
        spark,
        lambda: daily.load_daily_fact(
            warehouse, rows, spec=DAY_FACT, check_cities=False
        ),
        lambda: hourly.load_slot_fact(warehouse, rows, step, start),
    )
    compact_log(warehouse)


def summarise_tables(warehouse: Warehouse) -> DataFrame:
    """Return row count and mean temperature per city for each table `migrate_warehouse` loads."""
    summaries = (
        warehouse.read(spec)
        .groupBy(
            F.lit(spec.name).alias("table_name"),
            F.expr(city_sql).cast("long").alias("city_id"),
        )
        .agg(
            F.lit(warehouse.table(spec).catalog_format()).alias("table_format"),
            F.count("*").alias("stored_rows"),
            F.avg(F.expr(temperature_sql).cast("double")).alias("avg_temp"),
        )
        for spec, city_sql, temperature_sql in _TABLES
    )
    return reduce(DataFrame.union, summaries)
