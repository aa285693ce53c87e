"""Legacy versions of the city dimension, the facts and the forecast.

Reports built on the older tables depend on their quirks, so these loads intentionally preserve
them in a separate namespace. New code should use the current versions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart import schemas
from skymart.functions import utc
from skymart.functions.calendar import Calendar
from skymart.functions.measures import mean_aggregates, type_preserving_means
from skymart.operators.latest import latest_per_key, top_per_key
from skymart.operators.skew import repeat_rows, salted_join
from skymart.plans.forecast import HORIZON_HOURS, TYPED_COLUMNS, with_typed_columns
from skymart.readings import LOAD_ORDER, get_text_dated_readings, with_date_key
from skymart.schemas import (
    CITY_ATTRIBUTES,
    LINEAGE,
    LONG,
    MEASURES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from skymart.scratch import materialize
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import DAILY_MEANS, HOURLY_FACT, LEGACY, by_event_day
from skymart.warehouse.run_log import FACT_LOAD, Load, logged_load
from skymart.warehouse.tables import Table, TableSpec

CITY_VARIANTS = TableSpec(
    LEGACY, "city_variants", struct_of(city_id=LONG, **CITY_ATTRIBUTES)
)
HOUR_OF_DAY_FACT = TableSpec(
    LEGACY, "hour_of_day_weather", HOURLY_FACT.schema, time="observed_at"
)
LAST_LOAD_FACT = TableSpec(
    LEGACY,
    "last_load_weather",
    struct_of(
        city_id=LONG,
        date_key_id=STRING,
        **DAILY_MEANS,
        created_date=TIMESTAMP,
        **LINEAGE
    ),
    time="created_date",
)
TEXT_HOURLY_FACT = TableSpec(
    LEGACY,
    "hourly_weather",
    schemas.LEGACY_HOURLY,
    by_event_day(lambda: utc.parse_epoch_seconds("date_text")),
)
# The shifted forecast overwrites hourly values, so it uses a separate copy of the table.
SHIFTED_HOURLY_FACT = replace(TEXT_HOURLY_FACT, name="shifted_hourly_weather")


def load_city_variants(warehouse: Warehouse, silver: DataFrame) -> None:
    """Append each distinct set of city attributes not yet stored. A city can have many rows."""
    table = warehouse.table(CITY_VARIANTS)
    variants = silver.select("city_id", *CITY_ATTRIBUTES).distinct()
    table.append(variants.exceptAll(table.read()))


def build_hour_of_day_fact(readings: DataFrame) -> DataFrame:
    """Return the most recently loaded reading per city and hour of day, regardless of date.

    The hour is used directly as `time_id`. Slots start at 1, so hour 0 is dropped.
    """
    after_first_hour = readings.filter(~F.col("date_text").contains(" 00:"))
    keyed_readings = after_first_hour.withColumn("time_id", utc.hour_of_day("hour"))
    latest_readings = latest_per_key(
        keyed_readings,
        ["city_id", "time_id"],
        LOAD_ORDER,
        [*MEASURES, "day", "load_run_id"],
    )
    return with_date_key(latest_readings).withColumns(
        {
            "observed_at": F.timestamp_seconds("dt"),
            "is_forecast": F.lit(False),
            "source_run_id": F.col("load_run_id"),
            "source_created_on": F.col("created_on"),
        }
    )


def build_last_load_fact(readings: DataFrame) -> DataFrame:
    """Compute city-day means over all loads, repeated once per reading in the day's last load."""
    is_in_last_load = F.col("created_on") == F.col("created_date")
    city_days = (
        readings.join(_get_last_load_times(readings, "created_date"), "day")
        .groupBy("city_id", "day", "created_date")
        .agg(*mean_aggregates(), F.count_if(is_in_last_load).alias("copies"))
    )
    return with_date_key(repeat_rows(city_days, ["city_id", "day"], "copies"))


def load_hour_of_day_fact(warehouse: Warehouse, silver: DataFrame) -> Load:
    """Rebuild the legacy hourly fact."""
    with logged_load(warehouse, HOUR_OF_DAY_FACT, FACT_LOAD) as load:
        load.replace(
            build_hour_of_day_fact(get_text_dated_readings(silver, warehouse.calendar))
        )
    return load


def load_last_load_fact(warehouse: Warehouse, silver: DataFrame) -> Load:
    """Rebuild the legacy daily fact."""
    with logged_load(warehouse, LAST_LOAD_FACT, FACT_LOAD) as load:
        load.replace(
            build_last_load_fact(get_text_dated_readings(silver, warehouse.calendar))
        )
    return load


def smooth_last_loads(
    fact: DataFrame, cities: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the rows from each day's last load in a legacy-schema fact, smoothed over all loads.

    Every measure except `temp` is replaced with its city-day mean, and wind speed is truncated to
    whole metres per second. Earlier forecasts count as input. `cities` must contain exactly one
    row per known `city_id`.
    """
    city_day_keys = ["city_id", "day"]
    smoothed_columns = [name for name in MEASURES if name != "temp"]
    readings = get_text_dated_readings(fact, calendar).select(
        *schemas.LEGACY_HOURLY.names, "day"
    )
    # Round to nine decimals first, so floating-point error can't truncate to the integer below.
    speed = F.round("wind_speed", 9)
    city_days = materialize(
        readings.groupBy(*city_day_keys)
        .agg(
            F.max("created_on").alias("created_on"),
            *type_preserving_means(smoothed_columns)
        )
        .join(cities.select("city_id"), "city_id")
        .withColumn("wind_speed", speed - speed % 1),
        "city-days",
    )
    current_means = city_days.join(
        _get_last_load_times(city_days, "created_on"), ["day", "created_on"]
    )
    smoothed = salted_join(
        readings.drop(*smoothed_columns, "date_key_id"),
        current_means,
        [*city_day_keys, "created_on"],
    )
    return with_date_key(smoothed)


def build_shifted_forecast(smoothed: DataFrame) -> DataFrame:
    """Return the legacy-schema rows plus forecasts that copy each city's last slots forward by one.

    Dates never advance, and a forecast may share its key with an actual row.
    """
    order = [F.desc("time_id"), F.desc("date_text"), F.desc("obs_id")]
    forecasts = top_per_key(
        smoothed, ["city_id"], order, HORIZON_HOURS, "place"
    ).withColumns({"time_id": F.col("time_id") + 1, "forecast_flag": F.lit("True")})
    rows = with_typed_columns(smoothed.unionByName(forecasts.drop("place")))
    return rows.withColumn(
        "forecast_flag", F.when(F.col("is_forecast"), "True").otherwise("False")
    )


def overwrite_with_shifted_forecast(fact: Table, cities: DataFrame) -> None:
    """Overwrite a legacy-schema fact table with its shifted forecast. Hourly values are lost."""
    fact.add_columns(TYPED_COLUMNS)
    fact.rewrite(
        build_shifted_forecast(smooth_last_loads(fact.read(), cities, fact.calendar))
    )


def _get_last_load_times(df: DataFrame, output_column: str) -> DataFrame:
    """Return the latest load time per `day`. Safe to broadcast, as the calendar bounds its size."""
    return F.broadcast(df.groupBy("day").agg(F.max("created_on").alias(output_column)))
