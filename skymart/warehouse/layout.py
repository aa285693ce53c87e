"""Core table definitions and partitioning schemes.

The warehouse grows with the number of cities, so no table is partitioned by city. Partitioning
by day keeps the partition count low, and a late reading rewrites only its own day's partition.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart import schemas
from skymart.functions import utc
from skymart.functions.calendar import Calendar
from skymart.functions.measures import MEAN_COLUMNS
from skymart.schemas import (
    BOOLEAN,
    CITY_ATTRIBUTES,
    DATE,
    DOUBLE,
    INT,
    LINEAGE,
    LONG,
    MEASURES,
    PAYLOAD,
    READING,
    STRING,
    TIMESTAMP,
    struct_of,
)
from skymart.warehouse.tables import Partitioning, TableSpec

CORE = "core"
DIM = "dim"
FACT = "fact"
QUARANTINE = "quarantine"
LEGACY = "legacy"
MODEL = "model"
STREAM = "stream"

UNDATED = "undated"


def by_event_day(get_epoch_seconds: Callable[[], Column]) -> Partitioning:
    """Partition by event date, routing null or out-of-calendar timestamps to `UNDATED`."""

    def derive_partition(calendar: Calendar) -> Column:
        event_time = get_epoch_seconds()
        return F.when(
            calendar.covers(event_time), utc.date_key(utc.day(event_time))
        ).otherwise(UNDATED)

    return Partitioning("event_day", derive_partition)


def by_day_of(
    timestamp_col: str, partition_col: str, regroup: bool = False
) -> Partitioning:
    """Partition by the date of a timestamp generated by the warehouse's own clock."""
    return Partitioning(
        partition_col,
        lambda _: utc.date_key(utc.timestamp_to_date(timestamp_col)),
        regroup,
    )


BY_DATE_KEY = Partitioning("date_key_id")
BY_READING_DAY = by_event_day(lambda: F.col("dt"))
BY_LOAD_DAY = by_day_of("created_on", "load_day")
BY_REQUEST_DAY = by_day_of("requested_at", "request_day")
# For tables without a time dimension that are rewritten from their own rows.
SINGLE_PARTITION = Partitioning("piece", lambda _: F.lit("all"), regroup=False)

DAILY_MEANS = dict.fromkeys(MEAN_COLUMNS.values(), DOUBLE)
RESPONSE_FIELDS = {
    "request_id": LONG,
    "response_id": LONG,
    "city_id": LONG,
    "requested_at": TIMESTAMP,
    "status": INT,
    "body": STRING,
    "error": STRING,
    "reason": STRING,
}

LOAD_LOG = TableSpec(CORE, "load_log", schemas.LOAD_LOG, SINGLE_PARTITION)

RESPONSES = TableSpec(
    CORE, "api_responses", schemas.RESPONSES, BY_REQUEST_DAY, "requested_at"
)

BRONZE = TableSpec(
    CORE,
    "weather_bronze",
    struct_of(obs_id=LONG, **RESPONSE_FIELDS, result=PAYLOAD, **LINEAGE),
    BY_LOAD_DAY,
    time=utc.epoch_to_timestamp_sql("result.dt"),
)

SILVER = TableSpec(
    CORE,
    "weather_silver",
    struct_of(**READING, observed_at=TIMESTAMP, **LINEAGE),
    BY_READING_DAY,
    time="observed_at",
)

DIM_DATE = TableSpec(
    DIM,
    "dim_date",
    struct_of(
        date_key_id=STRING,
        date=DATE,
        year=INT,
        month=INT,
        day=INT,
        quarter=INT,
        day_of_week=STRING,
        day_of_week_number=INT,
        is_weekend=BOOLEAN,
    ),
)

DIM_TIME = TableSpec(DIM, "dim_time", struct_of(time_id=INT, time=STRING, hour=INT))

# `created_on`, `dt` and `obs_id` identify the source silver row and determine merge precedence.
DIM_CITY = TableSpec(
    DIM,
    "dim_city",
    struct_of(
        city_id=LONG,
        **CITY_ATTRIBUTES,
        created_on=TIMESTAMP,
        dt=LONG,
        obs_id=LONG,
        merge_action=STRING,
    ),
    SINGLE_PARTITION,
)

HOURLY_FACT = TableSpec(
    FACT,
    "hourly_weather",
    struct_of(
        city_id=LONG,
        date_key_id=STRING,
        time_id=INT,
        obs_id=LONG,
        observed_at=TIMESTAMP,
        **MEASURES,
        is_forecast=BOOLEAN,
        source_run_id=STRING,
        source_created_on=TIMESTAMP,
        merge_action=STRING,
        **LINEAGE,
    ),
    BY_DATE_KEY,
    time="observed_at",
)

DAILY_FACT = TableSpec(
    FACT,
    "daily_weather",
    struct_of(
        city_id=LONG,
        date_key_id=STRING,
        readings=LONG,
        **DAILY_MEANS,
        created_date=TIMESTAMP,
        **LINEAGE,
    ),
    BY_DATE_KEY,
    time="created_date",
)
