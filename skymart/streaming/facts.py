"""Streaming queries that incrementally update the fact tables and forecast from silver rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.measures import type_preserving_means
from skymart.plans.daily import daily_fact
from skymart.plans.forecast import HORIZON_HOURS, lead_hours
from skymart.plans.hourly import hourly_fact, merge_hourly_rows
from skymart.readings import (
    LOAD_ORDER,
    get_dated_readings,
    hourly_rows,
    collect_date_keys,
    with_date_key,
)
from skymart.schemas import (
    DOUBLE,
    INT,
    LONG,
    MEASURES,
    SILVER,
    STRING,
    TIMESTAMP,
    struct_of,
)
from skymart.scratch import cached
from skymart.streaming.flow import BY_BATCH, MicroBatchQuery, write_batch
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import BY_DATE_KEY, DAILY_FACT, HOURLY_FACT, STREAM
from skymart.warehouse.tables import Partitioning, TableSpec

_FORECAST_MEASURES = {
    name: MEASURES[name] for name in ("temp", "wind_speed", "humidity")
}
_LOAD_WATERMARK_KEY = "load_clock"

CITY_BUCKETS = 32
BY_CITY_BUCKET = Partitioning(
    "city_bucket",
    lambda _: F.pmod(F.xxhash64("city_id"), F.lit(CITY_BUCKETS)).cast("string"),
)

STREAMED_HOURLY_FACT = replace(HOURLY_FACT, layer=STREAM)
STREAMED_DAILY_FACT = replace(DAILY_FACT, layer=STREAM)
CLOSED_DAYS = TableSpec(
    STREAM,
    "closed_days",
    struct_of(
        city_id=LONG,
        date_key_id=STRING,
        readings=LONG,
        avg_temperature=DOUBLE,
        high_temp=DOUBLE,
    ),
    BY_DATE_KEY,
)
OPEN_DAYS = TableSpec(
    STREAM,
    "open_days",
    struct_of(
        city_id=LONG,
        date_key_id=STRING,
        closes_at=TIMESTAMP,
        readings=LONG,
        temp_sum=DOUBLE,
        temps=LONG,
        high_temp=DOUBLE,
    ),
    BY_BATCH,
)
LATE_READINGS = TableSpec(STREAM, "late_readings", SILVER, BY_BATCH)
ANCHOR_DAYS = TableSpec(
    STREAM,
    "anchor_days",
    struct_of(
        city_id=LONG,
        hour=LONG,
        created_on=TIMESTAMP,
        dt=LONG,
        obs_id=LONG,
        **_FORECAST_MEASURES,
    ),
    BY_CITY_BUCKET,
)
CITY_FORECASTS = TableSpec(
    STREAM,
    "city_forecasts",
    struct_of(city_id=LONG, lead_hours=INT, hour_start=TIMESTAMP, **_FORECAST_MEASURES),
    BY_CITY_BUCKET,
)


def hourly(warehouse: Warehouse, silver: DataFrame) -> MicroBatchQuery:
    """Upsert each micro-batch into the hourly fact table, which is the query's only state."""
    fact_table = warehouse.table(STREAMED_HOURLY_FACT)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        date_keys = collect_date_keys(batch_df)
        fact_table.replace(
            merge_hourly_rows(fact_table.read(date_keys), hourly_fact(batch_df)),
            date_keys,
        )

    readings = get_dated_readings(silver, warehouse.calendar).select(
        "city_id", "day", "hour", "load_run_id", *LOAD_ORDER, *MEASURES
    )
    return MicroBatchQuery(warehouse, "hourly_fact", readings, process_batch)


def daily(warehouse: Warehouse, silver: DataFrame) -> MicroBatchQuery:
    """Apply the daily fact aggregation to the stream and upsert the updated rows."""
    fact_table = warehouse.table(STREAMED_DAILY_FACT)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates:
            date_keys = fact_table.partitions_of(updates)
            unchanged = fact_table.read(date_keys).join(
                updates, ["city_id", "date_key_id"], "left_anti"
            )
            fact_table.replace(
                unchanged.unionByName(updates, allowMissingColumns=True), date_keys
            )

    running_means = daily_fact(get_dated_readings(silver, warehouse.calendar))
    return MicroBatchQuery(
        warehouse, "daily_fact", running_means, process_batch, output_mode="update"
    )


def closed_days(
    warehouse: Warehouse,
    silver: DataFrame,
    grace_hours: int = 6,
    in_load_order: bool = True,
) -> MicroBatchQuery:
    """Publish each city-day once, when the load-time watermark is `grace_hours` past its end.

    Each micro-batch stores partial aggregates for open days and advances the watermark to its
    latest load time, so an incorrect station timestamp cannot close a day. If `in_load_order`
    is false, days stay open until `publish_closed_days` is called.
    """
    open_days = warehouse.table(OPEN_DAYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = (
            _with_closing_time(warehouse, batch_df, grace_hours)
            .filter(F.col("created_on") < F.col("closes_at"))
            .groupBy("closes_at", "city_id", "day")
            .agg(
                F.count("*").alias("readings"),
                F.sum("temp").alias("temp_sum"),
                F.count("temp").alias("temps"),
                F.max("temp").alias("high_temp"),
            )
        )
        write_batch(open_days, with_date_key(partial_aggs), batch_id)
        watermark = F.greatest(
            F.unix_micros(F.max("created_on")),
            F.lit(open_days.note(_LOAD_WATERMARK_KEY)),
        )
        open_days.set_note(_LOAD_WATERMARK_KEY, batch_df.select(watermark).first()[0])
        if in_load_order:
            publish_closed_days(warehouse)

    readings = silver.select("city_id", "dt", "temp", "created_on")
    return MicroBatchQuery(warehouse, "day_totals", readings, process_batch)


def publish_closed_days(warehouse: Warehouse) -> None:
    """Append the city-days closed by the load-time watermark and evict their partial aggregates."""
    open_days = warehouse.table(OPEN_DAYS)
    key_columns = ["city_id", "date_key_id"]
    is_closed = F.unix_micros("closes_at") <= F.lit(open_days.note(_LOAD_WATERMARK_KEY))
    if not (batch_ids := open_days.partitions_of(open_days.read().filter(is_closed))):
        return
    partial_aggs = open_days.read(batch_ids)
    final_aggs = (
        partial_aggs.filter(is_closed)
        .groupBy(*key_columns)
        .agg(
            F.sum("readings").alias("readings"),
            F.try_divide(F.sum("temp_sum"), F.sum("temps")).alias("avg_temperature"),
            F.max("high_temp").alias("high_temp"),
        )
    )
    warehouse.table(CLOSED_DAYS).append_unseen(final_aggs, key_columns)
    open_days.rewrite(partial_aggs.filter(~is_closed), batch_ids)


def late_readings(
    warehouse: Warehouse, silver: DataFrame, grace_hours: int = 6
) -> MicroBatchQuery:
    """Store the late readings that `closed_days` excludes because their day had already closed."""
    table = warehouse.table(LATE_READINGS)
    readings = _with_closing_time(warehouse, silver, grace_hours)
    late_df = readings.filter(F.col("created_on") >= F.col("closes_at"))
    return MicroBatchQuery(
        warehouse, "late_readings", late_df, partial(write_batch, table)
    )


def forecast(
    warehouse: Warehouse, silver: DataFrame, horizon: int = HORIZON_HOURS
) -> MicroBatchQuery:
    """Incrementally update each city's daily-mean forecast.

    A city's latest day never decreases, so its state is limited to that day's 24 hourly rows.
    Cities are hash-bucketed, and a micro-batch reads and writes only the buckets it affects.
    """
    anchor_days = warehouse.table(ANCHOR_DAYS)
    forecasts = warehouse.table(CITY_FORECASTS)
    columns = ANCHOR_DAYS.schema.names
    day = utc.epoch_hour_to_date("hour")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        buckets = anchor_days.partitions_of(batch_df)
        existing_df = anchor_days.read(buckets).select(*columns)
        anchor_days.overwrite_touched(
            hourly_rows(existing_df.union(batch_df), _FORECAST_MEASURES)
            .withColumn("last_day", F.max(day).over(Window.partitionBy("city_id")))
            .filter(day == F.col("last_day"))
        )
        forecasts.overwrite_touched(
            anchor_days.read(buckets)
            .groupBy("city_id")
            .agg(
                F.max("hour").alias("anchor"),
                *type_preserving_means(_FORECAST_MEASURES),
            )
            .withColumn("lead_hours", lead_hours(horizon))
            .withColumn(
                "hour_start", utc.hour_start(F.col("anchor") + F.col("lead_hours"))
            )
        )

    readings = get_dated_readings(silver, warehouse.calendar).select(*columns)
    return MicroBatchQuery(warehouse, "forecast", readings, process_batch)


def _with_closing_time(
    warehouse: Warehouse, silver: DataFrame, grace_hours: int
) -> DataFrame:
    cutoff_seconds = utc.day_start("day") + (24 + grace_hours) * utc.SECONDS_PER_HOUR
    readings = get_dated_readings(silver, warehouse.calendar)
    return readings.withColumn("closes_at", F.timestamp_seconds(cutoff_seconds))
