"""Load jobs that run against a directory of input tables.

Jobs that persist data take a target `warehouse`, which defaults to a temporary one, and return
rows read back from it.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import payload
from skymart.functions.calendar import DEFAULT_CALENDAR, Calendar
from skymart.operators.latest import MERGE_ACTION
from skymart.parallel import run_concurrently
from skymart.plans import (
    bronze,
    daily,
    dimensions,
    hourly,
    legacy,
    pipeline,
    rollback,
    silver,
    takeover,
)
from skymart.plans.forecast import (
    HORIZON_HOURS,
    refresh_forecasts,
    smooth_with_daily_means,
)
from skymart.quality.star import (
    audit_calendar,
    audit_city_days,
    count_dimension_usage,
    audit_retention,
)
from skymart.readings import get_dated_readings, collect_date_keys, with_date_key
from skymart.schemas import CITY_ATTRIBUTES, LINEAGE, MEASURES, READING
from skymart.sources import inputs
from skymart.warehouse import layout, run_log
from skymart.warehouse.catalog import Warehouse, utc_now
from skymart.warehouse.tables import TableSpec

_CITY_DAY = ("city_id", "date_key_id")
_HOURLY_READING = ("obs_id", "observed_at", *MEASURES)
_FORECAST_COLUMNS = (*_CITY_DAY, "time_id", "observed_at", *MEASURES, "is_forecast")


def bronze_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Decode the latest response for each request and append it to bronze as a logged load."""
    responses = bronze.deduplicate_responses(inputs.RESPONSES.read(spark, data_dir))
    load = bronze.load_bronze(warehouse or Warehouse(spark), responses)
    return load.stored_rows().select(
        "request_id",
        "status",
        F.col("result").isNotNull().alias("decoded"),
        F.col("result.id").alias("city_id"),
        F.col("result.name").alias("city_name"),
        "result.dt",
        "result.cod",
        "result.sys.country",
        "result.main.temp",
        "result.main.pressure",
        F.col("result.wind.speed").alias("wind_speed"),
        F.col("result.clouds.all").alias("clouds_all"),
        F.array_size("result.weather").alias("conditions"),
    )


def response_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid responses with a rejection reason and with API keys redacted."""
    warehouse = warehouse or Warehouse(spark)
    bronze.route_responses(
        warehouse, bronze.deduplicate_responses(inputs.RESPONSES.read(spark, data_dir))
    )
    rejected = warehouse.read(bronze.QUARANTINED_RESPONSES)
    return rejected.select(
        "request_id", "response_id", "city_id", "status", "reason", "error"
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response body with the payload schema and return all leaf fields."""
    bodies = (
        inputs.RESPONSES.read(spark, data_dir).select("response_id", "body").distinct()
    )
    result = F.col("result")
    return bodies.withColumn("result", payload.decode()).select(
        "response_id",
        result.isNotNull().alias("decoded"),
        *payload.leaf_columns(result)
    )


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each bronze payload into a row, without validation."""
    return silver.flatten(inputs.BRONZE.read(spark, data_dir)).select(*READING)


def silver_observations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten bronze into silver as a logged load, and quarantine invalid readings.

    If no `warehouse` is given, the run id, load time and author are fixed for reproducible output.
    """
    run_id = None
    if warehouse is None:
        run_id = "silver-1"
        load_time = datetime(2025, 1, 2, tzinfo=UTC)
        warehouse = Warehouse(spark, author="six o'clock job", clock=lambda: load_time)
    load = silver.load_silver(warehouse, inputs.BRONZE.read(spark, data_dir), run_id)
    return load.stored_rows().select(
        "obs_id", "dt", "observed_at", *payload.FLAT_PATHS, *LINEAGE
    )


def silver_add_column(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add `feels_like` to the silver schema, append bronze, and report column coverage per load."""
    table = silver.bootstrap_silver(
        warehouse or Warehouse(spark), inputs.SILVER.read(spark, data_dir)
    )
    silver.add_payload_column(table, "feels_like")
    silver.append_unvalidated(table, inputs.BRONZE.read(spark, data_dir))
    loads = table.read().groupBy("load_run_id")
    return loads.agg(
        F.count("*").alias("stored_rows"),
        F.count("feels_like").alias("feels_like_rows"),
        F.avg("temp").alias("avg_temp"),
        F.avg("feels_like").alias("avg_feels_like"),
    )


def silver_compact_repeats(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate silver, keeping the latest revision per city and event time."""
    warehouse = warehouse or Warehouse(spark)
    table = silver.bootstrap_silver(warehouse, inputs.SILVER.read(spark, data_dir))
    silver.deduplicate_silver(warehouse)
    history_columns = ["created_on", "first_loaded", "polls", "revised"]
    return table.read().select("city_id", "dt", "obs_id", *MEASURES, *history_columns)


def unfinished_load_rollback(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll back incomplete silver loads and summarise the removed rows per city."""
    warehouse = warehouse or Warehouse(spark)
    table = silver.bootstrap_silver(warehouse, inputs.SILVER.read(spark, data_dir))
    rollback.roll_back(warehouse, layout.SILVER, inputs.loads(spark, data_dir))
    rollback_table = rollback.get_rollback_table(warehouse, layout.SILVER)
    return rollback.summarise_rollbacks_by_city(table.read(), rollback_table.read())


def run_log_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the pending open and close messages to the run log."""
    warehouse = warehouse or Warehouse(spark)
    warehouse.adopt(layout.LOAD_LOG, inputs.LOAD_LOG.read(spark, data_dir))
    run_log.apply_messages(warehouse, inputs.LOAD_LOG_CHANGES.read(spark, data_dir))
    return run_log.read_current_log(warehouse)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the date dimension and count readings and cities per day."""
    warehouse = warehouse or Warehouse(spark)
    days = warehouse.publish(
        layout.DIM_DATE, dimensions.build_date_dimension(spark, warehouse.calendar)
    )
    readings = inputs.readings(spark, data_dir, warehouse.calendar)
    return count_dimension_usage(days, "date_key_id", with_date_key(readings))


def dim_time(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    step: timedelta = timedelta(hours=1),
    start: time = time.min,
    end: time = time.max,
) -> DataFrame:
    """Rebuild the time dimension and count readings and cities per time slot."""
    warehouse = warehouse or Warehouse(spark)
    slots = warehouse.publish(
        layout.DIM_TIME, dimensions.build_time_dimension(spark, step, start, end)
    )
    readings = inputs.readings(spark, data_dir, warehouse.calendar)
    return count_dimension_usage(
        slots, "time_id", dimensions.with_time_id(readings, step, start)
    )


def dim_city(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the city dimension from each city's most recently loaded attributes."""
    warehouse = warehouse or Warehouse(spark)
    dimensions.load_city_dimension(warehouse, inputs.SILVER.read(spark, data_dir))
    return warehouse.read(layout.DIM_CITY).select("city_id", *CITY_ATTRIBUTES)


def dim_city_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert cities from pending bronze loads into the dimension built from silver."""
    warehouse = warehouse or Warehouse(spark)
    dimensions.load_city_dimension(warehouse, inputs.SILVER.read(spark, data_dir))
    dimensions.merge_city_dimension(warehouse, _read_pending_rows(spark, data_dir))
    return warehouse.read(layout.DIM_CITY).select(
        "city_id", *CITY_ATTRIBUTES, _merge_action_column()
    )


def dim_city_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each city's name, coordinates and country."""
    history = dimensions.build_city_history(inputs.SILVER.read(spark, data_dir))
    return (warehouse or Warehouse(spark)).publish(dimensions.CITY_HISTORY, history)


def dim_city_literal(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the legacy city dimension, which has one row per distinct set of city attributes."""
    warehouse = warehouse or Warehouse(spark)
    legacy.load_city_variants(warehouse, inputs.SILVER.read(spark, data_dir))
    return warehouse.read(legacy.CITY_VARIANTS)


def fact_hourly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the dimensions and the hourly fact, keeping the last-loaded reading per city-hour."""
    warehouse = warehouse or Warehouse(spark)
    silver_df = inputs.SILVER.read(spark, data_dir)
    dimensions.load_dimensions(warehouse, silver_df)
    fact = hourly.load_hourly_fact(warehouse, silver_df).stored_rows()
    return fact.select(*_CITY_DAY, "time_id", *_HOURLY_READING, "source_run_id")


def fact_hourly_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally upsert pending bronze readings into the hourly fact built from silver."""
    warehouse = warehouse or Warehouse(spark)
    _bootstrap_fact(warehouse, layout.HOURLY_FACT, hourly.hourly_fact, data_dir)
    load = hourly.merge_hourly_fact(warehouse, _read_pending_rows(spark, data_dir))
    return load.table.read().select(
        *_CITY_DAY, "time_id", *_HOURLY_READING, _merge_action_column()
    )


def fact_hourly_literal(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the legacy hourly fact: one reading per city and hour of day, regardless of date."""
    silver_df = inputs.SILVER.read(spark, data_dir)
    fact = legacy.load_hour_of_day_fact(
        warehouse or Warehouse(spark), silver_df
    ).stored_rows()
    return fact.select(
        "city_id", "time_id", "date_key_id", *_HOURLY_READING, "source_run_id"
    )


def fact_quarter_hour(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    step: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Build a fact at a sub-hourly grain."""
    return hourly.build_slot_fact(inputs.readings(spark, data_dir, calendar), step)


def surrogate_key(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Assign consecutive surrogate keys, starting at 1, to the hourly fact's city-hours."""
    return hourly.build_hourly_surrogate_keys(
        inputs.readings(spark, data_dir, calendar)
    )


def fact_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the city and date dimensions and the daily fact (ten means per city and day)."""
    warehouse, silver_df = warehouse or Warehouse(spark), inputs.SILVER.read(
        spark, data_dir
    )
    run_concurrently(
        spark,
        lambda: dimensions.load_city_dimension(warehouse, silver_df),
        lambda: dimensions.load_date_dimension(warehouse),
    )
    fact = daily.load_daily_fact(warehouse, silver_df).stored_rows()
    return fact.select(*_CITY_DAY, *layout.DAILY_MEANS, "created_date")


def fact_daily_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh only the daily fact partitions affected by pending bronze readings."""
    warehouse = warehouse or Warehouse(spark)
    silver_df = inputs.SILVER.read(spark, data_dir)
    pending_df = _read_pending_rows(spark, data_dir)
    _bootstrap_fact(warehouse, layout.DAILY_FACT, daily.daily_fact, data_dir)
    date_keys = collect_date_keys(get_dated_readings(pending_df, warehouse.calendar))
    combined_df = silver_df.unionByName(pending_df.select(*silver_df.columns))
    load = daily.refresh_daily_partitions(warehouse, combined_df, date_keys)
    refreshed = (F.col("load_run_id") == load.run_id).alias("refreshed")
    return load.table.read().select(
        *_CITY_DAY, "readings", *layout.DAILY_MEANS, refreshed
    )


def fact_daily_literal(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the legacy daily fact: city-day means, one row per reading in a day's last load."""
    silver_df = inputs.SILVER.read(spark, data_dir)
    fact = legacy.load_last_load_fact(
        warehouse or Warehouse(spark), silver_df
    ).stored_rows()
    return fact.select(*_CITY_DAY, *layout.DAILY_MEANS, "created_date")


def fact_daily_as_of(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each city-day as of midnight, with restatements from late-arriving data."""
    return daily.compute_restatements(inputs.readings(spark, data_dir, calendar))


def fact_daily_hour_weighted(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Derive daily means from hourly rows, so that polling frequency does not bias them."""
    return daily.build_hour_weighted_fact(inputs.readings(spark, data_dir, calendar))


def smooth_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the measures of the hourly fact's actuals with their city-day means."""
    return smooth_with_daily_means(inputs.LEGACY_HOURLY.read(spark, data_dir))


def smooth_hourly_literal(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Apply legacy smoothing to all hourly measures except `temp` in each day's last load."""
    fact = inputs.LEGACY_HOURLY.read(spark, data_dir)
    smoothed = legacy.smooth_last_loads(
        fact, _read_observed_cities(spark, data_dir), calendar
    )
    return smoothed.select("obs_id", *_CITY_DAY, "time_id", *MEASURES)


def forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Write each city's forecast to the hourly fact, replacing stale forecasts."""
    warehouse = warehouse or Warehouse(spark)
    fact = warehouse.adopt(
        legacy.TEXT_HOURLY_FACT, inputs.LEGACY_HOURLY.read(spark, data_dir)
    )
    refresh_forecasts(fact, horizon)
    return fact.read().select(*_FORECAST_COLUMNS)


def forecast_literal(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the legacy forecast, which smooths the hourly fact and copies rows forward one slot."""
    warehouse = warehouse or Warehouse(spark)
    fact = warehouse.adopt(
        legacy.SHIFTED_HOURLY_FACT, inputs.LEGACY_HOURLY.read(spark, data_dir)
    )
    legacy.overwrite_with_shifted_forecast(fact, _read_observed_cities(spark, data_dir))
    return fact.read().select(*_FORECAST_COLUMNS)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the fetched responses with a full refresh, and audit each city-day across layers."""
    warehouse = warehouse or Warehouse(spark)
    silver.bootstrap_silver(warehouse, inputs.SILVER.read(spark, data_dir))
    _load_responses(warehouse, data_dir, incremental=False)
    return audit_city_days(warehouse)


def warehouse_update(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load fetched responses into an up-to-date warehouse, rewriting only affected partitions."""
    warehouse = _prepare_warehouse(warehouse or Warehouse(spark), data_dir)
    _load_responses(warehouse, data_dir)
    return audit_city_days(warehouse)


def warehouse_forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Build the star schema and a forecast, load fetched responses, then refresh the forecast."""
    warehouse = warehouse or Warehouse(
        spark, clock=_clock_after_stored_loads(spark, data_dir)
    )
    refresh_forecasts(
        _prepare_warehouse(warehouse, data_dir).table(layout.HOURLY_FACT), horizon
    )
    _load_responses(warehouse, data_dir)
    refresh_forecasts(warehouse.table(layout.HOURLY_FACT), horizon)
    return (
        warehouse.read(layout.HOURLY_FACT)
        .select(*_FORECAST_COLUMNS)
        .drop("observed_at")
    )


def calendar_extension(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Extend a loaded warehouse's calendar, backfill the facts, and return a per-day audit."""
    warehouse = warehouse or Warehouse(spark)
    silver.bootstrap_silver(warehouse, inputs.SILVER.read(spark, data_dir))
    _load_responses(warehouse, data_dir)
    pipeline.extend_calendar(
        warehouse, Calendar(warehouse.calendar.first_day, last_day)
    )
    return audit_calendar(Warehouse(spark, warehouse.location, name=warehouse.name))


def silver_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = datetime(2024, 12, 25, tzinfo=UTC),
) -> DataFrame:
    """Archive old silver readings, load pending bronze, and audit where each city-day is stored."""
    warehouse = _prepare_warehouse(warehouse or Warehouse(spark), data_dir)
    pipeline.archive_before(warehouse, cutoff)
    warehouse.adopt(layout.BRONZE, inputs.BRONZE.read(spark, data_dir))
    pipeline.resume(warehouse, incremental=True)
    return audit_retention(warehouse)


def catalog_warehouse_setup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table_format: str = "orc",
    step: timedelta = timedelta(hours=3),
    start: time = time.min,
    end: time = time.max,
) -> DataFrame:
    """Set up a warehouse from catalog tables, with the given table format and time slots.

    `table_format` is ignored if `warehouse` is given. Tables in an input directory are registered
    in the catalog first.
    """
    warehouse = warehouse or Warehouse(spark, table_format=table_format)
    tables = (inputs.BRONZE, inputs.SILVER, inputs.LOAD_LOG)
    source = inputs.register_in_catalog(warehouse, data_dir, tables)
    takeover.migrate_warehouse(
        warehouse, *(t.read(spark, source) for t in tables), step, start, end
    )
    return takeover.summarise_tables(warehouse)


def _prepare_warehouse(warehouse: Warehouse, data_dir: str) -> Warehouse:
    """Bootstrap the warehouse from the input silver table and process any pending loads."""
    silver.bootstrap_silver(warehouse, inputs.SILVER.read(warehouse.spark, data_dir))
    pipeline.resume(warehouse, incremental=True)
    return warehouse


def _load_responses(
    warehouse: Warehouse, data_dir: str, incremental: bool = True
) -> None:
    spark = warehouse.spark
    cities = inputs.CITIES.read(spark, data_dir)
    responses = inputs.RESPONSES.read(spark, data_dir)
    pipeline.refresh(warehouse, cities, responses, incremental=incremental)


def _clock_after_stored_loads(
    spark: SparkSession, data_dir: str
) -> Callable[[], datetime]:
    """Return a UTC clock, offset past any input load timestamps that clock skew future-dated."""
    silver_df = inputs.SILVER.read(spark, data_dir)
    (last_load_epoch,) = silver_df.select(F.unix_seconds(F.max("created_on"))).first()
    offset = max(
        datetime.fromtimestamp((last_load_epoch or 0) + 1, UTC) - utc_now(),
        timedelta(0),
    )
    return lambda: utc_now() + offset


def _read_observed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.SILVER.read(spark, data_dir).select("city_id").distinct()


def _read_pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.flatten(inputs.BRONZE.read(spark, data_dir))


def _bootstrap_fact(
    warehouse: Warehouse,
    spec: TableSpec,
    build: Callable[[DataFrame], DataFrame],
    data_dir: str,
) -> None:
    """Build a fact from the input silver table as the baseline for incremental loads."""
    silver_df = inputs.SILVER.read(warehouse.spark, data_dir)

    def run_initial_load() -> None:
        with run_log.logged_load(warehouse, spec, run_log.FACT_LOAD) as load:
            load.replace(build(get_dated_readings(silver_df, warehouse.calendar)))

    warehouse.derive(spec, silver_df, run_initial_load)


def _merge_action_column() -> Column:
    return F.coalesce(MERGE_ACTION, F.lit("kept")).alias("action")
