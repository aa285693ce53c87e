"""Streaming jobs that read from a directory of input tables.

Each job processes all available files and returns its output table. When rerun with the same
`warehouse`, it resumes from its checkpoint and reads only the new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions.payload import FLAT_PATHS
from skymart.parallel import run_concurrently
from skymart.schemas import MEASURES
from skymart.sources import inputs
from skymart.streaming import alerts, facts, ingest
from skymart.streaming.flow import BYTES_PER_BATCH
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import DAILY_MEANS
from skymart.warehouse.tables import TableSpec


def stream_response_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Decode, validate and flatten incoming raw responses, appending each to silver once."""
    warehouse = warehouse or Warehouse(spark)
    ingest.response_ingest(
        warehouse, _read_stream(inputs.RESPONSES, spark, data_dir)
    ).catch_up()
    silver = warehouse.read(ingest.STREAMED_SILVER)
    return silver.select(
        F.col("obs_id").alias("response_id"), "load_run_id", "dt", *FLAT_PATHS
    )


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Drop duplicate readings caused by frequent polling and redelivery."""
    warehouse = warehouse or Warehouse(spark)
    ingest.distinct_readings(
        warehouse, _read_stream(inputs.SILVER, spark, data_dir)
    ).catch_up()
    return warehouse.read(ingest.DISTINCT_READINGS).select(
        "city_id", "dt", "obs_id", "temp"
    )


def stream_committed_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Buffer readings until the run log marks their load as completed."""
    warehouse = warehouse or Warehouse(spark)
    silver = _read_stream(inputs.SILVER, spark, data_dir)
    log = _read_stream(inputs.LOAD_LOG, spark, data_dir)
    ingest.committed_readings(warehouse, silver, log).catch_up()
    return _read_table(warehouse, ingest.COMMITTED_READINGS)


def stream_fact_hourly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the hourly fact table from a stream of silver readings."""
    warehouse = warehouse or Warehouse(spark)
    facts.hourly(warehouse, _read_stream(inputs.SILVER, spark, data_dir)).catch_up()
    fact_df = warehouse.read(facts.STREAMED_HOURLY_FACT)
    return fact_df.select(
        "city_id", "date_key_id", "time_id", "obs_id", "observed_at", *MEASURES
    )


def stream_fact_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain running means of all ten measures per city and day."""
    warehouse = warehouse or Warehouse(spark)
    facts.daily(warehouse, _read_stream(inputs.SILVER, spark, data_dir)).catch_up()
    fact_df = warehouse.read(facts.STREAMED_DAILY_FACT)
    return fact_df.select(
        "city_id", "date_key_id", "readings", *DAILY_MEANS, "created_date"
    )


def stream_closed_days(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each city-day once, six hours after it ends, and store late readings separately."""
    warehouse = warehouse or Warehouse(spark)
    silver = _read_stream(inputs.SILVER, spark, data_dir)
    # Backlog files may not be ordered by load time, so close days only after processing them all.
    closed_days_query = facts.closed_days(warehouse, silver, in_load_order=False)
    run_concurrently(
        spark,
        closed_days_query.catch_up,
        facts.late_readings(warehouse, silver).catch_up,
    )
    facts.publish_closed_days(warehouse)
    return _read_table(warehouse, facts.CLOSED_DAYS)


def stream_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each city's five-hour forecast as readings arrive."""
    warehouse = warehouse or Warehouse(spark)
    facts.forecast(warehouse, _read_stream(inputs.SILVER, spark, data_dir)).catch_up()
    return _read_table(warehouse, facts.CITY_FORECASTS)


def stream_gale_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit gale alerts over three-hour sliding windows for the cities in the input table."""
    warehouse = warehouse or Warehouse(spark)
    cities = inputs.CITIES.read(spark, data_dir)
    alerts.gale_alerts(
        warehouse, _read_stream(inputs.SILVER, spark, data_dir), cities
    ).catch_up()
    return _read_table(warehouse, alerts.GALE_ALERTS)


def stream_failure_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize each city's failed attempts into incidents as responses arrive."""
    warehouse = warehouse or Warehouse(spark)
    alerts.failure_incidents(
        warehouse, _read_stream(inputs.RESPONSES, spark, data_dir)
    ).catch_up()
    return _read_table(warehouse, alerts.INCIDENTS)


def _read_stream(
    table: inputs.InputTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    return table.stream(spark, data_dir, BYTES_PER_BATCH)


def _read_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return warehouse.read(spec).select(*spec.schema.names)
