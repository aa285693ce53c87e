"""Input tables that jobs read from a data directory, each a `<name>.parquet` file or directory.

A warehouse's `core` directory has this layout, so checks and reports can run on a live warehouse.
Pass `catalog:<namespace>` instead of a directory to read from a namespace in the Spark catalog.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skymart import schemas
from skymart.functions.calendar import Calendar
from skymart.readings import get_dated_readings
from skymart.scratch import qualify_path
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.run_log import get_latest_entries

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class InputTable:
    """An input table. Its explicit schema avoids inference from Parquet footers on every read."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's declared columns, dropping any extra partition columns."""
        if data_dir.startswith(CATALOG_PREFIX):
            df = spark.table(self._catalog_name(data_dir))
        else:
            df = spark.read.schema(self.schema).parquet(
                f"{data_dir}/{self.name}.parquet"
            )
        return df.selectExpr(*self.schema.names)

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        reader = spark.readStream
        if bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        if data_dir.startswith(CATALOG_PREFIX):
            return reader.table(self._catalog_name(data_dir)).selectExpr(
                *self.schema.names
            )
        # The file stream source rejects a single-file path, but accepts a glob that matches one.
        return reader.schema(self.schema).parquet(f"{data_dir}/{self.name}[.]parquet")

    def _catalog_name(self, source: str) -> str:
        return f"{source.removeprefix(CATALOG_PREFIX)}.{self.name}"


CITIES = InputTable("cities", schemas.CITIES)
RESPONSES = InputTable("api_responses", schemas.RESPONSES)
BRONZE = InputTable("weather_bronze", schemas.BRONZE)
SILVER = InputTable("weather_silver", schemas.SILVER)
LEGACY_HOURLY = InputTable("hourly_weather", schemas.LEGACY_HOURLY)
LOAD_LOG = InputTable("load_log", schemas.LOAD_LOG)
LOAD_LOG_CHANGES = InputTable("load_log_changes", schemas.LOAD_LOG_CHANGES)


def register_in_catalog(
    warehouse: Warehouse, data_dir: str, tables: Iterable[InputTable]
) -> str:
    """Register external tables in the warehouse's `input` namespace and return its source string.

    No files are copied or modified. A `data_dir` that is already a catalog source is returned as is.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return data_dir
    spark = warehouse.spark
    namespace = warehouse.create_namespace("input")
    for table in tables:
        name = f"{namespace}.{table.name}"
        path = f"{data_dir}/{table.name}.parquet"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name,
            qualify_path(spark, path),
            "parquet",
            table.schema,
            recursiveFileLookup="true",
        )
    return CATALOG_PREFIX + namespace


def readings(spark: SparkSession, data_dir: str, calendar: Calendar) -> DataFrame:
    """Read the silver rows that have a city and an event time within the calendar's range."""
    return get_dated_readings(SILVER.read(spark, data_dir), calendar)


def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest run log entry for each load."""
    return get_latest_entries(LOAD_LOG.read(spark, data_dir))
