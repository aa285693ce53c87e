"""Spark session builder and default settings for skymart jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Results don't depend on the session time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this type has min/max statistics, so scans can skip row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One warehouse run compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("skymart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
