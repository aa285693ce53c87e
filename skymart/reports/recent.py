"""Reports on the latest readings for each city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.operators.latest import latest_per_key, top_per_key
from skymart.operators.skew import group_statistics, salted_join
from skymart.readings import hourly_rows, with_date_key
from skymart.schemas import MEASURES


def get_current_conditions(silver: DataFrame) -> DataFrame:
    """Return each city's latest reading by event time, ignoring any dated after their load time."""
    valid_readings = silver.filter(
        F.col("city_id").isNotNull() & (F.col("dt") <= F.unix_seconds("created_on"))
    )
    latest = latest_per_key(
        valid_readings, ["city_id"], ["dt", "created_on", "obs_id"], MEASURES
    )
    observed_at = F.timestamp_seconds("dt").alias("observed_at")
    return latest.select("city_id", "obs_id", observed_at, *MEASURES)


def get_recent_hours(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each city's `top_n` latest hourly rows, with `recency` 1 for the most recent."""
    hourly = hourly_rows(readings, ["temp"])
    recent = top_per_key(hourly, ["city_id"], [F.desc("hour")], top_n, "recency")
    return recent.select("city_id", "recency", *utc.hour_keys("hour"), "obs_id", "temp")


def get_last_load_readings(readings: DataFrame) -> DataFrame:
    """Return all readings from the latest load for each city-day, including duplicates."""
    df = readings.select(
        "city_id", "day", "obs_id", "dt", "temp", "load_run_id", "created_on"
    )
    last_loads = group_statistics(
        df, ["city_id", "day"], F.max("created_on").alias("created_on")
    )
    last_load_readings = salted_join(df, last_loads, ["city_id", "day", "created_on"])
    return with_date_key(last_load_readings.select(*df.columns))
