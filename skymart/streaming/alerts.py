"""Streaming queries that detect gales and API failure incidents."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions import payload, utc
from skymart.operators.sequences import sessions
from skymart.operators.skew import salted_join
from skymart.readings import city_hour_window, get_dated_readings
from skymart.schemas import DOUBLE, INT, LONG, TIMESTAMP, struct_of
from skymart.scratch import cached
from skymart.sources.city_list import select_cities_to_poll
from skymart.streaming.flow import MicroBatchQuery
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import BY_READING_DAY, STREAM, by_day_of
from skymart.warehouse.tables import TableSpec

# The lower limit of force 8 on the Beaufort scale, in metres per second.
GALE_GUST = 17.2

WIND_READINGS = TableSpec(
    STREAM,
    "wind_readings",
    struct_of(obs_id=LONG, city_id=LONG, dt=LONG, wind_speed=DOUBLE, wind_gust=DOUBLE),
    BY_READING_DAY,
)
GALE_ALERTS = TableSpec(
    STREAM,
    "gale_alerts",
    struct_of(
        city_id=LONG,
        period_start=TIMESTAMP,
        readings=LONG,
        gale_readings=LONG,
        max_gust=DOUBLE,
        avg_wind_speed=DOUBLE,
    ),
    by_day_of("period_start", "period_day", regroup=True),
)
FAILURES = TableSpec(
    STREAM,
    "failures",
    struct_of(response_id=LONG, city_id=LONG, requested_at=TIMESTAMP, status=INT),
    by_day_of("requested_at", "request_day", regroup=True),
)
INCIDENTS = TableSpec(
    STREAM,
    "incidents",
    struct_of(
        city_id=LONG,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        failures=LONG,
        throttled=LONG,
        unanswered=LONG,
    ),
    by_day_of("ended_at", "end_day", regroup=True),
)


def aggregate_hourly_winds(readings: DataFrame) -> DataFrame:
    """Compute partial wind aggregates per city and `hour` that can roll up to longer windows."""
    return readings.groupBy("city_id", utc.hour("dt").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("wind_gust") >= GALE_GUST).alias("gale_readings"),
        F.max("wind_gust").alias("max_gust"),
        F.sum("wind_speed").alias("speed_sum"),
        F.count("wind_speed").alias("speeds"),
    )


def find_gale_periods(hourly_winds: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the three-hour windows, sliding hourly, in which a listed city had a gale gust."""
    return (
        hourly_winds.join(select_cities_to_poll(cities), "city_id")
        # Gales are rare, so filter to the surrounding hours before expanding into sliding windows.
        .withColumn(
            "gust_around",
            F.max("max_gust").over(city_hour_window().rangeBetween(-2, 2)),
        )
        .filter(F.col("gust_around") >= GALE_GUST)
        .groupBy("city_id", F.window(utc.hour_start("hour"), "3 hours", "1 hour"))
        .agg(
            F.col("window.start").alias("period_start"),
            F.sum("readings").alias("readings"),
            F.sum("gale_readings").alias("gale_readings"),
            F.max("max_gust").alias("max_gust"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_wind_speed"),
        )
        .filter(F.col("max_gust") >= GALE_GUST)
        .drop("window")
    )


def gale_alerts(
    warehouse: Warehouse, silver: DataFrame, cities: DataFrame
) -> MicroBatchQuery:
    """Build a query that deduplicates readings and upserts gale alerts.

    Each micro-batch recomputes only the windows that overlap its cities and hours. Alerts are never
    retracted, so only day partitions in which a recomputed window has a gale are overwritten.
    """
    wind_table = warehouse.table(WIND_READINGS)
    alert_table = warehouse.table(GALE_ALERTS)
    join_keys = ["city_id", "period_start"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        wind_table.append_unseen(batch_df.distinct(), ["obs_id"])
        # Windows can span midnight, so include the adjacent day partitions.
        partitions = _expand_date_keys(
            _expand_date_keys(wind_table.partitions_of(batch_df), -1), 1
        )
        with cached(
            batch_df.select("city_id", utc.hour("dt").alias("hour")).distinct()
        ) as batch_hours:
            start_hour, end_hour = batch_hours.select(
                F.min("hour") - 2, F.max("hour") + 3
            ).first()
            bounds = (
                F.lit(hour).cast("long") * utc.SECONDS_PER_HOUR
                for hour in (start_hour, end_hour)
            )
            hourly_winds = aggregate_hourly_winds(
                wind_table.read(partitions).filter(F.col("dt").between(*bounds))
            )
            affected_winds = hourly_winds.join(
                _expand_hours(batch_hours, 2, 2), ["city_id", "hour"]
            )
            window_starts = _expand_hours(batch_hours, 2, 0).select(
                "city_id", utc.hour_start("hour")
            )
            with cached(
                find_gale_periods(affected_winds, cities).join(
                    window_starts.toDF(*join_keys), join_keys
                )
            ) as updated_df:
                unchanged_df = alert_table.read(
                    alert_table.partitions_of(updated_df)
                ).join(updated_df, join_keys, "left_anti")
                alert_table.overwrite_touched(
                    unchanged_df.unionByName(alert_table.with_partition(updated_df))
                )

    readings = get_dated_readings(silver, warehouse.calendar).select(
        *WIND_READINGS.schema.names
    )
    return MicroBatchQuery(warehouse, "gale_alerts", readings, process_batch)


def failure_incidents(
    warehouse: Warehouse, responses: DataFrame, gap: timedelta = timedelta(minutes=90)
) -> MicroBatchQuery:
    """Build a query that sessionizes each city's failures, including late ones, into incidents.

    A city's incidents are recomputed from the earliest one that a new failure could affect.
    Incidents are partitioned by end date, so earlier partitions are pruned.
    """
    failure_table = warehouse.table(FAILURES)
    incident_table = warehouse.table(INCIDENTS)
    count_columns = {
        "failures": F.lit(1),
        "throttled": F.col("status").eqNullSafe(payload.HTTP_THROTTLED).cast("int"),
        "unanswered": F.col("status").isNull().cast("int"),
    }
    recompute_from = F.col("since")

    def get_partitions_since(df: DataFrame, epoch_seconds: Column) -> list[str]:
        (first_day,) = df.select(utc.date_key(utc.day(F.min(epoch_seconds)))).first()
        return [
            day for day in failure_table.partitions() if first_day and day >= first_day
        ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        failure_table.append_unseen(batch_df.distinct(), ["response_id"])
        partitions = get_partitions_since(
            batch_df, F.unix_seconds("requested_at") - gap.total_seconds()
        )
        with cached(
            _get_recompute_start_times(incident_table.read(partitions), batch_df, gap)
        ) as start_times:
            candidates_df = failure_table.read(
                get_partitions_since(start_times, F.unix_seconds(recompute_from))
            )
            affected_df = (
                salted_join(candidates_df, start_times, ["city_id"])
                .filter(F.col("requested_at") >= recompute_from)
                .withColumns(count_columns)
            )
            updated_df = sessions(
                affected_df, "city_id", "requested_at", gap, list(count_columns)
            )
            unchanged_df = (
                incident_table.read(partitions)
                .join(start_times, "city_id", "left")
                .filter(
                    recompute_from.isNull() | (F.col("started_at") < recompute_from)
                )
            )
            incident_table.replace(
                updated_df.unionByName(unchanged_df.select(*updated_df.columns)),
                partitions,
            )

    failed_attempts = responses.filter(payload.is_failure()).select(
        *FAILURES.schema.names
    )
    return MicroBatchQuery(
        warehouse, "failure_incidents", failed_attempts, process_batch
    )


def _get_recompute_start_times(
    incidents: DataFrame, new_failures: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the time (`since`) to recompute incidents from, for each city with new failures."""
    earliest_failures = new_failures.groupBy("city_id").agg(
        F.min("requested_at").alias("first_new")
    )
    is_affected = (
        F.unix_micros("ended_at")
        >= F.unix_micros("first_new") - gap // timedelta.resolution
    )
    affected_start = F.when(is_affected, F.col("started_at"))
    return (
        incidents.join(earliest_failures, "city_id", "right")
        .groupBy("city_id")
        .agg(F.min(F.least("first_new", affected_start)).alias("since"))
    )


def _expand_hours(city_hours: DataFrame, before: int, after: int) -> DataFrame:
    """Expand each city's hours to the range [hour - before, hour + after] and deduplicate."""
    expanded_hour = F.explode(F.sequence(F.col("hour") - before, F.col("hour") + after))
    return city_hours.select("city_id", expanded_hour.alias("hour")).distinct()


def _expand_date_keys(date_keys: Iterable[str], offset_days: int) -> list[str]:
    """Return the sorted union of `date_keys` and the same keys shifted by `offset_days`."""
    dates = {
        date.fromisoformat(key) + timedelta(shift)
        for key in date_keys
        for shift in (0, offset_days)
    }
    return [f"{day:%Y%m%d}" for day in sorted(dates)]
