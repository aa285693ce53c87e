"""Load monitoring: completeness, timeliness and reconciliation against the run log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.operators.ranks import nearest_rank, value_counts, values_at_ranks
from skymart.plans.forecast import with_typed_columns
from skymart.readings import city_hour_window
from skymart.sources.city_list import get_listed_cities
from skymart.warehouse.layout import BRONZE, HOURLY_FACT, SILVER
from skymart.warehouse.run_log import COMPLETED
from skymart.warehouse.tables import TableSpec

LATE_AFTER_SECONDS = 3600
STALE_AFTER_SECONDS = 24 * 3600


def reconcile(bronze: DataFrame, silver: DataFrame, log: DataFrame) -> DataFrame:
    """Return one reconciliation row per stored or logged bronze or silver load.

    The log is joined before aggregation so that Spark can broadcast it when it is small enough,
    and otherwise split the skewed partitions of the largest loads. Rows with an out-of-range
    event time count as stored but are excluded from the time bounds, as in the log.
    """
    load_keys = ["table_name", "load_run_id"]
    entries = log.filter(F.col("table_name").isin(BRONZE.name, SILVER.name)).select(
        "table_name",
        F.col("id").alias("load_run_id"),
        "status",
        "start_date_time",
        "end_date_time",
    )

    def select_event_times(
        rows: DataFrame, table_name: str, epoch_col: str
    ) -> DataFrame:
        timestamp = utc.epoch_to_timestamp(epoch_col).alias("at")
        return rows.select(
            F.lit(table_name).alias("table_name"), "load_run_id", timestamp
        )

    event_time = F.col("at")
    is_outside = (event_time < F.col("start_date_time")) | (
        event_time > F.col("end_date_time")
    )
    load_stats = (
        select_event_times(bronze, BRONZE.name, "result.dt")
        .unionByName(select_event_times(silver, SILVER.name, "dt"))
        .join(entries, load_keys, "left")
        .groupBy(*load_keys)
        .agg(
            F.count("*").alias("stored_rows"),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
            F.count_if(is_outside).alias("rows_outside"),
        )
    )
    verdict = (
        F.when(F.col("status").isNull(), "unlogged")
        .when(F.col("stored_rows") == 0, "no_rows")
        .when(F.col("status") != COMPLETED, "unfinished")
        .otherwise("completed")
    )
    return (
        load_stats.join(entries, load_keys, "full")
        .fillna({"stored_rows": 0, "rows_outside": 0})
        .select(*load_stats.columns, verdict.alias("verdict"))
    )


def compute_layer_time_bounds(
    bronze: DataFrame, silver: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Return the event-time and load-time ranges of bronze, silver and the hourly fact."""

    def compute_bounds(
        rows: DataFrame, spec: TableSpec, event_time: Column
    ) -> DataFrame:
        return rows.select(event_time.alias("at"), "created_on").agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("stored_rows"),
            F.count("at").alias("timed_rows"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.min("created_on").alias("first_loaded"),
            F.max("created_on").alias("last_loaded"),
        )

    return (
        compute_bounds(bronze, BRONZE, utc.epoch_to_timestamp("result.dt"))
        .union(compute_bounds(silver, SILVER, utc.epoch_to_timestamp("dt")))
        .union(
            compute_bounds(
                with_typed_columns(hourly), HOURLY_FACT, F.col("observed_at")
            )
        )
    )


def summarise_log_health(log: DataFrame) -> DataFrame:
    """Return load counts, durations and the longest gap between starts per target table and day."""
    start = F.col("process_start_time")
    is_completed = F.col("status") == COMPLETED
    duration = F.when(is_completed, _seconds_between(start, F.col("process_end_time")))
    previous_start = F.lag(start).over(
        Window.partitionBy("table_name", "run_date").orderBy(start)
    )
    daily_stats = (
        log.withColumn("run_date", utc.timestamp_to_date(start))
        .withColumn("pause", _seconds_between(previous_start, start))
        .groupBy("table_name", "run_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_completed).alias("completed"),
            F.avg(duration).alias("avg_seconds"),
            F.max(duration).alias("max_seconds"),
            F.max("pause").alias("pause"),
            F.min(start).alias("first_start"),
            F.max(start).alias("last_start"),
        )
    )
    previous_last_start = F.lag("last_start").over(
        Window.partitionBy("table_name").orderBy("run_date")
    )
    overnight_gap = _seconds_between(previous_last_start, F.col("first_start"))
    max_gap = F.greatest("pause", overnight_gap)
    return daily_stats.withColumn("max_pause_seconds", max_gap).drop(
        "pause", "first_start", "last_start"
    )


def compute_arrival_latency(silver: DataFrame) -> DataFrame:
    """Return the exact median, p99 and maximum event-to-load delay in seconds for each city.

    Rows with a null or out-of-range event time are excluded.
    """
    delay, count = F.col("delay"), F.col("count")
    with_delay = silver.withColumn(
        "delay", F.unix_seconds("created_on") - utc.null_if_out_of_range("dt")
    )
    delays = value_counts(with_delay, ["city_id"], "delay")
    counts = delays.groupBy("city_id").agg(
        F.sum(count).alias("readings"),
        F.sum(F.when(delay < 0, count).otherwise(0)).alias("future_rows"),
        F.sum(F.when(delay > LATE_AFTER_SECONDS, count).otherwise(0)).alias(
            "late_rows"
        ),
        F.max(delay).alias("max_delay"),
    )
    ranks = {"median_delay": nearest_rank(50), "p99_delay": nearest_rank(99)}
    percentiles = values_at_ranks(
        delays, ["city_id"], "delay", ranks, bucket_width=2**14
    )
    return counts.join(percentiles, "city_id").select(
        "city_id", "readings", "future_rows", "late_rows", *ranks, "max_delay"
    )


def compute_daily_coverage(silver: DataFrame) -> DataFrame:
    """Return one row per day from each city's first load to its last, even days with no loads."""
    load_days = (
        silver.filter(F.col("city_id").isNotNull())
        .groupBy("city_id", utc.timestamp_to_date("created_on").alias("loaded_on"))
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_distinct("load_run_id").alias("loads"),
        )
    )
    next_load = F.lead("loaded_on").over(
        Window.partitionBy("city_id").orderBy("loaded_on")
    )
    days_since_load = F.datediff("load_date", "loaded_on")
    return (
        load_days.withColumn("until", F.coalesce(F.date_sub(next_load, 1), "loaded_on"))
        .withColumn("load_date", F.explode(F.sequence("loaded_on", "until")))
        .select(
            "city_id",
            "load_date",
            F.when(days_since_load == 0, F.col("loaded_rows"))
            .otherwise(0)
            .alias("loaded_rows"),
            F.when(days_since_load == 0, F.col("loads")).otherwise(0).alias("loads"),
            days_since_load.alias("days_since_load"),
        )
    )


def compute_load_cadence(silver: DataFrame) -> DataFrame:
    """Return each city's typical gap between loads in hours and its number of missed loads.

    The typical gap is the mode, with ties resolved to the shortest. Cities loaded in only one
    hour have no gaps and are excluded.
    """
    gap = F.col("pause")
    count = F.col("count")
    typical_gap = F.col("usual_hours")
    gap_mode = F.first(gap).over(
        Window.partitionBy("city_id").orderBy(count.desc(), gap)
    )
    return (
        silver.filter(F.col("city_id").isNotNull())
        .select("city_id", utc.hour(F.unix_seconds("created_on")).alias("hour"))
        .distinct()
        .withColumn("pause", F.col("hour") - F.lag("hour").over(city_hour_window()))
        .filter(gap.isNotNull())
        .groupBy("city_id", "pause")
        .count()
        .withColumn("usual_hours", gap_mode)
        .groupBy("city_id", "usual_hours")
        .agg(
            (F.sum(count) + 1).alias("loaded_hours"),
            F.max(gap).alias("longest_pause_hours"),
            F.sum(count * F.greatest(F.floor(gap / typical_gap) - 1, F.lit(0))).alias(
                "missed_loads"
            ),
        )
    )


def check_freshness(cities: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify each listed or observed city as fresh, stale, never seen or no longer listed."""
    observed = (
        silver.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(
            F.count("*").alias("silver_rows"), F.max("created_on").alias("last_loaded")
        )
    )
    latest_load = silver.select(F.max("created_on")).scalar()
    state = (
        F.when(F.col("silver_rows") == 0, "never_seen")
        .when(F.col("entries") == 0, "unlisted")
        .when(
            _seconds_between(F.col("last_loaded"), latest_load) > STALE_AFTER_SECONDS,
            "stale",
        )
        .otherwise("fresh")
    )
    return (
        get_listed_cities(cities)
        .join(observed, "city_id", "full")
        .fillna({"entries": 0, "silver_rows": 0})
        .withColumn("state", state)
    )


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
