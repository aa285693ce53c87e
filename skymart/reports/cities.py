"""City-level reports on daily and hourly weather, conditions and wind."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.calendar import Calendar
from skymart.functions.measures import (
    FREEZING_POINT,
    MEAN_COLUMNS,
    is_plausible,
    mean_aggregates,
)
from skymart.operators.skew import group_statistics, salted_join
from skymart.plans.dimensions import build_date_dimension, build_time_dimension
from skymart.plans.hourly import hourly_fact
from skymart.plans.silver import flatten
from skymart.readings import (
    current_cities,
    get_dated_readings,
    hourly_rows,
    hourly_temperatures,
    with_date_key,
)
from skymart.schemas import MEASURES

# The compass sectors, clockwise from north.
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def build_daily_report(silver: DataFrame, calendar: Calendar) -> DataFrame:
    """Return daily weather averages per city, enriched with city and date attributes."""
    measures = ["temp", "humidity", "wind_speed"]
    return (
        get_dated_readings(silver, calendar)
        .groupBy("city_id", F.col("day").alias("date"))
        .agg(F.count("*").alias("readings"), *mean_aggregates(measures))
        .join(F.broadcast(build_date_dimension(silver.sparkSession, calendar)), "date")
        .join(current_cities(silver, ["city_name", "country"]), "city_id")
        .select(
            "city_id",
            "date",
            "city_name",
            "country",
            "day_of_week",
            "is_weekend",
            "readings",
            *[MEAN_COLUMNS[name] for name in measures],
        )
    )


def build_hourly_report(silver: DataFrame, calendar: Calendar) -> DataFrame:
    """Denormalize the hourly fact by joining the date, time and city dimensions."""
    spark = silver.sparkSession
    return (
        hourly_fact(get_dated_readings(silver, calendar))
        .join(F.broadcast(build_date_dimension(spark, calendar)), "date_key_id")
        .join(F.broadcast(build_time_dimension(spark)), "time_id")
        .join(current_cities(silver, ["city_name", "country"]), "city_id")
        .select(
            "city_id", "date", "time", "city_name", "country", "day_of_week", *MEASURES
        )
    )


def compute_degree_days(readings: DataFrame, base_celsius: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days per city and month, relative to `base_celsius`.

    Degree days are a proxy for heating and cooling energy use. Daily means use only hourly rows
    with a plausible temperature; `days` is the number of days with data in the month.
    """
    temp_diff = F.col("temp") - (FREEZING_POINT + base_celsius)
    return (
        hourly_temperatures(readings)
        .filter(is_plausible("temp"))
        .groupBy("city_id", utc.epoch_hour_to_date("hour").alias("day"))
        .agg(F.avg("temp").alias("temp"))
        .groupBy("city_id", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.sum(F.greatest(-temp_diff, F.lit(0.0))).alias("heating_degree_days"),
            F.sum(F.greatest(temp_diff, F.lit(0.0))).alias("cooling_degree_days"),
        )
    )


def with_daily_means(readings: DataFrame) -> DataFrame:
    """Join each reading's temperature to the means of all ten measures for its city and day."""
    temps = readings.select("obs_id", "city_id", "day", "temp")
    daily_means = group_statistics(readings, ["city_id", "day"], *mean_aggregates())
    joined = salted_join(temps, daily_means, ["city_id", "day"])
    return with_date_key(joined.select(*temps.columns, *MEAN_COLUMNS.values()))


def build_local_hour_profile(readings: DataFrame) -> DataFrame:
    """Average each city's weather by local hour, separately for weekdays and weekends."""
    measures = ["temp", "humidity", "clouds_all"]
    local_time = F.col("dt") + F.col("timezone")
    return (
        hourly_rows(readings, ["timezone", *measures])
        .filter(F.col("timezone").isNotNull())
        .groupBy(
            "city_id",
            utc.is_weekend(utc.day(local_time)).alias("is_weekend"),
            utc.hour_of_day(utc.hour(local_time)).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("hourly_rows"),
            *[F.avg(name).alias(f"avg_{name}") for name in measures],
        )
    )


def compute_local_day_extremes(readings: DataFrame) -> DataFrame:
    """Return each city's low, high and maximum gust per local day; ties go to the earliest time."""
    has_temp = F.col("temp").isNotNull()
    lowest = F.min(F.when(has_temp, F.struct("temp", "dt")))
    highest = F.min(F.when(has_temp, F.struct(-F.col("temp"), "dt")))
    return (
        readings.filter(F.col("timezone").isNotNull())
        .groupBy(
            "city_id", utc.day(F.col("dt") + F.col("timezone")).alias("local_date")
        )
        .agg(
            F.min("temp").alias("low_temp"),
            F.timestamp_seconds(lowest.dt).alias("low_at"),
            F.max("temp").alias("high_temp"),
            F.timestamp_seconds(highest.dt).alias("high_at"),
            F.max("wind_gust").alias("max_gust"),
        )
    )


def count_conditions(bronze: DataFrame, calendar: Calendar) -> DataFrame:
    """Count readings per city, day and weather condition. Conditions are only stored in bronze."""
    conditions = F.array_distinct(F.array_compact("weather.main")).alias("conditions")
    readings = get_dated_readings(flatten(bronze, ["weather"]), calendar)
    # Use an outer explode so readings without conditions still count towards the daily total.
    counts = (
        readings.select("obs_id", "city_id", "day", "temp", conditions)
        .distinct()
        .select("*", F.posexplode_outer("conditions").alias("position", "condition"))
        .groupBy("city_id", "day", "condition")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("listed_first"),
            F.avg("temp").alias("avg_temp"),
        )
    )
    daily_total = F.sum("listed_first").over(Window.partitionBy("city_id", "day"))
    return with_date_key(
        counts.withColumn("share", F.col("readings") / daily_total)
        .filter(F.col("condition").isNotNull())
        .select("city_id", "day", "condition", "readings", "share", "avg_temp")
    )


def build_wind_rose(readings: DataFrame) -> DataFrame:
    """Compute wind frequency, mean speed and maximum gust per city and compass sector."""
    speed = F.col("wind_speed")
    direction = F.col("wind_deg")
    sector_index = F.floor(direction / (360 / len(SECTORS)) + 0.5) % len(SECTORS)
    sector = F.when(speed == 0, "CALM").when(
        (speed > 0) & direction.between(0, 360), F.lit(SECTORS)[sector_index]
    )
    hour_count = F.count("*")
    return (
        hourly_rows(readings, ["wind_speed", "wind_deg", "wind_gust"])
        .withColumn("sector", sector)
        .filter(F.col("sector").isNotNull())
        .groupBy("city_id", "sector")
        .agg(
            hour_count.alias("hourly_rows"),
            (hour_count / F.sum(hour_count).over(Window.partitionBy("city_id"))).alias(
                "share"
            ),
            F.avg(speed).alias("avg_wind_speed"),
            F.max("wind_gust").alias("max_gust"),
        )
    )
