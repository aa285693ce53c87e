"""Country-level reports. Data is pre-aggregated by city to avoid skew from large countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.calendar import Calendar
from skymart.operators.latest import top_per_key
from skymart.readings import current_cities, get_dated_readings, with_date_key

# The sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_calendar_rollup(silver: DataFrame, calendar: Calendar) -> DataFrame:
    """Roll up city-day temperatures to month, quarter, year, country and grand total levels."""
    level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("year") == 1, "country")
        .when(F.grouping("quarter") == 1, "year")
        .when(F.grouping("month") == 1, "quarter")
        .otherwise("month")
    )
    city_months = (
        get_dated_readings(silver, calendar)
        .groupBy("city_id", "day")
        .agg(F.avg("temp").alias("temp"))
        .groupBy(
            "city_id",
            F.year("day").alias("year"),
            F.quarter("day").alias("quarter"),
            F.month("day").alias("month"),
        )
        .agg(
            F.count("*").alias("days"),
            F.count("temp").alias("measured_days"),
            F.sum("temp").alias("temp_sum"),
            F.min("temp").alias("coldest"),
            F.max("temp").alias("warmest"),
        )
    )
    totals = (
        city_months.join(current_cities(silver, ["country"]), "city_id")
        .rollup("country", "year", "quarter", "month")
        .agg(
            level.alias("level"),
            F.sum("days").alias("city_days"),
            F.count_distinct("city_id").alias("city_count"),
            F.try_divide(F.sum("temp_sum"), F.sum("measured_days")).alias(
                "avg_temperature"
            ),
            F.min("coldest").alias("coldest_day"),
            F.max("warmest").alias("warmest_day"),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def rank_warmest_cities(
    silver: DataFrame, calendar: Calendar, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` cities by maximum temperature for each country and day."""
    cities = current_cities(silver, ["city_name", "country"]).filter(
        F.col("country").isNotNull()
    )
    daily_highs = (
        get_dated_readings(silver, calendar)
        .filter(F.col("temp").isNotNull())
        .groupBy("city_id", "day")
        .agg(F.max("temp").alias("high_temp"))
        .join(cities, "city_id")
    )
    order_by = [F.desc("high_temp"), "city_id"]
    ranked = top_per_key(daily_highs, ["country", "day"], order_by, top_n, "place")
    return with_date_key(
        ranked.select("country", "day", "place", "city_id", "city_name", "high_temp")
    )


def estimate_temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per reported country and day."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "temp", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return with_date_key(
        readings.filter(F.col("temp").isNotNull())
        .groupBy("country", "day")
        .agg(
            F.count("*").alias("readings"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
