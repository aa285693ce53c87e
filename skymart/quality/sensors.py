"""Data quality checks, cleaning and sampling for sensor readings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.measures import (
    FREEZING_POINT,
    PLAUSIBLE_RANGES,
    TEMPERATURES,
    null_if_implausible,
    is_plausible,
)
from skymart.operators.latest import latest_per_key, top_per_key
from skymart.operators.ranks import median_per_key, value_counts
from skymart.operators.sequences import equal_runs
from skymart.operators.skew import reduce_by_range, salted_join
from skymart.schemas import MEASURES
from skymart.scratch import materialize


def profile_measures(silver: DataFrame) -> DataFrame:
    """Compute null and out-of-range counts, min, max and mean per load date and measure.

    All measures are aggregated in a single pass, and only the aggregates are unpivoted.
    """

    def build_profile(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(measure)).alias("null_count"),
            F.count_if(~is_plausible(measure)).alias("out_of_range"),
            F.min(measure).cast("double").alias("min_value"),
            F.max(measure).cast("double").alias("max_value"),
            F.avg(measure).alias("mean_value"),
        )

    return (
        silver.groupBy(utc.timestamp_to_date("created_on").alias("load_date"))
        .agg(F.array(*map(build_profile, MEASURES)).alias("profiles"))
        .select("load_date", F.inline("profiles"))
    )


def clean_measures(silver: DataFrame) -> DataFrame:
    """Clean implausible measures, listing the affected columns in `converted` and `removed`.

    A temperature that is plausible only in degrees Celsius is converted to kelvin, and a wind
    direction of 360 degrees is normalized to 0. Any other implausible value becomes null.
    """
    celsius_checks = {
        name: (F.col(name) + FREEZING_POINT).between(*PLAUSIBLE_RANGES[name])
        for name in TEMPERATURES
    }
    cleaned = {name: null_if_implausible(name) for name in MEASURES}
    for name, is_celsius in celsius_checks.items():
        cleaned[name] = cleaned[name].when(is_celsius, F.col(name) + FREEZING_POINT)
    cleaned["wind_deg"] %= 360
    removed = {
        name: F.col(name).isNotNull() & value.isNull()
        for name, value in cleaned.items()
    }

    def concat_flagged(flags: Mapping[str, Column]) -> Column:
        return F.concat_ws(",", *[F.when(flag, name) for name, flag in flags.items()])

    converted = {**celsius_checks, "wind_deg": F.col("wind_deg") == 360}
    return silver.withColumns(
        {
            **cleaned,
            "converted": concat_flagged(converted),
            "removed": concat_flagged(removed),
        }
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of consecutive readings with identical temperature, pressure and humidity."""
    measures = ["temp", "pressure", "humidity"]
    order_by = ["created_on", "obs_id"]
    deduplicated = reduce_by_range(
        readings.select(
            "city_id", utc.day("dt").alias("day"), "dt", *order_by, *measures
        ),
        ["city_id", "day"],
        lambda df: latest_per_key(df, ["city_id", "day", "dt"], order_by),
    )
    series = deduplicated.select(
        "city_id", "day", "dt", F.struct(*measures).alias("values")
    )
    runs = equal_runs(series, "city_id", "dt", "values", F.col("day"), min_readings)
    return runs.select(
        "city_id",
        F.timestamp_seconds("first").alias("started_at"),
        F.timestamp_seconds("last").alias("ended_at"),
        F.col("length").alias("readings"),
        "values.*",
    ).dropna(subset=measures)


def find_temperature_anomalies(
    readings: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return readings more than `threshold` median absolute deviations from their city's median.

    Both medians are exact and are computed from materialized temperature value counts per city.
    """
    keys = ["city_id"]
    temps = readings.filter(F.col("temp").isNotNull()).select(
        "obs_id", "city_id", "dt", "temp"
    )
    counts = materialize(value_counts(temps.distinct(), keys, "temp"), "temperatures")
    medians = materialize(
        median_per_key(counts, keys, "temp", "city_median", 2.0), "medians"
    )
    deviation = F.col("temp") - F.col("city_median")
    abs_deviations = salted_join(counts, medians, keys).withColumn(
        "spread", F.abs(deviation)
    )
    city_stats = materialize(
        median_per_key(abs_deviations, medians.columns, "spread", "city_mad", 2.0),
        "yardsticks",
    )
    return (
        salted_join(temps, city_stats, keys)
        .withColumn("score", F.try_divide(deviation, "city_mad"))
        .filter(F.round(F.abs("score"), 6) > threshold)
        .select(
            "obs_id",
            "city_id",
            F.timestamp_seconds("dt").alias("observed_at"),
            "temp",
            "city_median",
            "city_mad",
            "score",
        )
        .distinct()
    )


def draw_stratified_sample(silver: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to `size` readings per city and add each one's sampling `weight`.

    Readings are ranked by a seeded hash of their id, so the sample doesn't depend on row order.
    """
    if size < 1:
        raise ValueError(f"a sample holds at least one reading per city, not {size}")
    candidates = (
        silver.filter(F.col("city_id").isNotNull())
        .select("obs_id", "city_id", "dt", "temp")
        .distinct()
    )
    hashed = candidates.withColumn("lot", F.xxhash64(F.lit(seed), "obs_id"))
    sampled = top_per_key(hashed, ["city_id"], ["lot", "obs_id"], size, "place")
    weights = candidates.groupBy("city_id").agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "city_id").select(*candidates.columns, "weight")
