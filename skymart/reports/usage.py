"""Polling volume reports, estimated from bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from skymart.readings import with_date_key
from skymart.schemas import LONG, STRING, struct_of
from skymart.warehouse.layout import FACT
from skymart.warehouse.tables import TableSpec

DAILY_SKETCHES = TableSpec(
    FACT,
    "daily_sketches",
    struct_of(
        date_key_id=STRING, row_count=LONG, cities=BinaryType(), readings=BinaryType()
    ),
)

# 2^15 registers: at most 32 kB per sketch, for a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15
# Tracking this many cities bounds each count's error to 0.1% of the total row count.
_TRACKED_CITIES = 3000
_SKETCH_MERGE_GROUPS = 256


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Build one row per day with mergeable HyperLogLog sketches of its cities and readings."""
    return with_date_key(
        readings.groupBy("day").agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("city_id", _DISTINCT_SKETCH_BITS).alias("cities"),
            F.hll_sketch_agg(F.xxhash64("city_id", "dt"), _DISTINCT_SKETCH_BITS).alias(
                "readings"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cities and readings per day, per month and overall from daily sketches."""

    def build_period(level: str, key: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), key.alias("period"))

    day = F.col("date_key_id")
    periods = [
        build_period("day", day),
        build_period("month", day.substr(1, 6)),
        build_period("total", F.lit("all")),
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("level", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("approx_cities"),
            F.hll_sketch_estimate(F.hll_union_agg("readings")).alias("approx_readings"),
        )
    )


def find_overpolled_cities(silver: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find cities with at least `min_share` of all rows, to within 0.1% of the total row count.

    Each task shuffles one frequent-items sketch instead of a count per city, and the sketches are
    merged in two stages so that no single task receives them all.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError(f"the sketch resolves shares from 0.002 to 1, not {min_share}")
    max_items = F.lit(_TRACKED_CITIES)
    sketch = F.call_function("approx_top_k_accumulate", F.col("city_id"), max_items)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items
    )
    return (
        silver.filter(F.col("city_id").isNotNull())
        .select(
            "city_id", (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(F.inline(frequent_items).alias("city_id", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
    )
