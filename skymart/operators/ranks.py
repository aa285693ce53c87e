"""Exact percentiles per key, without shuffling all of a key's values to one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps a key's value count to the 1-based rank to select.
Rank = Callable[[Column], Column]


def nearest_rank(percent: int) -> Rank:
    """Return the nearest-rank percentile function, `ceil(n * percent / 100)` (no interpolation)."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `count` of each distinct value per key, excluding null keys and values."""
    all_non_null = reduce(
        and_, [F.col(name).isNotNull() for name in (*keys, value_col)]
    )
    return df.filter(all_non_null).groupBy(*keys, value_col).count()


def values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    bucket_width: float,
) -> DataFrame:
    """Return one row per key with `value_count` and the value at each of `ranks`, ranked ascending.

    `counts`, the output of `value_counts`, is summed into buckets of `bucket_width`. Cumulative
    totals identify the bucket containing each rank, and only that bucket is sorted. Choose a width
    that splits the value range into at least a few hundred buckets; it does not affect the result.
    """
    keys = list(keys)
    # A non-nullable bucket adds no null filter to the join, so both branches reuse one shuffle.
    bucket = F.coalesce(F.floor(F.col(value_col) / bucket_width), F.lit(0))
    counts = counts.select(
        *keys, F.col(value_col).alias("_value"), "count", bucket.alias("_bucket")
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset, size = F.col("_before"), F.col("_size")
    target_buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_before": F.sum(size).over(bucket_window) - size,
                "value_count": F.sum(size).over(all_buckets),
            }
        )
        .withColumns({name: rank(F.col("value_count")) for name, rank in ranks.items()})
        .filter(
            reduce(
                or_, [F.col(name).between(offset + 1, offset + size) for name in ranks]
            )
        )
    )
    value_window = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    rank_values = [
        F.min(F.when(F.col("_reached") >= F.col(name), F.col("_value"))).alias(name)
        for name in ranks
    ]
    return (
        counts.join(target_buckets, [*keys, "_bucket"])
        .withColumn("_reached", offset + F.sum("count").over(value_window))
        .groupBy(*keys)
        .agg(F.max("value_count").alias("value_count"), *rank_values)
    )


def median_per_key(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    bucket_width: float,
) -> DataFrame:
    """Return the exact median per key as `output_col`, averaging the middle two for even counts."""
    lower_rank = nearest_rank(50)
    ranks = {"_lower": lower_rank, "_upper": lambda n: lower_rank(n + 1)}
    middle = values_at_ranks(counts, keys, value_col, ranks, bucket_width)
    return middle.select(
        *keys, (F.col("_lower") / 2 + F.col("_upper") / 2).alias(output_col)
    )
