"""Joins, reductions and row replication for skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.scratch import materialize

ROWS_PER_SLICE = 250_000
MAX_SLICES = 8192
MAX_HOT_KEYS = 20_000
ROWS_PER_RANGE = 500_000

_LEAST_RANGE_ROWS = 25_000
_KEY_BUCKETS = 4096
_GROUP_ROWS = "_group_rows"


def group_statistics(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Materialize per-key aggregates as a lookup, including group sizes for `salted_join`."""
    row_count = F.count("*").alias(_GROUP_ROWS)
    return materialize(df.groupBy(*keys).agg(*aggregates, row_count), "groups")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counted: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute `df.join(lookup, keys, how)`, salting hot keys of `df` to spread them across tasks.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregate, as happens whenever group statistics are joined back to their rows. Each hot key is
    split into slices and its lookup rows are replicated per slice; other keys are not salted.

    Only the `MAX_HOT_KEYS` largest keys are broadcast. Any other key holds less than
    `1 / MAX_HOT_KEYS` of the rows and is joined unsalted. The salt is derived from the input
    partition ID, so exact duplicates are also spread and task retries are deterministic.

    If given, `counted` is used to count keys. It should be cheaper to compute than `df` and have a
    similar key distribution. A lookup from `group_statistics` supplies its own counts. The counts
    affect only performance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    keys = list(keys)
    if _GROUP_ROWS in lookup.columns:
        key_counts = lookup
        lookup = lookup.drop(_GROUP_ROWS)
    else:
        grouped = (df if counted is None else counted).groupBy(*keys)
        key_counts = grouped.agg(F.count("*").alias(_GROUP_ROWS))
    slice_count = F.least(
        F.ceil(F.col(_GROUP_ROWS) / rows_per_slice), F.lit(MAX_SLICES)
    )
    hot_keys = F.broadcast(
        key_counts.filter(F.col(_GROUP_ROWS) > rows_per_slice)
        .orderBy(F.desc(_GROUP_ROWS), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, slice_count.cast("int").alias("_slices"))
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    salted = (
        df.withColumn("_slice", F.spark_partition_id())
        .join(hot_keys, keys, "left")
        .withColumn("_slice", F.col("_slice") % num_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted.drop("_slices").join(
        replicated.drop("_slices"), [*keys, "_slice"], how
    )
    return joined.drop("_slice")


def reduce_by_range(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Range-partition `df` by `keys` and apply `reducer`; suits reductions that keep most rows.

    `reducer` must group by at least `keys`, preserve the input columns and be idempotent. Its
    single shuffle is reused by a later window over the keys, or by a write partitioned by the
    first key. Larger inputs produce more partitions, not larger ones.

    Hot keys are detected from hash bucket counts. Skewed buckets are reduced first, with map-side
    partial aggregation, so that no range partition receives all rows of a hot key.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    sizes = dict(df.groupBy(bucket).count().collect())
    baseline = 2 * sum(sizes.values()) / _KEY_BUCKETS
    if skewed := [
        index for index, size in sizes.items() if size > baseline + rows_per_range
    ]:
        df = df.filter(~bucket.isin(skewed)).unionByName(
            reducer(df.filter(bucket.isin(skewed)))
        )
    total = sum(sizes.values())
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        math.ceil(total / rows_per_range), min(cores, total // _LEAST_RANGE_ROWS), 1
    )
    return reducer(df.repartitionByRange(num_ranges, *keys))


def repeat_rows(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Replicate each key's row `count_col` times, splitting large counts into slices."""
    count = F.col(count_col)
    slice_size = F.least(count - F.col("_start"), F.lit(rows_per_slice))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.filter(count > 0)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), count - 1, F.lit(rows_per_slice)))
        )
        # A slice is one small row until it is exploded, so Spark cannot size this shuffle itself.
        .repartition(num_partitions, *keys, "_start")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), slice_size)))
        .drop(count_col, "_start", "_copy")
    )
