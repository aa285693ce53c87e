import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators.skew import reduce_by_range, repeat_rows, salted_join
from tests.compare import assert_same_rows
from tests.rows import make_df, collect_sorted_tuples, values


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame: 90% of rows are duplicates with key 0, and a few have a null key."""
    key = F.when(F.col("id") % 10 > 0, 0).when(F.col("id") % 100 > 0, F.col("id") % 70)
    return spark.range(8000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    labels = [(0, "hot"), (10, "a"), (10, "b"), (None, "none")]
    return make_df(spark, "key long, label string", labels)


def largest_partition_fraction(rows: DataFrame) -> float:
    sizes = values(
        rows.withColumn("task", F.spark_partition_id()).groupBy("task").count(), "count"
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(hot_rows, lookup, how):
    salted_df = salted_join(hot_rows, lookup, ["key"], how, rows_per_slice=100)
    assert_same_rows(salted_df, hot_rows.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(hot_rows, lookup, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert largest_partition_fraction(hot_rows.join(lookup, "key")) > 0.9
    assert (
        largest_partition_fraction(
            salted_join(hot_rows, lookup, ["key"], rows_per_slice=100)
        )
        < 0.3
    )


def test_salted_join_rejects_full_outer_join(hot_rows, lookup):
    with pytest.raises(ValueError, match="full join"):
        salted_join(hot_rows, lookup, ["key"], "full")


def test_repeat_rows_produces_exact_counts_across_partitions(spark):
    counts = [(1, 0), (2, None), (3, 1), (4, 50), (5, 51), (6, 4000)]
    repeated_df = repeat_rows(
        make_df(spark, "key int, n long", counts), ["key"], "n", rows_per_slice=50
    )
    assert collect_sorted_tuples(repeated_df.groupBy("key").count()) == counts[2:]
    assert (
        largest_partition_fraction(repeated_df) < 1
        or spark.sparkContext.defaultParallelism == 1
    )


def totals(rows: DataFrame) -> DataFrame:
    """Sum `total` per key and record this aggregation's input row count per key in `met`."""
    return rows.groupBy("key").agg(
        F.sum("total").alias("total"), F.count("*").alias("met")
    )


@pytest.mark.parametrize("size", [2000, 8000])
def test_range_partition_size_stays_bounded_as_input_grows(spark, size):
    df = spark.range(size).selectExpr("id AS key", "1L AS total", "1L AS met")
    partition_counts_df = (
        reduce_by_range(df, ["key"], totals, 500)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = values(partition_counts_df, "count")
    assert sum(sizes) == size and max(sizes) < 1000


def test_hot_key_is_preaggregated_before_range_partitioning(hot_rows):
    df = hot_rows.selectExpr("key", "1L AS total", "1L AS met")
    reduced_df = reduce_by_range(df, ["key"], totals, 500)
    assert collect_sorted_tuples(reduced_df, "key", "total") == collect_sorted_tuples(
        totals(df), "key", "total"
    )
    assert values(reduced_df.filter("key = 0"), "met") == [1]
