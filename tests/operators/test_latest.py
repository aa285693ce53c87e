import pytest
from pyspark.sql import functions as F

from skymart.operators.latest import (
    MAX_EARLY_LIMIT,
    latest_per_key,
    merge_latest,
    top_per_key,
)
from tests.rows import make_df, collect_sorted_tuples


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 1, 9, "old"),
        (1, 2, None, "untimed"),
        (1, 2, 0, None),
        (None, 5, 5, "keyless"),
    ]
    df = make_df(spark, "key int, load int, time int, note string", rows * 2)
    latest_df = latest_per_key(df, ["key"], ["load", "time"])
    assert collect_sorted_tuples(latest_df) == [
        (None, 5, 5, "keyless"),
        (1, 2, 0, None),
    ]


@pytest.mark.parametrize("n", [2, MAX_EARLY_LIMIT + 1])
def test_top_per_key_ranks_across_partitions(spark, n):
    df = spark.range(5000, numPartitions=3).withColumn("key", F.col("id") > 0)
    top_df = top_per_key(df, ["key"], [F.desc("id")], n, "place")
    assert collect_sorted_tuples(top_df, "key", "place", "id") == [
        (False, 1, 0),
        *[(True, rank, 5000 - rank) for rank in range(1, n + 1)],
    ]


def test_merge_upserts_only_newer_rows_and_is_idempotent(spark):
    target_df = make_df(
        spark,
        "key int, load int, name string, merge_action string",
        [(key, 5, "stored", None) for key in range(1, 6)],
    )
    source_df = make_df(
        spark,
        "key int, load int, name string",
        [
            (2, 4, "older"),
            (3, 5, "tied"),
            (4, 6, "stored"),
            (5, 6, None),
            (6, 1, "new"),
        ],
    )
    merged_df = merge_latest(target_df, source_df, ["key"], ["load"], ["name"])
    assert collect_sorted_tuples(merged_df) == [
        (1, 5, "stored", None),
        (2, 5, "stored", None),
        (3, 5, "stored", None),
        (4, 6, "stored", None),
        (5, 6, None, "updated"),
        (6, 1, "new", "inserted"),
    ]
    assert collect_sorted_tuples(
        merge_latest(merged_df, source_df, ["key"], ["load"], ["name"])
    ) == collect_sorted_tuples(merged_df)
