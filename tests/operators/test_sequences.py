"""Compare the block-wise sequence operators with a sequential scan of each key's rows."""

import random
from datetime import timedelta
from itertools import groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from skymart.operators.sequences import (
    as_of_join,
    equal_runs,
    number_rows,
    sessions,
    versions,
)
from tests.rows import at, make_df, sort_nulls_first, collect_sorted_tuples

BLOCK_SIZES = [1, 7, 1000]
START = at("1969-12-31 23:55")


def make_slowly_changing_series() -> list[tuple]:
    """Return `(key, position, value)` rows with a nullable, slowly changing value."""
    rng, rows, value = random.Random(2), [], 0
    for key in range(4):
        for position in sorted(rng.sample(range(-100, 200), 40 * key + 1)):
            value = rng.choice([None, 0, 1]) if rng.random() < 0.4 else value
            rows.append((key, position, value))
    return rows


def stretches() -> list[tuple]:
    """Return `(key, value, positions)` for each maximal run of equal values within a key."""
    grouped = groupby(make_slowly_changing_series(), lambda row: (row[0], row[2]))
    return [(key, value, [row[1] for row in rows]) for (key, value), rows in grouped]


@pytest.fixture
def series(spark):
    return make_df(
        spark, "key int, position long, value int", make_slowly_changing_series()
    ).repartition(3)


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_runs_are_merged_across_blocks(series, block_size):
    runs_df = equal_runs(
        series, "key", "position", "value", F.floor(series.position / block_size), 3
    )
    assert collect_sorted_tuples(runs_df) == sort_nulls_first(
        (key, value, positions[0], positions[-1], len(positions))
        for key, value, positions in stretches()
        if len(positions) >= 3
    )


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_versions_are_numbered_across_blocks(series, block_size):
    expected = []
    for key, runs in groupby(stretches(), lambda run: run[0]):
        run_values, starts = zip(
            *[(value, positions[0]) for _, value, positions in runs]
        )
        periods = enumerate(zip_longest(run_values, starts, starts[1:]), 1)
        expected += [(key, version, *period) for version, period in periods]
    block = F.floor(series.position / block_size)
    assert (
        collect_sorted_tuples(versions(series, "key", "position", "value", block))
        == expected
    )


@pytest.mark.parametrize("block_seconds", BLOCK_SIZES)
def test_as_of_join_matches_latest_entry_at_or_before_each_row(spark, block_seconds):
    rng = random.Random(3)

    def generate_events(count: int, num_keys: int) -> list[tuple]:
        times = [
            START + timedelta(seconds=rng.randrange(120) * 4.5) for _ in range(count)
        ]
        return [
            (rng.randrange(num_keys), time, event_id)
            for event_id, time in enumerate(times)
        ]

    left_rows = generate_events(150, 4)
    history = generate_events(90, 3)
    joined_df = as_of_join(
        make_df(spark, "key int, time timestamp, question int", left_rows),
        make_df(spark, "key int, time timestamp, entry int", history),
        "key",
        "time",
        "last",
        block_seconds,
    )
    assert collect_sorted_tuples(joined_df, "question", "last.entry") == [
        (
            event_id,
            max([h for h in history if h[0] == key and h[1] <= time], default=[None])[
                -1
            ],
        )
        for key, time, event_id in left_rows
    ]


def test_gap_equal_to_timeout_continues_session(spark):
    times = [
        START + timedelta(minutes=minute) for minute in (0, 0, 10, 19, 29.0001, 50)
    ]
    df = make_df(
        spark, "key int, time timestamp, n int", [(1, time, 1) for time in times]
    )
    assert collect_sorted_tuples(
        sessions(df, "key", "time", timedelta(minutes=10), ["n"])
    ) == [
        (1, times[0], times[3], 4),
        (1, times[4], times[4], 1),
        (1, times[5], times[5], 1),
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("place")
    )
    assert collect_sorted_tuples(number_rows(df, ["place"], "number")) == [
        (n + 1, n) for n in range(5000)
    ]
