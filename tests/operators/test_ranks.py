import random
import statistics

import numpy as np
import pytest

from skymart.operators.ranks import (
    median_per_key,
    nearest_rank,
    value_counts,
    values_at_ranks,
)
from tests.rows import make_df, collect_sorted_tuples

_rng = random.Random(1)
SAMPLES = {
    1: [4.0],
    2: [-1e300, 1e300],
    3: [7.0] * 50 + [8.0] * 50,
    4: [_rng.gauss(0, 30) for _ in range(301)],
    5: [float(_rng.randrange(-3, 4)) for _ in range(200)],
}


@pytest.fixture
def counts(spark):
    rows = [(key, value) for key, sample in SAMPLES.items() for value in sample]
    df = make_df(
        spark, "key int, value double", [*rows, (None, 1.0), (1, None), (6, None)]
    )
    return value_counts(df, ["key"], "value")


@pytest.mark.parametrize("bucket_width", [0.01, 3, 1e9])
def test_percentiles_are_exact_for_any_bucket_width(counts, bucket_width):
    percentiles = (1, 50, 95, 100)
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles}
    assert collect_sorted_tuples(
        values_at_ranks(counts, ["key"], "value", ranks, bucket_width)
    ) == [
        (key, len(sample), *np.percentile(sample, percentiles, method="inverted_cdf"))
        for key, sample in SAMPLES.items()
    ]


def test_median_averages_middle_values_for_even_count(counts):
    medians_df = median_per_key(counts, ["key"], "value", "median", 1.0)
    assert collect_sorted_tuples(medians_df) == [
        (key, statistics.median(sample)) for key, sample in SAMPLES.items()
    ]
