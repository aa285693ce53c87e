"""Check that sketch-based estimates are within their stated error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from skymart.reports import countries, jobs, usage
from tests.compare import run_query_with_views
from tests.rows import as_pandas, collect_sorted_tuples


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_have_rank_error_within_one_percent(spark, folder):
    groups = run_query_with_views(
        """SELECT country, date_key_id, list(temp ORDER BY temp)
           FROM readings WHERE temp IS NOT NULL GROUP BY ALL""",
        folder,
    )
    temps_by_group = {
        (country, day): temps for country, day, temps in groups.itertuples(index=False)
    }
    for country, day, n, *estimates in collect_sorted_tuples(
        jobs.approx_temperature_quantiles(spark, folder)
    ):
        temps = temps_by_group.pop((country, day))
        assert n == len(temps)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert temps[min_rank - 1] <= estimate <= temps[max_rank - 1]
    assert not temps_by_group


def test_approx_quantiles_are_accurate_when_group_exceeds_sketch_size(spark):
    row_count = 300_000
    readings = spark.range(row_count, numPartitions=5).select(
        F.lit("XA").alias("country"),
        F.current_date().alias("day"),
        (F.col("id") / row_count).alias("temp"),
    )
    ((*_, p05, p50, p95),) = collect_sorted_tuples(
        countries.estimate_temperature_quantiles(readings)
    )
    assert (p05, p50, p95) == pytest.approx((0.05, 0.5, 0.95), abs=0.002)


def test_distinct_counts_roll_up_from_daily_sketches(spark, folder):
    exact = run_query_with_views(
        """SELECT coalesce(date_key_id, month, 'all') AS period, count(*) AS row_count,
                  count(DISTINCT city_id) AS cities, count(DISTINCT (city_id, dt)) AS readings
           FROM (SELECT *, date_key_id[:6] AS month FROM readings)
           GROUP BY ROLLUP (month, date_key_id)""",
        folder,
    )
    estimates = as_pandas(jobs.approx_distinct_rollup(spark, folder))
    joined = estimates.merge(exact, on=["period", "row_count"])
    assert len(joined) == len(exact) == len(estimates)
    for metric in ("cities", "readings"):
        assert list(joined[f"approx_{metric}"]) == pytest.approx(
            list(joined[metric]), rel=0.03, abs=1
        )


def test_detects_overpolled_cities(spark, folder):
    counts = run_query_with_views(
        "SELECT city_id FROM weather_silver WHERE city_id IS NOT NULL", folder
    ).city_id
    total, counts = len(counts), counts.value_counts()
    overpolled = as_pandas(jobs.approx_overpolled_cities(spark, folder)).set_index(
        "city_id"
    )
    assert set(counts.index[counts > total / 100]) <= set(overpolled.index)
    assert set(overpolled.index) <= set(counts.index[counts >= total / 200])
    assert (
        (overpolled.approx_rows - counts[overpolled.index]).abs() <= total / 1000
    ).all()
    assert set(overpolled.total_rows) == {total}


def test_detects_overpolled_cities_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    city_id = F.when(row_id % 90 == 0, -1).when(row_id % 210 == 1, -2).otherwise(row_id)
    silver = spark.range(189_000, numPartitions=6).select(city_id.alias("city_id"))
    assert collect_sorted_tuples(usage.find_overpolled_cities(silver)) == [
        (-1, pytest.approx(2100, abs=189), 189_000)
    ]
