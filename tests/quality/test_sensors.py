import pytest
from pyspark.sql import functions as F

from skymart.quality import jobs, sensors
from tests.compare import run_query_with_views
from tests.rows import (
    as_pandas,
    make_reading,
    make_readings_df,
    make_silver_df,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_stratified_sample_is_uniform_and_capped_per_city(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    candidates = run_query_with_views(
        """SELECT obs_id, city_id, count(*) OVER city AS candidates,
                  ntile(2) OVER (city ORDER BY created_on, obs_id) = 1 AS is_early
           FROM (SELECT DISTINCT * FROM weather_silver WHERE city_id IS NOT NULL)
           WINDOW city AS (PARTITION BY city_id)""",
        input_dir,
    )
    sample = as_pandas(jobs.stratified_reading_sample(spark, input_dir))
    sample = sample.merge(candidates, "left", validate="1:1")
    stratum_sizes = candidates.groupby("city_id").size()
    assert sample.groupby("city_id").size().equals(stratum_sizes.clip(upper=20))
    assert list(sample.groupby("city_id").weight.sum()) == pytest.approx(
        list(stratum_sizes)
    )
    large_strata_sample = sample[sample.candidates >= 60]
    assert large_strata_sample.is_early.mean() == pytest.approx(
        0.5, abs=2 / len(large_strata_sample) ** 0.5
    )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    silver_df = make_silver_df(
        spark, [make_reading(obs_id, 7, "2024-12-01") for obs_id in range(200)]
    )
    sample = collect_sorted_tuples(sensors.draw_stratified_sample(silver_df, 5, seed=1))
    reordered = silver_df.union(silver_df).orderBy(F.desc("obs_id")).repartition(3)
    assert (
        collect_sorted_tuples(sensors.draw_stratified_sample(reordered, 5, seed=1))
        == sample
    )
    assert (
        collect_sorted_tuples(sensors.draw_stratified_sample(silver_df, 5, seed=2))
        != sample
    )


def test_cleaning_converts_celsius_and_nulls_out_of_range_values(spark):
    raw_measures = {
        "temp": 10.0,
        "temp_min": 100.0,
        "temp_max": 285.0,
        "humidity": 255,
        "wind_deg": 360,
    }
    cleaned = sensors.clean_measures(
        make_silver_df(spark, [make_reading(1, 7, "2024-12-01", **raw_measures)])
    )
    assert collect_sorted_tuples(cleaned, *raw_measures, "converted", "removed") == [
        (283.15, None, 285.0, None, 0, "temp,wind_deg", "temp_min,humidity")
    ]


def test_stuck_run_detection_uses_at_most_two_shuffles(spark, capsys):
    constant_measures = {"temp": 280.0, "pressure": 1000, "humidity": 50}
    timestamps = [
        f"2024-12-0{day} {hour}:00" for day in (1, 2) for hour in (10, 11, 12)
    ]
    rows = [
        make_reading(obs_id, 7, timestamp, **constant_measures)
        for obs_id, timestamp in enumerate(timestamps)
    ]
    runs = sensors.find_stuck_runs(make_readings_df(spark, rows * 2))
    runs.explain()
    assert capsys.readouterr().out.count("Exchange") <= 2
    assert collect_sorted_tuples(runs, "city_id", "readings") == [(7, 6)]
