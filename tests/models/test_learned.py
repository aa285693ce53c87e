"""Evaluate trained models on held-out data."""

import random

import numpy as np
import pytest

from skymart.definitions import with_shared_views
from skymart.functions.measures import TEMPERATURES
from skymart.models import climate, faults, jobs
from skymart.models.store import load_model
from skymart.schemas import MEASURES
from skymart.sources import inputs
from tests.awkward import generate_edge_case_tables
from tests.compare import run_query_with_views, assert_same_rows, run_sql
from tests.rows import (
    as_pandas,
    at,
    append_input_file,
    make_reading,
    make_silver_df,
    collect_sorted_tuples,
)

SPLIT = int(jobs.SPLIT.timestamp())


def assert_cases(result_df, query: str, data_dir: str) -> None:
    expected = run_sql(with_shared_views(query), data_dir)
    assert_same_rows(result_df.select(*expected.column_names), expected)


def mean_absolute_error(left, right) -> float:
    return (left - right).abs().mean()


def test_temperature_forecast_beats_persistence_baseline(spark, data_dir):
    result_df = jobs.learned_temperature_forecast(spark, data_dir)
    assert_cases(
        result_df,
        f"""SELECT a.city_id, a.hour_start AS anchor_hour, (b.hour - a.hour)::INT AS lead_hours,
                   a.temp AS anchor_temp, b.temp AS actual_temp
            FROM hourly_temps a JOIN hourly_temps b USING (city_id)
            WHERE lead_hours BETWEEN 1 AND 5 AND a.hour * 3600 >= {SPLIT}""",
        data_dir,
    )
    pdf = as_pandas(result_df)
    baseline_mae = mean_absolute_error(pdf.anchor_temp, pdf.actual_temp)
    assert mean_absolute_error(pdf.predicted_temp, pdf.actual_temp) < 0.7 * baseline_mae


def test_temperature_forecast_is_finite_and_does_not_leak_future_data(spark, tmp_path):
    cutoff, predictions = at("2024-12-20 12:00"), []
    for scenario, future_temp in [("as it was", None), ("warmer later", 284.0)]:
        rows = generate_edge_case_tables()[inputs.SILVER]
        for row in rows:
            if (row["dt"] or 0) >= cutoff.timestamp() and future_temp:
                row["temp"] = future_temp
        append_input_file(tmp_path / scenario, inputs.SILVER, rows)
        result_df = jobs.learned_temperature_forecast(spark, str(tmp_path / scenario))
        assert np.isfinite(as_pandas(result_df).predicted_temp).all()
        predictions.append(
            result_df.where(result_df.anchor_hour < cutoff).drop("actual_temp")
        )
    assert_same_rows(*predictions)


def test_gust_imputation_beats_mean_baseline(spark, data_dir):
    wind_pdf = run_query_with_views(
        "SELECT DISTINCT obs_id, dt FROM readings WHERE wind_speed IS NOT NULL",
        data_dir,
    )
    pdf = as_pandas(jobs.gust_imputation(spark, data_dir)).merge(
        wind_pdf, "outer", validate="1:1"
    )
    assert len(pdf) == len(wind_pdf)
    assert pdf.imputed.equals(pdf.wind_gust.isna())
    assert pdf.filled_gust.equals(pdf.wind_gust.fillna(pdf.predicted_gust))
    train_pdf = pdf[pdf.dt < SPLIT]
    test_pdf = pdf[pdf.dt >= SPLIT]
    baseline_mae = mean_absolute_error(test_pdf.wind_gust, train_pdf.wind_gust.mean())
    assert (
        mean_absolute_error(test_pdf.wind_gust, test_pdf.predicted_gust)
        < 0.35 * baseline_mae
    )


def test_precipitation_classifier_ranks_wet_readings_above_dry(spark, data_dir):
    result_df = jobs.precipitation_classifier(spark, data_dir)
    assert_cases(
        result_df,
        """SELECT DISTINCT obs_id,
                  list_has_any([w.main FOR w IN result.weather], ['Rain', 'Snow']) AS is_wet
           FROM weather_bronze
           WHERE len(result.weather) > 0 AND result.dt >= epoch(DATE '2024-12-29')""",
        data_dir,
    )
    pdf = as_pandas(result_df)
    wet_scores, dry_scores = (
        pdf.wet_probability[pdf.is_wet == label].to_numpy() for label in (True, False)
    )
    assert np.greater.outer(wet_scores, dry_scores).mean() > 0.9


def test_predictions_stay_in_range_with_invalid_and_missing_measures(
    spark, awkward_dir
):
    gusts = as_pandas(jobs.gust_imputation(spark, awkward_dir)).predicted_gust
    precipitation_df = jobs.precipitation_classifier(
        spark, awkward_dir, split=at("2024-12-21 18:00")
    )
    probabilities = as_pandas(precipitation_df).wet_probability
    assert len(gusts) and gusts.between(0, 1000).all()
    assert len(probabilities) and probabilities.between(0, 1).all()


def test_climate_clusters_are_compact_and_converged(spark, warehouse, data_dir):
    result_df = jobs.city_climate_clusters(spark, data_dir, warehouse)
    assert_cases(
        result_df,
        """SELECT city_id, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity,
                  avg(wind_speed) AS avg_wind_speed
           FROM readings GROUP BY ALL
           HAVING avg_temp + avg_humidity + avg_wind_speed IS NOT NULL""",
        data_dir,
    )
    pdf = as_pandas(result_df)
    features = pdf[list(climate.CLIMATE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster].sum()
        <= 0.6 * (scaled_features**2).sum().sum()
    )
    assert warehouse.read(climate.CLIMATE_CENTRES).count() == 4 * len(
        climate.CLIMATE_FEATURES
    )


@pytest.mark.parametrize("distinct_climates", [1, 3, 4])
def test_up_to_k_distinct_climates_get_separate_clusters(
    spark, tmp_path, distinct_climates
):
    temps = [270 + city_id % distinct_climates for city_id in range(4)] + [270] * 40
    rows = [
        make_reading(
            city_id, city_id, "2024-12-01 10:00", temp=temp, humidity=50, wind_speed=0.1
        )
        for city_id, temp in enumerate(temps)
    ]
    append_input_file(tmp_path, inputs.SILVER, rows)
    assignments = set(
        collect_sorted_tuples(
            jobs.city_climate_clusters(spark, str(tmp_path)), "avg_temp", "cluster"
        )
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == distinct_climates
    )


def test_detects_injected_faults_and_identifies_cause(spark, warehouse):
    rng = random.Random(6)

    def make_valid_reading(obs_id: int) -> dict:
        temp = 260 + obs_id % 4 * 10 + rng.gauss(0, 3)
        wind_speed = rng.uniform(0, 8)
        temp_min = temp - rng.random()
        temp_max = temp + rng.random()
        atmospheric = [rng.randrange(1000, 1020), rng.randrange(40, 90), 10_000]
        wind = [
            wind_speed,
            rng.randrange(-30, 30) % 360,
            rng.choice([None, wind_speed + rng.random()]),
        ]
        measures = dict(
            zip(
                MEASURES,
                [temp, temp_min, temp_max, *atmospheric, *wind, rng.uniform(0, 100)],
            )
        )
        return make_reading(obs_id, obs_id % 4, "2024-12-01 10:00", **measures)

    rows = [make_valid_reading(obs_id) for obs_id in range(1200)]
    injected_faults = {
        0: ("humidity", 255),
        1: ("pressure", 0),
        2: ("temp", rows[2]["temp"] - 273.15),
        3: ("temp", rows[3]["temp"] + 5),
    }
    for obs_id, (measure, value) in injected_faults.items():
        rows[obs_id][measure] = value
    rows[4] |= {name: rows[4][name] - 273.15 for name in TEMPERATURES}
    readings_df = faults.distinct_readings(
        make_silver_df(spark, [*rows, make_reading(-1, 0, "2024-12-01")])
    )
    faults.train_fault_model(warehouse, readings_df)
    scores_df = faults.score_faults(warehouse, readings_df)
    assert scores_df.dropna(subset=["fault_score"]).count() == len(rows) + 1
    *suspects, celsius_suspect = collect_sorted_tuples(
        scores_df.where("is_suspect"), "obs_id", "likely_cause"
    )
    assert celsius_suspect in [(4, name) for name in TEMPERATURES]
    assert suspects == [
        (obs_id, measure) for obs_id, (measure, _) in injected_faults.items()
    ]


def test_loading_untrained_model_raises(warehouse):
    with pytest.raises(LookupError, match="has been trained"):
        load_model(warehouse, "gust")
