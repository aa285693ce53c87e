"""Compare models that have a unique optimum with dense least-squares fits on the full dataset."""

import numpy as np
import pandas as pd
import pytest

from skymart.models import jobs, per_city, temperature
from tests.compare import run_query_with_views
from tests.rows import as_pandas, values


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_daily_cycles_match_least_squares_fits(spark, warehouse, folder):
    expected = {}
    for city_id, city_pdf in run_query_with_views("FROM hourly_temps", folder).groupby(
        "city_id"
    ):
        angle = np.radians(city_pdf.hour % 24 * 15)
        if len(city_pdf) >= 24 and angle.nunique() >= 3:
            design = np.column_stack(
                [np.ones(len(city_pdf)), np.cos(angle), np.sin(angle)]
            )
            weights = np.linalg.lstsq(design, city_pdf.temp)[0]
            rmse = np.sqrt(np.mean((city_pdf.temp - design @ weights) ** 2))
            expected[city_id] = [len(city_pdf), *weights, np.hypot(*weights[1:]), rmse]
    jobs.city_daily_cycle_model(spark, folder, warehouse)
    stored_pdf = (
        as_pandas(warehouse.read(per_city.DAILY_CYCLES))
        .set_index("city_id")
        .sort_index()
    )
    assert list(stored_pdf.index) == list(expected)
    np.testing.assert_allclose(
        stored_pdf, list(expected.values()), rtol=1e-8, atol=1e-7
    )


def test_city_day_completion_matches_ridge_regression(spark, folder):
    observed_pdf = run_query_with_views(
        """SELECT c.country, city_id, date_key_id, avg(temp) AS observed_temp
           FROM readings JOIN current_cities c USING (city_id)
           WHERE temp IS NOT NULL GROUP BY ALL""",
        folder,
    )
    keys, fits = ["city_id", "date_key_id"], []
    for _, country_pdf in observed_pdf.groupby("country"):
        city_dummies, day_dummies = (
            pd.get_dummies(country_pdf[key], dtype=float) for key in keys
        )
        design = np.hstack([city_dummies, day_dummies])
        mean = country_pdf.observed_temp.mean()
        regularised_gram = design.T @ design + np.eye(design.shape[1])
        effects = np.linalg.solve(
            regularised_gram, design.T @ (country_pdf.observed_temp - mean)
        )
        fitted = (
            mean + np.add.outer(*np.split(effects, [city_dummies.shape[1]])).ravel()
        )
        grid = pd.MultiIndex.from_product(
            [city_dummies.columns, day_dummies.columns], names=keys
        )
        fits.append(pd.DataFrame({"fitted_temp": fitted}, grid))
    expected_pdf = (
        pd.concat(fits).join(observed_pdf.set_index(keys).observed_temp).sort_index()
    )
    result_pdf = (
        as_pandas(jobs.city_day_completion(spark, folder)).set_index(keys).sort_index()
    )
    pd.testing.assert_frame_equal(
        result_pdf[expected_pdf.columns], expected_pdf, rtol=1e-9
    )


def test_prediction_intervals_have_about_90_percent_coverage(
    spark, warehouse, data_dir
):
    intervals_pdf = as_pandas(jobs.forecast_intervals(spark, data_dir, warehouse))
    intervals_pdf["hour"] = (
        intervals_pdf.anchor_hour.astype("int64") // 3_600_000_000
        + intervals_pdf.lead_hours
    )
    joined_pdf = intervals_pdf.merge(
        run_query_with_views("SELECT city_id, hour, temp FROM hourly_temps", data_dir)
    )
    assert (
        0.85
        < joined_pdf.temp.between(joined_pdf.lower_temp, joined_pdf.upper_temp).mean()
        < 0.95
    )
    assert values(warehouse.read(temperature.ERROR_BANDS), "lead_hours") == [
        1,
        2,
        3,
        4,
        5,
    ]
