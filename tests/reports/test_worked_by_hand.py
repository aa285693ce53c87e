"""Test reports and quality checks on small inputs against hand-computed results."""

from datetime import date

import pytest
from pytest import approx

from skymart.quality import jobs as quality
from skymart.reports import jobs as reports
from skymart.sources import inputs
from tests.rows import at, append_input_file, make_reading, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on December 2024 readings for city 7, given as ("DD HH:MM", fields) pairs."""

    def run_job(job, *rows: tuple[str, dict]) -> list[tuple]:
        silver_rows = (
            make_reading(n, 7, f"2024-12-{day_and_time}", **fields)
            for n, (day_and_time, fields) in enumerate(rows)
        )
        append_input_file(tmp_path, inputs.SILVER, silver_rows)
        return collect_sorted_tuples(job(spark, str(tmp_path)))

    return run_job


def test_gap_of_three_polling_intervals_counts_as_two_missed_loads(run):
    hours = ["00:00", "00:20", "03:00", "06:00", "15:00", "16:00"]
    result = run(quality.polling_cadence, *((f"01 {hour}", {}) for hour in hours))
    assert result == [(7, 3, 5, 9, 2)]


def test_degree_days_weight_hours_equally_and_skip_out_of_range_temperatures(run):
    # Hourly temperatures in Celsius are 8 and 12 on day one and 21 on day two; the base is 18.
    result = run(
        reports.degree_days,
        ("01 00:00", {"temp": 250.0}),
        ("01 00:30", {"temp": 281.15}),
        ("01 01:00", {"temp": 285.15}),
        ("01 02:00", {"temp": 9000.0}),
        ("02 12:00", {"temp": 294.15}),
    )
    assert result == [(7, 2024, 12, 2, approx(8), approx(3))]


def test_city_list_drift_requires_non_null_values_on_both_sides(run, tmp_path):
    city_entries = [
        {"id": "7", "name": "Aby", "country": "SE", "lat": 0.0, "lon": 0.001},
        {"id": " 7", "name": None, "country": "NO", "lat": 1.0, "lon": 0.0},
        {"id": "8", "name": "Never seen"},
    ]
    append_input_file(tmp_path, inputs.CITIES, city_entries)
    reported_attributes = {"city_name": "Aby", "country": "SE", "lat": 0.0, "lon": 0.0}
    # One degree of a great circle is 111,195 metres.
    assert run(quality.city_list_drift, ("01 00:00", reported_attributes)) == [
        (7, None, "Aby", "NO", "SE", 111_195, "country,position")
    ]


def test_wind_rose_wraps_north_sector_and_allows_null_direction_when_calm(run):
    winds = [
        (2, 338, 9),
        (4, 22, None),
        (6, 360, 7),
        (5, 23, None),
        (0, None, None),
        (3, 361, 30),
    ]
    rows = (
        (
            f"01 0{hour}:00",
            {"wind_speed": speed, "wind_deg": degrees, "wind_gust": gust},
        )
        for hour, (speed, degrees, gust) in enumerate(winds)
    )
    assert run(reports.wind_rose, *rows) == [
        (7, "CALM", 1, 0.2, 0.0, None),
        (7, "N", 3, 0.6, 4.0, 9.0),
        (7, "NE", 1, 0.2, 5.0, None),
    ]


def test_rolling_window_spans_24_hours_regardless_of_gaps(run):
    result = run(
        reports.rolling_day_stats,
        ("01 00:00", {"temp": 260.0, "pressure": 990}),
        ("01 21:10", {"temp": 270.0, "pressure": 1000}),
        ("01 23:00", {"pressure": 1001}),
        ("02 00:50", {"temp": 274.0, "pressure": 996}),
    )
    assert result == [
        (7, at("2024-12-01 00:00"), 1, 260, 260, 260, None),
        (7, at("2024-12-01 21:00"), 2, 265, 260, 270, None),
        (7, at("2024-12-01 23:00"), 3, 265, 260, 270, None),
        (7, at("2024-12-02 00:00"), 3, 272, 270, 274, -4),
    ]


def test_local_day_extremes_split_at_local_midnight_and_break_ties_by_earliest_reading(
    run,
):
    utc_plus_9 = {"timezone": 9 * 3600}
    result = run(
        reports.local_day_extremes,
        ("01 02:00", {**utc_plus_9, "temp": 280.0, "wind_gust": 4.0}),
        ("01 03:00", {**utc_plus_9, "temp": 280.0, "temp_max": 299.0}),
        ("01 14:59", {**utc_plus_9, "temp": 271.0}),
        ("01 15:00", utc_plus_9),
        ("01 05:00", {"temp": 200.0}),
    )
    assert result == [
        (
            7,
            date(2024, 12, 1),
            271,
            at("2024-12-01 14:59"),
            280,
            at("2024-12-01 02:00"),
            4,
        ),
        (7, date(2024, 12, 2), None, None, None, None, None),
    ]


def test_frost_spell_ends_at_missing_hour_or_exactly_zero_celsius(run):
    temps = {"01 22": 272.0, "01 23": 270.0, "02 00": 273.0, "02 01": 273.15}
    temps |= {"02 02": 260.0, "02 03": 260.0, "02 05": 260.0}
    result = run(
        reports.frost_spells,
        *((f"{hour}:30", {"temp": t}) for hour, t in temps.items()),
    )
    assert [spell[:5] for spell in result] == [
        (7, at("2024-12-01 22:00"), at("2024-12-02"), 3, 270)
    ]
