"""Compare the current and legacy transformations using eight readings with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.calendar import DEFAULT_CALENDAR
from skymart.plans import daily, forecast, hourly, legacy
from skymart.readings import get_text_dated_readings
from tests.rows import (
    at,
    make_df,
    make_reading,
    make_readings_df,
    make_silver_df,
    collect_sorted_tuples,
)

READINGS = [
    make_reading(
        obs_id,
        city_id,
        observed_at,
        loaded_at,
        temp=temp,
        humidity=humidity,
        wind_deg=deg,
        wind_gust=gust,
    )
    for obs_id, city_id, observed_at, loaded_at, temp, humidity, deg, gust in [
        (1, 1, "2023-06-01 00:15", "2023-06-01 00:30", 280, 50, 350, None),
        (2, 1, "2023-06-01 10:05", "2023-06-01 10:15", 290, 60, 10, 4),
        (3, 2, "2023-06-01 10:10", "2023-06-01 10:15", 300, 30, 90, None),
        (4, 1, "2023-06-01 10:40", "2023-06-01 23:30", 292, 61, 350, 6),
        (5, 1, "2023-06-01 23:20", "2023-06-01 23:30", 286, 70, 10, None),
        (6, 1, "2023-06-02 10:05", "2023-06-02 11:15", 294, 40, 180, 2),
        (7, 1, "2023-06-02 11:05", "2023-06-02 11:15", 296, 43, 200, 3),
        (8, 2, "2025-01-01 12:00", "2025-01-01 12:15", 270, 80, 270, None),
    ]
]
FIRST, SECOND = "20230601", "20230602"


def with_constant_lineage(fact):
    lineage = {
        "load_run_id": "fact",
        "created_on": at("2025-01-02"),
        "created_by": "tester",
    }
    return fact.withColumns({name: F.lit(value) for name, value in lineage.items()})


@pytest.fixture
def text_dated(spark):
    return get_text_dated_readings(make_silver_df(spark, READINGS), DEFAULT_CALENDAR)


def test_hourly_fact_keeps_last_loaded_reading_per_hour(spark):
    fact = hourly.hourly_fact(make_readings_df(spark, READINGS))
    slots = collect_sorted_tuples(fact, "obs_id", "time_id")
    assert slots == [(1, 1), (3, 11), (4, 11), (5, 24), (6, 11), (7, 12)]


def test_legacy_hourly_fact_drops_midnight_and_same_hour_on_earlier_days(text_dated):
    fact = legacy.build_hour_of_day_fact(text_dated)
    assert collect_sorted_tuples(fact, "obs_id", "time_id") == [
        (3, 10),
        (5, 23),
        (6, 10),
        (7, 11),
    ]


def test_daily_fact_averages_all_readings_and_ignores_nulls(spark):
    fact = daily.daily_fact(make_readings_df(spark, READINGS))
    avg_columns = ["avg_temperature", "avg_humidity", "avg_wind_deg", "avg_wind_gust"]
    assert collect_sorted_tuples(fact, "city_id", "date_key_id", *avg_columns) == [
        (1, FIRST, 287, 60.25, 180, 5),
        (1, SECOND, 295, 41.5, 190, 2.5),
        (2, FIRST, 300, 30, 90, None),
    ]


def test_legacy_daily_fact_has_one_row_per_reading_in_last_load(text_dated):
    rows = collect_sorted_tuples(
        legacy.build_last_load_fact(text_dated),
        "city_id",
        "date_key_id",
        "avg_temperature",
    )
    assert rows == [(1, FIRST, 287)] * 2 + [(1, SECOND, 295)] * 2


@pytest.mark.parametrize(
    ("known", "first_slot", "temp", "humidity"), [(8, 13, 295, 41), (5, 1, 286, 60)]
)
def test_forecast_extends_latest_day_and_rolls_over_midnight(
    spark, known, first_slot, temp, humidity
):
    fact = with_constant_lineage(
        hourly.hourly_fact(make_readings_df(spark, READINGS[:known]))
    )
    forecast_df = forecast.build_forecast(fact)
    assert collect_sorted_tuples(
        forecast_df, "city_id", "date_key_id", "time_id", "temp", "humidity"
    ) == [
        *[(1, SECOND, first_slot + lead, temp, humidity) for lead in range(5)],
        *[(2, FIRST, 12 + lead, 300, 30) for lead in range(5)],
    ]


def test_legacy_forecast_shifts_smoothed_rows_forward_one_slot(spark, text_dated):
    fact = with_constant_lineage(legacy.build_hour_of_day_fact(text_dated)).withColumns(
        {
            "date_text": utc.format_epoch("dt"),
            "forecast_flag": F.lit(None).cast("string"),
        }
    )
    cities = make_df(spark, "city_id long", [(1,), (2,)])
    forecast_df = legacy.build_shifted_forecast(
        legacy.smooth_last_loads(fact, cities, DEFAULT_CALENDAR)
    )
    smoothed_rows = [
        (1, FIRST, 23, 286, 70),
        (1, SECOND, 10, 294, 41),
        (1, SECOND, 11, 296, 41),
    ]
    smoothed_rows.append((2, FIRST, 10, 300, 30))
    assert collect_sorted_tuples(
        forecast_df,
        "is_forecast",
        "city_id",
        "date_key_id",
        "time_id",
        "temp",
        "humidity",
    ) == [
        (is_forecast, city_id, day, slot + is_forecast, *measures)
        for is_forecast in (False, True)
        for city_id, day, slot, *measures in smoothed_rows
    ]
