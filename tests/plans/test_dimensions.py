from datetime import date, time, timedelta

import pytest

from skymart.functions.calendar import DEFAULT_CALENDAR
from skymart.plans import dimensions
from skymart.warehouse.layout import DIM_CITY
from tests.rows import make_df, make_reading, make_silver_df, collect_sorted_tuples


def test_date_dimension_has_one_row_per_day(spark):
    days = collect_sorted_tuples(
        dimensions.build_date_dimension(spark, DEFAULT_CALENDAR)
    )
    assert len(days) == 731
    assert sum(is_weekend for *_, is_weekend in days) == 209
    assert days[0] == ("20230101", date(2023, 1, 1), 2023, 1, 1, 1, "Sunday", 7, True)
    assert days[-1] == (
        "20241231",
        date(2024, 12, 31),
        2024,
        12,
        31,
        4,
        "Tuesday",
        2,
        False,
    )


def test_time_dimension_supports_custom_step_and_inclusive_range(spark):
    slots = dimensions.build_time_dimension(
        spark, timedelta(minutes=45), time(8, 30), time(10)
    )
    assert collect_sorted_tuples(slots) == [
        (1, "08:30:00", 8),
        (2, "09:15:00", 9),
        (3, "10:00:00", 10),
    ]


@pytest.mark.parametrize(
    "step", [timedelta(0), timedelta(hours=-1), timedelta(seconds=0.5)]
)
def test_time_dimension_rejects_non_positive_or_fractional_step(spark, step):
    with pytest.raises(ValueError, match="whole number of seconds"):
        dimensions.build_time_dimension(spark, step)


def test_city_dimension_merge_upserts_without_deleting(spark, warehouse):
    existing_rows = [
        make_reading(city_id, city_id, "2024-12-02 10:00", city_name="Old")
        for city_id in (1, 2, 3)
    ]
    incoming_rows = [
        make_reading(11, 1, "2024-12-03 10:00", city_name="old"),
        make_reading(12, 2, "2024-12-01 10:00", city_name="Earlier"),
        make_reading(14, 4, "2024-12-03 10:00"),
    ]
    dimensions.load_city_dimension(warehouse, make_silver_df(spark, existing_rows))
    for _ in range(2):
        dimensions.merge_city_dimension(warehouse, make_silver_df(spark, incoming_rows))
        assert collect_sorted_tuples(
            warehouse.read(DIM_CITY), "city_id", "city_name", "merge_action"
        ) == [
            (1, "old", "updated"),
            (2, "Old", None),
            (3, "Old", None),
            (4, None, "inserted"),
        ]


def test_drops_fact_rows_with_unmatched_dimension_keys(spark, warehouse):
    dimensions.load_dimensions(
        warehouse, make_silver_df(spark, [make_reading(1, 7, "2024-12-02 10:00")])
    )
    rows = [
        (7, "20241202", 24),
        (8, "20241202", 24),
        (7, "20251202", 24),
        (7, "20241202", 25),
    ]
    fact = make_df(spark, "city_id long, date_key_id string, time_id int", rows)
    assert (
        collect_sorted_tuples(
            dimensions.filter_by_dimension_keys(warehouse, fact), *fact.columns
        )
        == rows[:1]
    )
