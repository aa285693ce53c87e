"""Tests for incremental updates to stored fact tables."""

import re

import pytest

from skymart import schemas
from skymart.plans import daily, dimensions, hourly
from skymart.plans.forecast import refresh_forecasts
from skymart.plans.legacy import TEXT_HOURLY_FACT
from skymart.warehouse.layout import DAILY_FACT
from skymart.warehouse.run_log import read_current_log
from tests.rows import (
    at,
    files_of,
    make_df,
    make_reading,
    make_silver_df,
    collect_sorted_tuples,
)

STORED_READINGS = [
    make_reading(1, 7, "2024-12-01 10:00", temp=270),
    make_reading(2, 7, "2024-12-02 22:00", temp=280),
    make_reading(3, 8, "2024-12-02 10:00", temp=290),
]
LATE_READINGS = [
    make_reading(4, 7, "2024-12-02 22:00", "2024-12-04 00:00", temp=282),
    make_reading(5, 7, "2024-12-02 23:30", "2024-12-04 00:00", temp=287),
]


@pytest.fixture
def silver(spark, warehouse):
    silver_df = make_silver_df(spark, STORED_READINGS)
    dimensions.load_dimensions(warehouse, silver_df)
    return silver_df


def test_hourly_fact_load_uses_one_shuffle(warehouse, silver, written_plans):
    fact = hourly.load_hourly_fact(warehouse, silver.union(silver)).table
    assert len(re.findall(r"\bExchange", "".join(written_plans))) == 1
    assert collect_sorted_tuples(fact.read(), "obs_id", "temp") == [
        (1, 270),
        (2, 280),
        (3, 290),
    ]
    assert len(files_of(fact.read())) == 2


def test_merge_rewrites_only_partitions_with_new_readings(spark, warehouse, silver):
    fact = hourly.load_hourly_fact(warehouse, silver).table
    unaffected_files = files_of(fact.read(["20241201"]))
    hourly.merge_hourly_fact(warehouse, make_silver_df(spark, LATE_READINGS))
    merged = collect_sorted_tuples(fact.read())
    actions = collect_sorted_tuples(fact.read(), "obs_id", "merge_action")
    assert actions == [(1, None), (3, None), (4, "updated"), (5, "inserted")]

    hourly.merge_hourly_fact(warehouse, make_silver_df(spark, LATE_READINGS))
    assert collect_sorted_tuples(fact.read()) == merged
    assert files_of(fact.read(["20241201"])) == unaffected_files
    assert (
        collect_sorted_tuples(read_current_log(warehouse), "load_type", "status")
        == [("FACT", "COMPLETED")] * 3
    )


def test_daily_partition_refresh_preserves_other_cities(spark, warehouse, silver):
    fact = daily.load_daily_fact(warehouse, silver).table
    unaffected_files = files_of(fact.read(["20241201"]))
    for _ in range(2):
        load = daily.refresh_daily_partitions(
            warehouse,
            make_silver_df(spark, STORED_READINGS + LATE_READINGS),
            ["20241202"],
        )
    assert collect_sorted_tuples(
        warehouse.read(DAILY_FACT), "date_key_id", "city_id", "avg_temperature"
    ) == [
        ("20241201", 7, 270),
        ("20241202", 7, 283),
        ("20241202", 8, 290),
    ]
    assert files_of(fact.read(["20241201"])) == unaffected_files
    expected_log_entry = (load.run_id, at("2024-12-02 10:10"), at("2024-12-04 00:00"))
    assert expected_log_entry in collect_sorted_tuples(
        read_current_log(warehouse), "id", "start_date_time", "end_date_time"
    )


def test_actual_readings_replace_forecasts_for_same_hour(spark, warehouse, silver):
    fact = hourly.load_hourly_fact(warehouse, silver).table
    refresh_forecasts(fact, horizon=2)
    hourly.merge_hourly_fact(warehouse, make_silver_df(spark, LATE_READINGS))
    refresh_forecasts(fact, horizon=1)
    city_fact = fact.read().filter("city_id = 7")
    assert collect_sorted_tuples(
        city_fact, "date_key_id", "time_id", "temp", "is_forecast"
    ) == [
        ("20241201", 11, 270, False),
        ("20241202", 23, 282, False),
        ("20241202", 24, 287, False),
        ("20241203", 1, 284.5, True),
    ]


def test_forecast_refresh_rewrites_only_partitions_with_removed_forecasts(
    spark, warehouse, silver
):
    fact = hourly.load_hourly_fact(warehouse, silver).table
    original_files = files_of(fact.read())
    refresh_forecasts(fact, horizon=2)
    assert files_of(fact.read().filter("NOT is_forecast")) == original_files

    unaffected_files = files_of(fact.read(["20241201", "20241202"]))
    refresh_forecasts(fact, horizon=2)
    assert files_of(fact.read(["20241201", "20241202"])) == unaffected_files

    fact.append(fact.read(["20241203"]))
    refresh_forecasts(fact, horizon=2)
    assert files_of(fact.read(["20241201", "20241202"])) == unaffected_files
    assert collect_sorted_tuples(
        fact.read().filter("is_forecast"), "city_id", "date_key_id", "time_id"
    ) == [
        (7, "20241202", 24),
        (7, "20241203", 1),
        (8, "20241202", 12),
        (8, "20241202", 13),
    ]


def test_forecast_refresh_is_idempotent_on_legacy_text_schema(spark, warehouse):
    flags = [None, "true", "True"]
    rows = [
        {**row, "time_id": 1, "forecast_flag": flag}
        for row, flag in zip(STORED_READINGS, flags)
    ]
    fact = warehouse.adopt(
        TEXT_HOURLY_FACT, make_df(spark, schemas.LEGACY_HOURLY, rows)
    )
    refresh_forecasts(fact)
    first_run = collect_sorted_tuples(fact.read())
    refresh_forecasts(fact)
    assert collect_sorted_tuples(fact.read()) == first_run
    lineage = collect_sorted_tuples(
        fact.read().filter("is_forecast"), "city_id", *schemas.LINEAGE
    )
    assert lineage == [(7, *[STORED_READINGS[1][name] for name in schemas.LINEAGE])] * 5
