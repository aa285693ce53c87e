"""Loads retain rows with out-of-range event timestamps, so quality checks must handle them."""

from skymart import schemas
from skymart.functions.calendar import DEFAULT_CALENDAR
from skymart.models import faults
from skymart.quality import loads, star
from skymart.warehouse.layout import BRONZE, SILVER
from tests.rows import (
    at,
    bronze_row,
    make_df,
    make_reading,
    make_silver_df,
    collect_sorted_tuples,
)

VALID_READING = make_reading(1, 7, "2024-12-30 12:00", "2024-12-30 12:10")
# Synthetic values: an epoch timestamp in microseconds, and the int64 maximum and minimum.
OUT_OF_RANGE_TIMESTAMPS = [1_735_561_800_000_000, 2**63 - 1, -(2**63)]
ROWS = [
    VALID_READING,
    *(
        VALID_READING | {"obs_id": n, "dt": dt}
        for n, dt in enumerate(OUT_OF_RANGE_TIMESTAMPS, start=2)
    ),
]


def test_reconciliation_counts_out_of_range_timestamps_but_excludes_them_from_bounds(
    spark,
):
    bronze = make_df(spark, schemas.BRONZE, map(bronze_row, ROWS))
    report = loads.reconcile(
        bronze, make_silver_df(spark, ROWS), make_df(spark, schemas.LOAD_LOG, [])
    )
    noon = at("2024-12-30 12:00")
    expected = sorted((spec.name, 4, noon, noon) for spec in (BRONZE, SILVER))
    assert (
        collect_sorted_tuples(
            report, "table_name", "stored_rows", "first_at", "last_at"
        )
        == expected
    )


def test_arrival_latency_excludes_out_of_range_timestamps(spark):
    report = loads.compute_arrival_latency(make_silver_df(spark, ROWS))
    assert collect_sorted_tuples(
        report, "city_id", "readings", "median_delay", "max_delay"
    ) == [(7, 1, 600, 600)]


def test_out_of_range_timestamps_are_reported_as_before_or_after_calendar(spark):
    report = star.unmatched_readings(make_silver_df(spark, ROWS), DEFAULT_CALENDAR)
    expected = [(2, "after_calendar"), (3, "after_calendar"), (4, "before_calendar")]
    assert collect_sorted_tuples(report, "obs_id", "reason") == expected


def test_rows_with_out_of_range_timestamps_get_fault_score_and_null_observed_at(
    spark, warehouse
):
    readings = faults.distinct_readings(make_silver_df(spark, ROWS))
    faults.train_fault_model(warehouse, readings)
    scored = faults.score_faults(warehouse, readings).dropna(subset="fault_score")
    expected = [(1, at("2024-12-30 12:00")), (2, None), (3, None), (4, None)]
    assert collect_sorted_tuples(scored, "obs_id", "observed_at") == expected
