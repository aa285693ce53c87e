"""Restarting after a crash at any stage produces the same warehouse as an uninterrupted run."""

import uuid
from contextlib import suppress
from itertools import count

import pytest

from skymart import schemas
from skymart.plans import pipeline
from skymart.plans.silver import bootstrap_silver
from skymart.warehouse.catalog import Warehouse, utc_now
from skymart.warehouse.layout import BRONZE, DAILY_FACT, DIM_CITY, HOURLY_FACT, SILVER
from skymart.warehouse.run_log import read_current_log
from tests.ahead import run_cases_in_background
from tests.rows import (
    files_of,
    make_df,
    make_reading,
    make_response,
    make_silver_df,
    collect_sorted_tuples,
    values,
)

HISTORY = [
    make_reading(1, 7, "2024-12-28 10:00", temp=270),
    make_reading(2, 7, "2024-12-30 12:00", temp=274),
]
RESPONSES = [
    make_response(11, 7, "2024-12-30 12:30", temp=280.0),
    make_response(12, 8, "2024-12-31 00:00", temp=290.0),
    make_response(13, 8, "2024-12-31 01:00", 500),
    make_response(14, 99, "2024-12-31 00:00"),
]
# Each load calls the clock when it starts and again after its write, so the call count
# identifies a point in the run.
CRASH_POINTS = {
    "never": None,
    "bronze written": 2,
    "bronze closed": 3,
    "silver written": 4,
    "dimensions written": 5,
    "facts written": 8,
}


class SimulatedCrash(BaseException):
    """Simulate a killed process by bypassing all `except Exception` handlers."""


def make_crashing_clock(crash_on_call: int | None):
    call_counter = count(1)

    def clock():
        if crash_on_call and next(call_counter) >= crash_on_call:
            raise SimulatedCrash
        return utc_now()

    return clock


def refresh(warehouse: Warehouse, incremental: bool) -> None:
    cities = make_df(
        warehouse.spark, schemas.CITIES, [{"id": "7"}, {"id": "8"}, {"id": "08"}]
    )
    responses = make_df(warehouse.spark, schemas.RESPONSES, RESPONSES)
    pipeline.refresh(warehouse, cities, responses, incremental=incremental)


@pytest.fixture(scope="module")
def restarted(request, spark):
    def crash_and_restart(moment: str, incremental: bool) -> Warehouse:
        initial_warehouse = Warehouse(
            spark, clock=make_crashing_clock(CRASH_POINTS[moment])
        )
        bootstrap_silver(initial_warehouse, make_silver_df(spark, HISTORY))
        with suppress(SimulatedCrash):
            refresh(initial_warehouse, incremental)
        # Reopen the warehouse under a new name, so its state comes only from its files.
        reopened_warehouse = Warehouse(
            spark, initial_warehouse.location, name=f"second_{uuid.uuid4().hex}"
        )
        if moment in ("never", "bronze written", "bronze closed"):
            refresh(reopened_warehouse, incremental)
        else:
            pipeline.resume(reopened_warehouse, incremental=incremental)
        return reopened_warehouse

    yield from run_cases_in_background(request, crash_and_restart)


@pytest.mark.parametrize("incremental", [False, True])
@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_restart_does_not_lose_or_duplicate_readings(restarted, moment, incremental):
    warehouse = restarted(moment=moment, incremental=incremental)
    assert values(warehouse.read(BRONZE), "obs_id") == [11, 12, 13]
    assert values(warehouse.read(SILVER), "obs_id") == [1, 2, 11, 12]
    assert values(warehouse.read(DIM_CITY), "city_id") == [7, 8]
    assert values(warehouse.read(HOURLY_FACT), "obs_id") == [1, 11, 12]
    assert values(warehouse.read(DAILY_FACT), "avg_temperature") == [270, 277, 290]
    log_entries = collect_sorted_tuples(
        read_current_log(warehouse), "status", "table_name"
    )
    assert not [table for status, table in log_entries if status == "EXTRACTING"]
    assert {table for status, table in log_entries if status == "COMPLETED"} == {
        spec.name for spec in (BRONZE, SILVER, HOURLY_FACT, DAILY_FACT)
    }


def test_incremental_run_does_not_rewrite_unaffected_partitions(spark, warehouse):
    bootstrap_silver(warehouse, make_silver_df(spark, HISTORY))
    pipeline.rebuild_star(warehouse)

    def list_unaffected_files() -> list[set[str]]:
        return [
            files_of(warehouse.table(spec).read(["20241228"]))
            for spec in (HOURLY_FACT, DAILY_FACT)
        ]

    files_before = list_unaffected_files()
    refresh(warehouse, incremental=True)
    assert list_unaffected_files() == files_before
    assert values(warehouse.read(DAILY_FACT), "avg_temperature") == [270, 277, 290]
