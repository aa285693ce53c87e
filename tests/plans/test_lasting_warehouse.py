"""A warehouse that is run again and again loses nothing, and reads only what is new."""

import json
import uuid
from collections.abc import Callable
from datetime import date
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skymart import schemas
from skymart.functions.calendar import DEFAULT_CALENDAR, Calendar
from skymart.plans import jobs, pipeline, retention
from skymart.plans.forecast import refresh_forecasts
from skymart.plans.silver import bootstrap_silver
from skymart.sources import inputs
from skymart.streaming.jobs import stream_response_ingest
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.compaction import compact
from skymart.warehouse.handovers import Backlog
from skymart.warehouse.layout import (
    BRONZE,
    DAILY_FACT,
    DIM_DATE,
    HOURLY_FACT,
    RESPONSES,
    SILVER,
)
from skymart.warehouse.run_log import read_current_log
from tests.ahead import run_cases_in_background
from tests.rows import (
    at,
    bronze_row,
    files_of,
    make_df,
    append_input_file,
    make_reading,
    make_response,
    make_silver_df,
    collect_sorted_tuples,
    unreadable,
    values,
)

CITIES = [{"id": "7"}, {"id": "8"}]
SCENARIOS: list[Callable] = []


def reopened(warehouse: Warehouse) -> Warehouse:
    """Under a new name, the warehouse knows nothing but what its files say."""
    return Warehouse(
        warehouse.spark, warehouse.location, name=f"again_{uuid.uuid4().hex}"
    )


def stop(*_, **__):
    raise OSError("stopped on purpose")


def story(steps: Callable) -> Callable:
    """Mark a test of many runs. Such tests mostly wait, so they go side by side."""
    SCENARIOS.append(steps)
    return steps


def write_inputs(path: Path) -> str:
    append_input_file(path, inputs.CITIES, CITIES)
    history = [
        make_reading(1, 7, "2024-12-30 10:00", temp=270),
        make_reading(2, 8, "2024-12-20 10:00"),
    ]
    append_input_file(path, inputs.SILVER, history)
    return str(path)


@pytest.fixture
def folder(tmp_path) -> str:
    return write_inputs(tmp_path)


@pytest.fixture(scope="module")
def finished(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("stories")

    def run(steps: Callable) -> None:
        given = (spark, Warehouse(spark), write_inputs(root / steps.__name__))
        steps(*given[: len(signature(steps).parameters)])

    yield from run_cases_in_background(request, run)


@story
def resuming_without_naming_dates_keeps_the_facts_of_a_later_calendar(spark):
    warehouse = Warehouse(
        spark, calendar=Calendar(date(2027, 1, 1), date(2027, 12, 31))
    )
    bootstrap_silver(
        warehouse, make_silver_df(spark, [make_reading(1, 7, "2027-03-01")])
    )
    pipeline.resume(warehouse)
    warehouse.adopt(
        BRONZE,
        make_df(spark, schemas.BRONZE, [bronze_row(make_reading(2, 7, "2027-03-02"))]),
    )
    pipeline.resume(again := reopened(warehouse))
    assert values(again.read(DAILY_FACT), "date_key_id") == ["20270301", "20270302"]
    with pytest.raises(ValueError, match="calendar"):
        Warehouse(spark, warehouse.location, calendar=DEFAULT_CALENDAR)
    with pytest.raises(ValueError, match="lacks days"):
        pipeline.extend_calendar(again, Calendar(date(2027, 2, 1), date(2028, 12, 31)))


@story
def a_stopped_extension_is_finished_and_leaves_old_days_unwritten(spark, warehouse):
    rows = [
        make_reading(1, 7, "2024-12-30"),
        make_reading(2, 7, "2025-01-02"),
        make_reading(3, 7, "2031-01-01"),
    ]
    bootstrap_silver(warehouse, make_silver_df(spark, rows))
    pipeline.resume(warehouse)
    old_files = files_of(warehouse.read(HOURLY_FACT)) | files_of(
        warehouse.read(DAILY_FACT)
    )
    longer = Calendar(DEFAULT_CALENDAR.first_day, date(2025, 12, 31))
    warehouse.widen_calendar(longer)
    pipeline.resume(again := reopened(warehouse), incremental=True)
    assert values(again.read(HOURLY_FACT), "obs_id") == [1, 2]
    assert again.read(DIM_DATE).count() == 1096
    assert old_files < files_of(again.read(HOURLY_FACT)) | files_of(
        again.read(DAILY_FACT)
    )
    log = collect_sorted_tuples(read_current_log(again))
    pipeline.extend_calendar(again, longer)
    assert collect_sorted_tuples(read_current_log(again)) == log


@story
def later_deliveries_of_a_poll_reach_bronze_once(spark, warehouse, folder):
    first = make_response(11, 7, "2024-12-30 12:00")
    failed = make_response(12, 8, "2024-12-30 12:00", 500)
    retry = make_response(13, 8, "2024-12-30 12:01", request_id=12, attempt=2)
    append_input_file(folder, inputs.RESPONSES, [first, failed])
    jobs.warehouse_refresh(spark, folder, warehouse)
    append_input_file(
        folder,
        inputs.RESPONSES,
        [first, retry, make_response(14, 7, "2024-12-30 13:00")],
    )
    for _ in range(2):
        jobs.warehouse_update(spark, folder, warehouse)
    assert values(warehouse.read(BRONZE), "obs_id") == [11, 12, 13, 14]
    assert values(warehouse.read(HOURLY_FACT), "obs_id") == [1, 2, 11, 13, 14]


@story
def an_update_opens_no_file_of_a_quiet_day_and_compaction_makes_nothing_pending(spark):
    now = [at("2024-12-01 12:00")]
    warehouse = Warehouse(spark, clock=lambda: now[0])

    def poll(*numbers: int) -> None:
        for number in numbers:
            answer = make_response(
                number, 7, f"{now[0]:%Y-%m-%d %H:%M}", load_run_id=f"poll {number}"
            )
            warehouse.table(RESPONSES).append(
                make_df(spark, schemas.RESPONSES, [answer])
            )
        cities = make_df(spark, schemas.CITIES, CITIES)
        pipeline.refresh(warehouse, cities, warehouse.read(RESPONSES), incremental=True)

    poll(1, 2)
    now[0] = at("2024-12-02 12:00")
    tables = (RESPONSES, BRONZE, SILVER, HOURLY_FACT, DAILY_FACT)
    with unreadable(file for spec in tables for file in files_of(warehouse.read(spec))):
        poll(3)
    assert values(compact(warehouse.table(RESPONSES)), "compacted") == [False, True]
    poll()
    assert values(warehouse.read(SILVER), "obs_id") == [1, 2, 3]
    assert values(warehouse.read(DAILY_FACT), "readings") == [1, 2]


@story
def an_update_after_a_forecast_equals_a_full_refresh(spark, warehouse, folder):
    append_input_file(folder, inputs.RESPONSES, [])
    jobs.warehouse_refresh(spark, folder, warehouse)
    refresh_forecasts(warehouse.table(HOURLY_FACT))
    append_input_file(
        folder, inputs.RESPONSES, [make_response(11, 7, "2024-12-30 12:00")]
    )
    updated = jobs.warehouse_update(spark, folder, warehouse)
    assert collect_sorted_tuples(updated) == collect_sorted_tuples(
        jobs.warehouse_refresh(spark, folder)
    )
    assert (
        values(warehouse.read(HOURLY_FACT).filter("is_forecast"), "city_id") == [8] * 5
    )


@pytest.mark.parametrize(
    "step",
    [
        (pipeline.dimensions, "load_calendar_dimensions"),
        (pipeline.dimensions, "load_city_dimension"),
        (Backlog, "claim"),
    ],
    ids=lambda step: step[1],
)
def test_an_update_finishes_a_rebuild_that_stopped_after_the_reset(
    spark, warehouse, monkeypatch, step
):
    bootstrap_silver(
        warehouse, make_silver_df(spark, [make_reading(1, 7, "2024-12-30")])
    )
    pipeline.resume(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(*step, stop)
        pipeline.rebuild_star(warehouse)
    pipeline.resume(again := reopened(warehouse), incremental=True)
    assert values(again.read(HOURLY_FACT), "obs_id") == [1]


def test_a_stopped_move_to_the_archive_doubles_nothing_in_a_rebuild(
    spark, warehouse, monkeypatch
):
    old = make_reading(1, 7, "2024-12-01", temp=270)
    new = make_reading(2, 7, "2024-12-25")
    bootstrap_silver(
        warehouse,
        make_silver_df(spark, [old, old, new, make_reading(3, 7, None, "2024-12-01")]),
    )
    monkeypatch.setattr(warehouse.table(SILVER), "rewrite", stop)
    with pytest.raises(OSError, match="on purpose"):
        retention.archive_before(warehouse, at("2024-12-25"))
    pipeline.resume(again := reopened(warehouse))
    assert values(again.read(retention.ARCHIVE), "obs_id") == [1, 1]
    assert values(again.read(SILVER), "obs_id") == [2, 3]
    days = collect_sorted_tuples(again.read(DAILY_FACT), "date_key_id", "readings")
    assert days == [("20241201", 2), ("20241225", 1)]


@pytest.mark.parametrize(
    "job", [jobs.bronze_ingest, jobs.warehouse_refresh, stream_response_ingest]
)
def test_no_clock_is_wild_enough_to_stop_ingestion(spark, warehouse, folder, job):
    times = [-(2**63), 1735561800, 1735561800000000, 2**63 - 1]
    bodies = (json.dumps({"id": 8, "dt": dt}) for dt in times)
    answers = [
        make_response(n, 8, "2024-12-30", body=body)
        for n, body in enumerate(bodies, start=10)
    ]
    append_input_file(folder, inputs.RESPONSES, answers)
    stored = job(spark, folder, warehouse)
    if job is jobs.warehouse_refresh:
        assert sum(values(stored, "new_readings")) == 1
        stored = warehouse.read(SILVER).filter(F.col("obs_id") >= 10)
        assert values(stored, "observed_at") == [
            None,
            None,
            None,
            at("2024-12-30 12:30"),
        ]
    assert values(stored, "dt") == times


def test_the_two_forecasts_do_not_share_a_table(
    spark, warehouse, awkward_dir, data_dir
):
    before = collect_sorted_tuples(
        jobs.forecast(spark, awkward_dir, warehouse).filter("NOT is_forecast")
    )
    jobs.forecast_literal(spark, awkward_dir, warehouse)
    assert (
        collect_sorted_tuples(
            jobs.forecast(spark, awkward_dir, warehouse).filter("NOT is_forecast")
        )
        == before
    )
    with pytest.raises(ValueError, match="other rows"):
        jobs.forecast(spark, data_dir, warehouse)


@story
def an_upsert_takes_in_silver_that_has_grown_and_otherwise_keeps_its_fact(
    spark, warehouse, folder
):
    append_input_file(
        folder, inputs.BRONZE, [bronze_row(make_reading(3, 7, "2024-12-30 11:00"))]
    )
    jobs.fact_hourly_upsert(spark, folder, warehouse)
    with unreadable(files_of(warehouse.table(HOURLY_FACT).read(["20241220"]))):
        jobs.fact_hourly_upsert(spark, folder, warehouse)
    append_input_file(folder, inputs.SILVER, [make_reading(4, 8, "2024-12-21 10:00")])
    assert values(jobs.fact_hourly_upsert(spark, folder, warehouse), "obs_id") == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("steps", SCENARIOS)
def test_story(finished, steps):
    finished(steps=steps)
