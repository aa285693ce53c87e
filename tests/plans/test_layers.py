"""Tests for bronze and silver loads and maintenance. API keys and malformed bodies are synthetic."""

import pytest

from skymart import schemas
from skymart.plans import bronze, rollback, silver
from skymart.warehouse.layout import BRONZE, SILVER
from skymart.warehouse.run_log import read_current_log
from tests.rows import (
    at,
    bronze_row,
    files_of,
    make_df,
    make_reading,
    make_response,
    make_silver_df,
    collect_sorted_tuples,
    values,
)

NOON = "2024-12-30 12:00"
RESPONSES = [
    make_response(1, 7, NOON, None, request_id=2, error="timed out"),
    make_response(2, 7, NOON, attempt=2),
    make_response(
        3, 8, NOON, 401, body='{"asked":"/w?appid=made-up"}', error="/w?appid=made-up"
    ),
    make_response(4, 9, NOON, body="<html>"),
    make_response(5, 9, NOON, body='{"id":9}'),
]


@pytest.fixture
def answers(spark):
    return bronze.deduplicate_responses(
        make_df(spark, schemas.RESPONSES, RESPONSES * 2)
    )


def test_bronze_keeps_final_responses_and_silver_keeps_valid_readings(
    warehouse, answers
):
    load = bronze.load_bronze(warehouse, answers)
    silver.load_silver(warehouse, load.stored_rows())
    assert values(warehouse.read(BRONZE), "obs_id") == [2, 3, 4, 5]
    assert collect_sorted_tuples(
        warehouse.read(SILVER), "obs_id", "city_id", "temp"
    ) == [(2, 7, 280)]
    rejected = collect_sorted_tuples(
        warehouse.read(silver.REJECTED_PAYLOADS), "obs_id", "reason"
    )
    assert rejected == [(3, "http_status"), (4, "not_json"), (5, "no_dt")]
    assert collect_sorted_tuples(
        read_current_log(warehouse), "load_type", "start_date_time", "end_date_time"
    ) == [
        ("PROCESSED", at(NOON), at(NOON)),
        ("RAW", at(NOON), at(NOON)),
    ]


def test_routes_each_response_once_and_redacts_api_keys(warehouse, answers):
    for _ in range(2):
        bronze.route_responses(warehouse, answers)
    quarantined = warehouse.read(bronze.QUARANTINED_RESPONSES)
    assert values(warehouse.read(bronze.ACCEPTED_RESPONSES), "request_id") == [2]
    assert values(quarantined, "request_id") == [3, 4, 5]
    assert "made-up" not in str(collect_sorted_tuples(quarantined))


def test_silver_load_populates_column_added_by_schema_evolution(spark, warehouse):
    table = silver.bootstrap_silver(
        warehouse, make_silver_df(spark, [make_reading(1, 7, NOON)])
    )
    silver.add_payload_column(table, "feels_like")
    row = bronze_row(make_reading(2, 7, NOON))
    row["result"]["main"]["feels_like"] = 268.5
    silver.load_silver(warehouse, make_df(spark, schemas.BRONZE, [row]))
    assert collect_sorted_tuples(table.read(), "obs_id", "feels_like") == [
        (1, None),
        (2, 268.5),
    ]
    with pytest.raises(ValueError, match="feels_like"):
        silver.add_payload_column(table, "mood")


def test_deduplication_accumulates_poll_history_across_runs(spark, warehouse):
    original, revised, duplicate = (
        make_reading(obs_id, 7, NOON, f"2024-12-30 1{obs_id}:00", temp=temp)
        for obs_id, temp in [(3, 280), (4, None), (5, None)]
    )
    rows = [original, original, revised, make_reading(9, None, NOON)]
    table = silver.bootstrap_silver(warehouse, make_silver_df(spark, rows))
    silver.deduplicate_silver(warehouse)
    table.append(make_silver_df(spark, [duplicate]))
    silver.deduplicate_silver(warehouse)
    deduplicated = collect_sorted_tuples(
        table.read(), "obs_id", "polls", "first_loaded", "revised"
    )
    assert deduplicated == [(5, 4, original["created_on"], True)]
    assert values(warehouse.read(silver.MISSING_KEY_READINGS), "obs_id") == [9]


def test_deduplication_uses_one_shuffle(spark, warehouse, written_plans):
    rows = [make_reading(day, 7, f"2024-12-0{day} 10:00") for day in (1, 2, 3)]
    table = silver.bootstrap_silver(warehouse, make_silver_df(spark, rows * 2))
    silver.deduplicate_silver(warehouse)
    assert "".join(written_plans).count("Exchange") == 1
    assert collect_sorted_tuples(table.read(), "obs_id", "polls") == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]
    assert len(files_of(table.read())) == 3


def test_rollback_moves_only_incomplete_loads_and_is_idempotent(spark, warehouse):
    rows = [
        make_reading(1, 7, "2024-12-01 10:00", load_run_id="done"),
        make_reading(2, 7, "2024-12-02 10:00", load_run_id="unlogged"),
        make_reading(3, 7, "2024-12-02 11:00", load_run_id="open"),
        make_reading(4, 7, "2024-12-03 10:00", load_run_id="open"),
    ]
    table = silver.bootstrap_silver(warehouse, make_silver_df(spark, [*rows, rows[-1]]))
    load_log = make_df(
        spark,
        "id string, status string",
        [("done", "COMPLETED"), ("open", "EXTRACTING")],
    )
    unaffected_files = files_of(table.read(["20241201"]))
    for _ in range(2):
        rollback.roll_back(warehouse, SILVER, load_log)
        assert values(table.read(), "obs_id") == [1, 2]
        assert values(
            rollback.get_rollback_table(warehouse, SILVER).read(), "obs_id"
        ) == [3, 4, 4]
    assert files_of(table.read(["20241201"])) == unaffected_files
