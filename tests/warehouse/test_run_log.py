from datetime import timedelta
from itertools import count

import pytest

from skymart import schemas
from skymart.warehouse import run_log
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import BRONZE
from skymart.warehouse.run_log import RAW_LOAD, read_current_log, logged_load
from tests.rows import (
    at,
    bronze_row,
    make_df,
    make_reading,
    collect_sorted_tuples,
    values,
)

START = at("2025-01-02 06:00")
AUTHOR = "six o'clock job"


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose clock advances one second per call."""
    seconds = count()
    return Warehouse(
        spark,
        str(tmp_path),
        author=AUTHOR,
        clock=lambda: START + timedelta(seconds=next(seconds)),
    )


def test_load_records_status_lineage_and_event_time_bounds(spark, warehouse):
    readings = [
        make_reading(1, 7, "2024-12-01 10:00"),
        make_reading(2, 7, "2024-12-03 11:00"),
    ]
    rows = [*map(bronze_row, readings), {**readings[0], "obs_id": 3, "result": None}]
    with logged_load(warehouse, BRONZE, RAW_LOAD, "run") as load:
        open_entries = collect_sorted_tuples(
            read_current_log(warehouse), "status", "process_end_time"
        )
        assert open_entries == [("EXTRACTING", None)]
        load.append(make_df(spark, schemas.BRONZE, rows))
    assert read_current_log(warehouse).toArrow().to_pylist() == [
        {
            "id": "run",
            "load_type": "RAW",
            "table_name": "weather_bronze",
            "process_start_time": START,
            "process_end_time": START + timedelta(seconds=1),
            "status": "COMPLETED",
            "comments": None,
            "start_date_time": at("2024-12-01 10:00"),
            "end_date_time": at("2024-12-03 11:00"),
            "created_on": START,
            "created_by": AUTHOR,
        }
    ]
    assert (
        collect_sorted_tuples(warehouse.read(BRONZE), *schemas.LINEAGE)
        == [("run", START, AUTHOR)] * 3
    )
    assert values(run_log.build_audit_trail(warehouse, BRONZE), "rows_stamped") == [3]


def test_empty_load_completes_with_null_time_bounds(spark, warehouse):
    with logged_load(warehouse, BRONZE, RAW_LOAD) as load:
        load.append(make_df(spark, schemas.BRONZE, []))
    entries = collect_sorted_tuples(
        read_current_log(warehouse), "status", "start_date_time", "end_date_time"
    )
    assert entries == [("COMPLETED", None, None)]


def test_failure_is_logged_with_redacted_api_key_and_reraised(warehouse):
    with pytest.raises(OSError), logged_load(warehouse, BRONZE, RAW_LOAD):
        # The API key is a dummy value.
        raise OSError("no route to /w?appid=made-up")
    entries = collect_sorted_tuples(read_current_log(warehouse), "status", "comments")
    assert entries == [("FAILED", "OSError: no route to /w?appid=***")]


def test_apply_messages_is_order_independent_and_idempotent(spark, warehouse):
    def make_message(
        change_id: int, change_kind: str, load_id: str, offset_minutes: int, status: str
    ) -> dict:
        changed_at = START + timedelta(minutes=offset_minutes)
        return dict(
            change_id=change_id,
            change_kind=change_kind,
            changed_at=changed_at,
            id=load_id,
            status=status,
        )

    messages = [
        make_message(1, "CLOSE", "twice", 9, "FAILED"),
        make_message(2, "CLOSE", "twice", 8, "COMPLETED"),
        make_message(3, "OPEN", "twice", 2, "EXTRACTING"),
        make_message(4, "OPEN", "twice", 0, "EXTRACTING"),
        make_message(5, "CLOSE", "never opened", 3, "COMPLETED"),
    ]
    for _ in range(2):
        run_log.apply_messages(
            warehouse, make_df(spark, schemas.LOAD_LOG_CHANGES, messages * 2)
        )
        assert collect_sorted_tuples(
            read_current_log(warehouse), "id", "status", "process_start_time"
        ) == [("twice", "FAILED", START)]
        assert values(warehouse.read(run_log.ORPHAN_CLOSES), "id") == ["never opened"]
