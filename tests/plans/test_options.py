"""Tests for catalog inputs, custom time slots and full payload decoding."""

import json
from datetime import time, timedelta

from skymart.plans import jobs
from skymart.sources import inputs
from skymart.streaming.jobs import stream_distinct_readings
from tests.rows import (
    append_input_file,
    make_reading,
    make_response,
    collect_sorted_tuples,
    values,
)

HOURS = ["07:59", "08:00", "09:29", "09:30", "11:00"]
READINGS = [
    make_reading(n, 7, f"2024-12-01 {hour}", temp=270.0 + n)
    for n, hour in enumerate(HOURS)
]
SLOTS = {"step": timedelta(minutes=90), "start": time(8), "end": time(10)}


def test_batch_and_streaming_jobs_read_catalog_tables(spark, warehouse, tmp_path):
    append_input_file(tmp_path, inputs.SILVER, READINGS)
    source = inputs.register_in_catalog(warehouse, str(tmp_path), [inputs.SILVER])
    assert source == f"catalog:{warehouse.name}_input"
    assert values(jobs.fact_daily(spark, source), "avg_temperature") == [272.0]
    assert values(stream_distinct_readings(spark, source), "obs_id") == [0, 1, 2, 3, 4]


def test_stored_time_dimension_uses_custom_slots(spark, tmp_path):
    append_input_file(tmp_path, inputs.SILVER, READINGS)
    slots = jobs.dim_time(spark, str(tmp_path), **SLOTS)
    assert collect_sorted_tuples(slots, "time_id", "time", "readings") == [
        (1, "08:00:00", 2),
        (2, "09:30:00", 1),
    ]


def test_slot_fact_keeps_latest_reading_per_custom_slot(spark, tmp_path):
    for table in (inputs.SILVER, inputs.BRONZE, inputs.LOAD_LOG):
        append_input_file(tmp_path, table, READINGS if table is inputs.SILVER else [])
    summary = jobs.catalog_warehouse_setup(
        spark, str(tmp_path), table_format="parquet", **SLOTS
    )
    summary_rows = collect_sorted_tuples(summary)
    assert ("fact_slots", 7, "parquet", 2, 272.5) in summary_rows
    assert ("load_log", None, "parquet", 2, None) in summary_rows


def test_json_decode_preserves_all_weather_conditions(spark, tmp_path):
    conditions = [
        {"id": 500, "main": "Rain"},
        {"id": "741", "main": "Fog"},
        {"id": 771},
    ]
    body = json.dumps({"weather": conditions})
    append_input_file(
        tmp_path, inputs.RESPONSES, [make_response(1, 7, "2024-12-30", body=body)]
    )
    decoded = jobs.json_decode(spark, str(tmp_path))
    assert collect_sorted_tuples(
        decoded, "weather_count", "weather_id", "weather_main"
    ) == [(3, [500, None, 771], ["Rain", "Fog", None])]
