"""Test that streaming matches batch results across three input chunks and a crash recovery."""

from collections.abc import Callable
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from skymart.definitions import sql_definition
from skymart.registry import get_package_jobs
from skymart.sources import inputs
from skymart.streaming import alerts, facts, ingest
from skymart.streaming.flow import MicroBatchQuery
from skymart.warehouse.catalog import Warehouse
from tests.ahead import run_cases_in_background
from tests.awkward import generate_edge_case_tables
from tests.compare import run_query_with_views, assert_same_rows, run_sql
from tests.rows import append_input_file, collect_sorted_tuples, values

JOBS = get_package_jobs("streaming")
# Streaming query builder and input tables for each job.
FLOWS: dict[str, tuple[Callable[..., MicroBatchQuery], list[inputs.InputTable]]] = {
    "stream_response_ingest": (ingest.response_ingest, [inputs.RESPONSES]),
    "stream_distinct_readings": (ingest.distinct_readings, [inputs.SILVER]),
    "stream_committed_readings": (
        ingest.committed_readings,
        [inputs.SILVER, inputs.LOAD_LOG],
    ),
    "stream_fact_hourly": (facts.hourly, [inputs.SILVER]),
    "stream_fact_daily": (facts.daily, [inputs.SILVER]),
    "stream_closed_days": (facts.closed_days, [inputs.SILVER]),
    "stream_forecast": (facts.forecast, [inputs.SILVER]),
    "stream_gale_alerts": (alerts.gale_alerts, [inputs.SILVER, inputs.CITIES]),
    "stream_failure_sessions": (alerts.failure_incidents, [inputs.RESPONSES]),
}


def crash_after_writing(warehouse: Warehouse, job_name: str, data_dir: str) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    build_query, tables = FLOWS[job_name]
    readers = [
        table.read if table is inputs.CITIES else table.stream for table in tables
    ]
    query = build_query(
        warehouse, *[read(warehouse.spark, data_dir) for read in readers]
    )

    def write_and_crash(batch_df, batch_id):
        query.write(batch_df, batch_id)
        raise OSError("crashed on purpose")

    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        replace(query, write=write_and_crash).catch_up()


@pytest.fixture(scope="module")
def streamed(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables()
    root = tmp_path_factory.mktemp("deliveries")
    sorted_silver_rows = sorted(
        tables[inputs.SILVER], key=lambda row: row["created_on"]
    )

    def run_job(name: str):
        warehouse = Warehouse(spark)
        data_dir = str(root / name)
        rows_by_table = tables | (
            {inputs.SILVER: sorted_silver_rows} if name == "stream_closed_days" else {}
        )

        def append_chunk(chunk_index: int) -> None:
            for table, rows in rows_by_table.items():
                chunk = rows[
                    len(rows) * chunk_index // 3 : len(rows) * (chunk_index + 1) // 3
                ]
                append_input_file(
                    data_dir, table, rows if table is inputs.CITIES else chunk
                )

        append_chunk(0)
        JOBS[name](spark, data_dir, warehouse)
        append_chunk(1)
        crash_after_writing(warehouse, name, data_dir)
        append_chunk(2)
        reopened_warehouse = Warehouse(
            spark, warehouse.location, name=f"reopened_{name}"
        )
        return (
            JOBS[name](spark, data_dir, reopened_warehouse),
            reopened_warehouse,
            data_dir,
        )

    yield from run_cases_in_background(request, run_job)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql_definition(job)]
)
def test_result_is_independent_of_batch_boundaries_and_replays(streamed, name):
    result_df, _, data_dir = streamed(name=name)
    assert_same_rows(result_df, run_sql(sql_definition(JOBS[name]), data_dir))


@pytest.mark.parametrize("name", ["stream_distinct_readings"])
def test_deduplication_keeps_one_source_reading_per_city_and_timestamp(streamed, name):
    result_df, _, data_dir = streamed(name=name)
    readings = run_query_with_views(
        "SELECT city_id, dt, obs_id, coalesce(temp, -1) FROM readings", data_dir
    )
    candidates = set(readings.itertuples(index=False, name=None))
    assert collect_sorted_tuples(result_df, "city_id", "dt") == sorted(
        {row[:2] for row in candidates}
    )
    assert set(collect_sorted_tuples(result_df.fillna(-1))) <= candidates


@pytest.mark.parametrize("name", ["stream_closed_days"])
def test_readings_that_miss_daily_cutoff_are_routed_to_late_table(streamed, name):
    _, warehouse, data_dir = streamed(name=name)
    late_readings = run_query_with_views(
        "FROM readings WHERE epoch(created_on) >= epoch(day) + 30 * 3600", data_dir
    )
    assert (
        values(warehouse.read(facts.LATE_READINGS), "obs_id")
        == sorted(late_readings.obs_id)
        != []
    )
