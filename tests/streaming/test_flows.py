"""Tests for the incremental output of streaming queries."""

from skymart.sources import inputs
from skymart.streaming import alerts, facts, ingest, jobs
from tests.rows import (
    at,
    files_of,
    append_input_file,
    make_reading,
    make_response,
    collect_sorted_tuples,
    unreadable,
    values,
)


def test_day_is_published_only_when_load_time_reaches_cutoff(
    spark, warehouse, tmp_path
):
    def append_and_run(*rows: dict) -> list[tuple]:
        append_input_file(tmp_path, inputs.SILVER, rows)
        closed_days_df = jobs.stream_closed_days(spark, str(tmp_path), warehouse)
        return collect_sorted_tuples(closed_days_df, "date_key_id", "readings")

    future_reading = make_reading(
        2, 7, "2024-12-30 10:00", "2024-12-02 05:59:59.999999"
    )
    assert append_and_run(make_reading(1, 7, "2024-12-01 10:00"), future_reading) == []
    on_time_reading = make_reading(
        3, 7, "2024-12-01 11:00", "2024-12-02 05:59:59.999999"
    )
    late_reading = make_reading(4, 7, "2024-12-01 12:00", "2024-12-02 06:00")
    assert append_and_run(on_time_reading, late_reading) == [("20241201", 2)]


def test_readings_are_buffered_until_load_completes(spark, warehouse, tmp_path):
    def append_and_run(rows: list[dict], log_entries: list[dict]) -> list[int]:
        append_input_file(tmp_path, inputs.SILVER, rows)
        append_input_file(tmp_path, inputs.LOAD_LOG, log_entries)
        return values(
            jobs.stream_committed_readings(spark, str(tmp_path), warehouse), "obs_id"
        )

    before_commit, uncommitted, after_commit = (
        make_reading(obs_id, 7, "2024-12-01", load_run_id=load_id)
        for obs_id, load_id in enumerate("aba")
    )
    assert (
        append_and_run(
            [before_commit, uncommitted], [{"id": "b", "status": "EXTRACTING"}]
        )
        == []
    )
    assert append_and_run([], [{"id": "a", "status": "COMPLETED"}]) == [0]
    assert append_and_run([after_commit], []) == [0, 2]
    assert values(warehouse.read(ingest.BUFFERED_READINGS), "obs_id") == [1]


def test_late_failure_merges_two_incidents_across_midnight(spark, warehouse, tmp_path):
    def append_and_run(*rows: dict) -> list[tuple]:
        append_input_file(tmp_path, inputs.RESPONSES, rows)
        result_df = jobs.stream_failure_sessions(spark, str(tmp_path), warehouse)
        return collect_sorted_tuples(result_df, "started_at", "failures")

    first = "2024-12-30 22:30"
    middle = "2024-12-31 00:00"
    last = "2024-12-31 01:30"
    initial_incidents = append_and_run(
        make_response(1, 7, first, 500), make_response(2, 7, last, None)
    )
    assert initial_incidents == [(at(first), 1), (at(last), 1)]
    assert append_and_run(make_response(3, 7, middle, 429)) == [(at(first), 3)]


def test_out_of_order_backlog_is_processed_in_multiple_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "BYTES_PER_BATCH", 1)
    for obs_id, event_time in enumerate(
        ["2024-12-01 10:00", "2024-12-05 10:00", "2024-12-01 11:00"]
    ):
        append_input_file(
            tmp_path,
            inputs.SILVER,
            [make_reading(obs_id, 7, event_time, temp=270.0 + obs_id)],
        )
    closed_days_df = jobs.stream_closed_days(spark, str(tmp_path), warehouse)
    assert collect_sorted_tuples(closed_days_df) == [(7, "20241201", 2, 271.0, 272.0)]
    assert (
        len(list((tmp_path / "warehouse/checkpoints/day_totals/commits").glob("[0-9]")))
        == 3
    )
    assert values(warehouse.read(facts.OPEN_DAYS), "date_key_id") == ["20241205"]


def test_buffered_readings_are_not_scanned_until_load_commits(
    spark, warehouse, tmp_path
):
    def append_and_run(obs_id: int) -> None:
        append_input_file(
            tmp_path,
            inputs.SILVER,
            [make_reading(obs_id, 7, "2024-12-01", load_run_id="dead")],
        )
        append_input_file(
            tmp_path, inputs.LOAD_LOG, [{"id": "other", "status": "COMPLETED"}]
        )
        jobs.stream_committed_readings(spark, str(tmp_path), warehouse)

    for obs_id in (1, 2):
        append_and_run(obs_id)
    with unreadable(files_of(warehouse.read(ingest.BUFFERED_READINGS))):
        append_and_run(3)
    assert values(warehouse.read(ingest.BUFFERED_READINGS), "obs_id") == [1, 2, 3]


def test_forecast_refresh_skips_unaffected_buckets(spark, warehouse, tmp_path):
    append_input_file(
        tmp_path,
        inputs.SILVER,
        [make_reading(n, n, "2024-12-01 10:00", temp=270) for n in (7, 8)],
    )
    jobs.stream_forecast(spark, str(tmp_path), warehouse)
    append_input_file(
        tmp_path, inputs.SILVER, [make_reading(9, 7, "2024-12-01 11:00", temp=280)]
    )
    tables = (facts.ANCHOR_DAYS, facts.CITY_FORECASTS)
    other_city_dfs = (warehouse.read(spec).filter("city_id = 8") for spec in tables)
    with unreadable(set.union(*map(files_of, other_city_dfs))):
        result_df = jobs.stream_forecast(spark, str(tmp_path), warehouse)
    assert set(collect_sorted_tuples(result_df, "city_id", "temp")) == {
        (7, 275),
        (8, 270),
    }


def test_gale_alert_update_skips_unaffected_days_and_periods(
    spark, warehouse, tmp_path
):
    gusts = [(1, "2024-12-01 10:00"), (2, "2024-12-09 10:00")]
    append_input_file(tmp_path, inputs.CITIES, [{"id": "7"}])
    append_input_file(
        tmp_path,
        inputs.SILVER,
        [make_reading(n, 7, event_time, wind_gust=20) for n, event_time in gusts],
    )
    jobs.stream_gale_alerts(spark, str(tmp_path), warehouse)
    old_partition_files = files_of(
        warehouse.table(alerts.WIND_READINGS).read(["20241201"])
    )
    with unreadable(old_partition_files | files_of(warehouse.read(alerts.GALE_ALERTS))):
        append_input_file(
            tmp_path,
            inputs.SILVER,
            [make_reading(3, 7, "2024-12-09 13:00", wind_gust=1)],
        )
        jobs.stream_gale_alerts(spark, str(tmp_path), warehouse)
    append_input_file(
        tmp_path, inputs.SILVER, [make_reading(4, 7, "2024-12-09 12:00", wind_gust=1)]
    )
    result_df = jobs.stream_gale_alerts(spark, str(tmp_path), warehouse)
    assert [
        count
        for _, count in collect_sorted_tuples(result_df, "period_start", "readings")
    ] == [1, 1, 1, 1, 1, 2]


def test_new_failure_is_processed_without_scanning_old_incidents(
    spark, warehouse, tmp_path
):
    request_times = ["2024-12-01 10:00", "2024-12-29 23:30", "2024-12-30 00:30"]
    append_input_file(
        tmp_path,
        inputs.RESPONSES,
        [make_response(n, 7, ts, 500) for n, ts in enumerate(request_times)],
    )
    jobs.stream_failure_sessions(spark, str(tmp_path), warehouse)
    append_input_file(
        tmp_path, inputs.RESPONSES, [make_response(9, 7, "2024-12-30 02:00", 500)]
    )
    old_partition_dfs = (
        warehouse.table(spec).read(["20241201"])
        for spec in (alerts.FAILURES, alerts.INCIDENTS)
    )
    with unreadable(set.union(*map(files_of, old_partition_dfs))):
        result_df = jobs.stream_failure_sessions(spark, str(tmp_path), warehouse)
    assert collect_sorted_tuples(result_df, "started_at", "failures") == [
        (at(request_times[0]), 1),
        (at(request_times[1]), 3),
    ]
