from datetime import timedelta

import pytest

from skymart import cli
from skymart.registry import get_all_jobs
from skymart.sources import inputs
from skymart.sources.endpoint import Response
from skymart.warehouse.catalog import Warehouse, utc_now
from skymart.warehouse.layout import HOURLY_FACT
from tests.rows import append_input_file, make_response, collect_sorted_tuples, values


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [fields[0] for fields in lines if len(fields) == 2] == list(get_all_jobs())


def test_run_uses_requested_date_range(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "report")
    date_args = ["--first-day", "2024-12-24", "--last-day", "2024-12-25"]
    cli.main(
        [
            "run",
            "city_daily_report",
            "--data",
            data_dir,
            "--output",
            output_path,
            *date_args,
        ]
    )
    assert set(values(spark.read.parquet(output_path), "day_of_week")) == {
        "Tuesday",
        "Wednesday",
    }


def test_poll_populates_warehouse_for_forecasting_and_reconciliation(
    spark, tmp_path, monkeypatch
):
    now = utc_now()
    location = str(tmp_path / "warehouse")
    body = make_response(1, 7, f"{now:%Y-%m-%d %H:%M}")["body"]
    # Use a stub endpoint and a dummy API key.
    monkeypatch.setattr(
        cli, "HttpEndpoint", lambda url: lambda request: Response(200, body)
    )
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up")
    append_input_file(tmp_path, inputs.CITIES, [{"id": "7"}])
    warehouse_args = ["--warehouse", location, "--first-day", f"{now:%Y-%m-%d}"]
    warehouse_args += ["--last-day", f"{now + timedelta(days=1):%Y-%m-%d}"]

    cli.main(
        [
            "poll",
            "--data",
            str(tmp_path),
            "--url",
            "https://weather.invalid",
            *warehouse_args,
        ]
    )
    cli.main(
        [
            "extend",
            *warehouse_args[:2],
            "--last-day",
            f"{now + timedelta(days=9):%Y-%m-%d}",
        ]
    )
    cli.main(["forecast", "--hours", "2", *warehouse_args[:2]])
    cli.main(["archive", "--before", "2020-01-01", *warehouse_args[:2]])
    cli.main(["compact", *warehouse_args[:2]])
    warehouse = Warehouse(spark, location)
    assert warehouse.calendar.days == 10
    hourly_rows = collect_sorted_tuples(
        warehouse.read(HOURLY_FACT), "temp", "is_forecast"
    )
    assert hourly_rows == [(280, False), (280, True), (280, True)]

    output_path = str(tmp_path / "check")
    cli.main(
        [
            "run",
            "load_reconciliation",
            "--data",
            warehouse.path("core"),
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "table_name", "stored_rows", "verdict"
    ) == [
        ("weather_bronze", 1, "completed"),
        ("weather_silver", 1, "completed"),
    ]


@pytest.mark.parametrize(
    ("key", "complaint"), [("", cli.API_KEY_ENV_VAR), ("made-up", "calendar")]
)
def test_poll_exits_when_api_key_is_missing_or_date_is_outside_calendar(
    spark, monkeypatch, key, complaint
):
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, key)
    with pytest.raises(SystemExit, match=complaint):
        cli.main(
            [
                "poll",
                "--data",
                "/in",
                "--warehouse",
                "/out",
                "--url",
                "https://w.invalid",
            ]
        )
