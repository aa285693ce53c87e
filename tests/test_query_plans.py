"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from inspect import signature

import pytest

from skymart.registry import get_all_jobs

JOBS = get_all_jobs()
REPORTING_JOBS = [
    name for name, job in JOBS.items() if "warehouse" not in signature(job).parameters
]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_job(name: str) -> str:
        JOBS[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", REPORTING_JOBS)
def test_jobs_avoid_cartesian_joins_and_row_wise_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_daily_report_prunes_columns_and_pushes_down_date_filter(plan_of):
    plan = plan_of("city_daily_report")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(dt,\d+\), LessThan\(dt,\d+\)", plan
    )
    assert not re.search(r"ReadSchema: .*(wind_gust|load_run_id|date_text)", plan)


def test_flatten_payload_prunes_unused_nested_fields(plan_of):
    assert not re.search(
        r"ReadSchema: .*(feels_like|weather|sunrise)", plan_of("flatten_payload")
    )


def test_only_bounded_dimensions_are_broadcast_when_auto_broadcast_is_disabled(
    plan_of, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_keys = re.findall(
        r"BroadcastHashJoin\nLeft keys \[1\]: \[(\w+)", plan_of("city_hourly_report")
    )
    assert sorted(join_keys) == ["date_key_id", "time_id"]


def test_ranking_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("warmest_cities_daily"))
