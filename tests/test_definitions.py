"""Test that every job with a SQL definition matches that query's output on all datasets."""

import pytest

from skymart.definitions import sql_definition
from skymart.registry import get_all_jobs
from tests.ahead import run_cases_in_background
from tests.compare import assert_same_rows, run_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"given": data_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_job(name: str, tables: str):
        return JOBS[name](spark, folders[tables]).toArrow()

    yield from run_cases_in_background(request, run_job)


@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(results, folders, name, tables):
    expected = run_sql(sql_definition(JOBS[name]), folders[tables])
    assert expected.num_rows or tables == "empty"
    assert_same_rows(results(name=name, tables=tables), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results(name=name, tables=tables).num_rows == 0
