"""End-to-end warehouse pipeline that can be restarted after an interruption at any point.

All state is stored in the warehouse: the run log records which loads completed, and each layer
processes the upstream data that no completed load has claimed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.calendar import Calendar
from skymart.operators.latest import latest_per_key
from skymart.operators.skew import salted_join
from skymart.parallel import run_concurrently
from skymart.plans import bronze, daily, dimensions, hourly, retention, silver
from skymart.plans.forecast import drop_forecasts
from skymart.plans.rollback import roll_back
from skymart.readings import get_dated_readings, collect_date_keys
from skymart.scratch import materialize
from skymart.sources.city_list import select_cities_to_poll
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.compaction import compact
from skymart.warehouse.handovers import LOAD_CLAIMS, Backlog
from skymart.warehouse.layout import (
    BRONZE,
    DAILY_FACT,
    DIM,
    FACT,
    HOURLY_FACT,
    LOAD_LOG,
    RESPONSES,
    SILVER,
    UNDATED,
)
from skymart.warehouse.run_log import (
    COMPLETED,
    EXTRACTING,
    FAILED,
    ROLLED_BACK,
    close_entries,
    read_current_log,
    new_run_id,
)

# State keys for the star schema: whether its namespaces were reset and not yet reloaded, and how
# many calendar extensions have been backfilled into the fact tables.
_REBUILDING = "star.rebuilding"
_BACKFILLED = "star.backfilled"
_MAX_EXTRA_FILES = 15


def refresh(
    warehouse: Warehouse,
    cities: DataFrame,
    responses: DataFrame,
    *,
    incremental: bool = False,
) -> None:
    """Load responses through bronze and silver into the star schema.

    Previously loaded responses are skipped, so an interrupted run is safe to retry. The
    dimensions and facts are rebuilt from all of silver unless `incremental` is set.
    """
    recover(warehouse)
    ingest_pending(warehouse, cities, responses)
    flatten_pending(warehouse)
    _load_star(warehouse, incremental)


def resume(warehouse: Warehouse, *, incremental: bool = False) -> None:
    """Run only the interrupted or pending work from bronze onward."""
    recover(warehouse)
    if flatten_pending(warehouse) or not _is_star_current(warehouse):
        _load_star(warehouse, incremental)


def recover(warehouse: Warehouse) -> None:
    """Close the log entries left open by an interrupted run, and roll back its appends.

    Fact tables need no rollback because their loads are idempotent overwrites.
    """
    retention.resume_archive(warehouse)
    if warehouse.table(LOAD_LOG).is_empty():
        return
    status = F.col("status")
    is_append = F.col("table_name").isin(BRONZE.name, SILVER.name)
    incomplete = read_current_log(warehouse).filter(
        (status == EXTRACTING) | ((status == FAILED) & is_append)
    )
    tables = {
        row.table_name for row in incomplete.select("table_name").distinct().collect()
    }
    if not tables:
        return
    incomplete = materialize(incomplete, "broken-loads")
    for spec in (BRONZE, SILVER):
        if spec.name in tables:
            entries = incomplete.filter(F.col("table_name") == spec.name)
            roll_back(warehouse, spec, entries)
            close_entries(warehouse, entries, ROLLED_BACK)
    if tables - {BRONZE.name, SILVER.name}:
        close_entries(
            warehouse,
            incomplete.filter(~is_append),
            FAILED,
            "stopped before it completed",
        )


def ingest_pending(
    warehouse: Warehouse, cities: DataFrame, responses: DataFrame
) -> None:
    """Append new responses for the listed cities to bronze as a single load.

    A poll may arrive in several batches. Its responses are then deduplicated against only the
    bronze partitions that hold its earlier batches.
    """
    backlog = Backlog(warehouse, RESPONSES, responses)
    run_id = new_run_id()
    claimed = backlog.claimed_rows(run_id, backlog.claim(run_id))
    new_responses = bronze.deduplicate_responses(claimed)
    bronze_table = warehouse.table(BRONZE)
    if not bronze_table.is_empty():
        days = bronze_table.partitions_of(backlog.earlier_takers(run_id))
        new_responses = bronze.filter_new_responses(
            new_responses, bronze_table.read(days)
        )
    listed = salted_join(
        new_responses, select_cities_to_poll(cities), ["city_id"], counted=claimed
    )
    bronze.load_bronze(warehouse, listed, run_id)


def flatten_pending(warehouse: Warehouse) -> int:
    """Load pending bronze rows into silver and return the number of loads run.

    Runs one load per bronze load day, oldest first.
    """
    backlog = Backlog(warehouse, BRONZE)
    run_id = new_run_id()
    days = backlog.claim(run_id, per_partition=True)
    for day in days:
        silver.load_silver(
            warehouse, backlog.claimed_rows(run_id, [day]), f"{run_id}-{day}"
        )
    return len(days)


def rebuild_star(warehouse: Warehouse) -> None:
    """Recreate the dimension and fact namespaces, and load them from silver and its archive."""
    warehouse.notes.write(_REBUILDING, True)
    warehouse.reset_namespace(DIM)
    warehouse.reset_namespace(FACT)
    rows = retention.read_full_history(warehouse)
    run_id = new_run_id()
    dimensions.load_calendar_dimensions(warehouse)
    # The city dimension comes from the same rows as the facts, so it has all their cities.
    run_concurrently(
        warehouse.spark,
        lambda: hourly.load_hourly_fact(warehouse, rows, check_cities=False),
        lambda: daily.load_daily_fact(warehouse, rows, run_id, check_cities=False),
        lambda: dimensions.load_city_dimension(warehouse, rows),
        lambda: Backlog(warehouse, SILVER).claim(run_id),
    )
    warehouse.notes.write(_BACKFILLED, len(warehouse.calendars) - 1)
    warehouse.notes.write(_REBUILDING, False)


def update_star(warehouse: Warehouse) -> None:
    """Incrementally update the star schema, rewriting only the affected days.

    Processes pending silver loads and backfills readings for days added to the calendar.
    Forecasts for the affected cities are dropped because they are now stale.
    """
    backlog = Backlog(warehouse, SILVER)
    run_id = new_run_id()
    new_rows = backlog.claimed_rows(run_id, backlog.claim(run_id))
    if (
        backfilled_calendar := _get_backfilled_calendar(warehouse)
    ) != warehouse.calendar:
        backfill_rows = retention.read_full_history(warehouse, [UNDATED]).filter(
            ~backfilled_calendar.covers(F.col("dt"))
        )
        new_rows = new_rows.unionByName(backfill_rows)
    readings = get_dated_readings(new_rows, warehouse.calendar)
    days, *_ = run_concurrently(
        warehouse.spark,
        lambda: collect_date_keys(readings),
        lambda: dimensions.merge_city_dimension(warehouse, new_rows),
        lambda: dimensions.load_calendar_dimensions(warehouse),
        lambda: drop_forecasts(warehouse.table(HOURLY_FACT), readings),
    )
    hourly.merge_hourly_fact(warehouse, new_rows)
    # Rows stored under a shorter calendar may belong to these days too. This load holds the claim,
    # so it must be the last to complete.
    day_rows = retention.read_full_history(warehouse, [*days, UNDATED])
    daily.refresh_daily_partitions(warehouse, day_rows, days, run_id)
    warehouse.notes.write(_BACKFILLED, len(warehouse.calendars) - 1)


def extend_calendar(warehouse: Warehouse, calendar: Calendar) -> None:
    """Extend the warehouse calendar and backfill the new days from stored readings."""
    warehouse.widen_calendar(calendar)
    resume(warehouse, incremental=True)


def archive_before(warehouse: Warehouse, cutoff: datetime) -> None:
    """Bring the star schema up to date, then archive silver readings observed before `cutoff`."""
    resume(warehouse, incremental=True)
    retention.archive_before(warehouse, cutoff)


def compact_small_files(warehouse: Warehouse) -> None:
    """Compact small files in the tables that every run appends to, without changing their rows."""
    for spec in (RESPONSES, BRONZE, SILVER, LOAD_LOG, LOAD_CLAIMS):
        compact(warehouse.table(spec), spare_files=_MAX_EXTRA_FILES)


def _load_star(warehouse: Warehouse, incremental: bool) -> None:
    if incremental and _is_star_complete(warehouse):
        update_star(warehouse)
    else:
        rebuild_star(warehouse)


def _is_star_complete(warehouse: Warehouse) -> bool:
    """Return whether the star schema has been built and its last rebuild completed."""
    return warehouse.notes.read(_REBUILDING) is False


def _get_backfilled_calendar(warehouse: Warehouse) -> Calendar:
    return warehouse.calendars[warehouse.notes.read(_BACKFILLED) or 0]


def _is_star_current(warehouse: Warehouse) -> bool:
    """Return whether the latest load of each fact table completed and no work is pending."""
    if (
        not _is_star_complete(warehouse)
        or _get_backfilled_calendar(warehouse) != warehouse.calendar
    ):
        return False
    facts = [HOURLY_FACT.name, DAILY_FACT.name]
    entries = read_current_log(warehouse).filter(F.col("table_name").isin(facts))
    last_loads = latest_per_key(
        entries, ["table_name"], ["process_start_time"], ["status"]
    )
    completed = last_loads.filter(F.col("status") == COMPLETED).count()
    return completed == len(facts) and Backlog(warehouse, SILVER).pending().isEmpty()
