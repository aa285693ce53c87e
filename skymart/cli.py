"""Run the weather warehouse and its jobs from the command line."""

import argparse
import inspect
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from skymart import registry
from skymart.functions.calendar import DEFAULT_CALENDAR, Calendar
from skymart.plans import pipeline
from skymart.plans.forecast import HORIZON_HOURS, refresh_forecasts
from skymart.session import build_session
from skymart.sources import inputs
from skymart.sources.endpoint import HttpEndpoint, PollPolicy
from skymart.sources.polling import API_KEY_ENV_VAR, poll_cities
from skymart.warehouse.catalog import (
    DEFAULT_AUTHOR,
    TABLE_FORMATS,
    Warehouse,
    read_stored_calendars,
    utc_now,
)
from skymart.warehouse.layout import HOURLY_FACT, RESPONSES


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    """Show every job with what it does."""
    for package in registry.PACKAGES:
        print(package)
        for name, job in registry.get_package_jobs(package).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    spark = _session(options)
    job = registry.get_all_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    arguments = {}
    if "calendar" in parameters:
        arguments["calendar"] = _requested_calendar(options)
    if "warehouse" in parameters:
        arguments["warehouse"] = _create_warehouse(options)
    result = job(spark, options.data, **arguments)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _poll(options: argparse.Namespace) -> None:
    """Poll the city list, and take all answers not loaded yet through to the facts."""
    api_key = os.environ.get(API_KEY_ENV_VAR)
    if not api_key:
        raise SystemExit(f"set {API_KEY_ENV_VAR} to the weather service's API key")
    calendar = _requested_calendar(options)
    if not calendar.first_day <= utc_now().date() <= calendar.last_day:
        raise SystemExit(f"today is outside the calendar {calendar}: name or extend it")
    policy = PollPolicy(
        requests_per_second=options.requests_per_second, lanes=options.lanes
    )
    warehouse = _create_warehouse(options)
    endpoint = HttpEndpoint(options.url)
    cities = inputs.CITIES.read(warehouse.spark, options.data)
    poll_cities(warehouse, cities, endpoint, api_key, policy, options.limit)
    pipeline.refresh(
        warehouse, cities, warehouse.read(RESPONSES), incremental=options.incremental
    )


def _resume(options: argparse.Namespace) -> None:
    """Finish a run that was stopped."""
    pipeline.resume(_create_warehouse(options), incremental=options.incremental)


def _forecast(options: argparse.Namespace) -> None:
    """Renew the forecast rows of the hourly fact."""
    refresh_forecasts(_create_warehouse(options).table(HOURLY_FACT), options.hours)


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files that frequent loads leave."""
    pipeline.compact_small_files(_create_warehouse(options))


def _extend(options: argparse.Namespace) -> None:
    """Lengthen the calendar, and fill its new days from the stored readings."""
    warehouse = Warehouse(_session(options), options.warehouse, author=options.author)
    pipeline.extend_calendar(warehouse, _resolve_calendar(options, warehouse.calendar))


def _archive(options: argparse.Namespace) -> None:
    """Move old readings from silver to its archive. The facts keep them."""
    pipeline.archive_before(
        _create_warehouse(options), datetime.combine(options.before, time.min, UTC)
    )


def _session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _resolve_calendar(options: argparse.Namespace, usual: Calendar) -> Calendar:
    return Calendar(
        options.first_day or usual.first_day, options.last_day or usual.last_day
    )


def _requested_calendar(options: argparse.Namespace) -> Calendar:
    """The days asked for; where none are named, those of the warehouse or else the default."""
    stored = options.warehouse and read_stored_calendars(
        _session(options), options.warehouse
    )
    return _resolve_calendar(options, stored[-1] if stored else DEFAULT_CALENDAR)


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _session(options),
        options.warehouse,
        author=options.author,
        calendar=_requested_calendar(options),
        table_format=options.format,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skymart", description=__doc__)
    commands = parser.add_subparsers(required=True)
    day = date.fromisoformat

    def command(action) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(command=action)
        return added

    command(_list)
    run, poll, resume, forecast, archive = map(
        command, (_run, _poll, _resume, _forecast, _archive)
    )
    for each in (
        run,
        poll,
        resume,
        forecast,
        archive,
        command(_compact),
        command(_extend),
    ):
        each.add_argument(
            "--warehouse", required=each is not run, help="the warehouse's folder"
        )
        each.add_argument(
            "--author", default=DEFAULT_AUTHOR, help="the name stamped on loads"
        )
        each.add_argument(
            "--first-day", type=day, help="by default, the warehouse's own"
        )
        each.add_argument(
            "--last-day", type=day, help="by default, the warehouse's own"
        )
        each.add_argument(
            "--format", choices=TABLE_FORMATS, help="of a new warehouse's tables"
        )
        each.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
    for each in (run, poll):
        each.add_argument(
            "--data", required=True, help="a folder, or catalog:<namespace>"
        )
    for each in (poll, resume):
        each.add_argument(
            "--incremental", action="store_true", help="rewrite only touched days"
        )
    run.add_argument(
        "job", choices=registry.get_all_jobs(), metavar="job", help="a name from `list`"
    )
    run.add_argument(
        "--output", help="a new folder for the result, or else a few rows are shown"
    )
    poll.add_argument(
        "--url", required=True, help="the service's current-weather address"
    )
    poll.add_argument(
        "--requests-per-second", type=float, help="the whole cluster's quota"
    )
    poll.add_argument("--lanes", type=int, help="the most requests in flight at once")
    poll.add_argument(
        "--limit", type=int, help="poll only this many cities, as a trial"
    )
    forecast.add_argument("--hours", type=int, default=HORIZON_HOURS)
    archive.add_argument(
        "--before", type=day, required=True, help="the first day that stays"
    )
    return parser
