"""The warehouse catalog and its configuration: location, author, clock and calendar."""

import hashlib
import re
import threading
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skymart import scratch
from skymart.functions.calendar import DEFAULT_CALENDAR, Calendar
from skymart.warehouse.files import list_files
from skymart.warehouse.layout import FACT
from skymart.warehouse.notes import JsonStateStore
from skymart.warehouse.tables import ORIGIN, Storage, Table, TableSpec, to_sql_literal

DEFAULT_AUTHOR = "skymart"
TABLE_FORMATS = ("parquet", "orc")

_NOTES, _SETTINGS = "notes", "settings"
_EMPTY_DIGEST = "0"


def utc_now() -> datetime:
    return datetime.now(UTC)


def read_stored_calendars(spark: SparkSession, location: str) -> list[Calendar]:
    """Return the calendar history of the warehouse at `location`, oldest first; empty if new."""
    settings = JsonStateStore(spark, f"{location}/{_NOTES}").read(_SETTINGS) or {
        "calendars": []
    }
    return [
        Calendar(*map(date.fromisoformat, date_range))
        for date_range in settings["calendars"]
    ]


class Warehouse:
    """Tables under one `location`, registered in the catalog as `<name>_<layer>.<table>`.

    All state is stored in files, so a new session that opens the same location resumes where the
    last one stopped, with or without a persistent metastore. Without a location, the warehouse is
    created in the cluster's shared scratch directory and lasts for the application's lifetime.

    A new warehouse persists its `calendar` and `table_format`, by default 2023 to 2024 in Parquet.
    Later sessions may omit these arguments, but cannot pass different values.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        *,
        name: str | None = None,
        author: str = DEFAULT_AUTHOR,
        clock: Callable[[], datetime] = utc_now,
        calendar: Calendar | None = None,
        table_format: str | None = None,
    ):
        if name is not None and not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a warehouse name is a lower-case identifier, not {name!r}"
            )
        if table_format not in (None, *TABLE_FORMATS):
            raise ValueError(
                f"a table format is one of {TABLE_FORMATS}, not {table_format!r}"
            )
        self.spark = spark
        self.location = scratch.qualify_path(
            spark, location or scratch.create_scratch_dir(spark, "warehouse")
        )
        self.name = (
            name or f"skymart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.author = author
        self.clock = clock
        self.notes = JsonStateStore(spark, self.path(_NOTES))
        self._tables: dict[tuple[str, str], Table] = {}
        self._creating = threading.Lock()

        self.calendars = read_stored_calendars(spark, self.location)
        if self.calendars:
            self.table_format = self.notes.read(_SETTINGS)["table_format"]
        elif calendar is None and scratch.has_files(spark, self.path(FACT)):
            raise ValueError(
                "the warehouse has facts but no stored calendar; name their calendar"
            )
        else:
            self.table_format = table_format or TABLE_FORMATS[0]
            self._store_settings([calendar or DEFAULT_CALENDAR])
        if calendar not in (None, self.calendar):
            raise ValueError(
                f"the stored calendar is {self.calendar}; it can only be extended"
            )
        if table_format not in (None, self.table_format):
            raise ValueError(f"the warehouse has the table format {self.table_format}")

    @property
    def calendar(self) -> Calendar:
        """The date range covered by the fact tables: the latest entry in `calendars`."""
        return self.calendars[-1]

    def widen_calendar(self, calendar: Calendar) -> None:
        """Persist a calendar that fully contains the current one. Table data is not modified."""
        current = self.calendar
        if (
            calendar.first_day > current.first_day
            or calendar.last_day < current.last_day
        ):
            raise ValueError(f"the calendar {calendar} lacks days of {self.calendar}")
        if calendar != self.calendar:
            self._store_settings([*self.calendars, calendar])
            for table in self._tables.values():
                table.calendar = calendar

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse location."""
        return "/".join([self.location, *parts])

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`, creating it on first use."""
        key = (spec.layer, spec.name)
        with self._creating:
            if key not in self._tables or self._tables[key].is_torn:
                name = f"{self.create_namespace(spec.layer)}.{spec.name}"
                table_path = self.path(spec.layer, f"{spec.name}.{self.table_format}")
                storage = Storage(
                    table_path, self.table_format, self.path("staging"), self.notes
                )
                table = Table(self.spark, name, spec, self.calendar, storage)
                table.open(generation=self.notes.read(_resets_key(spec.layer)))
                self._tables[key] = table
            return self._tables[key]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table defined by `spec`."""
        return self.table(spec).read()

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read the same columns back from storage."""
        self.table(spec).replace(df)
        return self.read(spec).select(*df.columns)

    def adopt(self, spec: TableSpec, df: DataFrame) -> Table:
        """Bootstrap a table from a copy of `df`, including its lineage columns.

        Repeating the call with the same rows is a no-op; different rows raise a ValueError. The
        rows are assumed to come from files in load order and are copied without a shuffle.
        """
        table = self.table(spec)
        origin = table.note(ORIGIN) or {}
        if table.is_empty() and origin.get("digest", _EMPTY_DIGEST) == _EMPTY_DIGEST:
            observation = Observation()
            table.append(df.observe(observation, _digest_column(df)), clustered=True)
            table.set_note(
                ORIGIN, {"digest": observation.get.get("digest", _EMPTY_DIGEST)}
            )
            return table

        # Skip the digest comparison, which needs a full scan, if the source files are unchanged.
        signature = _file_signature(df)
        if signature is None or signature != origin.get("files"):
            digest = origin.get("digest") or _compute_digest(
                table.read().select(*df.columns)
            )
            if digest != _compute_digest(df):
                raise ValueError(
                    f"{table.name} began with other rows; add new rows by a load"
                )
            table.set_note(ORIGIN, {"digest": digest, "files": signature})
        return table

    def derive(
        self, spec: TableSpec, df: DataFrame, load_fn: Callable[[], object]
    ) -> None:
        """Call `load_fn` to build a table from `df`, unless it was built from the same files."""
        table = self.table(spec)
        signature = _file_signature(df)
        if signature is None or table.note(ORIGIN) != {"files": signature}:
            load_fn()
            table.set_note(ORIGIN, {"files": signature})

    def reset_namespace(self, layer: str) -> None:
        """Drop a layer's namespace and its tables, then recreate the namespace.

        Each table is truncated the next time any session uses it.
        Raises a RuntimeError if the namespace contains managed tables.
        """
        if scratch.has_files(self.spark, self.path("namespaces", layer)):
            raise RuntimeError(
                f"the {layer} namespace holds managed tables, which would be lost"
            )
        namespace = self.create_namespace(layer)
        self.notes.write(
            _resets_key(layer), (self.notes.read(_resets_key(layer)) or 0) + 1
        )
        self.spark.sql(f"DROP SCHEMA {namespace} CASCADE")
        self._tables = {
            key: table for key, table in self._tables.items() if key[0] != layer
        }
        self.create_namespace(layer)

    def create_namespace(self, layer: str) -> str:
        """Create a layer's namespace if it is missing; raise if this warehouse doesn't own it."""
        namespace = f"{self.name}_{layer}"
        owner_comment = f"Part of the warehouse at {self.location}"
        if not self.spark.catalog.databaseExists(namespace):
            location_sql = to_sql_literal(self.path("namespaces", layer))
            self.spark.sql(
                f"CREATE SCHEMA {namespace} COMMENT {to_sql_literal(owner_comment)} LOCATION {location_sql}"
            )
        elif self.spark.catalog.getDatabase(namespace).description != owner_comment:
            raise ValueError(
                f"{namespace} is in use for something else; choose another name"
            )
        return namespace

    def _store_settings(self, calendars: list[Calendar]) -> None:
        date_ranges = [
            [str(calendar.first_day), str(calendar.last_day)] for calendar in calendars
        ]
        self.notes.write(
            _SETTINGS, {"table_format": self.table_format, "calendars": date_ranges}
        )
        self.calendars = calendars


def _resets_key(layer: str) -> str:
    return f"{layer}.resets"


def _digest_column(df: DataFrame) -> Column:
    """Build an aggregate for an order-independent checksum of all rows, including duplicates."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))
    return F.concat_ws(" ", F.count("*"), hash_sum).alias("digest")


def _compute_digest(df: DataFrame) -> str:
    return df.select(_digest_column(df)).first().digest


def _file_signature(df: DataFrame) -> str | None:
    """Return a fingerprint of the source files and row count of `df`, or None without files."""
    files = list_files(df)
    return None if files is None else f"{df.count()} {_compute_digest(files)}"
