"""Catalog tables with by-name column resolution and partition-level overwrites."""

import json
import secrets
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from skymart.functions.calendar import Calendar
from skymart.operators.dealing import repartition_by_id
from skymart.schemas import STRING, struct_of
from skymart.scratch import folder_until_done, has_files, session_setting
from skymart.warehouse.notes import JsonStateStore

FILE_NUMBER = "_file_number"
# Table state keys: its initial source, a pending rewrite, and its namespace's reset generation.
ORIGIN = "origin"
_REWRITE = "rewrite"
_GENERATION = "generation"
# Maximum input size per task for a write without a shuffle.
_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class Partitioning:
    """The string column by which a table is partitioned.

    `derive` computes the column when the input lacks it. `regroup` indicates that a task usually
    holds rows from many partitions; they are then shuffled before a write to avoid small files.
    """

    column: str
    derive: Callable[[Calendar], Column] | None = None
    regroup: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `time` is the SQL expression whose range each load reports."""

    layer: str
    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    time: str = "CAST(NULL AS TIMESTAMP)"


@dataclass(frozen=True)
class Storage:
    """A table's location, file format, staging directory for rewrites, and state store."""

    location: str
    table_format: str
    staging: str
    notes: JsonStateStore


@dataclass(frozen=True)
class WriteMetrics:
    """Metrics observed during a write. Times are in microseconds since the Unix epoch."""

    rows: int = 0
    first_time: int | None = None
    last_time: int | None = None
    partitions: Sequence[str] = ()


class Table:
    """An external table written by a single application, one write at a time.

    Writes use dynamic partition overwrite: Spark stages the new files and swaps them in once the
    job has succeeded. A partitioned table can therefore be replaced by a query that reads it, and
    a job that fails or loses executors leaves the old rows in place. The swap itself is not
    atomic, so use `rewrite` for rows that cannot be recomputed.

    Input is `clustered` if each task already holds only a few partitions, as when it is read
    unshuffled from this table or from files in load order. It is written without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        calendar: Calendar,
        storage: Storage,
    ):
        self.spark = spark
        self.name = name
        self.spec = spec
        self.calendar = calendar
        self.storage = storage
        self.is_torn = (
            False  # True if a rewrite failed mid-swap and needs recovery by `open`.
        )
        self._shape: DataFrame | None = None
        self._writing = threading.Lock()

    def open(self, generation: int | None = None) -> None:
        """Create the table if it does not exist, registering any files already at its location.

        Data from another `generation` of its namespace is truncated. An interrupted rewrite is
        completed.
        """
        catalog = self.spark.catalog
        files_exist = has_files(self.spark, self.storage.location)
        if self.note(_GENERATION) != generation:
            if files_exist:
                self._overwrite_with_nothing()
            self.set_note(ORIGIN, None)
            self.set_note(_REWRITE, None)
            self.set_note(_GENERATION, generation)
        if catalog.tableExists(self.name):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({_format_write_options()})"
            )
            catalog.refreshTable(self.name)
            self.add_columns({field.name: field.dataType for field in self.spec.schema})
        else:
            self._declare(
                self._stored_fields() if files_exist else [], _format_write_options()
            )
        if files_exist and self.spec.partitioning:
            # Even a persistent metastore is stale if a run stopped before registering its files.
            catalog.recoverPartitions(self.name)
        if pending_rewrite := self.note(_REWRITE):
            self._swap_in(**pending_rewrite)

    @property
    def columns(self) -> list[str]:
        """The declared columns, any added later, and the partition column."""
        return self._no_rows().columns

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.name)
        if partitions is not None:
            return df.filter(self._partition.isin(*partitions))
        # Spark estimates a partitioned table as huge unless a partition filter makes it use file sizes.
        return df.filter(self._partition.isNotNull()) if self.spec.partitioning else df

    def partitions(self, candidates: Collection[str] | None = None) -> list[str]:
        """List existing partitions, optionally limited to `candidates` (one lookup each)."""
        clauses = (
            [""] if candidates is None else map(self._partition_clause, candidates)
        )
        listing_dfs = (
            self.spark.sql(f"SHOW PARTITIONS {self.name} {clause}")
            for clause in clauses
        )
        return [
            row.partition.split("=", 1)[1] for df in listing_dfs for row in df.collect()
        ]

    def catalog_format(self) -> str:
        """Return the table format registered in the catalog."""
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).first()
        return json.loads(metadata_json)["provider"].lower()

    def is_empty(self) -> bool:
        """Return whether the table has no rows. Partitioned tables only need a catalog lookup."""
        return (
            not self.partitions() if self.spec.partitioning else self.read().isEmpty()
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing."""
        partitioning = self.spec.partitioning
        if partitioning is None or partitioning.column in df.columns:
            return df
        return df.withColumn(partitioning.column, partitioning.derive(self.calendar))

    def aligned(self, df: DataFrame) -> DataFrame:
        """Align `df` to the table's columns and types, matching columns by name."""
        # Starting from the table's empty DataFrame also runs the write in the table's own session,
        # whose file listing would go stale if a streaming query's cloned session did the write.
        empty_df = self._no_rows()
        widened_df = empty_df.unionByName(
            self.with_partition(df), allowMissingColumns=True
        )
        return widened_df.to(empty_df.schema)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `df`."""
        partitions_df = self.with_partition(df).select(self._partition).distinct()
        return sorted(value for (value,) in partitions_df.collect())

    def add_columns(self, columns: Mapping[str, DataType]) -> None:
        """Add any missing columns. No files are rewritten; existing rows read them as null."""
        missing_cols = {
            name: dtype for name, dtype in columns.items() if name not in self.columns
        }
        if missing_cols:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({struct_of(**missing_cols).toDDL()})"
            )
            self._shape = None

    def append(self, df: DataFrame, *, clustered: bool = False) -> WriteMetrics:
        """Append rows, matching columns by name. Missing columns are null; extras are ignored."""
        return self._insert(df, overwrite=False, clustered=clustered)

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> WriteMetrics:
        """Append only rows whose keys are not yet in the table, making the call idempotent.

        Rows with equal keys must be in the same partition; only the partitions of `df` are read.
        """
        if self.is_empty():
            return self.append(df)
        partitions = self.partitions_of(df) if self.spec.partitioning else None
        return self.append(
            df.join(self.read(partitions).select(*keys), list(keys), "left_anti")
        )

    def overwrite_touched(self, df: DataFrame) -> WriteMetrics:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        return self._insert(df, overwrite=True, clustered=False)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        clustered: bool = False,
    ) -> WriteMetrics:
        """Overwrite the table, or only the given partitions, which must cover every row of `df`."""
        if not self.spec.partitioning:
            return self._insert(df, overwrite=True, clustered=clustered)
        metrics = self._insert(df, overwrite=True, clustered=clustered)
        written_partitions = set(metrics.partitions)
        for name in self.partitions(
            None if partitions is None else set(partitions) - written_partitions
        ):
            if name not in written_partitions:
                self._clear(name)
        return metrics

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        clustered: bool = False,
        files: int | None = None,
    ) -> WriteMetrics:
        """Like `replace`, but crash-safe: an interruption at any point loses no rows.

        The rows are staged and the pending rewrite is recorded in the state store. If that record
        is still there when the table is opened, the overwrite is retried. If the number of output
        `files` is given, the `FILE_NUMBER` column assigns each row to a file.
        """
        df = self.with_partition(df)
        staged_cols = [
            name for name in df.columns if name in (*self.columns, FILE_NUMBER)
        ]
        with folder_until_done(self.spark, self.storage.staging) as staging_dir:
            df.select(*staged_cols).write.parquet(f"{staging_dir}/rows")
            pending_rewrite = {
                "staged": f"{staging_dir}/rows",
                "partitions": None if partitions is None else list(partitions),
                "clustered": clustered,
                "files": files,
            }
            self.set_note(_REWRITE, pending_rewrite)
            return self._swap_in(**pending_rewrite)

    def note(self, key: str) -> Any:
        """Return the table's state value for `key`, or None if it is not set."""
        return self.storage.notes.read(f"{self.spec.layer}.{self.spec.name}.{key}")

    def set_note(self, key: str, value: Any) -> None:
        """Save a small JSON value under `key` in the table's state."""
        self.storage.notes.write(f"{self.spec.layer}.{self.spec.name}.{key}", value)

    def _swap_in(
        self,
        staged: str,
        partitions: list[str] | None,
        clustered: bool,
        files: int | None,
    ) -> WriteMetrics:
        staged_df = self.spark.read.parquet(staged)
        if files:
            staged_df = repartition_by_id(staged_df, files, FILE_NUMBER)
        try:
            metrics = self.replace(
                staged_df, partitions, clustered=clustered or bool(files)
            )
        except BaseException:
            self.is_torn = True
            raise
        self.set_note(_REWRITE, None)
        return metrics

    @property
    def _partition(self) -> Column:
        return F.col(self.spec.partitioning.column)

    def _partition_clause(self, partition: str) -> str:
        return (
            f"PARTITION ({self.spec.partitioning.column} = {to_sql_literal(partition)})"
        )

    def _declare(self, stored_fields: Sequence[StructField], options: str) -> None:
        partitioning = self.spec.partitioning
        storage = self.storage
        fields = {field.name: field.dataType for field in self.spec.schema}
        if partitioning:
            fields[partitioning.column] = STRING
        for field in stored_fields:
            fields.setdefault(field.name, field.dataType)
        partition_clause = (
            f"PARTITIONED BY ({partitioning.column})" if partitioning else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({struct_of(**fields).toDDL()}) USING {storage.table_format} "
            f"{partition_clause} OPTIONS ({options}) LOCATION {to_sql_literal(storage.location)}"
        )

    def _overwrite_with_nothing(self) -> None:
        """Truncate all partitions in one write, using a table definition with static overwrite."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._declare([], _format_write_options("static"))
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} TABLE {{rows}}", rows=self._no_rows()
        )
        self.spark.sql(f"DROP TABLE {self.name}")

    def _stored_fields(self) -> list[StructField]:
        """Return the fields in existing files, including any added by an earlier session."""
        load_args = (self.storage.location, self.storage.table_format)
        if self.spark.read.load(*load_args, schema=self.spec.schema).isEmpty():
            return []
        return self.spark.read.load(*load_args, mergeSchema=True).schema.fields

    def _no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        if self._shape is None:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self.read().dtypes
            ]
            self._shape = self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return self._shape

    @cached_property
    def _metrics(self) -> list[Column]:
        """The aggregate expressions that populate `WriteMetrics`."""
        metrics = [
            "count(*) AS rows",
            f"unix_micros(min({self.spec.time})) AS first_time",
            f"unix_micros(max({self.spec.time})) AS last_time",
        ]
        if self.spec.partitioning:
            metrics.append(
                f"collect_set({self.spec.partitioning.column}) AS partitions"
            )
        return [F.expr(metric) for metric in metrics]

    def _insert(self, df: DataFrame, overwrite: bool, clustered: bool) -> WriteMetrics:
        aligned_df = self.aligned(df)
        partitioning = self.spec.partitioning
        if partitioning and partitioning.regroup and not clustered:
            # Unlike `repartition`, this splits a large partition across as many tasks as needed.
            aligned_df = aligned_df.hint("rebalance", partitioning.column)
        observation = Observation()
        with self._writing, (
            _limit_task_size(self.spark) if clustered else nullcontext()
        ):
            aligned_df.observe(observation, *self._metrics).write.insertInto(
                self.name, overwrite
            )
        return WriteMetrics(**observation.get)

    def _clear(self, partition: str) -> None:
        """Truncate and drop a partition for which a dynamic overwrite had no rows."""
        partition_clause = self._partition_clause(partition)
        empty_df = self._no_rows().drop(self.spec.partitioning.column)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {partition_clause} TABLE {{rows}}",
            rows=empty_df,
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_clause}")


def to_sql_literal(value: str) -> str:
    """Quote a string as a SQL literal, for DDL clauses that do not accept parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _limit_task_size(spark: SparkSession) -> AbstractContextManager:
    """Cap the input split size to bound the memory of tasks that copy files into partitions.

    Each task sorts all its rows by partition, which takes many times their on-disk size.
    """
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = min(configured_bytes, _BYTES_PER_TASK)
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))


def _format_write_options(overwrite_mode: str = "dynamic") -> str:
    options = {
        "partitionOverwriteMode": overwrite_mode,
        # The run log records which loads are complete, so tables need no _SUCCESS markers.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # A write commits all task files in its attempt directory. With the default attempt ID, 0,
        # that would include files left there by a killed application.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30),
    }
    return ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
