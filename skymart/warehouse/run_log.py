"""The run log: one entry per load, and the lineage columns that link stored rows to it.

Stored rows cannot be updated, so a load appends an entry when it starts and another when it
ends. `read_current_log` returns the latest state of each load.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart import schemas
from skymart.functions.secrets import mask_message
from skymart.operators.latest import latest, latest_per_key
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import LOAD_LOG, QUARANTINE
from skymart.warehouse.tables import Table, TableSpec, WriteMetrics

RAW_LOAD = "RAW"
PROCESSED_LOAD = "PROCESSED"
FACT_LOAD = "FACT"
EXTRACTING = "EXTRACTING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
ROLLED_BACK = "ROLLED_BACK"

ORPHAN_CLOSES = TableSpec(QUARANTINE, "orphan_closes", schemas.LOAD_LOG_CHANGES)


@dataclass
class Load:
    """A load in progress. Its writes add lineage columns and record the time range for the log."""

    table: Table
    run_id: str
    started_at: datetime
    author: str
    written: WriteMetrics = WriteMetrics()

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this load's lineage columns, overwriting any existing values."""
        return df.withColumns(
            {
                "load_run_id": F.lit(self.run_id),
                "created_on": F.lit(self.started_at),
                "created_by": F.lit(self.author),
            }
        )

    def append(self, df: DataFrame) -> None:
        self.written = self.table.append(self.stamp(df))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        self.written = self.table.replace(
            self.stamp(df), partitions, clustered=clustered
        )

    def stored_rows(self) -> DataFrame:
        """Read this load's rows back from the table instead of recomputing them."""
        partitions = self.written.partitions if self.table.spec.partitioning else None
        return self.table.read(partitions).filter(F.col("load_run_id") == self.run_id)


def new_run_id() -> str:
    return str(uuid.uuid4())


@contextmanager
def logged_load(
    warehouse: Warehouse, spec: TableSpec, load_type: str, run_id: str | None = None
) -> Iterator[Load]:
    """Run the enclosed stage, which writes once, as a single logged load into a table.

    The entry is opened as EXTRACTING and closed as COMPLETED only after the write. If the stage
    raises, the entry is closed as FAILED and the exception is re-raised. A crashed process
    leaves the entry open, which is how a restart detects the incomplete load.
    """
    run_id = run_id or new_run_id()
    load = Load(warehouse.table(spec), run_id, warehouse.clock(), warehouse.author)
    entry_df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(run_id).alias("id"),
        F.lit(load_type).alias("load_type"),
        F.lit(spec.name).alias("table_name"),
        F.lit(load.started_at).alias("process_start_time"),
        F.lit(EXTRACTING).alias("status"),
        F.lit(load.started_at).alias("created_on"),
        F.lit(load.author).alias("created_by"),
    )
    warehouse.table(LOAD_LOG).append(entry_df)
    try:
        yield load
    except Exception as error:
        close_entries(warehouse, entry_df, FAILED, f"{type(error).__name__}: {error}")
        raise
    bounds = {
        "start_date_time": load.written.first_time,
        "end_date_time": load.written.last_time,
    }
    time_cols = {
        name: F.timestamp_micros(F.lit(micros).cast("long"))
        for name, micros in bounds.items()
    }
    close_entries(warehouse, entry_df.withColumns(time_cols), COMPLETED)


def close_entries(
    warehouse: Warehouse,
    entries_df: DataFrame,
    status: str,
    comments: str | None = None,
) -> None:
    """Append the given log entries with `status` and the current time as their end time."""
    updates = {"status": F.lit(status), "process_end_time": F.lit(warehouse.clock())}
    if comments is not None:
        updates["comments"] = mask_message(F.lit(comments))
    warehouse.table(LOAD_LOG).append(entries_df.withColumns(updates))


def read_current_log(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's run log, keeping the latest entry for each load."""
    return get_latest_entries(warehouse.read(LOAD_LOG))


def get_latest_entries(log_df: DataFrame) -> DataFrame:
    """Return the latest log entry for each load."""
    order_cols = ["process_start_time", "process_end_time", "status"]
    return latest_per_key(log_df, ["id"], order_cols).select(*schemas.LOAD_LOG.names)


def compact_log(warehouse: Warehouse) -> None:
    """Rewrite the stored log with only the latest entry for each load."""
    warehouse.table(LOAD_LOG).rewrite(read_current_log(warehouse))


def build_audit_trail(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return a table's log entries with the count of stored rows matching all lineage columns."""
    row_counts_df = (
        warehouse.read(spec)
        .groupBy(*schemas.LINEAGE)
        .count()
        .toDF("id", "process_start_time", "created_by", "rows_stamped")
    )
    return (
        read_current_log(warehouse)
        .filter(F.col("table_name") == spec.name)
        .join(row_counts_df, ["id", "process_start_time", "created_by"], "left")
        .select(
            *schemas.LOAD_LOG.names,
            F.coalesce("rows_stamped", F.lit(0)).alias("rows_stamped"),
        )
    )


def apply_messages(warehouse: Warehouse, messages_df: DataFrame) -> None:
    """Apply OPEN and CLOSE messages from external loaders, which may arrive out of order.

    The log is rewritten with one row per load, which also compacts its small files. CLOSE
    messages for loads that were never opened are quarantined. The operation is idempotent.
    """
    log_table = warehouse.table(LOAD_LOG)
    closes_df = messages_df.filter(F.col("change_kind") == "CLOSE")
    opens_df = messages_df.filter(F.col("change_kind") == "OPEN")
    log_table.rewrite(
        _apply_close_messages(
            _apply_open_messages(read_current_log(warehouse), opens_df), closes_df
        )
    )
    orphans_df = closes_df.distinct().join(log_table.read(), "id", "left_anti")
    warehouse.table(ORPHAN_CLOSES).append_unseen(orphans_df, ["change_id"])


def _apply_open_messages(log_df: DataFrame, opens_df: DataFrame) -> DataFrame:
    """Insert an entry from the earliest OPEN message of each load that is not yet in the log."""
    first_open = F.min(
        F.struct("changed_at", "change_id", "load_type", "table_name", "created_by")
    )
    new_entries_df = (
        opens_df.groupBy("id")
        .agg(first_open.alias("message"))
        .join(log_df, "id", "left_anti")
        .select(
            "id",
            "message.load_type",
            "message.table_name",
            "message.created_by",
            F.lit(EXTRACTING).alias("status"),
            F.col("message.changed_at").alias("process_start_time"),
            F.col("message.changed_at").alias("created_on"),
        )
    )
    return log_df.unionByName(new_entries_df, allowMissingColumns=True)


def _apply_close_messages(log_df: DataFrame, closes_df: DataFrame) -> DataFrame:
    """Update each load's outcome from its latest CLOSE message."""
    outcome_cols = ["status", "start_date_time", "end_date_time"]
    latest_close = latest(["changed_at", "change_id"], [*outcome_cols, "comments"])
    close = F.col("close")
    updates = {
        **{
            name: F.when(close.isNull(), F.col(name)).otherwise(close[name])
            for name in outcome_cols
        },
        "process_end_time": F.coalesce(close.changed_at, "process_end_time"),
        "comments": F.coalesce(close.comments, "comments"),
    }
    latest_closes_df = closes_df.groupBy("id").agg(latest_close.alias("close"))
    return (
        log_df.join(latest_closes_df, "id", "left").withColumns(updates).drop("close")
    )
