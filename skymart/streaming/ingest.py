"""Streaming ingestion queries with exactly-once semantics."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.plans.bronze import decode_responses
from skymart.plans.silver import flatten
from skymart.readings import get_dated_readings
from skymart.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from skymart.scratch import cached
from skymart.streaming.flow import BY_BATCH, MicroBatchQuery, write_batch
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import (
    RESPONSE_FIELDS,
    BY_READING_DAY,
    SILVER,
    STREAM,
    by_day_of,
)
from skymart.warehouse.run_log import COMPLETED
from skymart.warehouse.tables import Table, TableSpec

_READING_FIELDS = {"obs_id": LONG, "city_id": LONG, "dt": LONG, "temp": DOUBLE}
_COMMIT_FIELDS = {"load_run_id": STRING, "committed_at": TIMESTAMP}
_LAST_RELEASE_KEY = "last_release"

STREAMED_SILVER = replace(SILVER, layer=STREAM)
REJECTED_RESPONSES = TableSpec(
    STREAM,
    "rejected_responses",
    struct_of(**RESPONSE_FIELDS),
    by_day_of("requested_at", "request_day", True),
)
DISTINCT_READINGS = TableSpec(
    STREAM, "distinct_readings", struct_of(**_READING_FIELDS), BY_READING_DAY
)
COMMITS = TableSpec(STREAM, "commits", struct_of(**_COMMIT_FIELDS), BY_BATCH)
BUFFERED_READINGS = TableSpec(
    STREAM, "held_readings", struct_of(**_READING_FIELDS, load_run_id=STRING), BY_BATCH
)
COMMITTED_READINGS = TableSpec(
    STREAM,
    "committed_readings",
    struct_of(**_READING_FIELDS, **_COMMIT_FIELDS),
    BY_BATCH,
)


def response_ingest(warehouse: Warehouse, responses: DataFrame) -> MicroBatchQuery:
    """Decode, validate and flatten responses into silver, deduplicating on `response_id`.

    The request time is used as the load time so that no column depends on arrival time.
    """
    silver_table = warehouse.table(STREAMED_SILVER)
    rejects_table = warehouse.table(REJECTED_RESPONSES)
    bronze_columns = {
        "obs_id": F.col("response_id"),
        "created_on": F.col("requested_at"),
        "created_by": F.lit(warehouse.author),
    }
    is_valid = F.col("reason").isNull()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        decoded = decode_responses(batch_df.dropDuplicates(["response_id"]))
        with cached(
            decoded.withColumn("body", F.when(~is_valid, F.col("body")))
        ) as validated:
            silver_table.append_unseen(
                flatten(validated.filter(is_valid).withColumns(bronze_columns)),
                ["obs_id"],
            )
            rejects_table.append_unseen(validated.filter(~is_valid), ["response_id"])

    return MicroBatchQuery(warehouse, "response_ingest", responses, process_batch)


def distinct_readings(warehouse: Warehouse, silver: DataFrame) -> MicroBatchQuery:
    """Deduplicate readings by city and event time, keeping the first to arrive."""
    table = warehouse.table(DISTINCT_READINGS)
    key_columns = ["city_id", "dt"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.append_unseen(batch_df.dropDuplicates(key_columns), key_columns)

    readings = get_dated_readings(silver, warehouse.calendar).select(*_READING_FIELDS)
    return MicroBatchQuery(warehouse, "distinct_readings", readings, process_batch)


def committed_readings(
    warehouse: Warehouse, silver: DataFrame, log: DataFrame
) -> MicroBatchQuery:
    """Emit each silver row once its load is logged as completed, regardless of arrival order.

    An unbounded stream-stream join would keep every row in state indefinitely, with each load
    skewed onto a single task. Instead, only uncommitted rows are buffered, and only until they
    are emitted. The buffer is rescanned only after a new commit arrives.
    """
    commits_table = warehouse.table(COMMITS)
    buffer_table = warehouse.table(BUFFERED_READINGS)
    output_table = warehouse.table(COMMITTED_READINGS)
    commit_events = log.filter(F.col("status") == COMPLETED).select(
        F.col("id").alias("load_run_id"),
        F.col("process_end_time").alias("committed_at"),
        F.lit(True).alias("is_commit"),
    )
    readings = silver.select(
        *_READING_FIELDS, "load_run_id", F.lit(False).alias("is_commit")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_prior_batch = F.col("batch_id").cast("long") < batch_id
        prior_commits = (
            commits_table.read().filter(is_prior_batch).select(*_COMMIT_FIELDS)
        )
        if buffer_table.note(_LAST_RELEASE_KEY) == batch_id - 1:
            _evict_released_rows(buffer_table, prior_commits)
        new_commits = (
            batch_df.filter("is_commit")
            .groupBy("load_run_id")
            .agg(F.min("committed_at").alias("committed_at"))
            .join(prior_commits, "load_run_id", "left_anti")
        )
        incoming = candidates = batch_df.filter(~F.col("is_commit")).select(
            *_READING_FIELDS, "load_run_id"
        )
        if write_batch(commits_table, new_commits, batch_id).rows:
            candidates = incoming.union(
                buffer_table.read().filter(is_prior_batch).select(*incoming.columns)
            )
            buffer_table.set_note(_LAST_RELEASE_KEY, batch_id)

        all_commits = commits_table.read().select(*_COMMIT_FIELDS)
        write_batch(output_table, candidates.join(all_commits, "load_run_id"), batch_id)
        write_batch(
            buffer_table,
            incoming.join(all_commits, "load_run_id", "left_anti"),
            batch_id,
        )

    events = readings.unionByName(commit_events, allowMissingColumns=True)
    return MicroBatchQuery(warehouse, "committed_readings", events, process_batch)


def _evict_released_rows(buffer_table: Table, commits: DataFrame) -> None:
    """Evict buffered rows emitted by earlier batches; those batches will not be replayed."""
    batch_ids = buffer_table.partitions_of(
        buffer_table.read().join(commits, "load_run_id", "left_semi")
    )
    if batch_ids:
        buffer_table.rewrite(
            buffer_table.read(batch_ids).join(commits, "load_run_id", "left_anti"),
            batch_ids,
        )
