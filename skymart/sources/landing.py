"""Ingest API responses that external collectors write to the landing zone as JSON Lines files.

Each load has its own directory, `<landing>/load=run-<id>/`, with the id URL-encoded so that any
string gives a valid directory name. A collector moves a file into place once it is complete, and
may add more files to a directory later.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import payload
from skymart.functions.secrets import mask_body
from skymart.schemas import PAYLOAD, STRING, struct_of
from skymart.scratch import cached, qualify_path
from skymart.streaming.flow import (
    BY_BATCH,
    BYTES_PER_BATCH,
    MicroBatchQuery,
    write_batch,
)
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import CORE, QUARANTINE
from skymart.warehouse.tables import TableSpec

FOLDER_COLUMN = "load"
_FOLDER_PREFIX = "run-"

LANDED_PAYLOADS = TableSpec(
    CORE, "landed_payloads", struct_of(load_run_id=STRING, result=PAYLOAD), BY_BATCH
)
CORRUPT_LINES = TableSpec(
    QUARANTINE,
    "corrupt_lines",
    struct_of(load_run_id=STRING, file=STRING, line=STRING),
    BY_BATCH,
)


def load_partition_column(run_id: Column) -> Column:
    """Build the partition column that a collector uses when writing a load."""
    return F.concat(F.lit(_FOLDER_PREFIX), F.url_encode(run_id)).alias(FOLDER_COLUMN)


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream non-blank lines with their file path and the run id from their partition directory.

    Spark's JSON reader would expand a top-level array into zero or more rows, so lines are read as
    text and parsed with the payload schema afterwards.
    """
    lines = (
        spark.readStream.schema(struct_of(value=STRING, **{FOLDER_COLUMN: STRING}))
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # Moved files keep their original modification time, so don't skip files by age.
        .option("maxFileAge", "36500d")
        .text(landing_dir)
    )
    return lines.filter(F.col("value").rlike(r"\S")).select(
        F.url_decode(F.substr(FOLDER_COLUMN, F.lit(len(_FOLDER_PREFIX) + 1))).alias(
            "load_run_id"
        ),
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
    )


def ingest(warehouse: Warehouse, landing_dir: str) -> None:
    """Ingest new files, storing parsed payloads and quarantining corrupt lines.

    The streaming checkpoint tracks processed files, so neither they nor the tables are re-read.
    """
    payload_table = warehouse.table(LANDED_PAYLOADS)
    corrupt_table = warehouse.table(CORRUPT_LINES)
    source_id = hashlib.sha256(
        qualify_path(warehouse.spark, landing_dir).encode()
    ).hexdigest()[:12]
    is_corrupt = F.col("result").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = batch_df.withColumn("result", payload.decode("line"))
        corrupt_text = F.when(is_corrupt, mask_body(F.col("line")))
        with cached(parsed_df.withColumn("line", corrupt_text)) as lines:
            write_batch(
                payload_table, lines.filter(~is_corrupt), f"{source_id}-{batch_id}"
            )
            write_batch(
                corrupt_table, lines.filter(is_corrupt), f"{source_id}-{batch_id}"
            )

    MicroBatchQuery(
        warehouse,
        f"landing_{source_id}",
        read_lines(warehouse.spark, landing_dir),
        process_batch,
    ).catch_up()


def summarise_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Return each load's line, corrupt line, reading and city counts, and its event time range."""
    is_reading = payload.missing_key().isNull()
    parsed_df = warehouse.read(LANDED_PAYLOADS).select(
        "load_run_id",
        F.when(is_reading, F.col("result.id")).alias("city_id"),
        F.when(is_reading, F.col("result.dt")).alias("dt"),
    )
    corrupt_df = warehouse.read(CORRUPT_LINES).select(
        "load_run_id", F.lit(True).alias("corrupt")
    )
    return (
        parsed_df.unionByName(corrupt_df, allowMissingColumns=True)
        .groupBy("load_run_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("corrupt").alias("corrupt_lines"),
            F.count("dt").alias("readings"),
            F.count_distinct("city_id").alias("city_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
