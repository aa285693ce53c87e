"""Order-dependent operators that process long sequences in blocks and merge the results.

A window sorts all rows of a key in one task. These operators sort each block of a key
separately, and the per-key step processes only block summaries rather than individual rows.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skymart.scratch import materialize


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Assign consecutive row numbers from 1 by `order_by`, which must uniquely identify a row.

    Range partitions are sorted in parallel and materialized, which pins the sampled range bounds.
    Only partition sizes are collected to the driver, one per shuffle partition.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "ranges",
    )
    sizes = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (sizes[-1][0] + 1 if sizes else 1)
    next_number = 1
    for partition_id, first_id, size in sizes:
        offsets[partition_id] = next_number - first_id
        next_number += size
    row_number = F.col("_id") + F.lit(np.array(offsets))[F.col("_range")]
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    block_seconds: int = 10,
) -> DataFrame:
    """Join each row to the latest `history` row for its key at or before its `time_col`.

    The match is added as the struct `output_col`, which is null if there is none. Timestamp ties
    are broken by the remaining history columns, in order.
    """
    value_cols = [column for column in history.columns if column not in (key, time_col)]
    block = F.floor(F.unix_seconds(time_col) / block_seconds).alias("_block")
    timeline = df.select("*", block).unionByName(
        history.select(
            key, time_col, block, F.struct(time_col, *value_cols).alias("_entry")
        ),
        allowMissingColumns=True,
    )
    earlier_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_left_row = F.col("_entry").isNull()
    carried_forward = (
        timeline.groupBy(key, "_block")
        .agg(F.max("_entry").alias("_last"), F.bool_or(is_left_row).alias("_needed"))
        .withColumn("_carried", F.max("_last").over(earlier_blocks))
        .filter("_needed")
    )
    latest_in_block = F.max("_entry").over(
        Window.partitionBy(key, "_block").orderBy(time_col)
    )
    return (
        timeline.join(carried_forward, [key, "_block"])
        .withColumn(output_col, F.coalesce(latest_in_block, "_carried"))
        .filter(is_left_row)
        .select(*df.columns, output_col)
    )


def equal_runs(
    df: DataFrame,
    key: str,
    position_col: str,
    value_col: str,
    block: Column,
    min_length: int,
) -> DataFrame:
    """Find each key's maximal runs of at least `min_length` consecutive rows with equal values.

    Positions must be unique within a key, and `block` must be non-decreasing in position. Returns
    `key`, `value_col`, the `first` and `last` position and the `length`.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(position_col)
    segments = (
        df.withColumn("_block", block)
        .withColumn(
            "_starts", _differs_from_previous(value_col, block_window).cast("int")
        )
        .withColumn("_piece", F.sum("_starts").over(block_window))
        .groupBy(key, "_block", "_piece", value_col)
        .agg(
            F.min(position_col).alias("first"),
            F.max(position_col).alias("last"),
            F.count("*").alias("length"),
        )
    )
    # Only a block's first and last segments can continue into another block. Interior segments
    # are already complete runs, so they stay in a per-block window partition (`_lane`).
    last_segment = F.max("_piece").over(Window.partitionBy(key, "_block"))
    is_interior = (F.col("_piece") > 1) & (F.col("_piece") < last_segment)
    merge_window = Window.partitionBy(key, "_lane").orderBy("first")
    starts_run = (F.col("_piece") > 1) | _differs_from_previous(value_col, merge_window)
    meets_min_length = F.col("length") >= min_length
    return (
        segments.withColumn("_lane", F.when(is_interior, F.col("_block")))
        .filter(F.col("_lane").isNull() | meets_min_length)
        .withColumn("_starts", starts_run.cast("int"))
        .withColumn("_run", F.sum("_starts").over(merge_window))
        .groupBy(key, "_lane", "_run", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(meets_min_length)
        .drop("_lane", "_run")
    )


def versions(
    df: DataFrame, key: str, time_col: str, value_col: str, block: Column
) -> DataFrame:
    """Build an SCD Type 2 history of `value_col` with `version`, `valid_from` and `valid_to`.

    Timestamps must be unique within a key, and `block` must be non-decreasing in time. `valid_to`
    is the start of the key's next version, or null for the current version.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(time_col)
    changes = materialize(
        df.withColumn("_block", block)
        .withColumn("_starts", _differs_from_previous(value_col, block_window))
        .filter("_starts")
        .withColumns(
            {
                "_place": F.row_number().over(block_window),
                "_next": F.lead(time_col).over(block_window),
            }
        ),
        "changes",
    )
    # A block's first row is not a change if the previous block ended with the same value.
    key_window = Window.partitionBy(key).orderBy("_block")
    later_blocks = (
        Window.partitionBy(key)
        .orderBy(F.desc("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    head = F.col("_head")
    continues_previous = (F.row_number().over(key_window) > 1) & head[
        value_col
    ].eqNullSafe(F.lag("_tail").over(key_window))
    first_change = F.when(F.col("_repeats"), head["_next"]).otherwise(head[time_col])
    cumulative_versions = F.sum(F.col("_size") - F.col("_repeats").cast("int")).over(
        key_window
    )
    block_summaries = (
        changes.groupBy(key, "_block")
        .agg(
            F.min(F.struct(time_col, value_col, "_next")).alias("_head"),
            F.max_by(value_col, time_col).alias("_tail"),
            F.count("*").alias("_size"),
        )
        .withColumn("_repeats", continues_previous)
        .select(
            key,
            "_block",
            "_repeats",
            (cumulative_versions - F.col("_size")).alias("_offset"),
            F.min(first_change).over(later_blocks).alias("_after"),
        )
    )
    return (
        changes.join(block_summaries, [key, "_block"])
        .filter((F.col("_place") > 1) | ~F.col("_repeats"))
        .select(
            key,
            (F.col("_offset") + F.col("_place")).cast("int").alias("version"),
            value_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce("_next", "_after").alias("valid_to"),
        )
    )


def sessions(
    df: DataFrame, key: str, time_col: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Sessionize each key's rows, starting a new session after inactivity longer than `gap`.

    Returns `key`, `started_at`, `ended_at` and the sums of `sum_cols`. Rows within one
    gap-wide block always share a session, so blocks are pre-aggregated before sorting.
    """
    gap_micros = gap // timedelta.resolution
    block = F.unix_micros(time_col) - F.pmod(F.unix_micros(time_col), F.lit(gap_micros))
    sums = [F.sum(name).alias(name) for name in sum_cols]
    key_window = Window.partitionBy(key).orderBy("started_at")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(key_window)
    )
    return (
        df.groupBy(key, block.alias("_block"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *sums
        )
        .withColumn("_starts", idle_micros > gap_micros)
        .withColumn("_session", F.count_if("_starts").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sums
        )
        .drop("_session")
    )


def _differs_from_previous(value_col: str, window: WindowSpec) -> Column:
    is_first = F.row_number().over(window) == 1
    return is_first | ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
