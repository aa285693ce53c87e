"""Tiled pairwise comparison within groups, with bounded task size and no materialized pairs.

Each group is hash-partitioned into slices, and a tile pairs a slice with another slice or itself.
Members already known to be in the same cluster are marked `settled`, and no tile is created just to
compare them with each other. A group with a billion settled members and a few unsettled ones
therefore takes linear time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.arrays import Batches, iter_groups
from skymart.operators.skew import salted_join

_TILE_KEY = ["group", "low", "high"]
_RESULTS_PER_BATCH = 256


@dataclass(frozen=True)
class Tile:
    """A block of one group's rows, with the `left` and `right` row indices to compare."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    is_diagonal: bool  # If True, `left` and `right` both cover all rows.


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare_fn: Callable[[Tile], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to every tile and return the combined results.

    `members` is a materialized table with `group`, `node`, `settled` and `load` (the fraction of a
    slice the member occupies). `payloads` has `node` and the columns `compare_fn` reads. Each pair
    in a group is compared in exactly one tile, or at most one if both members are settled.
    """
    unsettled_load = F.when(~F.col("settled"), F.col("load"))
    slice_counts = (
        members.groupBy("group")
        .agg(
            _slices(F.col("load")).alias("slices"),
            _slices(unsettled_load).alias("open_slices"),
        )
        .filter(F.col("open_slices") > 0)
    )
    # Unsettled members hash into the first `open_slices` slices; every tile includes one of these.
    num_buckets = F.when(F.col("settled"), F.col("slices")).otherwise(
        F.col("open_slices")
    )
    is_open_slice = F.col("slice") < F.col("open_slices")
    num_partners = F.when(is_open_slice, F.col("slices")).otherwise(
        F.col("open_slices")
    )

    def compare_partition(batches: Batches) -> Batches:
        results = (
            compare_fn(_build_tile(table)) for table in iter_groups(batches, _TILE_KEY)
        )
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.concat_batches(chunk)

    return (
        salted_join(members, slice_counts, ["group"])
        .withColumn("slice", F.pmod(F.xxhash64("node"), num_buckets))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            "group",
            F.least("slice", "partner").alias("low"),
            F.greatest("slice", "partner").alias("high"),
            "slice",
            "node",
            "settled",
        )
        .join(payloads, "node")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(compare_partition, schema)
    )


def _slices(load: Column) -> Column:
    """Return the number of slices needed for the total load.

    Summing as decimal is order-independent, which keeps task retries deterministic.
    """
    return F.ceil(F.sum(load.cast("decimal(18, 10)"))).cast("long")


def _build_tile(table: pa.Table) -> Tile:
    rows = pa.concat_batches(table.to_batches())
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    slice_ids = rows["slice"].to_numpy()
    return Tile(
        rows,
        np.flatnonzero(slice_ids == low),
        np.flatnonzero(slice_ids == high),
        low == high,
    )
