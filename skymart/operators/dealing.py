"""Repartitioning by explicit partition ID, using compressed Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def repartition_by_id(df: DataFrame, num_partitions: int, id_col: str) -> DataFrame:
    """Repartition like `df.repartitionById(num_partitions, id_col)`; `id_col` must be non-null.

    Adjacent rows with the same target partition are shuffled as one compressed columnar batch.
    When most adjacent rows share a target, this uses far less disk than a row-by-row shuffle.
    """

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            ordered = batch.sort_by(id_col)
            groups = np.unique(
                ordered[id_col].to_numpy(), return_index=True, return_counts=True
            )
            for pid, start, size in zip(*groups):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                    stream.write_batch(ordered.slice(start, size))
                arrays = [
                    pa.array([pid], pa.int32()),
                    pa.array([sink.getvalue().to_pybytes()]),
                ]
                yield pa.record_batch(arrays, ["task", "parcel"])

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for batch in batches:
            for payload in batch["parcel"]:
                yield from pa.ipc.open_stream(payload.as_py(), options=options)

    serialized = df.mapInArrow(serialize, "task int, parcel binary")
    return serialized.repartitionById(num_partitions, "task").mapInArrow(
        deserialize, df.schema
    )
