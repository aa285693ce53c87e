"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so bin packing runs on the length histogram, whose size
is bounded by the sequence capacity. At any corpus size, the result is identical to packing all
pieces on a single machine. Spark then assigns the pieces of each length to their planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    owners,
    ranges,
    split_batches,
)
from skymart.llm.documents import literal_table
from skymart.llm.permutation import permute
from skymart.llm.tokens import default_tokenizer_file, shared_encoder
from skymart.scratch import Workspace

SEQUENCE_TOKENS = 2048
_TEXT_BYTES_PER_BATCH = 6 << 20
_SLOT_SCHEMA = (
    "length: long, first_rank: long, end_rank: long, first_sequence: long, per_sequence: long,"
    " first_offset: long"
)


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of at most `capacity` tokens.

    Only documents over capacity are split, and only the first piece can be short. Returns `doc_id`,
    `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). A null or empty text yields only `eos_id`. Each row is a separate document, even with
    a null or duplicate id, since a mix repeats documents intentionally.
    """
    encoder = shared_encoder(
        documents.sparkSession, tokenizer_file or default_tokenizer_file()
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches(batches, budget=_TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder().encode(batch["text"])
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // capacity)
            rows = owners(piece_counts)
            piece_indices = ranges(0, piece_counts)
            ends = sizes[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
            lengths = np.minimum(ends, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(ids_with_eos, lengths_to_offsets(lengths)),
                }
            )

    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a contiguous, zero-based `sequence_id` and an `offset` in that sequence.

    `pieces` must have a `length` from 1 to `capacity`, plus `doc_id` and `piece` for deterministic
    tie-breaking. Other columns are preserved, but an existing `sequence_id` or `offset` is replaced.
    """
    spark = pieces.sparkSession
    keyed_pieces = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("long"),
        F.xxhash64("doc_id", "piece").alias("lot"),
        F.struct("*").alias("row"),
    )
    with Workspace(spark, "pieces") as workspace:
        materialized = workspace.result(keyed_pieces, compression="zstd")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    slots = literal_table(spark, _plan_slots(histogram, capacity), _SLOT_SCHEMA)
    return (
        permute(materialized, "length", "length")
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram, yielding each pattern of lengths and the number of bins using it."""
    available = np.zeros(capacity + 1, np.int64)
    available[list(histogram)] = list(histogram.values())
    while available.any():
        pattern, peak_usage = _fill_bin(available.copy(), capacity)
        # The same pattern repeats as long as the available pieces cover its peak usage.
        num_bins = 1 + min(
            (available[size] - peak_usage[size]) // n for size, n in pattern.items()
        )
        for size, count in pattern.items():
            available[size] -= num_bins * count
        yield pattern, int(num_bins)


def _fill_bin(available: np.ndarray, free_space: int) -> tuple[Counter, Counter]:
    """Fill one bin and return its final and peak piece counts by length."""
    pattern: Counter = Counter()

    def update_bin(size: int, delta: int) -> None:
        nonlocal free_space
        pattern[size] += delta
        available[size] -= delta
        free_space -= size * delta

    while len(candidate_sizes := np.flatnonzero(available[: free_space + 1])):
        largest = int(candidate_sizes[-1])
        update_bin(largest, min(int(available[largest]), free_space // largest))
    peak_usage = +pattern
    while free_space and pattern.total() > 1:
        smallest = min(+pattern)
        pair = _best_fit_pair(available, free_space + smallest)
        if sum(pair) <= smallest:
            break
        for size in pair:
            update_bin(size, 1)
        peak_usage |= pattern
        update_bin(smallest, -1)
    return +pattern, peak_usage


def _best_fit_pair(available: np.ndarray, gap: int) -> tuple[int, ...]:
    """Find two available lengths with the largest sum up to `gap`; ties favor the closest pair."""
    sizes = np.flatnonzero(available[:gap])
    smaller = sizes[: np.searchsorted(sizes, gap // 2, "right")][::-1]
    larger = sizes[np.searchsorted(sizes, gap - smaller, "right") - 1]
    sums = np.where((larger > smaller) | (available[smaller] > 1), smaller + larger, 0)
    if not sums.any():
        return ()
    return int(smaller[sums.argmax()]), int(larger[sums.argmax()])


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield the rank range and placement for each piece length in each bin pattern."""
    next_rank: Counter = Counter()
    sequence_id = 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + num_bins * count,
                "first_sequence": sequence_id,
                "per_sequence": count,
                "first_offset": offset,
            }
            next_rank[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins
