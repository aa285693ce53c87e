"""Small NumPy and Arrow tools for the work inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The increment of the SplitMix64 generator: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SMALL_BATCH_ROW_BITS = 13


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of every `range(start, start + length)`, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """For each item of runs that are laid end to end, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def chunk_bounds(sizes: np.ndarray, budget: int) -> Iterable[tuple[int, int]]:
    """Bounds of consecutive items whose sizes, but for the last item's, stay within `budget`."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist())


def split_batches(
    batches: Batches, column: str = "text", budget: int = 1 << 20
) -> Batches:
    """The same rows in batches with about `budget` bytes of `column`, to bound working memory.

    A row's number in its batch fits `SMALL_BATCH_ROW_BITS`, however short the rows are.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_bounds(
            sizes + (budget >> SMALL_BATCH_ROW_BITS) + 1, budget
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Batches, keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.Table]:
    """Cut batches that are sorted by `keys` anew, so that no key lies in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < min_rows:
            continue
        table = pa.Table.from_batches(held)
        last_start = _group_offsets(table, keys)[-2]
        if last_start:
            yield table.slice(0, last_start)
            held = table.slice(last_start).to_batches()
    if any(map(len, held)):
        yield pa.Table.from_batches(held)


def iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.Table]:
    """One table per key of sorted batches. Unlike `applyInArrow`, this suits many tiny groups."""
    for table in rebatch_by_key(batches, keys):
        for start, end in pairwise(_group_offsets(table, keys)):
            yield table.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of the texts. A null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `values` between each two neighbouring offsets, without copying them."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _group_offsets(table: pa.Table, keys: Sequence[str]) -> list[int]:
    return run_offsets(*(table[key].to_numpy() for key in keys)).tolist()
