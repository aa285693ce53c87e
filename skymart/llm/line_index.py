"""Inverted prefix index for the exact set-similarity join of lines.

Each line is treated as a set of words, sorted by ascending corpus frequency. The following filters
are necessary conditions for two lines to meet a Jaccard threshold, so none causes false negatives:

- Length: their set sizes are close enough.
- Prefix: their prefixes share a word, or several words for long lines (Wang et al., 2012).
- Position: enough words follow the shared word in both lines (PPJoin, Xiao et al., 2008).
- Bitmap: the XOR bitmaps of their word hashes have a small Hamming distance (Sandes et al., 2020).

Most prefix entries have no candidate match. Entries are shuffled once as packed binary blocks and
filtered on the reduce side; only the remaining candidates are expanded into rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.arrays import (
    SMALL_BATCH_ROW_BITS,
    Batches,
    binary_array,
    chunk_bounds,
    iter_groups,
    lengths_to_offsets,
    owners,
    ranges,
    run_offsets,
    split_batches,
)
from skymart.llm.documents import shuffle_partitions, text_or_empty
from skymart.llm.words import find_words

# `reach` is the upper bound on a line's overlap with another line, given that the entry's word is
# one of the first they must share. `handle` is a hash of the line's text.
_ENTRY_DTYPE = np.dtype(
    [
        ("word", "<i8"),
        ("handle", "<i8"),
        ("size", "<i4"),
        ("reach", "<i4"),
        ("low_bits", "<i8"),
        ("high_bits", "<i8"),
    ]
)
_ENTRY_SCHEMA = (
    "word long, handle long, size int, reach int, low_bits long, high_bits long"
)

# A sort key packs the line's index in its batch, the word's frequency class and its truncated hash.
_RARITY_BITS = 8
_HASH_BITS = 63 - SMALL_BATCH_ROW_BITS - _RARITY_BITS
_COUNTER_BITS, _COUNTER_BLOCK_BITS = 20, 12
_WORDS_PER_EXTRA_SHARED = 50
_ENTRIES_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 18
_EPSILON = 1e-6  # Prevents floating-point rounding from rejecting a valid pair.


@dataclass(frozen=True)
class LineSettings:
    """Similarity threshold for duplicate lines. The other settings only affect performance."""

    threshold: float = 0.8
    hot_word_count: int = (
        100_000  # Entries of more frequent words are salted across all tasks.
    )
    crowd: int = (
        128  # Entries with more candidates than this are kept without pairwise checks.
    )
    first_lines: int = (
        8  # Number of a word's earliest lines to compare before the rest.
    )

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def min_overlap(self, left_size, right_size):
        """Return the minimum overlap for sets of these sizes, given as arrays or columns."""
        return (left_size + right_size) * (
            self.threshold / (1 + self.threshold)
        ) - _EPSILON

    def extra_shared(self, size):
        """Return how many prefix words beyond the first a set must share, before rounding down."""
        return size * (self.threshold / _WORDS_PER_EXTRA_SHARED)


def candidate_entries(
    documents: DataFrame, lines: DataFrame, settings: LineSettings
) -> DataFrame:
    """Return the prefix entries of `lines` (`handle`, `text`) that may match another line.

    A line that occurs more than once is guaranteed to have an entry in the result.
    """
    counts = word_counts(documents)
    # Words share counters, so in a large corpus even the rarest ones have the median count.
    hot_threshold = _quantize_counts(settings.hot_word_count + 2 * np.median(counts))
    freq_classes = documents.sparkSession.sparkContext.broadcast(
        _quantize_counts(counts)
    )
    estimated_entries = int(counts.sum() * (1 - settings.threshold))
    block_count = max(
        4 * shuffle_partitions(lines), estimated_entries // _ENTRIES_PER_BATCH
    )

    def is_hot(entries: np.ndarray) -> np.ndarray:
        return entries["word"] >> _HASH_BITS > hot_threshold

    def pack_entries(batches: Batches) -> Batches:
        chunks = (
            _entries(batch, freq_classes.value, settings)
            for batch in split_batches(batches)
        )
        for entries in _coalesce_batches(chunks):
            block_ids = (
                entries["word"] + is_hot(entries) * entries["handle"]
            ) % block_count
            order = np.argsort(block_ids)
            runs = run_offsets(block_ids[order])
            packed = binary_array(entries.take(order), runs)
            yield pa.record_batch(
                {"block": block_ids[order[runs[:-1]]], "entries": packed}
            )

    def filter_entries(batches: Batches) -> Batches:
        for block in iter_groups(batches, ["block"]):
            entries = np.frombuffer(
                b"".join(block["entries"].to_pylist()), _ENTRY_DTYPE
            )
            entries, is_duplicate = _deduplicate_entries(entries)
            is_first = entries["reach"] == _full_reach(entries["size"], settings)
            always_keep = is_hot(entries) | (is_duplicate & is_first)
            candidates = entries[always_keep | _candidate_mask(entries, settings)]
            yield pa.record_batch(
                {name: candidates[name].copy() for name in _ENTRY_DTYPE.names}
            )

    return (
        lines.select("handle", "text")
        .mapInArrow(pack_entries, "block long, entries binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(filter_entries, _ENTRY_SCHEMA)
    )


def bitmap_distance(left: Column, right: Column) -> Column:
    """Return the bitmap Hamming distance, a lower bound on the lines' symmetric difference size."""
    low, high = (
        left[field].bitwiseXOR(right[field]) for field in ("low_bits", "high_bits")
    )
    return F.bit_count(low) + F.bit_count(high)


def may_match(left: Column, right: Column, settings: LineSettings) -> Column:
    """Check whether two entries for the same word pass the length, position and bitmap filters."""
    min_overlap = settings.min_overlap(left["size"], right["size"])
    max_overlap = F.least(left["size"], right["size"], left["reach"], right["reach"])
    return (max_overlap >= min_overlap) & (
        bitmap_distance(left, right) <= left["size"] + right["size"] - 2 * min_overlap
    )


def word_counts(documents: DataFrame) -> np.ndarray:
    """Estimate corpus word frequencies using a fixed-size array of hash-indexed counters.

    A rare word that collides with a common one just sorts later. Any word order gives exact join
    results, as long as all lines use the same one.
    """

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in split_batches(batches):
            np.add.at(counts, _counter_index(find_words(batch["text"]).hashes), 1)
        bounds = np.arange(0, len(counts) + 1, 1 << _COUNTER_BLOCK_BITS)
        blocks = pa.record_batch(
            {"first": bounds[:-1], "counts": binary_array(counts, bounds)}
        )
        yield blocks.filter(np.add.reduceat(counts, bounds[:-1]) > 0)

    def merge_counts(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, counts in zip(batch["first"].to_pylist(), batch["counts"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        for offset, counts in sums.items():
            yield pa.record_batch({"first": [offset], "counts": [counts.tobytes()]})

    schema = "first long, counts binary"
    df = documents.select(text_or_empty().alias("text"))
    totals = np.zeros(1 << _COUNTER_BITS, np.int64)
    blocks = (
        df.mapInArrow(count_words, schema)
        .repartition("first")
        .mapInArrow(merge_counts, schema)
    )
    for offset, counts in blocks.collect():
        totals[offset : offset + (1 << _COUNTER_BLOCK_BITS)] = np.frombuffer(
            counts, np.int64
        )
    return totals


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _COUNTER_BITS)).view(np.int64)


def _quantize_counts(counts):
    """Quantize counts to log-scale frequency classes that fit in one byte."""
    return (5 * np.log2(counts + 1)).astype(np.uint8)


def _full_reach(sizes: np.ndarray, settings: LineSettings) -> np.ndarray:
    return sizes + settings.extra_shared(sizes).astype(np.int64)


def _entries(
    lines: pa.RecordBatch, freq_classes: np.ndarray, settings: LineSettings
) -> np.ndarray:
    """Build a batch's prefix entries from up to two copies per line, enough to flag duplicates."""
    order = np.argsort(lines["handle"].to_numpy())
    copy_indices = ranges(0, np.diff(run_offsets(lines["handle"].to_numpy()[order])))
    lines = lines.take(order[copy_indices < 2])

    words = find_words(lines["text"])
    word_bits = _HASH_BITS + _RARITY_BITS
    keys = owners(words.counts) << word_bits
    keys |= freq_classes[_counter_index(words.hashes)].astype(np.int64) << _HASH_BITS
    keys |= (words.hashes >> (64 - _HASH_BITS)).view(np.int64)
    keys.sort()
    keys = keys[run_offsets(keys)[:-1]]
    runs = run_offsets(keys >> word_bits)
    starts, sizes = runs[:-1], np.diff(runs)

    per_line = np.empty(len(sizes), _ENTRY_DTYPE)
    per_line["handle"] = lines["handle"].to_numpy()[keys[starts] >> word_bits]
    per_line["size"], per_line["reach"] = sizes, _full_reach(sizes, settings)
    per_line["high_bits"] = np.bitwise_xor.reduceat(
        (keys >> 6 & 1) << (keys & 63), starts
    )
    per_line["low_bits"] = (
        np.bitwise_xor.reduceat(1 << (keys & 63), starts) ^ per_line["high_bits"]
    )
    min_overlap = np.ceil(sizes * settings.threshold - _EPSILON).astype(np.int64)
    prefix_lengths = np.minimum(per_line["reach"] - min_overlap + 1, sizes)
    entries = per_line.take(owners(prefix_lengths))
    entries["word"] = keys[ranges(starts, prefix_lengths)] & ((1 << word_bits) - 1)
    entries["reach"] -= ranges(0, prefix_lengths)
    return entries


def _coalesce_batches(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine entry arrays into larger batches to reduce the number of shuffled blocks."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
        if len(buffer) >= _ENTRIES_PER_BATCH * _ENTRY_DTYPE.itemsize:
            yield np.frombuffer(buffer, _ENTRY_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _ENTRY_DTYPE)


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct entries and a mask of those that occurred more than once."""
    order = np.argsort(entries["word"] ^ entries["handle"])
    runs = run_offsets(entries["word"][order], entries["handle"][order])
    return entries.take(order[runs[:-1]]), np.diff(runs) > 1


def _candidate_mask(entries: np.ndarray, settings: LineSettings) -> np.ndarray:
    """Flag entries in a pair that passes the `may_match` filters or an oversized candidate set."""
    # Sorted by word and size, an entry's smaller candidates form a contiguous range before it.
    word_keys = np.unique(entries["word"], return_inverse=True)[1] << 32
    order = np.argsort(word_keys + entries["size"])
    word_keys = word_keys[order]
    sizes = entries["size"][order]
    max_overlap = entries["reach"][order]
    low, high = (
        entries[field][order].view(np.uint64) for field in ("low_bits", "high_bits")
    )
    indexed_rows = np.flatnonzero(max_overlap >= settings.min_overlap(sizes, sizes))
    keys = (word_keys + sizes)[indexed_rows]
    min_size = np.ceil(sizes * settings.threshold - _EPSILON).astype(np.int64)
    max_size = np.minimum(
        sizes, max_overlap / settings.threshold + max_overlap - sizes + _EPSILON
    )
    starts = np.searchsorted(keys, word_keys + min_size)
    ends = np.maximum(
        starts, np.searchsorted(keys, word_keys + max_size.astype(np.int64), "right")
    )

    mask = ends - starts > settings.crowd
    opened, closed = (
        np.bincount(bounds[mask], minlength=len(keys) + 1) for bounds in (starts, ends)
    )
    pair_counts = np.where(mask, 0, ends - starts)
    mask[indexed_rows[lengths_to_offsets(opened - closed)[1:-1] > 0]] = True
    for start, end in chunk_bounds(pair_counts, _PAIRS_PER_BATCH):
        left = start + owners(pair_counts[start:end])
        right = indexed_rows[ranges(starts[start:end], pair_counts[start:end])]
        min_overlap = settings.min_overlap(sizes[left], sizes[right])
        distance = sum(
            np.bitwise_count(bits[left] ^ bits[right]) for bits in (low, high)
        )
        passes_bitmap = distance <= sizes[left] + sizes[right] - 2 * min_overlap
        is_candidate = (
            passes_bitmap & (max_overlap[right] >= min_overlap) & (left != right)
        )
        mask[left[is_candidate]] = mask[right[is_candidate]] = True
    input_order_mask = np.empty_like(mask)
    input_order_mask[order] = mask
    return input_order_mask
