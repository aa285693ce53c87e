"""Corpus-wide passage deduplication based on line or paragraph hashes.

Each unit (a line or paragraph) is normalised to lowercase words, hashed and grouped by digest
across the corpus. The first occurrence, by document id and then position, is kept. Later
occurrences are merged with adjacent duplicate units and removed if the result has at least
`min_words` words or covers the whole document.

A passage pasted into the middle of a line changes that line's digest, so word spans are also
hashed as units. Each span is a seed n-gram plus a margin on both sides. Every window of `min_words`
words selects a seed (winnowing, Schleimer et al., 2003) and is contained in that seed's span, so
all copies of the window share the seed. Spans that share a seed but differ may contain the boundary
of a duplicate. Every `min_words`-gram in those spans is hashed to locate the exact boundary word.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.arrays import Batches, owners, ranges, split_batches
from skymart.llm.documents import (
    DOCUMENT_KEY,
    rank_to_doc_id,
    key_columns,
    rewrite_texts,
    text_or_empty,
)
from skymart.llm.words import Words, find_words
from skymart.scratch import Workspace

LINES = rb"\n"
PARAGRAPHS = rb"\n[ \t\r]*\n"

# Used alongside the default `run_hashes` base to produce 128-bit digests.
_SECOND_BASE = 0xD1342543DE82EF95
_DIGEST = ["digest_high", "digest_low"]
_UNIT_SCHEMA = (
    "doc_rank long, text_hash long, seed long, digest_high long, digest_low long, first_word int,"
    " words int, start int, length int, ends_text boolean"
)


@dataclass(frozen=True)
class PassageSettings:
    """Settings for the deduplication unit and the minimum length of a removed passage.

    Duplicates of at least `min_words` words are removed in full, regardless of position.
    `sure_words` is the span length and affects only performance. If it is None, only whole lines or
    paragraphs are compared, and a `min_words` of 1 then removes every duplicate, however short. A
    document made up entirely of duplicate units is emptied regardless of its length.
    """

    separator: bytes = LINES
    min_words: int = 35
    sure_words: int | None = 50

    def __post_init__(self) -> None:
        if (
            self.min_words < 1
            or self.sure_words is not None
            and self.sure_words < self.min_words
        ):
            raise ValueError("1 <= min_words <= sure_words must hold")


def find_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return the duplicate passages to remove, with their document keys.

    `start` and `end` are zero-based code point offsets into the original text. `source_doc_id` and
    `source_start` locate the earliest occurrence of the passage's first unit.
    """
    with Workspace(documents.sparkSession, "passages") as workspace:
        units = workspace.store(_extract_units(documents, settings))
        shared_seeds = units.groupBy("seed").count().filter(F.col("count") > 1)
        # Materialize both sides of the join so AQE can split skewed keys.
        candidates = workspace.store(
            units.join(workspace.store(shared_seeds), "seed", "left_semi")
        )
        workspace.release(units)
        first_occurrences, duplicates = _split_first_and_repeats(
            candidates, ["seed", *_DIGEST], workspace
        )
        if settings.sure_words:
            ngrams = workspace.store(
                _extract_ngrams(
                    documents,
                    _partial_match_spans(first_occurrences, workspace),
                    settings,
                )
            )
            duplicates = duplicates.unionByName(
                _split_first_and_repeats(ngrams, _DIGEST, workspace)[1]
            )
        should_remove = (F.col("words") >= settings.min_words) | F.col("is_whole_text")
        return workspace.result(
            _merge_into_passages(duplicates).filter(should_remove).drop("is_whole_text")
        )


def remove_repeated_passages(
    documents: DataFrame,
    settings: PassageSettings = PassageSettings(),
    listed_as: str | None = "removed",
) -> DataFrame:
    """Remove duplicate passages from each row's `text` and record them in the `listed_as` column.

    Null texts, empty texts and lines without words are unchanged. Rows with the same id and text
    count as one document and get the same result; different texts sharing an id are ordered by
    hash. Null ids sort last.
    """
    passages = find_repeated_passages(documents, settings)
    return rewrite_texts(documents, passages, _remove_passages, listed_as)


def _split_first_and_repeats(
    units: DataFrame, dedup_keys: list[str], workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence per key as `source`, and the later duplicates joined to it."""
    occurrence = F.struct(*DOCUMENT_KEY, "start", "first_word", "words")
    first_occurrences = workspace.store(
        units.groupBy(*dedup_keys).agg(
            F.min(occurrence).alias("source"), F.count("*").alias("copies")
        )
    )
    sources = first_occurrences.filter(F.col("copies") > 1)
    return first_occurrences, units.join(sources, dedup_keys).filter(
        occurrence > F.col("source")
    )


def _partial_match_spans(
    first_occurrences: DataFrame, workspace: Workspace
) -> DataFrame:
    """Collect each document's first-occurrence spans that share a seed with a different span."""
    shared_seeds = workspace.store(
        first_occurrences.groupBy("seed").count().filter(F.col("count") > 1)
    )
    return (
        first_occurrences.join(shared_seeds, "seed", "left_semi")
        .select("source.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("first_word", "words")).alias("stretches"))
    )


def _extract_units(documents: DataFrame, settings: PassageSettings) -> DataFrame:
    """Hash all lines or paragraphs (each is its own seed) and, if enabled, all anchored spans."""

    def hash_units(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = find_words(batch["text"])
            first_words, word_counts, *word_bounds = _line_spans(
                words, settings.separator
            )
            seeds = words.run_hashes(first_words, word_counts)
            if settings.sure_words:
                array_pairs = zip(
                    (first_words, word_counts, seeds), _anchored_spans(words, settings)
                )
                first_words, word_counts, seeds = map(np.concatenate, array_pairs)
            yield _unit_rows(
                batch, words, first_words, word_counts, seeds, *word_bounds
            )

    return _select_texts(documents).mapInArrow(hash_units, _UNIT_SCHEMA)


def _extract_ngrams(
    documents: DataFrame, partial_matches: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Hash every `min_words`-gram in the partially matching spans. Seeds are unused and set to 0."""

    def hash_ngrams(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words, spans = find_words(batch["text"]), batch["stretches"]
            text_indices = owners(spans.value_lengths().to_numpy())
            span_starts, span_lengths = (
                field.to_numpy() for field in spans.flatten().flatten()
            )
            ngram_counts = np.maximum(span_lengths - settings.min_words + 1, 0)
            first_words = np.unique(
                ranges(words.offsets[text_indices] + span_starts, ngram_counts)
            )
            word_counts = np.full(len(first_words), settings.min_words)
            word_bounds = _line_spans(words, settings.separator)[2:]
            yield _unit_rows(
                batch,
                words,
                first_words,
                word_counts,
                np.zeros_like(first_words),
                *word_bounds
            )

    return (
        _select_texts(documents)
        .join(partial_matches, DOCUMENT_KEY)
        .mapInArrow(hash_ngrams, _UNIT_SCHEMA)
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(*key_columns(), text_or_empty().alias("text"))


def _unit_rows(
    batch: pa.RecordBatch,
    words: Words,
    first_words: np.ndarray,
    word_counts: np.ndarray,
    seeds: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(words.offsets, first_words, "right") - 1
    starts = words.code_points(text_indices, word_starts[first_words])
    ends = words.code_points(text_indices, word_ends[first_words + word_counts - 1])
    return pa.record_batch(
        {
            **{name: batch[name].take(text_indices) for name in DOCUMENT_KEY},
            "seed": seeds.view(np.int64),
            "digest_high": words.run_hashes(first_words, word_counts).view(np.int64),
            "digest_low": words.run_hashes(first_words, word_counts, _SECOND_BASE).view(
                np.int64
            ),
            "first_word": (first_words - words.offsets[text_indices]).astype(np.int32),
            "words": word_counts.astype(np.int32),
            "start": starts.astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "ends_text": first_words + word_counts == words.offsets[text_indices + 1],
        }
    )


def _line_spans(words: Words, separator: bytes) -> tuple[np.ndarray, ...]:
    """Return each line's first word index and word count, and each word's start and end byte."""
    separator_ends = [
        match.end() for match in re.finditer(separator, words.data.tobytes())
    ]
    byte_offsets = np.union1d(words.text_starts, np.array(separator_ends, np.int64))
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    nonempty_lines = np.flatnonzero(np.diff(word_offsets))
    first_words = word_offsets[nonempty_lines]
    word_counts = np.diff(word_offsets)[nonempty_lines]

    # Extend each word over trailing punctuation and whitespace, and a line's first word back to
    # the start of the line.
    starts = words.starts.copy()
    ends = np.roll(words.starts, -1)
    starts[first_words], ends[first_words + word_counts - 1] = (
        byte_offsets[nonempty_lines],
        byte_offsets[nonempty_lines + 1],
    )
    ends = np.minimum(ends, np.repeat(words.text_starts[1:] - 1, words.counts))
    return first_words, word_counts, starts, ends


def _anchored_spans(words: Words, settings: PassageSettings) -> tuple[np.ndarray, ...]:
    """Return the first word index, word count and seed hash of the span around each minimizer."""
    margin = min(settings.sure_words - settings.min_words, settings.min_words // 2)
    seed_size = settings.min_words - margin
    anchors = _find_minimizers(words, seed_size, settings.min_words)
    text_indices = np.searchsorted(words.offsets, anchors, "right") - 1
    starts = np.maximum(anchors - margin, words.offsets[text_indices])
    ends = np.minimum(anchors + seed_size + margin, words.offsets[text_indices + 1])
    return starts, ends - starts, words.run_hashes(anchors, seed_size)


def _find_minimizers(words: Words, ngram_size: int, window_size: int) -> np.ndarray:
    """Return the distinct start indices of the minimum-hash n-gram in each window of a text."""
    num_windows = len(words.hashes) - window_size + 1
    if num_windows < 1:
        return np.zeros(0, np.int64)
    hashes = words.run_hashes(np.arange(len(words.hashes) - ngram_size + 1), ngram_size)
    min_hashes = hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int64)
    for offset in range(1, window_size - ngram_size + 1):
        shifted = hashes[offset : offset + num_windows]
        np.putmask(min_offsets, shifted < min_hashes, offset)
        np.minimum(min_hashes, shifted, out=min_hashes)
    text_indices = owners(words.counts)
    valid_starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[window_size - 1 :]
    )
    is_minimizer = np.zeros(len(hashes), bool)
    is_minimizer[valid_starts + min_offsets[valid_starts]] = True
    return np.flatnonzero(is_minimizer)


def _merge_into_passages(units: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent word ranges into passages."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word", "words")
    end_word = F.col("first_word") + F.col("words")
    prev_max_end = F.max(end_word).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    source = F.min(F.struct("start", "source"))["source"]
    return (
        units.withColumn("is_apart", F.col("first_word") > prev_max_end)
        .withColumn("passage", F.count_if("is_apart").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "passage")
        .agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("length")).alias("end"),
            (F.max(end_word) - F.min("first_word")).alias("words"),
            rank_to_doc_id(source["doc_rank"]).alias("source_doc_id"),
            source["start"].alias("source_start"),
            ((F.min("first_word") == 0) & F.bool_or("ends_text")).alias(
                "is_whole_text"
            ),
        )
        .drop("passage")
    )


def _remove_passages(text: Column, passages: Column) -> Column:
    starts = F.array_prepend(passages["end"], 0)
    ends = F.array_append(passages["start"], F.length(text))
    retained_parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(retained_parts, "")
