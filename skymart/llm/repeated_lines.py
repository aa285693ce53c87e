"""Corpus-wide near-duplicate line removal based on word-set Jaccard similarity.

Lines are ordered by document id, then by position. A line is removed if its similarity to any
earlier line meets the threshold, even if that line is also removed. The similarity join is exact:
`line_index` prunes candidates with no false negatives, and each pair is verified against its text.

One match is enough to remove a line, so large clusters of similar lines avoid an all-pairs
comparison. Exact duplicates are first reduced to their earliest occurrence. Each remaining line is
checked against its best candidate among each word's earliest lines, and only lines that are still
unmatched are checked against all their candidates.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.arrays import Batches, split_batches
from skymart.llm.documents import (
    DOCUMENT_KEY,
    rank_to_doc_id,
    key_columns,
    evaluate_once,
    rewrite_texts,
    text_or_empty,
)
from skymart.llm.line_index import (
    LineSettings,
    bitmap_distance,
    may_match,
    candidate_entries,
)
from skymart.llm.words import find_words
from skymart.scratch import Workspace

_POSITION_TYPE = "struct<doc_rank: long, text_hash: long, line: int>"


def find_repeated_lines(
    documents: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Return the document key and zero-based `line` number of each duplicate line.

    `source_doc_id` and `source_line` identify an earlier match, and `similarity` is its score.
    Large joins use materialized inputs so AQE can split partitions skewed by common lines or words.
    """
    lines = _split_lines(documents)
    with Workspace(documents.sparkSession, "lines") as workspace:
        entries = workspace.store(candidate_entries(documents, lines, settings))
        candidate_hashes = workspace.store(entries.select("handle").distinct())
        candidate_lines = workspace.store(
            lines.join(candidate_hashes, "handle", "left_semi")
        )
        unique_lines = workspace.store(
            candidate_lines.groupBy("handle", "text").agg(F.min("place").alias("place"))
        )
        exact_duplicates = (
            candidate_lines.join(
                unique_lines.withColumnRenamed("place", "source"), ["handle", "text"]
            )
            .filter(F.col("place") > F.col("source"))
            .select("place", "source", F.lit(1.0).alias("similarity"))
        )
        positioned_entries = workspace.store(
            entries.join(unique_lines.drop("text"), "handle").drop("handle")
        )
        matches = exact_duplicates.union(
            _near_matches(positioned_entries, unique_lines, settings, workspace)
        )
        return workspace.result(
            matches.groupBy("place")
            .agg(F.min(F.struct("source", "similarity")).alias("match"))
            .select(
                "place.*",
                rank_to_doc_id(F.col("match.source.doc_rank")).alias("source_doc_id"),
                F.col("match.source.line").alias("source_line"),
                "match.similarity",
            )
        )


def remove_repeated_lines(
    documents: DataFrame,
    settings: LineSettings = LineSettings(),
    listed_as: str | None = "removed",
) -> DataFrame:
    """Remove duplicate lines from each row's `text` and record them in the `listed_as` column.

    A document whose lines are all removed is kept with empty text. Null texts, empty texts and
    lines without words are unchanged. Rows with the same id and text count as one document and get
    the same result; different texts sharing an id are ordered by hash. Null ids sort last.
    """
    return rewrite_texts(
        documents, find_repeated_lines(documents, settings), _remove_lines, listed_as
    )


def _split_lines(documents: DataFrame) -> DataFrame:
    """Return one row per line: its corpus position (`place`), text hash (`handle`) and `text`."""
    keyed_lines = F.struct(
        *key_columns(), F.split(text_or_empty(), "\n").alias("lines")
    )
    return (
        # `inline` ensures the key is computed once per document rather than once per line.
        documents.select(F.inline(F.array(keyed_lines)))
        .select(*DOCUMENT_KEY, F.posexplode("lines").alias("line", "text"))
        .select(
            F.struct(*DOCUMENT_KEY, "line").alias("place"),
            F.xxhash64("text").alias("handle"),
            "text",
        )
    )


def _near_matches(
    entries: DataFrame,
    unique_lines: DataFrame,
    settings: LineSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return at least one verified earlier match (`source`) for each near-duplicate line."""
    later, earlier = F.col("later"), F.col("earlier")
    position = later["place"].alias("place")
    source = earlier["place"].alias("source")
    rank = F.row_number().over(Window.partitionBy("word").orderBy("place"))
    earliest_entries = entries.withColumn("rank", rank).filter(
        F.col("rank") <= settings.first_lines
    )
    closest_source = F.min(F.struct(bitmap_distance(later, earlier), source))["source"]
    best_pairs = (
        _candidate_pairs(entries, workspace.store(earliest_entries), settings)
        .groupBy(position)
        .agg(closest_source.alias("source"))
    )
    matched_pairs = workspace.store(
        _verify_pairs(workspace.store(best_pairs), unique_lines, settings)
    )

    unmatched_entries = entries.join(matched_pairs, "place", "left_anti")
    extra_overlap = F.floor(
        settings.extra_shared(F.least(later["size"], earlier["size"]))
    )
    remaining_pairs = (
        _candidate_pairs(unmatched_entries, entries, settings)
        .groupBy(position, source, extra_overlap.alias("extra"))
        .count()
        .filter(F.col("count") > F.col("extra"))
    )
    return matched_pairs.union(
        _verify_pairs(workspace.store(remaining_pairs), unique_lines, settings)
    )


def _candidate_pairs(
    later: DataFrame, earlier: DataFrame, settings: LineSettings
) -> DataFrame:
    """Join `later` and `earlier` index entries on `word` and keep pairs that pass all filters."""
    return (
        later.select("word", F.struct("*").alias("later"))
        .join(earlier.select("word", F.struct("*").alias("earlier")), "word")
        .filter(may_match(F.col("later"), F.col("earlier"), settings))
        .filter(F.col("earlier.place") < F.col("later.place"))
    )


def _verify_pairs(
    pairs: DataFrame, unique_lines: DataFrame, settings: LineSettings
) -> DataFrame:
    """Compute each pair's exact Jaccard `similarity` and keep those that meet the threshold."""

    def to_word_sets(lines: pa.Array) -> list[set[int]]:
        words = find_words(lines)
        hashes = words.hashes.tolist()
        offsets = words.offsets.tolist()
        return [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]

    def compute_jaccard(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            set_pairs = zip(
                to_word_sets(batch["text"]), to_word_sets(batch["source_text"])
            )
            similarity = [
                len(left & right) / len(left | right) for left, right in set_pairs
            ]
            pair_batch = batch.select(["place", "source"])
            yield pair_batch.append_column("similarity", pa.array(similarity))

    sources = unique_lines.select(
        F.col("place").alias("source"), F.col("text").alias("source_text")
    )
    return (
        pairs.join(sources, "source")
        .join(unique_lines, "place")
        .select("place", "source", "text", "source_text")
        .mapInArrow(
            compute_jaccard,
            f"place {_POSITION_TYPE}, source {_POSITION_TYPE}, similarity double",
        )
        .filter(F.col("similarity") >= settings.threshold)
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed["line"]
        )
        return F.transform(retained_indices, lambda index: lines[index])

    return F.array_join(evaluate_once(F.split(text, "\n"), filter_lines), "\n")
