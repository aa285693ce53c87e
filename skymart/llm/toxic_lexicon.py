"""Toxicity lexicon training using log-odds with a Dirichlet prior.

Labels are document-level, so most words in a toxic document are benign, and duplicates of that
document would inflate the scores of its rare words. Counts therefore measure distinct contexts. A
word is counted only when it has new neighbours on both sides, which near-duplicates rarely provide.
A stem (word prefix) is counted once per fold for each distinct word that starts with it. Both
counts are capped per document. Stems allow unseen inflections to be scored.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skymart.llm.arrays import Batches, owners, ranges, run_offsets, split_batches
from skymart.llm.words import PREFIX_BYTE_MASKS, Words, find_words
from skymart.scratch import Workspace

FOLDS = 5

# A term's kind is its stem length in bytes, or 0 for a whole word.
_WHOLE_WORD = 0
_STEM_BYTES = (4, 5, 6, 7, 8)
_MAX_COUNT_PER_DOCUMENT = 3
_NEIGHBOUR_BITS = 16
# Out-of-vocabulary (OOV) words must score below zero, or a passage would never end.
_MILDEST_BACKGROUND = -0.005
_HARSHEST_BACKGROUND = -1.0


@dataclass(frozen=True)
class LexiconSettings:
    """Smoothing and significance thresholds for selecting lexicon terms."""

    prior_count: float = (
        1.0  # Pseudocount per term, split by each label's share of all words.
    )
    min_log_odds: float = 3.0
    min_log_likelihood_ratio: float = 10.0


@dataclass(frozen=True)
class Lexicon:
    """Toxic-versus-clean log-odds per term, with a `background` score for OOV words."""

    terms: dict[int, tuple[np.ndarray, np.ndarray]]  # Maps kind to (terms, log-odds).
    background: float

    def scores(self, words: Words) -> np.ndarray:
        """Return each word's log-odds, falling back to its longest known stem, then `background`."""
        scores = np.full(len(words.hashes), self.background)
        for kind in (*_STEM_BYTES, _WHOLE_WORD):
            terms, log_odds = self.terms[kind]
            keys = words.heads & PREFIX_BYTE_MASKS[kind] if kind else words.hashes
            indices = (
                pc.index_in(keys.view(np.int64), pa.array(terms))
                .fill_null(-1)
                .to_numpy()
            )
            scores[indices >= 0] = log_odds[indices[indices >= 0]]
        return scores


def example_fold() -> Column:
    """Return the cross-validation fold derived from the `example` column."""
    return F.pmod("example", F.lit(FOLDS))


def fit_lexicons(
    examples: DataFrame, settings: LexiconSettings, workspace: Workspace
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all examples.

    `examples` has `text`, a boolean `toxic` label and an integer `example` id. Only significant
    terms are collected to the driver, so the result is bounded by the toxic examples' vocabulary.
    """
    term_counts = workspace.store(_term_counts(examples, workspace))
    training_counts = term_counts.withColumn(
        "left_out", F.explode(F.sequence(F.lit(0), F.lit(FOLDS)))
    ).select(
        "left_out",
        "kind",
        "term",
        _out_of_fold_count("toxic"),
        _out_of_fold_count("clean"),
    )
    totals = training_counts.groupBy("left_out", "kind").agg(
        (F.sum("toxic") + 1).alias("all_toxic"), (F.sum("clean") + 1).alias("all_clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = F.col("all_toxic") / (F.col("all_toxic") + F.col("all_clean"))
    prior = settings.prior_count
    log_odds = F.log((toxic / toxic_rate + prior) / (clean / (1 - toxic_rate) + prior))
    log_likelihood_ratio = _log_likelihood_term(
        toxic, (toxic + clean) * toxic_rate
    ) + _log_likelihood_term(clean, (toxic + clean) * (1 - toxic_rate))
    rows = (
        training_counts.filter(toxic > 0)
        .join(F.broadcast(totals), ["left_out", "kind"])
        .withColumn("log_odds", log_odds)
        .filter(F.col("log_odds") >= settings.min_log_odds)
        .filter(log_likelihood_ratio >= settings.min_log_likelihood_ratio)
        .orderBy("term")
        .collect()
    )
    return [
        _build_lexicon([row for row in rows if row.left_out == fold])
        for fold in range(FOLDS + 1)
    ]


def _term_counts(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Return arrays of per-fold `toxic` and `clean` counts for each `kind` and `term`."""
    side = F.shiftright("neighbour", _NEIGHBOUR_BITS)
    new_neighbour_counts = (F.count_if(side == n) for n in (0, 1))
    example_counts = workspace.store(
        _neighbours(examples)
        .repartition("word")
        .select(
            "example",
            "toxic",
            "word",
            "head",
            F.explode("neighbours").alias("neighbour"),
        )
        .groupBy("word", "head", "toxic", "neighbour")
        .agg(F.min("example").alias("example"))
        .groupBy("word", "head", "toxic", "example")
        .agg(F.least(*new_neighbour_counts).alias("count"))
    )
    word_counts = example_counts.select(
        F.lit(_WHOLE_WORD).alias("kind"),
        F.col("word").alias("term"),
        "toxic",
        "example",
        "count",
    )
    stem_counts = (
        example_counts.filter(F.col("count") > 0)
        .groupBy("word", "head", "toxic", example_fold())
        .agg(F.min_by("example", F.xxhash64("word", "example")).alias("example"))
        .withColumn("kind", F.explode(F.lit(list(_STEM_BYTES))))
        .filter("shiftrightunsigned(head, 8 * kind - 8) != 0")
        .withColumn("term", F.expr("head & shiftrightunsigned(-1L, 64 - 8 * kind)"))
        .groupBy("kind", "term", "toxic", "example")
        .count()
    )
    capped_count = F.least("count", F.lit(_MAX_COUNT_PER_DOCUMENT))

    def sum_by_fold(has_label: Column) -> Column:
        fold_conditions = (
            has_label & (example_fold() == fold) for fold in range(FOLDS)
        )
        return F.array(
            *(
                F.sum(F.when(condition, capped_count).otherwise(0))
                for condition in fold_conditions
            )
        )

    return (
        word_counts.union(stem_counts)
        .groupBy("kind", "term")
        .agg(
            sum_by_fold(F.col("toxic")).alias("toxic"),
            sum_by_fold(~F.col("toxic")).alias("clean"),
        )
    )


def _neighbours(examples: DataFrame) -> DataFrame:
    """Return the distinct `neighbours` of each word in each example.

    A neighbour is a truncated hash with an extra bit set if it follows the word. Each example
    emits one row per distinct word, which keeps frequent words from becoming hot keys.
    """

    def extract_neighbours(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = find_words(batch["text"])
            text_indices = owners(words.counts)
            positions = ranges(0, words.counts)
            right_flag = 1 << _NEIGHBOUR_BITS
            short_hashes = words.hashes.view(np.int64) & right_flag - 1
            neighbours_by_side = (
                np.roll(short_hashes, 1) * (positions > 0),
                np.roll(short_hashes, -1) * (positions < words.counts[text_indices] - 1)
                + right_flag,
            )
            group_keys = words.hashes + text_indices.view(np.uint64)
            order = np.argsort(group_keys)
            offsets = run_offsets(group_keys[order])
            row_ids, first_indices = owners(np.diff(offsets)), order[offsets[:-1]]
            pairs = np.sort(
                np.concatenate(
                    [
                        row_ids * 2 * right_flag + side[order]
                        for side in neighbours_by_side
                    ]
                )
            )
            row_ids, neighbours = np.divmod(
                pairs[run_offsets(pairs)[:-1]], 2 * right_flag
            )
            yield pa.record_batch(
                {
                    "example": batch["example"].take(text_indices[first_indices]),
                    "toxic": batch["toxic"].take(text_indices[first_indices]),
                    "word": words.hashes[first_indices].view(np.int64),
                    "head": words.heads[first_indices].view(np.int64),
                    "neighbours": pa.ListArray.from_arrays(
                        run_offsets(row_ids).astype(np.int32),
                        neighbours.astype(np.int32),
                    ),
                }
            )

    schema = "example int, toxic boolean, word long, head long, neighbours array<int>"
    return examples.select("example", "toxic", "text").mapInArrow(
        extract_neighbours, schema
    )


def _out_of_fold_count(counts_col: str) -> Column:
    total = sum(F.col(counts_col)[fold] for fold in range(FOLDS))
    return (total - F.coalesce(F.get(counts_col, "left_out"), F.lit(0))).alias(
        counts_col
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _build_lexicon(rows: Sequence[Row]) -> Lexicon:
    terms = {
        kind: (
            np.array([row.term for row in rows if row.kind == kind], np.int64),
            np.array([row.log_odds for row in rows if row.kind == kind]),
        )
        for kind in (_WHOLE_WORD, *_STEM_BYTES)
    }
    word_rows = [row for row in rows if row.kind == _WHOLE_WORD]
    toxic_oov_rate = 1 - sum(row.toxic / row.all_toxic for row in word_rows)
    clean_oov_rate = 1 - sum(row.clean / row.all_clean for row in word_rows)
    background = math.log(toxic_oov_rate / clean_oov_rate)
    return Lexicon(
        terms, min(max(background, _HARSHEST_BACKGROUND), _MILDEST_BACKGROUND)
    )
