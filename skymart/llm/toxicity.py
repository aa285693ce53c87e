"""Document toxicity scoring based on maximal scoring passages.

Each word has a toxic-versus-clean log-odds score. A linear-time scan finds all maximal scoring
passages (Ruzzo and Tompa, 1999), so a toxic passage is not diluted by long surrounding text.

In clean text of n words, about `K * n * exp(-decay * s)` passages reach a score of s by chance
(Karlin and Altschul, 1990). Both constants are fitted on clean examples scored with out-of-fold
lexicons. A document's significant passages are combined using the sum statistic of Karlin and
Altschul (1993), and the resulting p-value updates the toxic class prior to give the final score.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.arrays import split_batches
from skymart.llm.documents import text_or_empty
from skymart.llm.toxic_lexicon import (
    Lexicon,
    LexiconSettings,
    fit_lexicons,
    example_fold,
)
from skymart.llm.words import find_words
from skymart.scratch import Workspace

REJECT_THRESHOLD = 0.7

_PASSAGE_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()}
)
_SCAN_ARROW_TYPE = pa.struct(
    {"words": pa.int64(), "passages": pa.list_(_PASSAGE_ARROW_TYPE)}
)
_SCAN_SCHEMA = (
    "words long, passages array<struct<start: int, end: int, log_odds: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme-value distribution of clean passage scores, and the prior log-odds."""

    lexicon: Lexicon
    decay: float
    log_k: float
    prior_log_odds: float


class Segment(NamedTuple):
    """An inclusive word range, with the cumulative scores before and after it."""

    first: int
    last: int
    before: float
    after: float
    lower: (
        int  # Index of the nearest earlier segment with a lower `before` score, or -1.
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = 15_000,
    settings: LexiconSettings = LexiconSettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a `toxic` label of 0 or 1 in `labels`.

    At most `max_examples_per_label` ids per class are sampled by hash. Null ids and labels are
    ignored, and an id with conflicting labels is treated as toxic. If either class has no examples,
    the lexicon is empty and every document scores 0.
    """
    doc_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with Workspace(documents.sparkSession, "toxicity") as workspace:
        doc_labels = workspace.store(doc_labels)
        label_counts = dict(doc_labels.groupBy("toxic").count().collect())
        toxic_sample, clean_sample = (
            doc_labels.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_examples_per_label)
            for label in (True, False)
        )
        examples = workspace.store(
            documents.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(toxic_sample.union(clean_sample)), "doc_id")
            .select(F.hash("text").alias("example"), "toxic", "text")
            .distinct()
        )
        *fold_lexicons, lexicon = fit_lexicons(examples, settings, workspace)
        decay, log_k = _fit_null_distribution(
            examples.filter(~F.col("toxic")), fold_lexicons, settings.min_log_odds
        )
    prior_log_odds = math.log(
        (label_counts.get(True, 0) + 1) / (label_counts.get(False, 0) + 1)
    )
    return ToxicityModel(lexicon, decay, log_k, prior_log_odds)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and significant `passages` to each row, without a shuffle.

    Each passage has zero-based code point offsets `start` and `end`, `log_odds` and `surprise` (the
    negative log of the expected number of such passages in clean text of the same length). Texts
    with no significant passages, including null and empty ones, score 0. Only `text` is read, so
    null or duplicate ids have no effect. Existing `score` and `passages` columns are replaced.
    """
    return _score_documents(documents.drop("score", "passages"), model).select(
        "row.*", "score", "passages"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input columns."""
    return (
        _score_documents(documents, model)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )


def maximal_segments(hits: Iterable[tuple[int, float, float]]) -> list[Segment]:
    """Find all maximal scoring segments using the Ruzzo-Tompa algorithm.

    `hits` holds each positive-scoring word's index and the cumulative scores before and after it.
    """
    segments: list[Segment] = []
    for last, score_before, score_after in hits:
        first, lower_index = last, len(segments) - 1
        while True:
            while lower_index >= 0 and segments[lower_index].before >= score_before:
                lower_index = segments[lower_index].lower
            if lower_index < 0 or segments[lower_index].after >= score_after:
                break
            to_merge = segments[lower_index]
            del segments[lower_index:]
            first = to_merge.first
            score_before = to_merge.before
            lower_index = to_merge.lower
        segments.append(Segment(first, last, score_before, score_after, lower_index))
    return segments


def _scan_passages(lexicon: Lexicon) -> Column:
    """Return a struct of the word count (`words`) and maximal scoring `passages` of `text`."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = find_words(texts)
        scores = lexicon.scores(words)
        hits = np.flatnonzero(scores > 0)
        text_indices = np.searchsorted(words.offsets, hits, "right") - 1
        starts = words.code_points(text_indices, words.starts[hits]).tolist()
        ends = words.code_points(text_indices, words.ends[hits]).tolist()
        passages_by_text = []
        for text_index, (first, end) in enumerate(
            pairwise(np.searchsorted(hits, words.offsets))
        ):
            segments = []
            if first < end:
                text_hits = hits[first:end]
                offset = words.offsets[text_index]
                scores_after = np.cumsum(scores[offset : text_hits[-1] + 1])[
                    text_hits - offset
                ]
                scores_before = scores_after - scores[text_hits]
                segments = maximal_segments(
                    zip(
                        range(first, end), scores_before.tolist(), scores_after.tolist()
                    )
                )
            passages_by_text.append(
                [(starts[s.first], ends[s.last], s.after - s.before) for s in segments]
            )
        return pa.array(
            zip(words.counts.tolist(), passages_by_text),
            _SCAN_ARROW_TYPE,
            size=len(passages_by_text),
        )

    @F.arrow_udf(_SCAN_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        batches = split_batches(iter([pa.record_batch({"text": texts})]))
        results = [scan_batch(batch["text"]) for batch in batches]
        return pa.chunked_array(results, _SCAN_ARROW_TYPE).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return scan.asNondeterministic()(text_or_empty())


def _fit_null_distribution(
    clean_examples: DataFrame, fold_lexicons: Sequence[Lexicon], cutoff: float
) -> tuple[float, float]:
    """Estimate the decay and log K from passages scoring above `cutoff` (Altschul et al., 2001).

    A pseudo-observation at `cutoff + 1` keeps both estimates defined when clean text has no
    passages. In that case the decay is 1, the theoretical value for true log-odds.
    """
    fold_scans = (
        clean_examples.filter(example_fold() == fold).select(
            _scan_passages(lexicon).alias("scan")
        )
        for fold, lexicon in enumerate(fold_lexicons)
    )
    excess = F.aggregate(
        "scan.passages.log_odds", F.lit(0.0), lambda acc, score: acc + score - cutoff
    )
    aggregations = F.sum("scan.words"), F.sum(F.size("scan.passages")), F.sum(excess)
    totals = reduce(DataFrame.union, fold_scans).agg(*aggregations).first()
    num_words, num_passages, total_excess = (
        round(value or 0, 6) + 1 for value in totals
    )
    decay = num_passages / total_excess
    return decay, math.log(num_passages / num_words) + decay * cutoff


def _score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    log_search_space = model.log_k + F.log("scan.words")
    scored_passages = F.transform(
        "scan.passages",
        lambda passage: passage.withField(
            "surprise", model.decay * passage["log_odds"] - log_search_space
        ),
    )
    # The Bayes factor for a p-value is bounded above by -1 / (e p ln p) (Sellke et al., 2001).
    surprise = F.col("surprise")
    log_odds = (
        model.prior_log_odds + surprise - 1 - F.log(F.greatest(surprise, F.lit(1.0)))
    )
    return (
        documents.select(
            F.struct("*").alias("row"), _scan_passages(model.lexicon).alias("scan")
        )
        .withColumn(
            "passages",
            F.filter(scored_passages, lambda passage: passage["surprise"] > 0),
        )
        .withColumn("surprise", _joint_significance(F.col("passages.surprise")))
        .withColumn("score", -F.expm1(-surprise) / (1 + F.exp(-log_odds)))
    )


def _joint_significance(surprises: Column) -> Column:
    """Return the joint negative log p-value of the top r passages, maximised over r.

    The probability of reaching their sum t by chance is about `exp(-t) * t**(r-1) / (r! * (r-1)!)`.
    """

    def make_state(
        count: Column, total: Column, log_factorials: Column, max_surprise: Column
    ) -> Column:
        return F.array(count, total, log_factorials, max_surprise)

    def update_state(acc: Column, surprise: Column) -> Column:
        count, total = acc[0] + 1, acc[1] + surprise
        log_factorials = acc[2] + F.log(count * F.greatest(count - 1, F.lit(1.0)))
        joint_surprise = total - (count - 1) * F.log(total) + log_factorials
        return make_state(
            count, total, log_factorials, F.greatest(acc[3], joint_surprise)
        )

    return F.aggregate(
        F.sort_array(surprises, asc=False), make_state(*[F.lit(0.0)] * 4), update_state
    )[3]
