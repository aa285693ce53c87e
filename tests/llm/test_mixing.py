import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skymart.llm.mixing import (
    Mix,
    Recipe,
    assign_shards,
    hypergeometric_split,
    source_targets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words
from tests.rows import as_pandas, sort_nulls_first, collect_sorted_tuples

RECIPE = Recipe(
    (5, 2, 1), 1.5, max_repeats=2, whole_documents=False, words_per_shard=4000
)


def make_rows() -> list[tuple]:
    rng = random.Random(15)
    sources = ["web"] * 5 + ["Wiki", "books", "code", "ärger", "", None]
    rows = [
        (
            doc_id,
            " \n".join(generate_words(rng, rng.randint(1, 60))),
            rng.choice(sources),
        )
        for doc_id in range(500)
    ]
    edge_cases = [(doc_id, text, "web") for doc_id, text in EDGE_CASE_ROWS]
    return [*rows, *edge_cases, (600, None, "silent"), (601, "a b " * 5000, "books")]


ROWS = make_rows()


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def mix(spark) -> Mix:
    return Mix(documents(spark, ROWS), RECIPE)


@given(
    st.dictionaries(st.none() | st.text(max_size=2), st.integers(0, 1000), max_size=8)
)
def test_source_targets_match_iterative_redistribution(sizes):
    sources = sorted(name for name in sizes if name is not None) + [None] * (
        None in sizes
    )
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    targets, excess = dict.fromkeys(sources, Fraction(0)), Fraction(3, 2) * sum(
        sizes.values()
    )
    while excess:
        below_cap = [name for name in sources if targets[name] < 2 * sizes[name]]
        for name in below_cap:
            targets[name] += excess * weights[name] / sum(map(weights.get, below_cap))
        excess = sum(max(targets[name] - 2 * sizes[name], 0) for name in sources)
        targets = {name: min(targets[name], 2 * sizes[name]) for name in sources}
    assert source_targets(sizes, RECIPE) == targets


def test_named_weights_exclude_unlisted_sources_and_respect_repeat_cap():
    recipe = Recipe({"a": 3, "b": 1, "absent": 9}, total_share=0.5)
    assert source_targets({"a": 10, "b": 100, "c": 10}, recipe) == {
        "a": 10,
        "b": 50,
        "c": 0,
    }


def test_every_source_meets_target_word_count(mix):
    report = as_pandas(mix.account())
    assert collect_sorted_tuples(mix.account(), "doc_id", "size") == sort_nulls_first(
        (r[0], count_words(r[1])) for r in ROWS
    )
    assert (report.taken <= 2 * report["size"]).all()
    for _, group in report.groupby("source", dropna=False):
        assert set(group.source_size) == {group["size"].sum()}
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 0.5
        copies = (group.taken / group["size"]).dropna()
        assert (copies % 1 > 0).sum() <= 1 and not copies.max() - copies.min() > 1


def test_shards_match_sampling_report_and_are_balanced_and_shuffled(spark, mix):
    assert mix.documents().columns == documents(spark, ROWS).columns
    sampled = mix.documents().withColumn("shard", F.spark_partition_id()).collect()
    actual_words = Counter()
    expected_words = Counter()
    expected_shards = Counter()
    for row in sampled:
        actual_words[row.doc_id] += count_words(row.text)
        assert row.n_chars == len(row.text)
    for row in mix.account().collect():
        expected_words[row.doc_id] += row.taken
        expected_shards.update((row.doc_id, shard) for shard in row.shards)
    assert actual_words == expected_words
    assert Counter((row.doc_id, row.shard) for row in sampled) == expected_shards
    shard_sizes = Counter(row.shard for row in sampled)
    assert (
        len(shard_sizes) == mix.shards > 4
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert (
        sum(prev.source != curr.source for prev, curr in zip(sampled, sampled[1:]))
        > len(sampled) / 2
    )


def test_whole_document_sampling_is_within_half_a_document_of_target(spark):
    whole_doc_mix = Mix(documents(spark, ROWS), replace(RECIPE, whole_documents=True))
    assert set(collect_sorted_tuples(whole_doc_mix.documents())) <= set(
        collect_sorted_tuples(documents(spark, ROWS))
    )
    for _, group in as_pandas(whole_doc_mix.account()).groupby("source", dropna=False):
        assert (
            abs(group.taken.sum() - group.target.iloc[0])
            <= group["size"].max() / 2 + 0.5
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, mix):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert collect_sorted_tuples(
        Mix(documents(other_session, ROWS[::-1], 5), RECIPE).account()
    ) == collect_sorted_tuples(mix.account())
    reseeded_mix = Mix(documents(spark, ROWS), replace(RECIPE, seed=1))
    assert collect_sorted_tuples(
        reseeded_mix.account(), "doc_id", "taken"
    ) != collect_sorted_tuples(mix.account(), "doc_id", "taken")


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "web")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    empty_mix = Mix(documents(spark, rows), RECIPE)
    assert collect_sorted_tuples(empty_mix.documents()) == []
    assert collect_sorted_tuples(empty_mix.account(), "target", "taken") == [
        (0.0, 0)
    ] * len(rows)


@pytest.mark.parametrize("scale", [1, 10**10])
def test_hypergeometric_split_has_expected_mean_and_variance(scale):
    counts = np.array([50, 30, 0, 20]) * scale
    sample_size = 40 * scale
    rng = np.random.default_rng(0)
    splits = np.array(
        [hypergeometric_split(counts, sample_size, rng) for _ in range(3000)]
    )
    proportions = counts / counts.sum()
    total = float(counts.sum())
    assert (splits.sum(axis=1) == sample_size).all() and (splits <= counts).all()
    assert splits.mean(axis=0) == pytest.approx(sample_size * proportions, rel=0.02)
    variance = (
        sample_size
        * proportions
        * (1 - proportions)
        * (total - sample_size)
        / (total - 1)
    )
    assert splits.var(axis=0) == pytest.approx(variance, rel=0.12)


def test_shard_assignment_is_consistent_across_independent_batches():
    quotas = np.array([700, 0, 250, 53])
    sources = np.arange(4).repeat(quotas)
    draws = np.concatenate([np.arange(quota) for quota in quotas])
    all_shards = assign_shards(sources, draws, quotas, 13, seed=0)
    for batch in np.array_split(np.random.default_rng(0).permutation(len(draws)), 50):
        batch_shards = assign_shards(sources[batch], draws[batch], quotas, 13, seed=0)
        assert np.array_equal(batch_shards, all_shards[batch])
    assert set(np.bincount(all_shards)) == {77, 78}
