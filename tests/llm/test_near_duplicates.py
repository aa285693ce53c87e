import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skymart.llm.bagminhash import Bags, shingle_bags, signatures
from skymart.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    duplicate_classes,
)
from skymart.llm.words import find_words
from skymart.parallel import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    reference_connected_components,
    generate_words,
    reference_tokenize,
)
from tests.rows import sort_nulls_first, collect_sorted_tuples


def make_rows() -> list[tuple]:
    rng = random.Random(2)
    base_doc = generate_words(rng, 120)
    long_doc = generate_words(rng, 30_000)
    edit_chain = [generate_words(rng, 100)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        *(replace_random_words(rng, base_doc, rng.randint(0, 4)) for _ in range(60)),
        *edit_chain,
        *(base_doc[:70] + generate_words(rng, 30) for _ in range(15)),
        *(generate_words(rng, rng.randint(1, 60)) for _ in range(30)),
        long_doc,
        replace_random_words(rng, long_doc, 300),
        long_doc[:20_000] + generate_words(rng, 10_000),
        # These three have identical shingle sets; as multisets, only the last two are similar.
        *(base_doc[:10] * repeats for repeats in (2, 20, 22)),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(" ".join(words) for words in texts),
        *EDGE_CASE_ROWS,
        (9008, "?! — …"),
    ]


ROWS = make_rows()


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    def count_shingles(text: str | None) -> Counter:
        words = reference_tokenize(text)
        shingles = (tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        return Counter(shingles if words else [text or ""])

    def is_near_duplicate(bag_a: Counter, bag_b: Counter) -> bool:
        intersection_size = (
            min(bag_a, bag_b, key=len) & max(bag_b, bag_a, key=len)
        ).total()
        return 5 * intersection_size >= 4 * (
            bag_a.total() + bag_b.total() - intersection_size
        )

    bags = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, bag_a), (b, bag_b) in combinations(bags, 2)
        if is_near_duplicate(bag_a, bag_b)
    ]
    return reference_connected_components(dict(bags), edges)


@pytest.fixture(scope="module")
def results(spark):
    small_slice_settings = MinHashSettings(texts_per_slice=4, words_per_slice=500)
    scenarios = {
        "classes": lambda: duplicate_classes(documents(spark, ROWS)),
        "sliced": lambda: duplicate_classes(
            documents(spark, ROWS[::-1], 5), small_slice_settings
        ),
        "kept": lambda: drop_near_duplicates(documents(spark, ROWS)),
        "empty": lambda: duplicate_classes(documents(spark, [])),
    }
    return dict(zip(scenarios, run_concurrently(spark, *scenarios.values())))


@pytest.mark.parametrize("run", ["classes", "sliced"])
def test_duplicate_clusters_match_brute_force(results, run):
    roots = brute_force_clusters(ROWS)
    expected = [(doc_id, root, doc_id == root) for doc_id, root in roots.items()]
    assert collect_sorted_tuples(results[run]) == sort_nulls_first(
        [*expected, (None, None, True)]
    )
    assert roots[9002] == 9001 and roots[9008] == 9004 and roots[9003] == 9003
    assert 20 < max(Counter(roots.values()).values()) < 60


def test_deduplication_keeps_one_original_row_per_cluster(spark, results):
    expected_ids = {None, *brute_force_clusters(ROWS).values()}
    assert collect_sorted_tuples(results["kept"], "doc_id") == sort_nulls_first(
        (doc_id,) for doc_id in expected_ids
    )
    assert set(collect_sorted_tuples(results["kept"])) <= set(
        collect_sorted_tuples(documents(spark, ROWS))
    )
    assert (9007, "and quite another beside it") in collect_sorted_tuples(
        results["kept"], "doc_id", "text"
    )


def test_empty_input_returns_no_clusters(results):
    assert collect_sorted_tuples(results["empty"]) == []


@pytest.mark.parametrize("greatest_weight", [1, 3, 40, 100_000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(greatest_weight):
    rng = np.random.default_rng(greatest_weight)
    num_pairs = 200
    num_elements = 12
    weights = rng.integers(0, greatest_weight + 1, (2, num_elements))
    elements = (
        rng.integers(0, 2**64, (num_pairs, 1, num_elements), np.uint64)
        .repeat(2, axis=1)
        .ravel()
    )
    all_weights = np.tile(weights.ravel(), num_pairs)
    bag_ids = np.arange(2 * num_pairs).repeat(num_elements)
    nonzero = all_weights > 0
    minhashes = signatures(
        Bags(2 * num_pairs, bag_ids[nonzero], elements[nonzero], all_weights[nonzero]),
        125,
    )
    match_rates = (minhashes[0::2] == minhashes[1::2]).mean(axis=1)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    expected_std = (similarity * (1 - similarity) / 125) ** 0.5
    assert match_rates.mean() == pytest.approx(
        similarity, abs=4 * expected_std / num_pairs**0.5
    )
    assert match_rates.std() == pytest.approx(expected_std, rel=0.2)


def test_signatures_are_independent_of_batching():
    def compute_signatures(texts: list[str]) -> np.ndarray:
        return signatures(
            shingle_bags(find_words(pa.array(texts, pa.string())), 5), 125
        )

    texts = [text for _, text in ROWS]
    assert np.array_equal(
        compute_signatures(texts),
        np.concatenate([compute_signatures([text]) for text in texts]),
    )
