import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymart.llm.fingerprints import BottomK, fingerprint_documents, sketch_from_hex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_words,
)
from tests.rows import make_df, sort_nulls_first, collect_sorted_tuples

SKETCHER = BottomK()


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_exact_overlap(
    words_a: list[str], words_b: list[str]
) -> tuple[float, float, int]:
    a, b = shingles(words_a), shingles(words_b)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


def compute_sketch_estimates(
    spark, pairs: list[tuple[list[str], list[str]]]
) -> np.ndarray:
    rows = [
        (i, " ".join(words_a), ", ".join(words_b).upper())
        for i, (words_a, words_b) in enumerate(pairs)
    ]
    a, b = F.col("a"), F.col("b")
    estimates_df = (
        make_df(spark, "n long, a string, b string", rows)
        .withColumns({"a": SKETCHER.sketch(a), "b": SKETCHER.sketch(b)})
        .select(
            "n",
            SKETCHER.resemblance(a, b).alias("resemblance"),
            SKETCHER.containment(a, b).alias("containment"),
            SKETCHER.distinct_shingles(a).alias("shingles"),
        )
    )
    return np.array(collect_sorted_tuples(estimates_df))[:, 1:]


def test_estimates_are_exact_below_sketch_capacity(spark):
    rng = random.Random(7)
    base_words = generate_words(rng, 50)
    texts = [base_words[:length] for length in (0, 1, 4, 5, 50)]
    texts += [
        base_words[10:],
        replace_random_words(rng, base_words, 3),
        base_words[:8] * 9,
    ]
    pairs = list(product(texts, texts))
    assert compute_sketch_estimates(spark, pairs) == pytest.approx(
        np.array([compute_exact_overlap(*pair) for pair in pairs])
    )


def test_long_text_estimates_are_unbiased_and_within_error_bounds(spark):
    rng = random.Random(8)
    texts = [generate_words(rng, 3000) for _ in range(60)]
    pairs = [(words, words[1000:] + generate_words(rng, 2000)) for words in texts]
    ratios = compute_sketch_estimates(spark, pairs) / np.array(
        [compute_exact_overlap(*pair) for pair in pairs]
    )
    assert ratios.mean(axis=0) == pytest.approx([1, 1, 1], abs=0.05)
    assert (ratios.std(axis=0) < 0.15).all()


def test_merged_chunk_sketches_equal_full_document_sketch(spark):
    words = generate_words(random.Random(9), 40_000)
    chunks = [" ".join(words[i : i + 4004]) for i in range(0, len(words), 4000)]
    rows = [(1, chunk) for chunk in (*chunks, chunks[0], None)] + [
        (2, " ".join(words)),
        (None, ""),
    ]
    sketches_df = fingerprint_documents(documents(spark, rows))
    merged_df = SKETCHER.merge_groups(sketches_df, ["doc_id"], "sketch")
    (_, empty_sketch), (_, merged_sketch), (_, full_sketch) = collect_sorted_tuples(
        merged_df
    )
    assert (
        merged_sketch == full_sketch
        and len(full_sketch) == SKETCHER.k
        and empty_sketch == []
    )
    merge_expr = F.aggregate(
        F.collect_list("sketch"), F.array().cast("array<long>"), SKETCHER.merge
    )
    assert sketches_df.filter("doc_id = 1").select(merge_expr).first()[0] == full_sketch


def test_fingerprint_decodes_to_sketch_for_every_row(spark):
    rows = [*EDGE_CASE_ROWS, (1, " ".join(generate_words(random.Random(10), 500)))]
    result_df = fingerprint_documents(documents(spark, rows))
    assert collect_sorted_tuples(result_df, "doc_id") == sort_nulls_first(
        (doc_id,) for doc_id, _ in rows
    )
    assert result_df.filter(
        sketch_from_hex(F.col("fingerprint")) == F.col("sketch")
    ).count() == len(rows)
    assert collect_sorted_tuples(result_df.filter("fingerprint = ''"), "doc_id") == [
        (9001,),
        (9002,),
        (9003,),
        (9004,),
    ]
    assert collect_sorted_tuples(fingerprint_documents(documents(spark, []))) == []


def test_fingerprint_plan_has_no_python_udfs_or_shuffles(spark, data_dir):
    plan = get_physical_plan(
        fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not [
        keyword for keyword in ("Python", "Arrow", "Exchange") if keyword in plan
    ]


def test_merge_groups_is_exact_for_large_sketches_on_hot_key(spark):
    rng, sketcher = random.Random(23), BottomK(k=1500)
    sketches = [
        sorted(rng.sample(range(-50_000, 50_000), sketcher.k)) for _ in range(20)
    ]
    rows = [("hot", sketch) for sketch in sketches * 2] + [("hot", []), (None, None)]
    sketches_df = make_df(spark, "source string, sketch array<long>", rows)
    merged_df = sketcher.merge_groups(sketches_df, ["source"], "sketch")
    bottom_k = sorted(set().union(*sketches))[: sketcher.k]
    assert dict(merged_df.collect()) == {"hot": bottom_k, None: []}
