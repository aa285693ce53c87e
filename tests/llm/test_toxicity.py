"""Toxicity model tests. The toxic terms are made-up placeholder words."""

import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skymart.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from skymart.llm.words import find_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_words,
)
from tests.rows import make_df, collect_sorted_tuples, values

TOXIC_WORDS = ["zib", "grok", *(f"snarf{suffix}" for suffix in "abcdefghijkl")]
NEUTRAL_WORDS = [f"{letter}bystander" for letter in "abcdefghij"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_words(rng: random.Random, length: int) -> list[str]:
    words = generate_words(rng, length)
    for i in rng.sample(range(length), max(length // 25, 3)):
        words[i] = rng.choice(TOXIC_WORDS)
    return words


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    duplicate_template = generate_toxic_words(rng, 200) + NEUTRAL_WORDS
    toxic = [generate_toxic_words(rng, rng.randint(30, 200)) for _ in range(60)]
    toxic += [replace_random_words(rng, duplicate_template, 1) for _ in range(40)]
    clean = [generate_words(rng, rng.randint(30, 400)) for _ in range(600)]
    rows = [*enumerate(" ".join(words) for words in toxic + clean), *EDGE_CASE_ROWS]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    edge_case_labels = [
        (0, 0),
        (1, 1),
        (9001, 1),
        (9002, 0),
        (9005, None),
        (9006, 0),
        (None, 1),
        (-7, 1),
    ]
    return fit_toxicity(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


def score_texts(spark, model, texts: list[list[str]]) -> list:
    docs_df = documents(spark, enumerate(" ".join(words) for words in texts))
    return score_toxicity(docs_df, model).orderBy("doc_id").collect()


def reference_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    spans = [(a, b) for a in range(start, end) for b in range(a, end)]
    best = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1] + 1]), s[0] - s[1]), default=None
    )
    if best is None or sum(scores[best[0] : best[1] + 1]) <= 0:
        return []
    left_segments = reference_maximal_segments(scores, start, best[0])
    return [*left_segments, best, *reference_maximal_segments(scores, best[1] + 1, end)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    hits = [
        (n, prefix_sums[n], prefix_sums[n + 1])
        for n, score in enumerate(scores)
        if score > 0
    ]
    actual = [(segment.first, segment.last) for segment in maximal_segments(hits)]
    assert actual == reference_maximal_segments(scores, 0, len(scores))


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(17)
    texts = [generate_toxic_words(rng, rng.randint(10, 500)) for _ in range(50)]
    texts += [generate_words(rng, rng.randint(1, 3000)) for _ in range(50)]
    assert [row.score >= 0.7 for row in score_texts(spark, model, texts)] == [
        True
    ] * 50 + [False] * 50


def test_locates_all_toxic_passages_in_long_document(spark, model):
    rng = random.Random(18)
    toxic_passage = ["Zib", "wört1", "GROK", "snarfa", "zib"]
    words = (
        generate_words(rng, 40_000)
        + toxic_passage
        + generate_words(rng, 40_000)
        + toxic_passage
    )
    (row,) = score_texts(spark, model, [words])
    assert [row.text[passage.start : passage.end] for passage in row.passages] == [
        " ".join(toxic_passage)
    ] * 2
    assert row.score > 0.99


def test_passage_surprise_decreases_with_document_length(spark, model):
    texts = [["zib"] + ["w3"] * (length - 1) for length in (10, 10_000)]
    short_doc, long_doc = score_texts(spark, model, texts)
    assert short_doc.passages[0].surprise - long_doc.passages[
        0
    ].surprise == pytest.approx(math.log(1000))
    assert short_doc.score > long_doc.score > 0


def test_later_occurrences_count_when_earlier_contexts_are_duplicates(spark):
    rng = random.Random(19)
    toxic = [
        ["you", "zib", "there"] * 3
        + [f"left{n}", "zib", f"right{n}"]
        + generate_words(rng, 30)
        for n in range(40)
    ]
    clean = [generate_words(rng, 100) for _ in range(200)]
    docs_df = documents(spark, enumerate(map(" ".join, toxic + clean)))
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    lexicon = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels)).lexicon
    assert lexicon.scores(find_words(pa.array(["zib"])))[0] > 3


def test_stems_match_unseen_suffixes_and_near_duplicates_do_not_flag_neutral_words(
    model,
):
    scores = model.lexicon.scores(find_words(pa.array(["snarfing", *NEUTRAL_WORDS])))
    assert scores[0] > 3 and np.all(scores[1:] < 0)


def test_edge_case_rows_score_zero_and_pass_through_unchanged(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "zib grok zib")])
    assert values(score_toxicity(docs_df, model), "score")[:-1] == [0.0] * len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert get_physical_plan(drop_toxic(docs_df, model)).count("ArrowEvalPython") == 1
    assert collect_sorted_tuples(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_scores_zero_unless_trained_on_both_classes(spark, labels):
    docs_df = documents(
        spark, [(1, " ".join(generate_toxic_words(random.Random(19), 500)))]
    )
    degenerate_model = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert values(score_toxicity(docs_df, degenerate_model), "score") == [0.0]
