"""Integration tests for the jobs and the corpus pipeline, using the sample tables."""

import re
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

import corpus_pipeline
from skymart.llm import jobs
from skymart.llm.tokens import default_tokenizer_file
from skymart.parallel import run_concurrently
from skymart.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    reference_tokenize,
)
from tests.rows import as_pandas, collect_sorted_tuples, values


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def run_stages(docs_df: DataFrame, data_dir: str) -> dict[str, DataFrame]:
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(
            stage(docs_df.sparkSession, docs_df, data_dir), name
        )
    return results


@pytest.fixture(scope="module")
def runs(spark, data_dir) -> dict:
    scenarios = {
        "sample": lambda: run_stages(
            jobs.read_table(spark, data_dir, "documents"), data_dir
        ),
        "odd": lambda: run_stages(
            documents(spark, [*EDGE_CASE_ROWS, (1, "a b", None)]), data_dir
        ),
        "empty": lambda: run_stages(documents(spark, []), data_dir),
        "in one call": lambda: corpus_pipeline.run(spark, data_dir),
    }
    return dict(zip(scenarios, run_concurrently(spark, *scenarios.values())))


def test_toxicity_model_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    labels = table(data_dir, "labels")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(toxic=labels.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(Path(data_dir, "documents.parquet"))
    scores_df = jobs.toxicity_scores(spark, data_dir)
    assert collect_sorted_tuples(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(scores_df)

    eval_set = as_pandas(scores_df).merge(labels[is_held_out])
    assert eval_set.held_out.all()
    true_positives = (eval_set.predicted & eval_set.toxic).sum()
    assert (
        true_positives >= 0.7 * eval_set.toxic.sum()
        and true_positives >= 0.9 * eval_set.predicted.sum()
    )


def test_packed_pieces_match_token_checksums_with_little_padding(spark, data_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    docs = table(data_dir, "documents")
    encodings = tokenizer.encode_batch(
        list(docs.text.fillna("")), add_special_tokens=False
    )
    token_ids = dict(
        zip(
            docs.doc_id, (np.array([*encoding.ids, 0], "<u4") for encoding in encodings)
        )
    )
    pieces = as_pandas(jobs.packed_pieces(spark, data_dir))
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces.length.sum() == sum(map(len, token_ids.values()))
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 2048


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.license_labels, jobs.document_fingerprints]
)
def test_native_jobs_run_no_python_on_executors(spark, data_dir, monkeypatch, job):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(dataframe_cls, "write", write_spy)
    job(spark, data_dir).write.format("noop").mode("overwrite").save()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("run", ["sample", "odd", "empty"])
def test_all_stages_except_last_preserve_schema(runs, run):
    *stage_dfs, _ = runs[run].values()
    assert all(before.dtypes == after.dtypes for before, after in pairwise(stage_dfs))


def test_stage_results_propagate_downstream(runs, data_dir):
    raw, non_toxic, line_deduped, near_deduped, mixed, packed = map(
        as_pandas, runs["sample"].values()
    )
    labels = table(data_dir, "labels")
    retention_by_label = (
        labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] > 0.98 and retention_by_label[1] < 0.3
    assert sorted(line_deduped.doc_id) == sorted(non_toxic.doc_id)
    assert (
        line_deduped.n_chars.sum()
        == line_deduped.text.str.len().sum()
        < non_toxic.n_chars.sum()
    )
    line_counts = Counter(
        line
        for text in line_deduped.text
        for line in text.split("\n")
        if reference_tokenize(line)
    )
    assert set(line_counts.values()) == {1}
    assert near_deduped.text.is_unique and len(near_deduped) < len(line_deduped)
    assert (
        set(mixed.text) < set(near_deduped.text)
        and mixed.doc_id.value_counts().max() == 2
    )
    assert Counter(packed.doc_id[packed.piece == 0]) == Counter(mixed.doc_id)
    assert set(packed.doc_id) < set(raw.doc_id)


def test_end_to_end_run_matches_stage_by_stage_run(runs):
    assert collect_sorted_tuples(runs["in one call"]) == collect_sorted_tuples(
        runs["sample"]["packing"]
    )


def test_pipeline_handles_edge_case_rows(runs):
    input_ids = values(runs["odd"]["input"], "doc_id")
    assert values(runs["odd"]["line_dedup"], "doc_id") == input_ids
    deduped_ids = [None, -5, 1, 9001, 9003, 9004, 9005, 9006, 9007]
    assert values(runs["odd"]["near_dedup"], "doc_id") == deduped_ids
    assert set(values(runs["odd"]["packing"], "doc_id")) == set(deduped_ids) - {
        9001,
        9003,
    }
    assert collect_sorted_tuples(runs["empty"]["packing"]) == []
