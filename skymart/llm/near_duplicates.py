"""Cluster near-duplicate documents using LSH over banded BagMinHash signatures.

Two documents are linked if they share a signature band and the weighted Jaccard similarity of
their shingle counts, computed from the full texts, meets the threshold. A duplicate class is a
connected component of the resulting graph.

Candidate pairs are never materialized. Each document is first compared with its most frequent
bucket leader, which clusters a large group of near duplicates in linear time. Buckets that still
contain multiple classes are then compared exhaustively, skipping pairs within their largest class.
The result is the same as verifying every pair in every bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    mix64,
    owners,
    ranges,
    run_offsets,
    split_batches,
)
from skymart.llm.bagminhash import Bags, shingle_bags, signatures
from skymart.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from skymart.llm.documents import text_or_empty
from skymart.llm.tiles import Tile, compare_in_tiles
from skymart.llm.words import find_words
from skymart.operators.skew import salted_join
from skymart.scratch import Workspace

_MAX_SPARSE_FREQUENCY = 16
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The defaults miss 5 in 100,000 pairs at the threshold, fewer above."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    # These two limit how much data a task compares at once. They don't affect the result.
    texts_per_slice: int = 768
    words_per_slice: int = 400_000


def duplicate_classes(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each `doc_id` with `class_id` (its class's minimum id) and `kept` (true if equal).

    A text shorter than the shingle size forms a single shingle. Texts with no words, such as null
    or empty ones, only match identical texts. Rows with the same id are treated as one document,
    which can match on any of its texts. A null id gets a null class and is kept.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
    )
    with Workspace(documents.sparkSession, "near-duplicates") as workspace:
        roots = workspace.result(
            _class_roots(texts.dropna(subset="node"), settings, workspace)
        )
    return (
        texts.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select(
            F.col("node").alias("doc_id"),
            F.coalesce("root", "node").alias("class_id"),
            F.col("root").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the first row of each duplicate class, ordered by id then text, with all its columns.

    Rows with a null id are always kept.
    """
    kept_ids = duplicate_classes(documents, settings).filter("kept").select("doc_id")
    has_id = F.col("doc_id").isNotNull()
    return (
        documents.filter(has_id)
        .select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
        .join(kept_ids, "doc_id", "left_semi")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text")),
        )
        .filter(F.col("copy") == 1)
        .select("row.*")
        .union(documents.filter(~has_id))
    )


def _class_roots(
    texts: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    hashed = workspace.store(_compute_signatures(texts, settings))
    canonical_ids = (
        hashed.groupBy("digest")
        .agg(F.min("node").alias("root"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    exact_duplicates = workspace.store(
        salted_join(hashed.select("node", "digest"), canonical_ids, ["digest"]).filter(
            "node != root"
        )
    )
    deduplicated = hashed.join(exact_duplicates, ["node", "digest"], "left_anti")
    buckets = workspace.store(_shared_buckets(deduplicated, settings))
    workspace.release(hashed)
    candidates = workspace.store(
        texts.join(buckets.select("node").distinct(), "node", "left_semi")
    )

    leader_edges = _verified_edges(
        workspace.store(_group_by_leader(buckets)), candidates, settings
    )
    initial_roots = connected_components(leader_edges, workspace)
    unresolved_buckets = workspace.store(
        _multi_class_buckets(buckets, initial_roots, workspace)
    )
    edges = initial_roots.union(
        _verified_edges(unresolved_buckets, candidates, settings)
    )
    return connected_components(
        edges.union(exact_duplicates.select("node", "root")), workspace
    )


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each text's `digest`, number of `words` and one LSH bucket per band."""
    num_hashes = settings.bands * settings.rows_per_band

    def compute_buckets(batches: Batches) -> Batches:
        salts = np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for batch in split_batches(batches):
            words = find_words(batch["text"])
            bags = shingle_bags(words, settings.shingle_words)
            salted = mix64(signatures(bags, num_hashes) + salts)
            buckets = (
                salted.reshape(-1, settings.rows_per_band).sum(axis=1).view(np.int64)
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * settings.bands
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "digest": batch["digest"],
                    "words": words.counts,
                    "buckets": pa.ListArray.from_arrays(offsets, buckets),
                }
            )

    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        compute_buckets, "node long, digest binary, words long, buckets array<long>"
    )


def _shared_buckets(hashed: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the members of each multi-document bucket (`group`); its minimum id is `leader`."""
    min_load = F.lit(1 / settings.texts_per_slice)
    load = F.greatest(F.col("words") / settings.words_per_slice, min_load)
    members = hashed.filter(F.col("words") > 0).select(
        F.explode("buckets").alias("group"), "node", "words"
    )
    leaders = (
        members.groupBy("group")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter(F.col("leader") < F.col("last"))
    )
    bucket_keys = hashed.select(F.explode("buckets").alias("group"))
    return salted_join(members, leaders, ["group"], counted=bucket_keys).select(
        "group", "node", "leader", F.least(load, F.lit(1.0)).alias("load")
    )


def _group_by_leader(buckets: DataFrame) -> DataFrame:
    """Group each document with the leader it shares the most buckets with."""
    is_follower = F.col("node") != F.col("leader")
    assignments = buckets.groupBy("node").agg(
        F.mode(F.when(is_follower, F.col("leader")), deterministic=True).alias(
            "leader"
        ),
        F.max("load").alias("load"),
    )
    followers = assignments.filter(F.col("leader").isNotNull())
    leader_ids = followers.select(F.col("leader").alias("node")).distinct()
    leaders = assignments.join(leader_ids, "node", "left_semi").withColumn(
        "leader", F.col("node")
    )
    return followers.unionByName(leaders).select(
        F.col("leader").alias("group"), "node", is_follower.alias("settled"), "load"
    )


def _multi_class_buckets(
    buckets: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return buckets with multiple classes, marking members of the largest class as `settled`."""
    members = workspace.store(
        buckets.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    largest_classes = (
        members.groupBy("group", "root")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("classes"),
            F.max(F.struct("size", "root"))["root"].alias("largest"),
            F.bit_xor("membership").alias("membership"),
        )
        .filter(F.col("classes") > 1)
        # The same documents often collide in several bands, so deduplicate buckets by membership.
        .groupBy("membership", "largest")
        .agg(F.min("group").alias("group"))
    )
    return salted_join(members, largest_classes, ["group"]).select(
        "group", "node", (F.col("root") == F.col("largest")).alias("settled"), "load"
    )


def _verified_edges(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def compute_edges(tile: Tile) -> pa.RecordBatch:
        bags = shingle_bags(find_words(tile.rows["text"]), settings.shingle_words)
        sizes = np.bincount(bags.owners, bags.weights, bags.count)
        intersection = _intersection_sizes(bags, tile)
        union = sizes[tile.left, None] + sizes[tile.right] - intersection
        left, right = np.nonzero(
            intersection / np.maximum(union, 1) >= settings.threshold
        )
        return spanning_edges(
            tile.rows["node"].to_numpy(), tile.left[left], tile.right[right]
        )

    return compare_in_tiles(members, texts, compute_edges, EDGE_SCHEMA)


def _intersection_sizes(bags: Bags, tile: Tile) -> np.ndarray:
    """Return the multiset intersection size for every pair of left and right bags."""
    # Convert bags to sets by treating each occurrence of an element as a distinct item.
    items = np.repeat(bags.elements, bags.weights) + ranges(0, bags.weights).view(
        np.uint64
    )
    order = np.argsort(items)
    bag_ids = np.repeat(bags.owners, bags.weights)[order]
    runs = run_offsets(items[order])
    starts, counts = runs[:-1], np.diff(runs)

    # The extra row and column absorb updates for bags that are not on that side of the tile.
    intersection = np.zeros((len(tile.left) + 1, len(tile.right) + 1))
    rows, columns = np.full((2, bags.count), -1)
    rows[tile.left], columns[tile.right] = np.arange(len(tile.left)), np.arange(
        len(tile.right)
    )
    for count in np.unique(counts[(counts > 1) & (counts <= _MAX_SPARSE_FREQUENCY)]):
        postings = bag_ids[starts[counts == count, None] + np.arange(count)]
        for left_ids in postings.T:
            np.add.at(intersection, (rows[left_ids, None], columns[postings]), 1)

    frequent_items = np.flatnonzero(counts > _MAX_SPARSE_FREQUENCY)
    for offset in range(0, len(frequent_items), _COLUMNS_PER_BATCH):
        batch = frequent_items[offset : offset + _COLUMNS_PER_BATCH]
        incidence = np.zeros((bags.count, len(batch)), np.float32)
        incidence[
            bag_ids[ranges(starts[batch], counts[batch])], owners(counts[batch])
        ] = 1
        intersection[:-1, :-1] += incidence[tile.left] @ incidence[tile.right].T
    return intersection[:-1, :-1]
