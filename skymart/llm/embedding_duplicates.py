"""Cluster near-duplicate embeddings with sorted random-projection LSH (Charikar, 2002).

Each pass hashes every vector to a key, the sign bits of its random projections, and sorts all
vectors by that key. Similar vectors share a long key prefix and therefore sort close together. Each
vector is compared with a sliding window of preceding vectors, and the verified pairs from all
passes are merged into connected components.

In dense regions, unrelated vectors fill the window, so all vectors in a run (an LSH bucket of keys
with the same prefix) are also compared, regardless of its size. The probability that a pair shares
a prefix depends only on its angle, so recall holds for any distribution of the other vectors.

A window connects a dense cluster but cannot find every neighbour of each vector. The edges within
each component are therefore counted afterwards, exactly and without materializing the pairs.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.arrays import Batches, iter_groups
from skymart.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from skymart.llm.documents import evaluate_once
from skymart.llm.tiles import Tile, compare_in_tiles
from skymart.operators.sequences import number_rows
from skymart.operators.skew import group_statistics, salted_join
from skymart.scratch import Workspace

_KEY_BITS = 64
_WINDOWS_PER_BLOCK = 8
_STEPS_PER_UNIT = 1 << 20


@dataclass(frozen=True)
class ProjectionSettings:
    """Cosine similarity threshold and LSH search parameters."""

    threshold: float = 0.9
    window: int = 256
    recall: float = (
        0.99  # For an isolated pair at the threshold; higher for more similar pairs.
    )
    seed: int = 0
    # These two limit disk usage per job and memory per task. They don't affect the result.
    passes_per_job: int = 2
    vectors_per_slice: int = 1024

    def prefix_bits(self, num_vectors: int) -> float:
        """Return the prefix length that splits uniform vectors into window-sized buckets."""
        return math.log2(max(num_vectors / self.window, 2))

    def passes(self, num_vectors: int) -> int:
        """Return the passes needed for a pair to collide at least once with probability `recall`."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            num_vectors
        )
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-min(collision_prob, self.recall))
        )


def embedding_components(
    embeddings: DataFrame, settings: ProjectionSettings = ProjectionSettings()
) -> DataFrame:
    """Return `n_links`, `component_id` (the component's minimum id) and `kept` for each `vec_id`.

    Cosine similarity is computed in double precision. A vector has no edges if it is null, empty or
    zero, has a null or non-finite element, or has a null id; vectors of different dimensions never
    match. For duplicate ids, the greatest vector is used. A null id gets a null component and is
    kept.
    """
    rows = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )
    vector = F.col("vector")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    with Workspace(embeddings.sparkSession, "vectors") as work:
        rows = work.store(rows.withColumn("digest", F.when(is_valid, digest)))
        valid = rows.filter(F.col("digest").isNotNull())
        distinct = work.store(
            valid.groupBy("digest", "vector").agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        vectors = distinct.drop("digest")
        roots = _find_components(vectors, settings, work)
        degree = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        components = work.store(
            distinct.join(roots, "node", "left")
            .join(_count_neighbours(vectors, roots, settings, work), "node", "left")
            .select(
                "digest",
                degree.alias("links"),
                F.coalesce("root", "node").alias("root"),
            )
        )
        assigned = salted_join(valid.select("vec_id", "digest"), components, ["digest"])
        invalid = rows.filter(F.col("digest").isNull()).select("vec_id")
        component_id = F.coalesce("root", "vec_id")
        return work.result(
            assigned.unionByName(invalid, allowMissingColumns=True).select(
                "vec_id",
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _find_components(
    vectors: DataFrame, settings: ProjectionSettings, work: Workspace
) -> DataFrame:
    """Find connected components of similar vectors that share a window or a run in any pass."""
    positions = _sort_positions(vectors, settings, work)
    job_columns = positions.drop("node").columns
    positioned = work.store(vectors.select("node", "vector").join(positions, "node"))
    roots = connected_components(
        _window_edges(positioned, job_columns, settings, work), work
    )
    edges = _cross_block_edges(positioned, job_columns, roots, settings, work)
    work.release(positioned)
    return (
        connected_components(reduce(DataFrame.union, edges, roots), work)
        if edges
        else roots
    )


def _window_edges(
    positioned: DataFrame,
    job_columns: list[str],
    settings: ProjectionSettings,
    work: Workspace,
) -> DataFrame:
    """Return spanning edges for similar vectors that share a window, or a run within one block."""
    # A block is a contiguous range of the sort order. It overlaps the previous block by one window.
    position = F.col("place")
    blocks = F.sequence(
        _block(position, settings), _block(position + settings.window, settings)
    )
    block_keys = ["pass", "dimensions", "block"]

    def find_edges(batches: Batches) -> Batches:
        for table in iter_groups(batches, block_keys):
            lookback = np.maximum(table["place_in_run"].to_numpy(), settings.window)
            pairs = _window_pairs(
                _to_scaled_matrix(table["vector"].combine_chunks()), lookback, settings
            )
            yield spanning_edges(table["node"].to_numpy(), *pairs)

    edges_by_job = [
        work.store(
            positioned.select(
                "node", "vector", F.posexplode(job_column).alias("pass", "at")
            )
            .select("node", "vector", "pass", "at.place", "at.place_in_run")
            .select(
                "*",
                F.size("vector").alias("dimensions"),
                F.explode(blocks).alias("block"),
            )
            .repartition(*block_keys)
            .sortWithinPartitions("block", "place")
            .mapInArrow(find_edges, EDGE_SCHEMA)
        )
        for job_column in job_columns
    ]
    return reduce(DataFrame.union, edges_by_job)


def _cross_block_edges(
    positioned: DataFrame,
    job_columns: list[str],
    roots: DataFrame,
    settings: ProjectionSettings,
    work: Workspace,
) -> list[DataFrame]:
    """Return DataFrames of spanning edges for similar vectors in runs split across blocks.

    Members of a run's current largest component are marked `settled`, which avoids pairwise
    comparison within a dense cluster.
    """
    run_members = work.store(
        positioned.select("node", *job_columns)
        .join(roots, "node", "left")
        .select(
            "node", "root", F.posexplode(F.array(*job_columns)).alias("job", "places")
        )
        .select(
            "node", F.coalesce("root", "node").alias("root"), "job", F.inline("places")
        )
        .filter("is_split")
        .select(
            "node",
            "root",
            "job",
            (F.col("place") - F.col("place_in_run")).alias("group"),
        )
    )
    unresolved_runs = work.store(
        run_members.groupBy("job", "group", "root")
        .count()
        .groupBy("job", "group")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.count("*").alias("parts"),
        )
        .filter(F.col("parts") > 1)
    )
    members = work.store(
        salted_join(run_members, unresolved_runs, ["job", "group"])
        .select(
            "job", "group", "node", (F.col("root") == F.col("largest")).alias("settled")
        )
        .withColumn("load", F.lit(1 / settings.vectors_per_slice))
    )

    def find_edges(tile: Tile) -> pa.RecordBatch:
        left, right = np.divmod(
            np.flatnonzero(_unsettled_edge_mask(tile, settings)), len(tile.right)
        )
        return spanning_edges(
            tile.rows["node"].to_numpy(), tile.left[left], tile.right[right]
        )

    vectors = positioned.select("node", "vector")
    edges_by_job = [
        work.store(
            compare_in_tiles(
                members.filter(F.col("job") == job), vectors, find_edges, EDGE_SCHEMA
            )
        )
        for (job,) in unresolved_runs.select("job").distinct().collect()
    ]
    work.release(run_members, unresolved_runs, members)
    return edges_by_job


def _sort_positions(
    vectors: DataFrame, settings: ProjectionSettings, work: Workspace
) -> DataFrame:
    """Return each `node` with its sort position in every pass, as one array column per job.

    Each entry holds the global position (`place`), the offset in its run (`place_in_run`), and
    whether the run is split across blocks (`is_split`).
    """
    num_vectors = vectors.count()
    num_passes = settings.passes(num_vectors)
    passes_per_job = settings.passes_per_job
    order_by = ["pass", "dimensions", "key", "tie", "node"]
    keys = work.store(_sort_keys(vectors, num_passes, settings.seed))
    ranked = number_rows(
        keys.withColumn("tie", F.xxhash64("pass", "node")), order_by, "place"
    )
    work.release(keys)
    # Rounding the prefix length down can only increase the collision probability.
    prefix = F.shiftright(
        "key", _KEY_BITS - math.floor(settings.prefix_bits(num_vectors))
    )
    ranked = ranked.withColumn("prefix", prefix)
    run_keys = ["pass", "dimensions", "prefix"]
    runs = group_statistics(
        ranked, run_keys, F.min("place").alias("first"), F.max("place").alias("last")
    )
    first, last = F.col("first"), F.col("last")
    entry = F.struct(
        "place",
        (F.col("place") - first).alias("place_in_run"),
        (_block(first + settings.window, settings) < _block(last, settings)).alias(
            "is_split"
        ),
    )
    job_columns = (
        F.slice("places", start + 1, passes_per_job).alias(f"from_pass_{start}")
        for start in range(0, num_passes, passes_per_job)
    )
    return (
        salted_join(ranked, runs, run_keys)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(entry)).alias("places"))
        .select("node", *job_columns)
    )


def _block(position: Column, settings: ProjectionSettings) -> Column:
    return F.floor(position / (_WINDOWS_PER_BLOCK * settings.window))


def _window_pairs(
    matrix: np.ndarray, lookback: np.ndarray, settings: ProjectionSettings
) -> np.ndarray:
    """Return the (later, earlier) row indices of similar pairs within the later row's `lookback`."""
    earliest = np.maximum(np.arange(len(matrix)) - lookback, 0)
    pairs = []
    for start in range(0, len(matrix), settings.window):
        end = start + settings.window
        first = earliest[start:end].min()
        is_edge = (
            _cosine_similarities(matrix[start:end], matrix[first:end])
            >= settings.threshold
        )
        later, earlier = np.divmod(np.flatnonzero(is_edge), is_edge.shape[1])
        pairs.append(np.stack([start + later, first + earlier]))
    later, earlier = candidates = np.concatenate(pairs, axis=1)
    return candidates[:, (earliest[later] <= earlier) & (earlier < later)]


def _sort_keys(vectors: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Pack the sign bits of random projections into one integer key per vector and pass."""

    def project(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for dimensions in np.unique(lengths):
                sub_batch = batch.filter(lengths == dimensions)
                matrix = _to_scaled_matrix(sub_batch["vector"])
                for pass_index in range(num_passes):
                    rng = np.random.default_rng([seed, pass_index])
                    signs = matrix @ rng.standard_normal((dimensions, _KEY_BITS)) > 0
                    yield pa.record_batch(
                        {
                            "node": sub_batch["node"],
                            "pass": np.full(len(sub_batch), pass_index, np.int32),
                            "dimensions": np.full(len(sub_batch), dimensions, np.int32),
                            "key": np.packbits(signs).view(">i8").astype(np.int64),
                        }
                    )

    schema = "node long, pass int, dimensions int, key long"
    return vectors.select("node", "vector").mapInArrow(project, schema)


def component_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Mark as `settled` the members (`group`, `vector`) guaranteed to be pairwise similar.

    These are within half the threshold angle of their group's centroid. Unlike an arbitrary
    member, the centroid lies in the middle of a dense cluster even when outliers are attached.
    """
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    # Integer sums are order-independent, so a retried task computes the same centroid.
    quantized = (F.col("value") * _STEPS_PER_UNIT).cast("long")
    centroid = F.sort_array(F.collect_list(F.struct("axis", "total")))["total"]
    centroids = (
        members.select(
            "group", F.posexplode(_normalize(F.col("vector"))).alias("axis", "value")
        )
        .groupBy("group", "axis")
        .agg(F.sum(quantized).alias("total"))
        .groupBy("group")
        .agg(centroid.alias("centre"))
        .withColumn("centre", _normalize(F.col("centre")))
    )
    cosine = _dot(_normalize(F.col("vector")), F.col("centre"))
    return (
        salted_join(members, centroids, ["group"])
        .withColumn("settled", F.coalesce(cosine >= core_threshold, F.lit(False)))
        .drop("centre")
    )


def _count_neighbours(
    vectors: DataFrame, roots: DataFrame, settings: ProjectionSettings, work: Workspace
) -> DataFrame:
    """Count the neighbours (`links`) of each `node` in a component, excluding exact duplicates.

    Pairs within a component's core are counted without comparison; non-core vectors are compared
    with every member of the component.
    """
    nodes = roots.union(roots.select("root", "root").toDF("node", "root").distinct())
    grouped = work.store(nodes.toDF("node", "group").join(vectors, "node"))
    load = F.lit(1 / settings.vectors_per_slice)
    members = work.store(
        component_cores(grouped, settings.threshold)
        .drop("vector")
        .withColumn("load", load)
    )
    work.release(grouped)
    core = members.filter("settled")
    core_sizes = core.groupBy("group").agg(F.sum("copies").alias("size"))
    core_degrees = salted_join(core, core_sizes, ["group"]).select(
        "node", (F.col("size") - F.col("copies")).alias("links")
    )

    def count_edges(tile: Tile) -> pa.RecordBatch:
        is_edge = _unsettled_edge_mask(tile, settings)
        copies = tile.rows["copies"].to_numpy()
        degrees = np.zeros(len(copies), np.int64)
        degrees[tile.left] += is_edge @ copies[tile.right]
        degrees[tile.right] += copies[tile.left] @ is_edge
        return pa.record_batch({"node": tile.rows["node"], "links": degrees})

    tile_degrees = compare_in_tiles(
        members, vectors, count_edges, "node long, links long"
    )
    return (
        core_degrees.union(tile_degrees)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _unsettled_edge_mask(tile: Tile, settings: ProjectionSettings) -> np.ndarray:
    """Return a left-by-right mask marking each similar pair once, unless both rows are settled."""
    matrix = _to_scaled_matrix(tile.rows["vector"])
    settled = tile.rows["settled"].to_numpy(zero_copy_only=False)
    is_edge = (
        _cosine_similarities(matrix[tile.left], matrix[tile.right])
        >= settings.threshold
    )
    is_edge &= ~(settled[tile.left, None] & settled[tile.right])
    return np.triu(is_edge, 1) if tile.is_diagonal else is_edge


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _normalize(vector: Column) -> Column:
    l2_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return evaluate_once(
        l2_norm, lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm))
    )
