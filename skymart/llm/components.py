"""Connected components of a similarity graph, where one component may span much of the corpus.

Each iteration runs union-find on the edges local to each task, then replaces each edge's smaller
endpoint with that endpoint's minimum neighbour. These are the small-star and large-star steps of
Kiveris et al. (2014), with a stronger small-star step. Edges are partitioned by their larger
endpoint to avoid skew, so a large component is never collected in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.arrays import Batches, rebatch_by_key
from skymart.operators.skew import salted_join
from skymart.scratch import Workspace

EDGE_SCHEMA = "node long, root long"
_EDGES_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to its component's minimum node, given undirected `node`-`root` edges.

    Returns `node` and `root`, materialized in `workspace`. Nodes that are their own root are omitted.
    """
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    edges = workspace.store(_contract(edges.select(*endpoints)))
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        reparented_edges = salted_join(edges, parents, ["root"], "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )
        previous_edges = edges
        edges = workspace.store(_contract(reparented_edges))
        workspace.release(previous_edges)
    return edges


def spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Link each node to its component's minimum, given edges from `nodes[left]` to `nodes[right]`.

    The result is independent of node order, so a retried task emits the same edges.
    """
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, root, nodes)
    is_non_root = nodes != min_nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": min_nodes[root[is_non_root]]}
    )


def _contract(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        for table in rebatch_by_key(batches, ["node"], _EDGES_PER_BATCH):
            endpoints = np.concatenate(
                [table["node"].to_numpy(), table["root"].to_numpy()]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            yield spanning_edges(nodes, *np.split(node_indices, 2))

    return (
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
        .groupBy("id")
        .agg(F.count("*").alias("links"), F.min("end").alias("end"))
        .filter((F.col("end") == 0) & (F.col("links") > 1))
        .isEmpty()
    )
