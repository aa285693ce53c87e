"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.scratch import Workspace


def connected_components(edges: DataFrame, group: str) -> DataFrame:
    """Map each node of the edge list (`a`, `b`) to its `root`, the minimum node in its component.

    Each value of `group` is a separate graph. Returns `group`, `node` and `root`, omitting the
    root nodes themselves. A root ends up with one edge per node of its component in a single
    task, so contract dense subgraphs first, as the spatial operators do with grid cells.
    """
    graph = edges.filter(F.col("a") != F.col("b")).select(
        group, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    with Workspace(edges.sparkSession, "components") as workspace:
        graph = workspace.store(_small_star(_large_star(graph, group), group))
        while not _is_star_forest(graph, group):
            previous, graph = graph, workspace.store(
                _small_star(_large_star(graph, group), group)
            )
            workspace.release(previous)
        return workspace.result(graph)


def _symmetrize_edges(edges: DataFrame, group: str) -> DataFrame:
    forward = F.struct("node", F.col("root").alias("other"))
    backward = F.struct(F.col("root").alias("node"), F.col("node").alias("other"))
    return edges.select(group, F.inline(F.array(forward, backward)))


def _large_star(edges: DataFrame, group: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.least("node", F.min("other").over(Window.partitionBy(group, "node")))
    return (
        _symmetrize_edges(edges, group)
        .withColumn("root", min_node)
        .filter(F.col("other") > F.col("node"))
        .select(group, F.col("other").alias("node"), "root")
    )


def _small_star(edges: DataFrame, group: str) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.withColumn("least", F.min("root").over(Window.partitionBy(group, "node")))
        .select(group, source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group: str) -> bool:
    """Return whether every non-root node has exactly one edge."""
    return (
        _symmetrize_edges(edges, group)
        .groupBy(group, "node")
        .agg(F.count("*").alias("links"), F.min("other").alias("least"))
        .filter((F.col("least") < F.col("node")) & (F.col("links") > 1))
        .isEmpty()
    )
