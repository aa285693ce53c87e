import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from skymart.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from skymart.llm.tiles import compare_in_tiles
from skymart.scratch import Workspace
from tests.llm.corpus import reference_connected_components
from tests.rows import make_df, collect_sorted_tuples


def test_connected_components_merges_chains_and_stars_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    chain_edges = pairwise(rng.sample(range(-50, 100), 150))
    star_edges = [(400, leaf) for leaf in range(200, 400)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (900, 900)]
    with Workspace(spark, "test") as workspace:
        actual = collect_sorted_tuples(
            connected_components(make_df(spark, EDGE_SCHEMA, edges), workspace)
        )
    roots = reference_connected_components(range(-50, 1000), edges)
    assert actual == [(node, root) for node, root in roots.items() if node != root]


def test_spanning_edges_uses_min_node_as_root_regardless_of_order():
    edges = spanning_edges(
        np.array([9, 4, 7, 2, 5]), np.array([0, 1]), np.array([1, 2])
    )
    assert edges.to_pydict() == {"node": [9, 7], "root": [4, 4]}


def test_tiles_compare_each_pair_once_unless_both_are_settled(spark):
    settled = {node: node >= 7 for node in range(60)}
    rows = [(1, node, is_settled, 0.25) for node, is_settled in settled.items()]
    rows += [(2, node, True, 0.25) for node in range(100, 110)]
    members_df = make_df(
        spark, "group long, node long, settled boolean, load double", rows
    )

    def list_pairs(tile):
        nodes = tile.rows["node"].to_pylist()
        pairs = [(nodes[a], nodes[b]) for a in tile.left for b in tile.right]
        pairs = [sorted((a, b)) for a, b in pairs if a < b or not tile.is_diagonal]
        return pa.record_batch({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    pairs_df = compare_in_tiles(
        members_df, members_df.select("node"), list_pairs, "pair array<long>"
    )
    pair_counts = Counter(tuple(pair) for (pair,) in collect_sorted_tuples(pairs_df))
    assert set(pair_counts.values()) == {1}
    assert {
        (a, b) for a, b in combinations(settled, 2) if not settled[a]
    } <= pair_counts.keys()
    assert len(pair_counts) < len(list(combinations(settled, 2))) / 2
