import math

import numpy as np
import pytest

from skymart.llm.embedding_duplicates import (
    ProjectionSettings,
    component_cores,
    embedding_components,
)
from tests.llm.corpus import reference_connected_components, add_conflicting_columns
from tests.rows import make_df, sort_nulls_first, collect_sorted_tuples, values

DIMENSIONS = 32


def embeddings(spark, rows, element_type: str = "float"):
    return add_conflicting_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_edges_and_components_match_brute_force_for_clusters_larger_than_window(spark):
    rng = np.random.default_rng(20)
    tight_centre, loose_centre, *chain = rng.standard_normal((3, DIMENSIONS))
    for _ in range(25):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.96))
    vectors = np.array(
        [
            *(make_vector_at_cosine(rng, tight_centre, 0.995) for _ in range(120)),
            *(
                7 * make_vector_at_cosine(rng, loose_centre, rng.uniform(0.93, 0.99))
                for _ in range(90)
            ),
            *chain,
            *[chain[9]] * 40,
            *[-tight_centre] * 3,
            *rng.standard_normal((150, DIMENSIONS)),
        ],
        np.float32,
    )
    vectors = rng.permutation(vectors).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, adjacency[node].sum() - 1, root, node == root)
        for node, root in roots.items()
    ]
    settings = ProjectionSettings(window=16, passes_per_job=6, vectors_per_slice=20)
    components_df = embedding_components(
        embeddings(spark, enumerate(vectors.tolist())), settings
    )
    assert collect_sorted_tuples(components_df) == expected


def test_isolated_pairs_match_just_above_threshold_but_not_below(spark):
    rng, num_pairs = np.random.default_rng(21), 1500
    anchors = rng.standard_normal((2 * num_pairs, DIMENSIONS))
    neighbours = [
        make_vector_at_cosine(rng, v, 0.900001 if i < num_pairs else 0.899999)
        for i, v in enumerate(anchors)
    ]
    rows = enumerate(
        np.stack([anchors, neighbours], axis=1).reshape(-1, DIMENSIONS).tolist()
    )
    settings = ProjectionSettings(window=32, passes_per_job=8)
    components_df = embedding_components(embeddings(spark, rows, "double"), settings)
    dropped_ids = values(components_df.filter("NOT kept"), "vec_id")
    assert set(dropped_ids) <= set(range(1, 2 * num_pairs, 2))
    assert len(dropped_ids) / num_pairs > 0.97


def test_recall_stays_high_with_a_third_of_vectors_in_one_cone(spark):
    rng = np.random.default_rng(23)
    axis = rng.standard_normal(128)
    cone = [make_vector_at_cosine(rng, axis, math.sqrt(0.8)) for _ in range(2000)]
    # Rotate about the axis to get a near-duplicate (cosine 0.905) at the same angle to the axis.
    for vector in cone[:1000]:
        projection = vector @ axis / (axis @ axis) * axis
        orthogonal = make_vector_at_cosine(rng, vector - projection, 0.525)
        orthogonal -= orthogonal @ axis / (axis @ axis) * axis
        cone.append(
            projection + math.sqrt(0.2) * orthogonal / np.linalg.norm(orthogonal)
        )
    pairs = np.argwhere(np.triu(np.array(cone) @ np.array(cone).T >= 0.9, 1))
    rows = enumerate(
        np.concatenate([cone, rng.standard_normal((6000, len(axis)))]).tolist()
    )
    settings = ProjectionSettings(window=16, passes_per_job=9, vectors_per_slice=200)
    components_df = embedding_components(embeddings(spark, rows, "double"), settings)
    component_by_node = dict(
        collect_sorted_tuples(components_df, "vec_id", "component_id")
    )
    roots = reference_connected_components(component_by_node, pairs.tolist())
    assert len(pairs) >= 1000
    assert all(roots[node] == roots[root] for node, root in component_by_node.items())
    assert (
        np.mean([component_by_node[a] == component_by_node[b] for a, b in pairs]) > 0.98
    )


def test_dense_cluster_skips_comparisons_even_when_min_id_is_an_outlier(spark):
    rng = np.random.default_rng(22)
    centre = rng.standard_normal(DIMENSIONS)
    cluster = [
        make_vector_at_cosine(rng, centre, 0.92),
        *(make_vector_at_cosine(rng, centre, 0.98) for _ in range(200)),
    ]
    rows = [(0, node, vector.tolist()) for node, vector in enumerate(cluster)]
    zero_mean_rows = [(500, 500, [1.0, 0.0]), (500, 501, [-1.0, 0.0])]
    members_df = make_df(
        spark, "group long, node long, vector array<double>", rows + zero_mean_rows
    )
    assert values(component_cores(members_df, 0.9).filter("NOT settled"), "node") == [
        0,
        500,
        501,
    ]


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=100),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (3, [-1.0, 1.0]),
        (4, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, 4, *range(100, 112))]
    expected = [*singletons, (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert collect_sorted_tuples(
        embedding_components(embeddings(spark, rows, "double"))
    ) == sort_nulls_first(expected)


def test_empty_input_returns_no_components(spark):
    assert collect_sorted_tuples(embedding_components(embeddings(spark, []))) == []


@pytest.mark.parametrize(("vectors", "passes"), [(0, 3), (50_000, 13), (10**9, 136)])
def test_pass_count_grows_with_vector_count(vectors, passes):
    assert ProjectionSettings().passes(vectors) == pytest.approx(passes, rel=0.03)
