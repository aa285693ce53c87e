"""Compare the spatial operators with a brute-force, all-pairs reference."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from skymart.operators.components import connected_components
from skymart.operators.spatial import (
    grid_cell_size,
    find_connected_regions,
    find_nearest_neighbours,
)
from tests.globe import (
    generate_edge_case_coordinates,
    components,
    haversine_metres,
    make_points_df,
)
from tests.rows import make_df, collect_sorted_tuples

COORDINATES = generate_edge_case_coordinates()


@pytest.mark.parametrize(
    "places",
    [COORDINATES, {1: (0.0, 0.0), 2: (0.0, 180.0)}, {1: (5.0, 5.0)}],
    ids=["many", "two opposite", "one"],
)
def test_finds_nearest_neighbours_at_any_distance(spark, setting, places):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = []
    for city_id, point in places.items():
        neighbours = sorted(
            (round(haversine_metres(point, places[c])), c)
            for c in places
            if c != city_id
        )
        expected += [
            (city_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(neighbours[:3], 1)
        ]
    assert collect_sorted_tuples(
        find_nearest_neighbours(make_points_df(spark, places), "city_id", 3)
    ) == sorted(expected)


def test_regions_connect_nearby_points_transitively_within_each_group(spark):
    expected = []
    for group in (1, 2, 3):
        members = [city_id for city_id in COORDINATES if city_id % group == 0]
        pairs = combinations(members, 2)
        edges = [
            (a, b)
            for a, b in pairs
            if haversine_metres(COORDINATES[a], COORDINATES[b]) <= 30_000
        ]
        regions = components(members, edges)
        expected += [
            (group, city_id, min(region), len(region))
            for city_id, region in regions.items()
        ]
    members = (
        make_points_df(spark, COORDINATES)
        .withColumn("group", F.explode(F.lit([1, 2, 3])))
        .filter(F.col("city_id") % F.col("group") == 0)
    )
    assert collect_sorted_tuples(
        find_connected_regions(members, "group", "city_id", 30_000)
    ) == sorted(expected)


def test_long_shuffled_chain_forms_one_component(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [(1, a, b) for a, b in pairwise(chain)] + [(2, 9, 9), (2, 8, 7), (2, 7, 8)]
    roots_df = connected_components(
        make_df(spark, "graph int, a long, b long", edges), "graph"
    )
    assert collect_sorted_tuples(roots_df) == [
        *[(1, node, 0) for node in range(1, 300)],
        (2, 8, 7),
    ]


def test_rejects_radius_below_grid_resolution():
    with pytest.raises(ValueError, match="radii from"):
        grid_cell_size(1.0)
