"""Synthetic coordinates and pure-Python reference implementations for spatial tests."""

import math
import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import geo
from tests.rows import make_df

CityCoordinates = Mapping[int, tuple[float, float]]


def generate_edge_case_coordinates(seed: int = 4) -> CityCoordinates:
    """Generate a dense cluster, duplicate points, antimeridian and polar clusters, and outliers."""
    rng = random.Random(seed)
    coordinates = [
        *[(48 + rng.gauss(0, 0.003), 2 + rng.gauss(0, 0.003)) for _ in range(40)],
        *[(48.2, 2.2)] * 15,
        *[(rng.uniform(-1, 1), rng.uniform(-1, 1) % 360 - 180) for _ in range(70)],
        *[(90 - rng.random() * 0.8, rng.uniform(-180, 180)) for _ in range(25)],
        *[(rng.uniform(-90, 60), rng.uniform(-180, 180)) for _ in range(12)],
        *[(90.0, 0.0), (90.0, 45.0), (0.0, 180.0), (0.0, -180.0)],
    ]
    return dict(zip(rng.sample(range(-500, 500), len(coordinates)), coordinates))


def haversine_metres(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    sin_half_dlat = math.sin((lat1 - lat2) / 2)
    sin_half_dlon = math.sin((lon1 - lon2) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    return 2 * geo.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(haversine)))


def make_points_df(spark: SparkSession, coordinates: CityCoordinates) -> DataFrame:
    rows = [(city_id, *lat_lon) for city_id, lat_lon in coordinates.items()]
    df = make_df(spark, "city_id long, lat double, lon double", rows)
    return df.select("city_id", geo.point(F.col("lat"), F.col("lon")).alias("point"))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
