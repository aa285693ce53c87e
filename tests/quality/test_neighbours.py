"""Compare pruned spatial outlier detection with a brute-force neighbour median for every city."""

import random
import statistics
from datetime import UTC, datetime

from skymart.quality.neighbours import find_spatial_outliers
from tests.compare import assert_same_rows
from tests.globe import generate_edge_case_coordinates, haversine_metres, make_points_df
from tests.rows import make_df


def test_grid_cell_pruning_does_not_miss_outliers(spark):
    rng = random.Random(7)
    coordinates = generate_edge_case_coordinates()
    temp_samplers = [
        lambda: rng.gauss(280, 1) + rng.choice([0] * 12 + [-6, 6]),
        lambda: rng.uniform(270, 290),
        lambda: rng.choice([280.0, 285.0, 285.000001, 285.0000004, 274.99]),
        lambda: rng.choice([7.0, 14.0, 174.0, 176.0, 181.0]),
        lambda: rng.choice([-1e9, 339.0, 344.5, 345.0, 351.0, 1e9]),
    ]
    temps = {
        (city, hour): sample_temp()
        for city in coordinates
        for hour, sample_temp in enumerate(temp_samplers * 2)
        if rng.random() < 0.8
    }
    expected = []
    for (city, hour), temp in temps.items():
        neighbours = [
            c
            for c in coordinates
            if c != city
            and haversine_metres(coordinates[c], coordinates[city]) <= 30_000
        ]
        neighbour_temps = [
            temps[neighbour, hour]
            for neighbour in neighbours
            if (neighbour, hour) in temps
        ]
        if (
            len(neighbour_temps) >= 2
            and round(abs(temp - statistics.median(neighbour_temps)), 6) > 5
        ):
            hour_start = datetime.fromtimestamp(hour * 3600, UTC)
            expected.append(
                (
                    city,
                    hour_start,
                    temp,
                    len(neighbour_temps),
                    statistics.median(neighbour_temps),
                )
            )
    rows = [(*key, temp) for key, temp in temps.items()]
    hourly = make_df(spark, "city_id long, hour long, temp double", rows)
    outliers = find_spatial_outliers(hourly, make_points_df(spark, coordinates))
    assert_same_rows(outliers, make_df(spark, outliers.schema, expected))
