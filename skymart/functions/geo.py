"""Geospatial expressions for points, bounding boxes and grid cells.

A point is a struct of Earth-centred x, y and z coordinates in metres. Chord distance increases
monotonically with great-circle distance, so a cubic grid finds neighbours without special cases
for the poles or the antimeridian. A bounding box is a struct of two points, low and high.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
_AXIS_BITS = 21
# Half the diagonal of a unit cube, rounded up.
_HALF_DIAGONAL = 0.87


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def point(lat: Column, lon: Column) -> Column:
    """Convert lat/lon to a Cartesian point, normalizing longitude at the poles and antimeridian."""
    lat_rad = F.radians(lat)
    lon_rad = F.radians(
        F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    )
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm([a[axis] - b[axis] for axis in AXES])


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance in metres to a chord distance."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def great_circle_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance, numerically stable even for near-antipodal points."""
    return (
        2
        * EARTH_RADIUS_M
        * F.atan2(
            chord_distance(a, b), _euclidean_norm([a[axis] + b[axis] for axis in AXES])
        )
    )


def cell(position: Column, cell_size: Column | float) -> Column:
    """Return the grid cell containing a point, for cells with side length `cell_size`."""
    return F.struct(*[F.floor(position[axis] / cell_size).alias(axis) for axis in AXES])


def cell_id(grid_cell: Column) -> Column:
    """Encode a grid cell as one integer for cheaper shuffles. Unique for cells of 7 m or more."""
    return (grid_cell.x * 2**_AXIS_BITS + grid_cell.y) * 2**_AXIS_BITS + grid_cell.z


def intersects_surface(grid_cell: Column, cell_size: Column | float) -> Column:
    """Return false for grid cells too far above or below the Earth's surface to intersect it."""
    centre_radius = _euclidean_norm(
        [(grid_cell[axis] + 0.5) * cell_size for axis in AXES]
    )
    return F.abs(centre_radius - EARTH_RADIUS_M) <= cell_size * _HALF_DIAGONAL


def bounding_box(position: Column) -> Column:
    """Aggregate points into their minimum axis-aligned bounding box."""
    low = F.struct(*[F.min(position[axis]).alias(axis) for axis in AXES])
    high = F.struct(*[F.max(position[axis]).alias(axis) for axis in AXES])
    return F.struct(low.alias("low"), high.alias("high"))


def min_box_distance(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between points in two bounding boxes."""
    return _euclidean_norm(
        [
            F.greatest(
                a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0)
            )
            for axis in AXES
        ]
    )


def max_box_distance(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance between points in two bounding boxes."""
    return _euclidean_norm(
        [
            F.greatest(a.high[axis] - b.low[axis], b.high[axis] - a.low[axis])
            for axis in AXES
        ]
    )


def z_order_index(position: Column) -> Column:
    """Return a point's Z-order index. Points with nearby indices tend to be close in space."""
    steps_per_metre = (2**_AXIS_BITS - 1) / (2 * EARTH_RADIUS_M)
    index = F.lit(0)
    for shift, axis in enumerate(AXES):
        quantized = F.floor((position[axis] + EARTH_RADIUS_M) * steps_per_metre)
        # Parsing binary digits as octal spaces them three bits apart, ready for interleaving.
        index += F.shiftleft(F.conv(F.bin(quantized), 8, 10).cast("long"), shift)
    return index


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(reduce(add, [component * component for component in components]))
