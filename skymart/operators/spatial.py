"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Inputs must have a `point` column built by `geo.point`. Members with identical coordinates are
collapsed to one row before distances are computed.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import geo
from skymart.operators.components import connected_components
from skymart.operators.latest import top_per_key
from skymart.operators.skew import salted_join
from skymart.scratch import materialize

MIN_RADIUS_M = 20
_SPLITS_PER_AXIS = 4
# Distances are compared in whole metres, so a point this much further away can still tie.
_TIE_TOLERANCE_M = 1.001


def grid_cell_size(radius_m: float) -> float:
    """Return a cell size such that any two points in the same cell are within `radius_m`."""
    if radius_m < MIN_RADIUS_M:
        raise ValueError(
            f"the grid resolves radii from {MIN_RADIUS_M} m, not {radius_m} m"
        )
    return 0.999 * geo.arc_to_chord(radius_m) / math.sqrt(3)


def find_adjacent_cells(
    cells: DataFrame, radius_m: float, groups: Sequence[str] = ()
) -> DataFrame:
    """Pair occupied cells that may contain points within `radius_m`, including self-pairs.

    `cells` has one row per `cell` of the `grid_cell_size` grid and per value of `groups`, with the
    bounding `box` of its points. The adjacent cell's columns are prefixed with `other_`. The grid
    geometry limits each cell to 125 pairs, regardless of the number of points.
    """
    max_chord = geo.arc_to_chord(radius_m)
    box = F.col("box")
    return (
        _explode_to_grid_cells(
            cells, "other_cell", box.low, box.high, max_chord, grid_cell_size(radius_m)
        )
        .join(_with_other_prefix(cells, groups), [*groups, "other_cell"])
        .filter(geo.min_box_distance(box, F.col("other_box")) <= max_chord)
    )


def find_connected_regions(
    members: DataFrame, group: str, id_col: str, radius_m: float
) -> DataFrame:
    """Cluster the members of each `group` into regions connected by hops of at most `radius_m`.

    Returns `group`, `id_col`, `region_id` (the region's minimum member ID) and `region_size`. All
    members of a grid cell are connected by construction, so the graph uses cells as nodes and its
    size is bounded by the Earth's surface area.
    """
    cell_size = grid_cell_size(radius_m)
    members = materialize(
        members.withColumn("cell", geo.cell(F.col("point"), cell_size)), "members"
    )
    cells = materialize(
        members.groupBy(group, "cell").agg(
            F.min(id_col).alias("node"), F.count("*").alias("size"), *_outline()
        ),
        "cells",
    )
    roots = connected_components(
        _build_cell_edges(members, cells, group, radius_m), group
    )
    regions = (
        cells.join(roots, [group, "node"], "left")
        .withColumn("region_id", F.coalesce("root", "node"))
        .withColumn(
            "region_size", F.sum("size").over(Window.partitionBy(group, "region_id"))
        )
        .select(group, "cell", "region_id", "region_size")
    )
    return salted_join(
        members.select(group, "cell", id_col), regions, [group, "cell"]
    ).drop("cell")


def find_nearest_neighbours(members: DataFrame, id_col: str, k: int) -> DataFrame:
    """Find each member's `k` nearest neighbours, excluding itself, with no distance limit.

    Returns `id_col`, `place`, `neighbour_id` and `distance_m` in whole metres; ties go to the
    lower ID. Each point gets a radius guaranteed to contain enough members and searches a grid with
    cells of about that size, so dense areas use fine cells and sparse areas use coarse cells.
    """
    limit = k + 1
    # Among members at the same point, only the k + 1 lowest IDs can be nearest neighbours.
    targets = top_per_key(
        members.select(id_col, "point"), ["point"], [id_col], limit, "_nth"
    )
    targets = materialize(_with_search_radius(targets, k), "targets")
    queries = targets.filter(F.col("_nth") == 1).select("point", "radius", "level")
    levels = [row.level for row in queries.select("level").distinct().collect()]

    point = F.col("point")
    cell_size = F.pow(2, "level")
    query_cells = _explode_to_grid_cells(
        queries, "cell", point, point, F.col("radius"), cell_size
    )
    target_cells = (
        targets.withColumn("level", F.explode(F.lit(levels).cast("array<long>")))
        .withColumn("cell", geo.cell(point, cell_size))
        .select(
            "level",
            "cell",
            F.col(id_col).alias("neighbour_id"),
            point.alias("other_point"),
        )
    )
    distance = F.round(geo.great_circle_distance(point, F.col("other_point"))).cast(
        "long"
    )
    candidates = (
        salted_join(target_cells, query_cells, ["level", "cell"])
        .filter(geo.chord_distance(point, F.col("other_point")) <= F.col("radius"))
        .select("point", "neighbour_id", distance.alias("distance_m"))
    )
    nearest = (
        top_per_key(
            candidates, ["point"], ["distance_m", "neighbour_id"], limit, "_nth"
        )
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda n: n.neighbour_id != F.col(id_col)), 1, k
    )
    return (
        salted_join(members, nearest, ["point"])
        .select(id_col, F.posexplode(neighbours))
        .select(
            id_col,
            (F.col("pos") + 1).alias("place"),
            "col.neighbour_id",
            "col.distance_m",
        )
    )


def _explode_to_grid_cells(
    df: DataFrame,
    output_col: str,
    low: Column,
    high: Column,
    buffer: Column | float,
    cell_size: Column | float,
) -> DataFrame:
    """Emit one row per grid cell that overlaps the row's bounding box expanded by `buffer`."""
    exploded = df
    for axis in geo.AXES:
        first = F.floor((low[axis] - buffer) / cell_size)
        last = F.floor((high[axis] + buffer) / cell_size)
        exploded = exploded.withColumn(f"_{axis}", F.explode(F.sequence(first, last)))
    cell = F.struct(*[F.col(f"_{axis}").alias(axis) for axis in geo.AXES])
    return exploded.filter(geo.intersects_surface(cell, cell_size)).select(
        *df.columns, cell.alias(output_col)
    )


def _with_search_radius(targets: DataFrame, k: int) -> DataFrame:
    """Add a search `radius` containing `k` other targets, and the matching grid `level`.

    Any `k` targets give an upper bound on the radius; adjacent ones on a Z-order curve give a
    tight bound. There are at most 25 levels, from one-metre cells to cells larger than the Earth.
    """
    point = F.col("point")
    z_order_window = Window.partitionBy("_stretch").orderBy("_curve", "point", "_nth")
    adjacent_points = F.collect_list(point).over(z_order_window.rowsBetween(-k, k))
    chords = F.sort_array(
        F.transform("_beside", lambda other: geo.chord_distance(point, other))
    )
    radius = (
        F.coalesce(F.get(chords, k), F.lit(2 * geo.EARTH_RADIUS_M)) + _TIE_TOLERANCE_M
    )
    return (
        targets.withColumn("_curve", geo.z_order_index(point))
        .repartitionByRange("_curve", "point")
        .withColumn("_stretch", F.spark_partition_id())
        .withColumn("_beside", adjacent_points)
        .select(*targets.columns, radius.alias("radius"))
        .withColumn("level", F.ceil(F.log2("radius")))
    )


def _build_cell_edges(
    members: DataFrame, cells: DataFrame, group: str, radius_m: float
) -> DataFrame:
    """Build edges (`a`, `b`) between cells that have members within `radius_m` of each other.

    A cell pair is resolved if its sample points are within the radius or its bounding boxes are
    beyond it. Only unresolved pairs whose cells are not yet connected are subdivided further.
    """
    max_chord = geo.arc_to_chord(radius_m)
    cell_size = grid_cell_size(radius_m)
    edge_keys = [group, "node", "other_node"]
    is_linked = (
        geo.chord_distance(F.col("sample"), F.col("other_sample")) <= max_chord
    ).alias("linked")
    pairs = find_adjacent_cells(cells, radius_m, [group]).filter(
        F.col("node") < F.col("other_node")
    )
    edge_dfs = []
    while True:
        pairs = materialize(
            pairs.select(*edge_keys, "cell", "other_cell", is_linked), "cell-pairs"
        )
        edge_dfs.append(pairs.filter("linked").select(*edge_keys))
        unresolved = pairs.join(edge_dfs[-1], edge_keys, "left_anti").select(
            *edge_keys,
            F.col("cell").alias("parent"),
            F.col("other_cell").alias("other_parent"),
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs).toDF(group, "a", "b")
        subcells = members.groupBy(
            group,
            geo.cell(F.col("point"), cell_size).alias("parent"),
            geo.cell(F.col("point"), cell_size / _SPLITS_PER_AXIS).alias("cell"),
        ).agg(*_outline())
        pairs = (
            unresolved.join(subcells, [group, "parent"])
            .join(_with_other_prefix(subcells, [group]), [group, "other_parent"])
            .filter(geo.min_box_distance(F.col("box"), F.col("other_box")) <= max_chord)
        )
        cell_size /= _SPLITS_PER_AXIS


def _outline() -> list[Column]:
    return [
        geo.bounding_box(F.col("point")).alias("box"),
        F.min("point").alias("sample"),
    ]


def _with_other_prefix(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    return df.toDF(
        *[name if name in exclude else f"other_{name}" for name in df.columns]
    )
