"""Detect hourly temperatures that deviate from the median of neighbouring cities.

Comparing every city with each of its neighbours would take quadratic time in dense areas.
Instead, per-cell histograms first prune the rows that cannot be outliers. Exact medians are
computed only for the remaining candidates, and only once for cities that share a location.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions import geo, utc
from skymart.functions.measures import PLAUSIBLE_RANGES
from skymart.operators.ranks import nearest_rank, values_at_ranks
from skymart.operators.skew import salted_join
from skymart.operators.spatial import find_adjacent_cells, grid_cell_size
from skymart.parallel import run_concurrently
from skymart.scratch import materialize

MIN_NEIGHBOURS = 2
# Each temperature row joins to every nearby candidate, so keep slices small to limit task size.
_TEMPERATURES_PER_SLICE = 1000


def find_spatial_outliers(
    hourly: DataFrame, points: DataFrame, radius_m: float = 30_000.0, tolerance: int = 5
) -> DataFrame:
    """Return hourly temperatures more than `tolerance` kelvin from their neighbours' median.

    Neighbours are the other cities within `radius_m` that have a temperature in the same hour.
    """
    grid_cell = geo.cell(F.col("point"), grid_cell_size(radius_m))
    cities = materialize(points.withColumn("cell", grid_cell), "cities")
    located = hourly.join(cities, "city_id").withColumn(
        "cell", geo.cell_id(F.col("cell"))
    )
    readings, cell_pairs = run_concurrently(
        hourly.sparkSession,
        lambda: materialize(located, "placed-temperatures"),
        lambda: materialize(_build_cell_pairs(cities, radius_m), "cell-pairs"),
    )
    candidates = materialize(
        _find_outlier_candidates(readings, cell_pairs, tolerance), "suspects"
    )
    median_bounds = _compute_median_bounds(candidates, readings, cell_pairs, radius_m)

    def leave_one_out(rank: str) -> Column:
        """Return the value at `rank` excluding the row's own, which shifts higher values down."""
        return F.when(F.col(rank) < F.col("temp"), F.col(rank)).otherwise(
            F.col(f"after_{rank}")
        )

    deviation = F.round(F.abs(F.col("temp") - F.col("neighbour_median")), 6)
    return (
        salted_join(candidates, median_bounds, ["hour", "point"])
        .select(
            "city_id",
            utc.hour_start("hour").alias("hour_start"),
            "temp",
            (F.col("value_count") - 1).alias("neighbours"),
            (leave_one_out("lower") / 2 + leave_one_out("upper") / 2).alias(
                "neighbour_median"
            ),
        )
        .filter((F.col("neighbours") >= MIN_NEIGHBOURS) & (deviation > tolerance))
    )


def _build_cell_pairs(cities: DataFrame, radius_m: float) -> DataFrame:
    """Pair cells that may contain neighbours; `certain` means every city pair is within range."""
    cells = cities.groupBy("cell").agg(geo.bounding_box(F.col("point")).alias("box"))
    all_in_range = geo.max_box_distance(
        F.col("box"), F.col("other_box")
    ) <= geo.arc_to_chord(radius_m)
    cell_ids = [geo.cell_id(F.col(name)).alias(name) for name in ("cell", "other_cell")]
    return find_adjacent_cells(cells, radius_m).select(
        *cell_ids, all_in_range.alias("certain")
    )


def _find_outlier_candidates(
    readings: DataFrame, cell_pairs: DataFrame, tolerance: int
) -> DataFrame:
    """Return the rows that per-cell histograms with one-degree bins cannot rule out as outliers.

    The median can exceed a row by more than `tolerance` only if at least half of its neighbours do.
    That is ruled out if the possible neighbours that may be that warm are outnumbered by the
    guaranteed neighbours that are not. The same applies on the cold side. Extreme values are
    clamped to the two outermost bins, which bounds the number of bins per cell and hour; rows with
    implausible values are never pruned by this test.
    """
    low, high = PLAUSIBLE_RANGES["temp"]
    temp_bin = F.floor(
        F.least(F.greatest("temp", F.lit(low - tolerance)), F.lit(high + tolerance))
    )
    keys = ["cell", "hour", "degree"]
    binned = readings.withColumn("degree", temp_bin)
    bins = binned.groupBy(*keys).count()
    neighbour_bins = bins.toDF("other_cell", "hour", "other_degree", "count").join(
        cell_pairs, "other_cell"
    )
    count = F.col("count")
    degree_diff = F.col("other_degree") - F.col("degree")

    def may_be_majority(is_deviant: Column) -> Column:
        margin = F.sum(F.when(is_deviant, count).when(F.col("certain"), -count))
        # Compare with -1 because the guaranteed neighbour count includes the row itself.
        return F.bool_or(is_deviant) & (margin >= -1)

    is_candidate = (F.sum(count) > MIN_NEIGHBOURS) & (
        ~F.col("degree").between(low, high)
        | may_be_majority(degree_diff >= tolerance)
        | may_be_majority(degree_diff <= -tolerance)
    )
    candidate_bins = (
        neighbour_bins.join(bins.select(*keys), ["cell", "hour"])
        .groupBy(*keys)
        .agg(is_candidate.alias("doubtful"))
        .filter("doubtful")
        .select(*keys)
    )
    return salted_join(binned, candidate_bins, keys).drop("degree")


def _compute_median_bounds(
    candidates: DataFrame, readings: DataFrame, cell_pairs: DataFrame, radius_m: float
) -> DataFrame:
    """Return the middle-ranked temperatures in range of each candidate location and hour.

    The ranking includes the candidate's own temperature.
    """
    query_points = (
        candidates.select("cell", "point", "hour")
        .distinct()
        .join(cell_pairs.drop("certain"), "cell")
        .drop("cell")
    )
    other_readings = readings.withColumnsRenamed(
        {"cell": "other_cell", "point": "other_point"}
    )
    temp_counts = other_readings.groupBy(
        "other_cell", "other_point", "hour", "temp"
    ).count()
    within_radius = salted_join(
        temp_counts,
        query_points,
        ["other_cell", "hour"],
        counted=other_readings,
        rows_per_slice=_TEMPERATURES_PER_SLICE,
    ).filter(
        geo.chord_distance(F.col("point"), F.col("other_point"))
        <= geo.arc_to_chord(radius_m)
    )
    counts = within_radius.groupBy("hour", "point", "temp").agg(
        F.sum("count").alias("count")
    )
    median_rank = nearest_rank(50)
    ranks = {
        "lower": lambda n: median_rank(n - 1),
        "after_lower": lambda n: median_rank(n - 1) + 1,
        "upper": median_rank,
        "after_upper": lambda n: median_rank(n) + 1,
    }
    return values_at_ranks(
        materialize(counts, "in-reach"), ["hour", "point"], "temp", ranks, 16.0
    )
