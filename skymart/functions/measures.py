"""Mean aggregations and range checks for the ten weather measures."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.schemas import MEASURES

FREEZING_POINT = 273.15
TEMPERATURES = ("temp", "temp_min", "temp_max")

# Maps each measure to its daily fact table column, in schema order.
MEAN_COLUMNS = {
    "temp": "avg_temperature",
    "wind_speed": "avg_wind_speed",
    "temp_min": "avg_temp_min",
    "temp_max": "avg_temp_max",
    "pressure": "avg_pressure",
    "humidity": "avg_humidity",
    "visibility": "avg_visibility",
    "wind_deg": "avg_wind_deg",
    "wind_gust": "avg_wind_gust",
    "clouds_all": "avg_clouds_all",
}

# The minimum and maximum values that a working station can report.
PLAUSIBLE_RANGES = {
    "temp": (180, 340),
    "temp_min": (180, 340),
    "temp_max": (180, 340),
    "pressure": (850, 1100),
    "humidity": (0, 100),
    "visibility": (0, 10000),
    "wind_speed": (0, 120),
    "wind_deg": (0, 360),
    "wind_gust": (0, 120),
    "clouds_all": (0, 100),
}


def mean_aggregates(measures: Iterable[str] = MEAN_COLUMNS) -> list[Column]:
    """Return means aliased to daily fact columns. Wind direction also uses the arithmetic mean."""
    return [F.avg(name).alias(MEAN_COLUMNS[name]) for name in measures]


def type_preserving_means(measures: Iterable[str] = MEASURES) -> list[Column]:
    """Return means that preserve each measure's name and type, truncating integer measures."""
    return [F.avg(name).cast(MEASURES[name]).alias(name) for name in measures]


def is_plausible(measure: str) -> Column:
    """Check whether a measure is within its plausible range. Null if the measure is null."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Replace values outside the measure's plausible range with null."""
    return F.when(is_plausible(measure), F.col(measure))


def mean_direction(degrees: Column) -> Column:
    """Aggregate directions into their circular mean, or null if they cancel out."""
    sin_sum = F.sum(F.sin(F.radians(degrees)))
    cos_sum = F.sum(F.cos(F.radians(degrees)))
    bearing = F.round(F.pmod(F.degrees(F.atan2(sin_sum, cos_sum)), F.lit(360.0)), 3)
    return F.when(F.hypot(sin_sum, cos_sum) >= 1e-6, bearing % 360)
