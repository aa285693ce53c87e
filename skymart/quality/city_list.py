"""Detect drift between the manually maintained city list and the endpoint's city attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import geo
from skymart.operators.skew import salted_join
from skymart.readings import current_cities
from skymart.schemas import CITY_ATTRIBUTES
from skymart.sources.city_list import city_id


def detect_city_list_drift(
    cities: DataFrame, silver: DataFrame, tolerance_m: int = 1000
) -> DataFrame:
    """Return distinct entries whose name, country or position differs from the city's current one.

    This usually exposes incorrect IDs. Strings are compared exactly; nulls are never a mismatch.
    """
    attribute_cols = ["name", "country", "lat", "lon"]
    entries = cities.select(
        city_id(F.col("id")).alias("city_id"),
        *[F.col(name).alias(f"listed_{name}") for name in attribute_cols],
    ).distinct()
    listed = (F.col("listed_lat"), F.col("listed_lon"))
    observed = (F.col("lat"), F.col("lon"))
    distance = F.when(
        geo.is_valid_coordinate(*listed) & geo.is_valid_coordinate(*observed),
        F.round(
            geo.great_circle_distance(geo.point(*listed), geo.point(*observed))
        ).cast("long"),
    )
    differences = F.concat_ws(
        ",",
        F.when(F.col("listed_name") != F.col("city_name"), "name"),
        F.when(F.col("listed_country") != F.col("country"), "country"),
        F.when(F.col("distance_m") > tolerance_m, "position"),
    )
    return (
        salted_join(entries, current_cities(silver, CITY_ATTRIBUTES), ["city_id"])
        .withColumn("distance_m", distance)
        .select(
            "city_id",
            "listed_name",
            "city_name",
            "listed_country",
            "country",
            "distance_m",
        )
        .withColumn("differences", differences)
        .filter(F.col("differences") != "")
    )
