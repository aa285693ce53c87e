"""K-means clustering of cities by mean temperature, humidity and wind speed."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.models.training import with_features
from skymart.schemas import DOUBLE, INT, STRING, struct_of
from skymart.scratch import materialize
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import MODEL
from skymart.warehouse.tables import TableSpec

# One row per cluster and feature (`trait`). Features are standardised as (value - mean) / scale.
CLIMATE_CENTRES = TableSpec(
    MODEL,
    "climate_centres",
    struct_of(cluster=INT, trait=STRING, centre=DOUBLE, mean=DOUBLE, scale=DOUBLE),
)

CLIMATE_FEATURES = {
    "avg_temp": "temp",
    "avg_humidity": "humidity",
    "avg_wind_speed": "wind_speed",
}
_MAX_STARTS = 10


def fit_climate_clusters(
    warehouse: Warehouse, readings: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign a `cluster` to each city with all three features, and store the centres and scaling."""
    means = [F.avg(measure).alias(name) for name, measure in CLIMATE_FEATURES.items()]
    cities = materialize(readings.groupBy("city_id").agg(*means).dropna(), "climates")
    moments = cities.select(
        *[F.struct(F.avg(c), F.stddev_pop(c)) for c in CLIMATE_FEATURES]
    ).first()
    scaling = {
        name: (mean, stddev or 1.0)
        for name, (mean, stddev) in zip(CLIMATE_FEATURES, moments)
    }
    features = [(F.col(name) - mean) / scale for name, (mean, scale) in scaling.items()]
    centres = _fit_centres(cities, features, num_clusters, seed)

    centre_rows = [
        (cluster, name, value, *scaling[name])
        for cluster, centre in enumerate(centres)
        for name, value in zip(CLIMATE_FEATURES, centre)
    ]
    centres_df = warehouse.spark.createDataFrame(centre_rows, CLIMATE_CENTRES.schema)
    warehouse.table(CLIMATE_CENTRES).replace(centres_df.repartition(1))
    distances = F.array(
        *[sum((a - b) ** 2 for a, b in zip(features, centre)) for centre in centres]
    )
    distances = distances.cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return cities.withColumn("cluster", nearest.cast("int"))


def _fit_centres(
    cities: DataFrame, features: Sequence[Column], num_clusters: int, seed: int
) -> list[Sequence[float]]:
    """Return the sorted k-means centres, or the distinct points if at most `num_clusters` exist.

    Retries with a new seed if a run produces an empty cluster.
    """
    distinct_points = (
        cities.select(*features).distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_points) <= num_clusters:
        return sorted(distinct_points)
    k_means = KMeans(k=num_clusters, initSteps=4, maxIter=100, tol=1e-3)
    for attempt in range(_MAX_STARTS):
        model = k_means.setSeed(seed + attempt).fit(with_features(cities, features))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return sorted(centre.tolist() for centre in model.clusterCenters())
    raise RuntimeError(
        f"k-means left a cluster unused in {_MAX_STARTS} starts; ask for fewer"
    )
