"""Weather models that infer data missing from silver: wind gusts and precipitation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions.measures import is_plausible
from skymart.models.store import load_model, save_model
from skymart.models.training import (
    fit_linear,
    fit_logistic,
    measure_features,
    with_features,
)
from skymart.plans.silver import flatten
from skymart.schemas import MEASURES
from skymart.warehouse.catalog import Warehouse

GUST_MODEL = "gust"
PRECIPITATION_MODEL = "precipitation"
WET_CONDITIONS = ["Rain", "Snow"]

_GUST_INPUTS = [name for name in MEASURES if name != "wind_gust"]


def wind_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct readings with a non-null wind speed."""
    wind_df = readings.filter(F.col("wind_speed").isNotNull())
    return wind_df.select("obs_id", "city_id", "dt", *MEASURES).distinct()


def train_gust_model(
    warehouse: Warehouse, wind_df: DataFrame, cutoff: datetime
) -> None:
    """Fit and save a linear model that predicts wind gust from the other nine measures."""
    train_df = wind_df.filter(
        is_plausible("wind_gust") & (F.col("dt") < int(cutoff.timestamp()))
    )
    model = fit_linear(train_df, measure_features(_GUST_INPUTS), F.col("wind_gust"))
    save_model(warehouse, GUST_MODEL, model)


def impute_gusts(warehouse: Warehouse, wind_df: DataFrame) -> DataFrame:
    """Predict each reading's wind gust with the saved model and impute the missing values."""
    model = load_model(warehouse, GUST_MODEL)
    estimate = F.greatest("prediction", F.lit(0.0))
    return model.transform(
        with_features(wind_df, measure_features(_GUST_INPUTS))
    ).select(
        "obs_id",
        "city_id",
        "wind_gust",
        estimate.alias("predicted_gust"),
        F.coalesce("wind_gust", estimate).alias("filled_gust"),
        F.col("wind_gust").isNull().alias("imputed"),
    )


def labelled_readings(bronze: DataFrame) -> DataFrame:
    """Return distinct bronze readings that have a timestamp and conditions, labelled `is_wet`."""
    is_wet = F.arrays_overlap(F.array_compact("weather.main"), F.lit(WET_CONDITIONS))
    return (
        flatten(bronze, ["weather"])
        .filter(F.col("dt").isNotNull() & (F.array_size("weather") > 0))
        .select("obs_id", "dt", *MEASURES, is_wet.alias("is_wet"))
        .distinct()
    )


def train_precipitation_model(
    warehouse: Warehouse, labelled: DataFrame, cutoff: datetime
) -> None:
    """Fit and save a classifier that predicts rain or snow from the ten measures."""
    train_df = labelled.filter(F.col("dt") < int(cutoff.timestamp()))
    model = fit_logistic(train_df, measure_features(MEASURES), F.col("is_wet"))
    save_model(warehouse, PRECIPITATION_MODEL, model)


def score_precipitation(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add `wet_probability` using the saved classifier. `df` must contain the ten measures."""
    model = load_model(warehouse, PRECIPITATION_MODEL)
    scored = model.transform(with_features(df, measure_features(MEASURES)))
    return scored.select(*df.columns, F.col("prediction").alias("wet_probability"))
