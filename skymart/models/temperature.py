"""Regression-based temperature forecasts, and prediction intervals for the day-mean forecast."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.measures import null_if_implausible
from skymart.models.store import load_model, save_model
from skymart.models.training import fit_linear, with_features
from skymart.operators.ranks import nearest_rank, value_counts, values_at_ranks
from skymart.plans.forecast import build_backtest_forecasts, with_lead_temps
from skymart.readings import city_hour_window
from skymart.schemas import DOUBLE, INT, struct_of
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import MODEL
from skymart.warehouse.tables import TableSpec

TEMPERATURE_MODEL = "temperature"
ERROR_BANDS = TableSpec(
    MODEL,
    "error_bands",
    struct_of(lead_hours=INT, lower_offset=DOUBLE, upper_offset=DOUBLE),
)

# A change of at least this many kelvin within hours is treated as a sensor fault.
_FAULT_JUMP = 15.0
# Hours of history at which a city's estimated daily cycle gets a shrinkage weight of 0.5.
_CYCLE_SHRINKAGE_HOURS = 12


def build_forecast_examples(hourly: DataFrame) -> DataFrame:
    """Build one example per hourly temperature and lead time, with point-in-time city features.

    All windows end at the anchor hour. `baseline` is the anchor temperature, or the trailing
    24-hour mean if the anchor looks faulty.
    """
    temp = null_if_implausible("temp")
    window = city_hour_window()
    cycle_weight = F.count(temp).over(window) / (
        F.count(temp).over(window) + _CYCLE_SHRINKAGE_HOURS
    )
    angle = _hour_angle(F.col("hour"))
    is_valid = F.abs(temp - F.col("day_mean")) < _FAULT_JUMP
    anchors = hourly.withColumns(
        {
            "day_mean": F.avg(temp).over(city_hour_window().rangeBetween(-23, 0)),
            "usual": F.avg(temp).over(window),
            "cycle_cos": 2
            * cycle_weight
            * F.covar_pop(temp, F.cos(angle)).over(window),
            "cycle_sin": 2
            * cycle_weight
            * F.covar_pop(temp, F.sin(angle)).over(window),
        }
    ).withColumn(
        "baseline", F.coalesce(F.when(is_valid, temp), "day_mean", "usual", "temp")
    )
    return with_lead_temps(anchors)


def train_temperature_model(
    warehouse: Warehouse, hourly: DataFrame, cutoff: datetime
) -> None:
    """Fit and save a model of the change from the baseline, using only hours before `cutoff`."""
    change = F.col("actual_temp") - F.col("baseline")
    examples = build_forecast_examples(
        hourly.filter(utc.hour_start("hour") < F.lit(cutoff))
    )
    model = fit_linear(
        examples.filter(F.abs(change) < _FAULT_JUMP), _features(), change
    )
    save_model(warehouse, TEMPERATURE_MODEL, model)


def predict_temperature(
    warehouse: Warehouse, hourly: DataFrame, since: datetime
) -> DataFrame:
    """Apply the saved model to each anchor hour from `since`, including actuals where available."""
    model = load_model(warehouse, TEMPERATURE_MODEL)
    examples = build_forecast_examples(hourly).filter(
        utc.hour_start("hour") >= F.lit(since)
    )
    return model.transform(with_features(examples, _features())).select(
        "city_id",
        utc.hour_start("hour").alias("anchor_hour"),
        "lead_hours",
        F.col("temp").alias("anchor_temp"),
        "actual_temp",
        (F.col("baseline") + F.col("prediction")).alias("predicted_temp"),
    )


def fit_error_bands(warehouse: Warehouse, hourly: DataFrame, cutoff: datetime) -> None:
    """Store the exact 5th and 95th percentiles of day-mean backtest errors for each lead time."""
    backtest = build_backtest_forecasts(
        hourly.filter(utc.hour_start("hour") < F.lit(cutoff))
    )
    error = F.col("actual_temp") - F.col("forecast_temp")
    error_counts = value_counts(
        backtest.withColumn("error", error), ["lead_hours"], "error"
    )
    ranks = {"lower_offset": nearest_rank(5), "upper_offset": nearest_rank(95)}
    bands = values_at_ranks(
        error_counts, ["lead_hours"], "error", ranks, bucket_width=1 / 256
    )
    warehouse.table(ERROR_BANDS).replace(bands)


def with_error_bands(
    warehouse: Warehouse, hourly: DataFrame, since: datetime
) -> DataFrame:
    """Return day-mean forecasts from `since` onward, with bounds from the stored error bands."""
    first_day = utc.timestamp_to_date(F.lit(since))
    forecast = F.col("forecast_temp")
    return (
        build_backtest_forecasts(
            hourly.filter(utc.epoch_hour_to_date("hour") >= first_day)
        )
        .filter(utc.hour_start("hour") >= F.lit(since))
        # Safe to broadcast: the table has only one row per lead time.
        .join(F.broadcast(warehouse.read(ERROR_BANDS)), "lead_hours", "left")
        .select(
            "city_id",
            utc.hour_start("hour").alias("anchor_hour"),
            "lead_hours",
            forecast,
            (forecast + F.col("lower_offset")).alias("lower_temp"),
            (forecast + F.col("upper_offset")).alias("upper_temp"),
        )
    )


def _hour_angle(hour: Column) -> Column:
    return utc.hour_of_day(hour) * (math.tau / 24)


def _features() -> list[Column]:
    """Build features from the daily cycle and the anchor's deviation from recent and overall means."""

    def cycle_at(hour: Column) -> Column:
        angle = _hour_angle(hour)
        return F.col("cycle_cos") * F.cos(angle) + F.col("cycle_sin") * F.sin(angle)

    lead = F.col("lead_hours")
    anchor_cycle = cycle_at(F.col("hour"))
    signals = [
        cycle_at(F.col("hour") + lead) - anchor_cycle,
        F.col("baseline") - anchor_cycle - F.col("day_mean"),
        F.col("baseline") - anchor_cycle - F.col("usual"),
    ]
    return [
        F.coalesce(signal, F.lit(0.0)) * factor
        for signal in signals
        for factor in (1, lead)
    ]
