"""Forecast each city's next hours from the means of its latest, possibly partial, day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.measures import type_preserving_means
from skymart.operators.latest import latest, latest_per_key
from skymart.operators.skew import group_statistics, salted_join
from skymart.readings import city_hour_window
from skymart.schemas import BOOLEAN, LINEAGE, MEASURES, TIMESTAMP
from skymart.scratch import materialize
from skymart.warehouse.tables import Table

HORIZON_HOURS = 5
TYPED_COLUMNS = {"observed_at": TIMESTAMP, "is_forecast": BOOLEAN}

_FORECAST_PARTITIONS = "forecast_partitions"


def lead_hours(horizon: int) -> Column:
    """Return a generator expression that emits one row per lead hour, from 1 to `horizon`."""
    if horizon < 1:
        raise ValueError(f"a forecast looks at least one hour ahead, not {horizon}")
    return F.explode(F.sequence(F.lit(1), F.lit(horizon)))


def with_typed_columns(fact: DataFrame) -> DataFrame:
    """Derive `observed_at` and `is_forecast` for an hourly fact that stores them as strings.

    Only the exact flag 'True' marks a forecast. A fact in the current schema is returned unchanged.
    """
    if "forecast_flag" not in fact.columns:
        return fact
    return fact.withColumns(
        {
            "observed_at": F.timestamp_seconds(utc.parse_epoch_seconds("date_text")),
            "is_forecast": F.col("forecast_flag").eqNullSafe("True"),
        }
    )


def filter_actuals(fact: DataFrame) -> DataFrame:
    """Return the non-forecast rows of an hourly fact in the current or legacy schema."""
    return with_typed_columns(fact).filter(~F.col("is_forecast"))


def smooth_with_daily_means(fact: DataFrame) -> DataFrame:
    """Return actuals with each measure replaced by its city-day mean, preserving its data type."""
    actuals = filter_actuals(fact)
    join_keys = ["city_id", "date_key_id"]
    daily_means = group_statistics(actuals, join_keys, *type_preserving_means())
    slots = actuals.select("obs_id", *join_keys, "time_id")
    return salted_join(slots, daily_means, join_keys).select(*slots.columns, *MEASURES)


def build_forecast(actuals: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Forecast the `horizon` hours after each city's latest row, inheriting that row's lineage."""
    anchor = latest(["observed_at", "created_on", "obs_id"], LINEAGE)
    city_days = (
        actuals.filter(F.col("observed_at").isNotNull())
        .groupBy("city_id", utc.timestamp_to_date("observed_at").alias("day"))
        .agg(anchor.alias("anchor"), *type_preserving_means())
    )
    forecast_hour = utc.hour(F.unix_seconds("anchor.observed_at")) + F.col("lead_hours")
    return (
        latest_per_key(city_days, ["city_id"], ["day"])
        .withColumn("lead_hours", lead_hours(horizon))
        .select(
            "city_id",
            "lead_hours",
            *utc.hour_keys(forecast_hour),
            utc.hour_start(forecast_hour).alias("observed_at"),
            *MEASURES,
            F.lit(True).alias("is_forecast"),
            *[f"anchor.{name}" for name in LINEAGE],
        )
    )


def refresh_forecasts(fact: Table, horizon: int = HORIZON_HOURS) -> None:
    """Replace the forecasts in a current or legacy hourly fact table, leaving actuals unchanged.

    Forecasts for inactive cities are spread across many date partitions, so unchanged forecasts
    are kept and new ones are appended. A partition is rewritten only if it has a stale forecast or
    rows that predate the `is_forecast` column. An interrupted run is safe to retry.
    """
    fact.add_columns(TYPED_COLUMNS)
    forecasts = build_forecast(filter_actuals(fact.read()), horizon).withColumns(
        {
            "date_text": utc.format_epoch(F.unix_seconds("observed_at")),
            "forecast_flag": F.lit("True"),
        }
    )
    forecasts = materialize(fact.aligned(forecasts), "forecasts")
    existing = materialize(
        fact.read().filter(~F.col("is_forecast").eqNullSafe(False)), "stored"
    )
    stale_partitions = fact.partitions_of(existing.exceptAll(forecasts))
    fact.set_note(
        _FORECAST_PARTITIONS,
        sorted({*stale_partitions, *fact.partitions_of(forecasts)}),
    )
    is_rewritten = F.col(fact.spec.partitioning.column).isin(stale_partitions)
    if stale_partitions:
        rows = filter_actuals(fact.read(stale_partitions)).unionByName(
            forecasts.filter(is_rewritten)
        )
        fact.rewrite(rows, stale_partitions, clustered=True)
    fact.append(
        forecasts.filter(~is_rewritten).exceptAll(existing.filter(~is_rewritten))
    )


def drop_forecasts(fact: Table, readings: DataFrame) -> None:
    """Delete the stored forecasts for cities that have new `readings`.

    Only the partitions recorded by the last forecast refresh are scanned.
    """
    if not (candidates := fact.note(_FORECAST_PARTITIONS)):
        return
    join_keys = ["city_id", "is_forecast"]
    stale = readings.select("city_id").distinct().withColumn("is_forecast", F.lit(True))
    if partitions := fact.partitions_of(
        fact.read(candidates).join(stale, join_keys, "left_semi")
    ):
        fact.rewrite(
            fact.read(partitions).join(stale, join_keys, "left_anti"), partitions
        )


def with_lead_temps(hourly: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Explode each hourly row by `lead_hours` and add the `actual_temp` at that lead time.

    `actual_temp` is null if the target hour is missing.
    """
    lead_temps = F.collect_list(F.struct("hour", "temp")).over(
        city_hour_window().rangeBetween(1, horizon)
    )
    return (
        hourly.withColumn("_ahead", F.map_from_entries(lead_temps))
        .withColumn("lead_hours", lead_hours(horizon))
        .withColumn("actual_temp", F.col("_ahead")[F.col("hour") + F.col("lead_hours")])
        .drop("_ahead")
    )


def build_backtest_forecasts(
    hourly: DataFrame, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Compute `forecast_temp` as of each historical hour and pair it with the later actuals."""
    day_to_date = Window.partitionBy("city_id", utc.epoch_hour_to_date("hour")).orderBy(
        "hour"
    )
    # Repartition by city so the day-to-date and lead windows share a single shuffle.
    forecasts = hourly.repartition("city_id").withColumn(
        "forecast_temp", F.avg("temp").over(day_to_date)
    )
    return with_lead_temps(forecasts, horizon)
