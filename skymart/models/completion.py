"""Imputation of missing days in the daily fact table.

Within a country, a city-day's temperature is modelled as the country's mean plus a city effect
plus a day effect, with a unit ridge penalty on all effects. Given the day effects, each city effect
has a closed form. Substituting it leaves one linear system per country, with one unknown per
calendar day regardless of the number of cities, so it can be solved exactly without iteration.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import utc
from skymart.functions.calendar import Calendar
from skymart.operators.skew import salted_join
from skymart.readings import current_cities, get_dated_readings
from skymart.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def complete_city_days(silver: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each city's observed and fitted temperature for every day with data in its country."""
    cities = materialize(_city_series(silver, calendar), "city-series")
    day_effects = F.col("day_effects")
    day_effect_sum = F.aggregate(
        "days", F.lit(0.0), lambda acc, day: acc + day_effects[day]
    )
    city_effect = F.col("shrink") * (
        F.col("total") - F.size("days") * F.col("mean") - day_effect_sum
    )
    return (
        salted_join(cities, _fit_country_effects(cities), ["country"])
        .select(
            "city_id",
            "country",
            (F.col("mean") + city_effect).alias("level"),
            F.map_from_arrays("days", "temps").alias("observed"),
            day_effects,
        )
        .select("*", F.explode(day_effects).alias("day", "day_effect"))
        .select(
            "city_id",
            utc.date_key(F.date_from_unix_date("day")).alias("date_key_id"),
            "country",
            F.col("observed")[F.col("day")].alias("observed_temp"),
            (F.col("level") + F.col("day_effect")).alias("fitted_temp"),
        )
    )


def _city_series(silver: DataFrame, calendar: Calendar) -> DataFrame:
    """Collect `days`, daily mean `temps` and their `total` for each city with a known country."""
    series = F.sort_array(
        F.collect_list(F.struct(F.unix_date("day").alias("day"), "temp"))
    )
    countries = (
        current_cities(silver, ["country"]).select("city_id", "country").dropna()
    )
    return (
        get_dated_readings(silver, calendar)
        .where(F.col("temp").isNotNull())
        .groupBy("city_id", "day")
        .agg(F.avg("temp").alias("temp"))
        .groupBy("city_id")
        .agg(
            series.day.alias("days"),
            series.temp.alias("temps"),
            F.sum("temp").alias("total"),
            (1 / (F.count("*") + 1)).alias("shrink"),
        )
        .join(countries, "city_id")
    )


def _fit_country_effects(cities: DataFrame) -> DataFrame:
    """Fit each country's `mean` and `day_effects`, a map keyed by day."""
    days = (
        cities.select("*", F.inline(F.arrays_zip("days", "temps")).alias("day", "temp"))
        .groupBy("country", "day")
        .agg(
            F.count("*").alias("cities"),
            F.sum("temp").alias("temp_sum"),
            F.sum(F.col("temp") - F.col("shrink") * F.col("total")).alias("excess"),
        )
    )
    couplings = (
        cities.groupBy("country", "days")
        .agg(F.sum("shrink").alias("shrink"))
        .sortWithinPartitions("country")
        .mapInPandas(
            _couple_days, "country string, day int, other_day int, coupling double"
        )
        .groupBy("country", "day", "other_day")
        .agg(F.sum("coupling").alias("coupling"))
    )
    return (
        days.groupBy("country")
        .cogroup(couplings.groupBy("country"))
        .applyInPandas(
            _solve_day_effects,
            "country string, mean double, day_effects map<int, double>",
        )
    )


def _couple_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield partial couplings per day pair: the sum of `shrink` over cities observed on both."""
    for batch in batches:
        for country, patterns in batch.groupby("country"):
            days, day_indices = np.unique(
                np.concatenate(patterns.days.to_list()), return_inverse=True
            )
            present = np.zeros((len(patterns), len(days)))
            present[
                np.repeat(np.arange(len(patterns)), patterns.days.map(len)), day_indices
            ] = 1
            coupling = (present.T * patterns.shrink.to_numpy()) @ present
            rows, cols = np.nonzero(coupling)
            pairs = {
                "day": days[rows],
                "other_day": days[cols],
                "coupling": coupling[rows, cols],
            }
            yield pd.DataFrame({"country": country, **pairs})


def _solve_day_effects(days: pd.DataFrame, couplings: pd.DataFrame) -> pd.DataFrame:
    """Solve one country's linear system. Its size is bounded by the number of calendar days."""
    index = pd.Index(days.day)
    coupling = np.zeros((len(index), len(index)))
    pairs = index.get_indexer(couplings.day), index.get_indexer(couplings.other_day)
    coupling[pairs] = couplings.coupling
    mean = days.temp_sum.sum() / days.cities.sum()
    effects = np.linalg.solve(
        np.diag(days.cities + 1) - coupling, days.excess - mean * coupling.diagonal()
    )
    fit = {
        "country": days.country.iloc[0],
        "mean": mean,
        "day_effects": dict(zip(index, effects)),
    }
    return pd.DataFrame([fit])
