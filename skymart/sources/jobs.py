"""Jobs that validate the city list and poll the listed cities."""

import os

from pyspark.sql import DataFrame, SparkSession

from skymart.sources import city_list, inputs, polling
from skymart.sources.endpoint import (
    Endpoint,
    HttpEndpoint,
    PollPolicy,
    UnconfiguredEndpoint,
)
from skymart.warehouse.catalog import Warehouse


def city_poll_list(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the poll list from the city list, and quarantine entries without a valid id."""
    cities = inputs.CITIES.read(spark, data_dir)
    return city_list.store_poll_list(warehouse or Warehouse(spark), cities)


def limit_keys(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Select a small, deterministic sample of cities for a trial poll."""
    return city_list.select_cities_to_poll(inputs.CITIES.read(spark, data_dir), limit)


def live_endpoint_poll(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    endpoint: Endpoint | None = None,
    api_key: str | None = None,
    requests_per_second: float | None = 50,
) -> DataFrame:
    """Poll the weather API for every listed city, under a cluster-wide rate limit.

    The service URL and API key default to environment variables. If no endpoint is configured, no
    requests are sent and every city is recorded as failed with that reason.
    """
    if endpoint is None and (url := os.environ.get(polling.URL_ENV_VAR)):
        endpoint = HttpEndpoint(url)
    elif endpoint is None:
        endpoint = UnconfiguredEndpoint(f"{polling.URL_ENV_VAR} is not set")
        requests_per_second = None
    responses = polling.poll_cities(
        warehouse or Warehouse(spark),
        inputs.CITIES.read(spark, data_dir),
        endpoint,
        api_key or os.environ.get(polling.API_KEY_ENV_VAR, ""),
        PollPolicy(requests_per_second=requests_per_second),
    )
    return polling.summarise_poll_outcomes(responses)
