"""Poll an endpoint from the executors and store the responses."""

from collections.abc import Iterator
from copy import deepcopy

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skymart import schemas
from skymart.functions import payload
from skymart.functions.secrets import mask_message
from skymart.operators.latest import latest_per_key
from skymart.sources.city_list import select_cities_to_poll
from skymart.sources.endpoint import (
    WORKERS_PER_CORE,
    Endpoint,
    PollWorker,
    PollPolicy,
    dispatch_requests,
)
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import RESPONSES
from skymart.warehouse.run_log import new_run_id
from skymart.warehouse.tables import WriteMetrics

URL_ENV_VAR = "SKYMART_SERVICE_URL"
# Read the API key from the environment, since arguments show up in process lists and Spark logs.
API_KEY_ENV_VAR = "SKYMART_API_KEY"

_ATTEMPT_SCHEMA = StructType(
    [f for f in schemas.RESPONSES if f.name not in ("response_id", "request_id")]
)


def fetch(
    requests_df: DataFrame, endpoint: Endpoint, api_key: str, policy: PollPolicy
) -> DataFrame:
    """Call the endpoint for each (`load_run_id`, `city_id`) row and return one row per attempt.

    Every action on the result resends the requests, so write it once, as
    `fetch_and_store_responses` does. A retried task repeats its requests, but only one task
    attempt's output is committed.
    """
    num_cores = requests_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(policy.lanes or num_cores, num_cores)
    workers_per_task = policy.lanes // num_tasks if policy.lanes else WORKERS_PER_CORE
    attempt_schema = to_arrow_schema(_ATTEMPT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        workers = [
            PollWorker(
                deepcopy(endpoint), api_key, policy, num_tasks * workers_per_task
            )
            for _ in range(workers_per_task)
        ]
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                dispatch_requests(batch.to_pylist(), workers), attempt_schema
            )

    # Unlike hashing the city id, XOR guarantees collision-free ids within a poll of any size.
    city_id = F.col("city_id")
    derived_columns = {
        "request_id": city_id.bitwiseXOR(F.xxhash64("load_run_id")),
        "response_id": city_id.bitwiseXOR(F.xxhash64("load_run_id", "attempt")),
        "error": mask_message(F.col("error")),
    }
    return (
        requests_df.repartition(num_tasks, "load_run_id", "city_id")
        .mapInArrow(fetch_partition, _ATTEMPT_SCHEMA)
        .withColumns(derived_columns)
        .select(*schemas.RESPONSES.names)
    )


def fetch_and_store_responses(
    warehouse: Warehouse,
    requests_df: DataFrame,
    endpoint: Endpoint,
    api_key: str,
    policy: PollPolicy,
) -> WriteMetrics:
    """Send the requests in a single pass and append every attempt to the responses table."""
    speculation_enabled = (
        warehouse.spark.conf.get("spark.speculation", "false").lower() == "true"
    )
    if speculation_enabled and policy.requests_per_second:
        raise ValueError(
            "turn spark.speculation off: copies of a task would exceed the quota"
        )
    return warehouse.table(RESPONSES).append(
        fetch(requests_df, endpoint, api_key, policy)
    )


def poll_cities(
    warehouse: Warehouse,
    cities: DataFrame,
    endpoint: Endpoint,
    api_key: str,
    policy: PollPolicy = PollPolicy(),
    limit: int | None = None,
) -> DataFrame:
    """Poll every valid city on the list, or the first `limit`, and return the stored attempts."""
    run_id = new_run_id()
    requests_df = select_cities_to_poll(cities, limit).withColumn(
        "load_run_id", F.lit(run_id)
    )
    partitions = fetch_and_store_responses(
        warehouse, requests_df, endpoint, api_key, policy
    ).partitions
    return (
        warehouse.table(RESPONSES)
        .read(partitions)
        .where(F.col("load_run_id") == run_id)
    )


def get_final_attempts(responses: DataFrame, columns: list[str]) -> DataFrame:
    """Return `columns` from the last attempt of each request."""
    return latest_per_key(
        responses, ["request_id"], ["attempt", "response_id"], columns
    )


def summarise_poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return the request count and final response for each poll and city."""
    response_columns = ["status", "body", "error"]
    latest_df = latest_per_key(
        responses, ["load_run_id", "city_id"], ["attempt"], response_columns
    )
    return latest_df.withColumnRenamed("attempt", "requests").withColumn(
        "failed", payload.is_failure()
    )
