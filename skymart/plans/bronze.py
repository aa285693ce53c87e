"""Bronze layer: the final response to each request, in both raw and decoded form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import payload
from skymart.functions.secrets import mask_body, mask_message
from skymart.parallel import run_concurrently
from skymart.schemas import struct_of
from skymart.scratch import materialize
from skymart.sources.polling import get_final_attempts
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import (
    RESPONSE_FIELDS,
    BRONZE,
    BY_REQUEST_DAY,
    CORE,
    QUARANTINE,
)
from skymart.warehouse.run_log import RAW_LOAD, Load, logged_load
from skymart.warehouse.tables import TableSpec

ACCEPTED_RESPONSES = TableSpec(
    CORE, "accepted_answers", struct_of(**RESPONSE_FIELDS), BY_REQUEST_DAY
)
QUARANTINED_RESPONSES = TableSpec(
    QUARANTINE, "rejected_answers", struct_of(**RESPONSE_FIELDS), BY_REQUEST_DAY
)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one row per request, dropping earlier attempts and duplicates before parsing bodies."""
    return get_final_attempts(
        responses, ["city_id", "requested_at", "status", "body", "error"]
    )


def filter_new_responses(responses: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop responses already in the `existing` bronze rows or whose request already succeeded.

    A request yields at most one reading. A retry that arrives after its failed attempt is kept.
    """
    loaded = existing.select(
        F.struct("request_id", "response_id", "reason").alias("known")
    )
    is_duplicate = F.col("known.reason").isNull() | (
        F.col("known.response_id") == F.col("response_id")
    )
    is_same_request = F.col("known.request_id") == F.col("request_id")
    return responses.join(loaded, is_same_request & is_duplicate, "left_anti")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add the decoded `result` and the rejection `reason` (null if valid), and mask API keys."""
    return responses.withColumn("result", payload.decode()).withColumns(
        {
            "reason": payload.reject_reason(),
            "body": mask_body(F.col("body")),
            "error": mask_message(F.col("error")),
        }
    )


def load_bronze(
    warehouse: Warehouse, responses: DataFrame, run_id: str | None = None
) -> Load:
    """Append all responses to bronze, valid or not, so downstream layers never call the API."""
    with logged_load(warehouse, BRONZE, RAW_LOAD, run_id) as load:
        load.append(
            decode_responses(responses).withColumn("obs_id", F.col("response_id"))
        )
    return load


def route_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Write valid responses to the accepted table and quarantine the rest, parsing each once."""
    decoded = materialize(
        decode_responses(responses).select(*RESPONSE_FIELDS), "answers"
    )
    is_valid = F.col("reason").isNull()
    accepted = warehouse.table(ACCEPTED_RESPONSES)
    rejected = warehouse.table(QUARANTINED_RESPONSES)
    run_concurrently(
        warehouse.spark,
        lambda: accepted.append_unseen(decoded.filter(is_valid), ["response_id"]),
        lambda: rejected.append_unseen(decoded.filter(~is_valid), ["response_id"]),
    )
