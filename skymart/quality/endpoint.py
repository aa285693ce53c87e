"""Is the endpoint answering, and still in the shape that the payload schema expects?"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart.functions import payload, strict_json
from skymart.functions.payload import HTTP_OK, HTTP_THROTTLED
from skymart.operators.ranks import nearest_rank, value_counts, values_at_ranks
from skymart.operators.sequences import as_of_join
from skymart.operators.skew import salted_join
from skymart.schemas import PAYLOAD
from skymart.sources.polling import get_final_attempts

# The kinds of JSON value that each type of field can take.
_COMPATIBLE_JSON_TYPES = {
    "integer": ["integer"],
    "long": ["integer"],
    "double": ["integer", "fraction"],
    "string": ["string"],
    "struct": ["object"],
    "array": ["array"],
}


def summarise_poll_health(responses: DataFrame) -> DataFrame:
    """Per poll: its requests, how they fared, and the exact 95th percentile of latency."""
    status = F.col("status")
    is_ok = status == HTTP_OK
    attempts = responses.select(
        "response_id", "load_run_id", "request_id", "attempt", "status", "latency_ms"
    ).distinct()
    requests = attempts.groupBy("load_run_id", "request_id").agg(
        F.count("*").alias("attempts"),
        F.lit(1).alias("requests"),
        (F.count_if(is_ok) > 0).cast("int").alias("succeeded"),
        (F.count_if(is_ok & (F.col("attempt") == 1)) > 0)
        .cast("int")
        .alias("first_try"),
        F.count_if(status == HTTP_THROTTLED).alias("throttled"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if(status.isNull()).alias("unanswered"),
    )
    counts = requests.drop("load_run_id", "request_id").columns
    polls = requests.groupBy("load_run_id").agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    ranks = {"p95_latency_ms": nearest_rank(95)}
    latencies = value_counts(attempts, ["load_run_id"], "latency_ms")
    latency = values_at_ranks(
        latencies, ["load_run_id"], "latency_ms", ranks, bucket_width=2**14
    )
    return polls.join(latency.drop("value_count"), "load_run_id", "left")


def find_fallback_responses(responses: DataFrame) -> DataFrame:
    """For each failed request, the same city's latest successful answer up to that moment."""
    moment = ["city_id", "requested_at"]
    failed = get_final_attempts(responses, [*moment, "status"]).filter(
        payload.is_failure()
    )
    successes = (
        responses.filter(F.col("status") == HTTP_OK)
        .groupBy(*moment)
        .agg(F.max("response_id").alias("response_id"))
    )
    # Many requests can share one moment, so each moment is looked up once.
    failures = responses.filter(payload.is_failure()).select(*moment)
    found = as_of_join(
        failures.distinct(), successes, "city_id", "requested_at", "fallback"
    )
    return salted_join(failed, found, moment, counted=failures).select(
        "request_id",
        *moment,
        F.col("fallback.response_id").alias("fallback_response_id"),
        F.col("fallback.requested_at").alias("fallback_at"),
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """The keys of successful answers that the payload schema lacks or gives another type.

    Answers differ in their values far more than in their shape, so they are counted by shape first
    and each shape is examined once.
    """
    body = F.col("body")
    shapes = (
        responses.filter(F.col("status") == HTTP_OK)
        .select("response_id", "requested_at", body)
        .distinct()
        .groupBy(
            F.when(strict_json.is_object(body), strict_json.shape(body)).alias("shape")
        )
        .agg(
            F.count("*").alias("responses"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )
    issues = F.array_distinct(
        _find_schema_issues(strict_json.mark_strings(F.col("shape")), PAYLOAD)
    )
    return (
        shapes.select("*", F.inline(issues))
        .groupBy("path", "issue")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _find_schema_issues(marked: Column, schema: StructType, prefix: str = "") -> Column:
    """The `path` and `issue` of every member of a marked object that doesn't fit `schema`."""
    fitting = [
        f"{field.name} {kind}"
        for field in schema
        for kind in ["null", *_COMPATIBLE_JSON_TYPES[field.dataType.typeName()]]
    ]

    def issues_of(member: Column) -> Column:
        def report(issue: str) -> Column:
            path = F.concat(F.lit(prefix), member.key)
            return F.array(F.struct(path.alias("path"), F.lit(issue).alias("issue")))

        is_known = member.key.isin(schema.names)
        fits = F.concat_ws(" ", member.key, strict_json.kind(member.value)).isin(
            fitting
        )
        found = F.when(~is_known, report("unknown")).when(~fits, report("mistyped"))
        for field in schema:
            if isinstance(field.dataType, StructType):
                inner = _find_schema_issues(
                    member.value, field.dataType, f"{prefix}{field.name}."
                )
                found = found.when(member.key == field.name, inner)
        return found

    return F.flatten(
        F.array_compact(F.transform(strict_json.members(marked), issues_of))
    )
