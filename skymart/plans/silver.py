"""Load and maintain the silver table: one flattened, uncleaned row per response."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import payload, utc
from skymart.operators.latest import latest
from skymart.operators.skew import reduce_by_range
from skymart.parallel import run_concurrently
from skymart.schemas import (
    BOOLEAN,
    LINEAGE,
    LONG,
    MEASURES,
    PAYLOAD,
    STRING,
    TIMESTAMP,
    struct_of,
)
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import BY_LOAD_DAY, QUARANTINE, SILVER
from skymart.warehouse.run_log import PROCESSED_LOAD, Load, logged_load
from skymart.warehouse.tables import Table, TableSpec

REJECTED_PAYLOADS = TableSpec(
    QUARANTINE,
    "rejected_payloads",
    struct_of(obs_id=LONG, reason=STRING, result=PAYLOAD, **LINEAGE),
    BY_LOAD_DAY,
)
MISSING_KEY_READINGS = TableSpec(QUARANTINE, "keyless_readings", SILVER.schema)


def flatten(bronze: DataFrame, optional_fields: Iterable[str] = ()) -> DataFrame:
    """Flatten each bronze payload, including the lineage columns and any `optional_fields`."""
    extra_cols = [
        F.col(f"result.{payload.OPTIONAL_PATHS[name]}").alias(name)
        for name in optional_fields
    ]
    return with_observed_at(
        bronze.select("obs_id", *payload.flat_columns(), *extra_cols, *LINEAGE)
    )


def with_observed_at(rows: DataFrame) -> DataFrame:
    """Add `observed_at`, the event time `dt` as a timestamp, or null if it is out of range."""
    return rows.withColumn("observed_at", utc.epoch_to_timestamp("dt"))


def bootstrap_silver(warehouse: Warehouse, silver: DataFrame) -> Table:
    """Initialise the warehouse's silver table from existing readings."""
    return warehouse.adopt(SILVER, with_observed_at(silver))


def load_silver(
    warehouse: Warehouse, bronze: DataFrame, run_id: str | None = None
) -> Load:
    """Append valid bronze rows to silver and quarantine the rest."""
    reject_reason = F.col("reason") if "reason" in bronze.columns else F.lit(None)
    validated = bronze.withColumn(
        "reason", F.coalesce(reject_reason, payload.missing_key())
    )
    is_valid = F.col("reason").isNull()
    quarantine = warehouse.table(REJECTED_PAYLOADS)
    with logged_load(warehouse, SILVER, PROCESSED_LOAD, run_id) as load:
        run_concurrently(
            warehouse.spark,
            lambda: load.append(
                flatten(validated.filter(is_valid), _optional_columns(load.table))
            ),
            lambda: quarantine.append_unseen(validated.filter(~is_valid), ["obs_id"]),
        )
    return load


def add_payload_column(silver: Table, name: str) -> None:
    """Add an optional payload field to the silver schema. Later loads populate the column."""
    if name not in payload.OPTIONAL_PATHS:
        raise ValueError(f"{name!r} is not one of {', '.join(payload.OPTIONAL_PATHS)}")
    data_type = PAYLOAD
    for key in payload.OPTIONAL_PATHS[name].split("."):
        data_type = data_type[key].dataType
    silver.add_columns({name: data_type})


def append_unvalidated(silver: Table, bronze: DataFrame) -> None:
    """Append bronze rows without validation, preserving their lineage, as in a backfill."""
    silver.append(flatten(bronze, _optional_columns(silver)))


def deduplicate_silver(warehouse: Warehouse) -> None:
    """Rewrite silver with the latest revision for each city and event time.

    A station that reports less often than it is polled produces duplicates. Each retained row
    records how many `polls` it represents, when it was `first_loaded` and whether it was
    `revised`; later runs carry these values forward. Rows with a null key are quarantined.
    """
    silver = warehouse.table(SILVER)
    keys = ["dt", "city_id"]
    audit_cols = {"first_loaded": TIMESTAMP, "polls": LONG, "revised": BOOLEAN}
    silver.add_columns(audit_cols)
    rows = silver.read()
    has_key = F.col("city_id").isNotNull() & F.col("dt").isNotNull()
    warehouse.table(MISSING_KEY_READINGS).append_unseen(
        rows.filter(~has_key), ["obs_id"]
    )

    value_cols = [name for name in rows.columns if name not in (*keys, *audit_cols)]
    measures = F.struct(*MEASURES)

    def merge_duplicates(readings: DataFrame) -> DataFrame:
        merged = readings.groupBy(*keys).agg(
            latest(["created_on", "obs_id"], value_cols).alias("survivor"),
            F.min(F.coalesce("first_loaded", "created_on")).alias("first_loaded"),
            F.sum(F.coalesce("polls", F.lit(1))).alias("polls"),
            ((F.count_if("revised") > 0) | (F.min(measures) != F.max(measures))).alias(
                "revised"
            ),
        )
        return merged.select(*keys, "survivor.*", *audit_cols)

    # Each event-time range spans few days, so the result is written without another shuffle.
    silver.rewrite(
        reduce_by_range(rows.filter(has_key), keys, merge_duplicates), clustered=True
    )


def _optional_columns(silver: Table) -> list[str]:
    return [name for name in silver.columns if name in payload.OPTIONAL_PATHS]
