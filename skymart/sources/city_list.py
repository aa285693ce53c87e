"""Parse and validate the manually maintained list of cities to poll, whose ids are free text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.parallel import run_concurrently
from skymart.schemas import LONG, STRING, struct_of
from skymart.warehouse.catalog import Warehouse
from skymart.warehouse.layout import CORE, QUARANTINE
from skymart.warehouse.tables import TableSpec

POLL_LIST = TableSpec(CORE, "poll_list", struct_of(city_id=LONG))
REJECTED_ENTRIES = TableSpec(
    QUARANTINE,
    "city_entries",
    struct_of(raw_id=STRING, entries=LONG, reject_reason=STRING),
)


def city_id(raw_id: Column) -> Column:
    """Parse ASCII digits with optional sign and space padding as a long, or null if invalid."""
    return F.when(raw_id.rlike(r"\A *[+-]?[0-9]+ *\z"), F.trim(raw_id).try_cast("long"))


def get_listed_cities(cities: DataFrame) -> DataFrame:
    """Return one row per valid `city_id`, with the number of `entries` that parse to it."""
    ids = cities.select(city_id(F.col("id")).alias("city_id")).dropna()
    return ids.groupBy("city_id").agg(F.count("*").alias("entries"))


def select_cities_to_poll(cities: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the distinct valid city ids, or the `limit` smallest as a deterministic sample."""
    ids = get_listed_cities(cities).select("city_id")
    return ids if limit is None else ids.orderBy("city_id").limit(limit)


def validate_entries(cities: DataFrame) -> DataFrame:
    """Return one row per distinct raw id, with its parsed `city_id` or a `reject_reason`."""
    raw_id = F.col("raw_id")
    is_missing = raw_id.isNull() | (F.trim(raw_id) == "")
    reason = F.when(is_missing, "missing").when(
        F.col("city_id").isNull(), "not_a_number"
    )
    return (
        cities.groupBy(F.col("id").alias("raw_id"))
        .agg(F.count("*").alias("entries"))
        .select(raw_id, city_id(raw_id).alias("city_id"), "entries")
        .withColumn("reject_reason", reason)
    )


def store_poll_list(warehouse: Warehouse, cities: DataFrame) -> DataFrame:
    """Write the poll list, quarantine invalid entries and return all validation results."""
    validated_df = validate_entries(cities)
    rejected_df = validated_df.filter(F.col("reject_reason").isNotNull())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(POLL_LIST).replace(select_cities_to_poll(cities)),
        lambda: warehouse.table(REJECTED_ENTRIES).replace(rejected_df),
    )
    return validated_df
