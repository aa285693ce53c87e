"""Per-key deduplication, top-N selection and upserts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Up to this rank, Spark pushes a `row_number` filter down to each task before the shuffle.
MAX_EARLY_LIMIT = 1000
MERGE_ACTION = "merge_action"


def latest(order_by: Sequence[str], columns: Iterable[str] = ()) -> Column:
    """Aggregate to a struct of the latest row's `order_by` and `columns`; nulls sort lowest."""
    return F.max(F.struct(*dict.fromkeys([*order_by, *columns])))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, keeping `columns` (default: all).

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    fields = [
        name
        for name in (df.columns if columns is None else columns)
        if name not in keys
    ]
    return (
        df.groupBy(*keys)
        .agg(latest(order_by, fields).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    Each input partition is limited to its own top `n` rows per key before the final ranking.
    Spark does this automatically for small `n`; for larger `n` it is done explicitly.
    """

    def take_top_n(frame: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return frame.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > MAX_EARLY_LIMIT:
        with_partition_id = df.withColumn("_part", F.spark_partition_id())
        df = take_top_n(with_partition_id, [*keys, "_part"]).drop("_part")
    return take_top_n(df, keys)


def merge_latest(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Iterable[str],
) -> DataFrame:
    """Upsert `incoming` into `existing`; both must have one row per key.

    An incoming row replaces an existing one only if its `order_by` is strictly greater.
    `merge_action` is set to 'inserted' for a new key and 'updated' when the replacement changes
    any of `tracked_cols`. Otherwise it keeps its existing value, so the merge is idempotent.
    """
    columns = [name for name in incoming.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")

    def project(record: Column, fields: Iterable[str]) -> Column:
        return F.struct(*[record[name].alias(name) for name in fields])

    is_newer = new.isNotNull() & (project(new, order_by) > project(old, order_by))
    action = (
        F.when(old.isNull(), "inserted")
        .when(
            is_newer & (project(new, tracked_cols) != project(old, tracked_cols)),
            "updated",
        )
        .otherwise(F.col(MERGE_ACTION))
    )
    latest_row = F.when(old.isNull() | is_newer, new).otherwise(old)
    return (
        existing.select(*keys, F.struct(*columns).alias("_old"), MERGE_ACTION)
        .join(
            incoming.select(*keys, F.struct(*columns).alias("_new")), list(keys), "full"
        )
        .select(*keys, latest_row.alias("_row"), action.alias(MERGE_ACTION))
        .select(*keys, "_row.*", MERGE_ACTION)
    )
