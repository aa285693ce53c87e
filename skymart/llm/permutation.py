"""Deterministic random ordering within groups, without sorting a whole group in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.documents import shuffle_partitions


def permute(
    df: DataFrame, group_col: str, amount_col: str, metadata_df: DataFrame | None = None
) -> DataFrame:
    """Order each group by the 64-bit hash column `lot` and add a rank and a running total.

    `rank` is zero-based, and `amount_before` sums `amount_col` over the group's preceding rows.
    Rows are bucketed into `lot` ranges, one or two per shuffle partition. Ranges are sorted in
    parallel, and only their totals are combined per group. Totals come from `metadata_df` if given:
    a DataFrame with the same `group_col`, `lot` and `amount_col` that is cheaper to scan than `df`.
    """
    hash_range = F.shiftright("lot", 64 - shuffle_partitions(df).bit_length()).alias(
        "lot_range"
    )
    range_window = Window.partitionBy(group_col).orderBy("lot_range")
    range_offsets = (
        (df if metadata_df is None else metadata_df)
        .groupBy(group_col, hash_range)
        .agg(F.count("*").alias("rows"), F.sum(amount_col).alias("total"))
        .select(
            group_col,
            "lot_range",
            (F.sum("rows").over(range_window) - F.col("rows")).alias("first_rank"),
            (F.sum("total").over(range_window) - F.col("total")).alias("first_amount"),
        )
    )
    row_window = (
        Window.partitionBy(group_col, "lot_range")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    amount_before = (
        F.col("first_amount") + F.sum(amount_col).over(row_window) - F.col(amount_col)
    )
    return (
        df.select("*", hash_range)
        .join(range_offsets, [group_col, "lot_range"], "left")
        .select(
            *df.columns,
            (F.col("first_rank") + F.row_number().over(row_window) - 1).alias("rank"),
            amount_before.alias("amount_before"),
        )
    )
