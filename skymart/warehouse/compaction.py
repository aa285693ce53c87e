"""Small-file compaction for partitioned tables with frequent appends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.scratch import materialize
from skymart.warehouse.tables import FILE_NUMBER, Table

ROWS_PER_FILE = 1_000_000


def count_rows_per_file(table: Table) -> DataFrame:
    """Return the partition (`part`) and row count (`rows`) of each `file` in the table."""
    partition_col = F.col(table.spec.partitioning.column).alias("part")
    grouped_by_file = table.read().groupBy(
        partition_col, F.col("_metadata.file_path").alias("file")
    )
    return grouped_by_file.agg(F.count("*").alias("rows"))


def compact(
    table: Table, rows_per_file: int = ROWS_PER_FILE, spare_files: int = 0
) -> DataFrame:
    """Compact partitions with too many files into the fewest files that `rows_per_file` allows.

    A partition is rewritten only if it exceeds that minimum by more than `spare_files`. Row data
    is unchanged, and an interrupted run is completed when the table is next opened. Returns each
    `part` with its `files_before` and whether it was `compacted`.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file holds at least one row, not {rows_per_file}")
    row_counts = materialize(count_rows_per_file(table), "files")
    plan = (
        row_counts.groupBy("part")
        .agg(F.count("*").alias("files_before"), F.sum("rows").alias("rows"))
        .select(
            "part",
            "files_before",
            F.ceil(F.col("rows") / rows_per_file).alias("needed"),
        )
        .withColumn("compacted", F.col("files_before") > F.col("needed") + spare_files)
    )
    file_offsets, num_files = {}, 0
    for row in plan.filter("compacted").collect():
        file_offsets[row.part], num_files = num_files, num_files + row.needed
    if num_files:
        # Number rows consecutively within each partition, ordered by source file.
        file_window = Window.partitionBy("part").orderBy("file")
        preceding_rows = F.sum("rows").over(file_window) - F.col("rows")
        file_offset_map = F.map_from_arrays(
            F.lit([*file_offsets]), F.lit([*file_offsets.values()])
        )
        row_offset = (
            file_offset_map[F.col("part")].cast("long") * rows_per_file + preceding_rows
        )
        row_offsets_df = row_counts.select(
            F.col("file").alias("_file"), row_offset.alias("_first_row")
        )
        row_index = F.col("_first_row") + F.col("_place")
        compacted_df = (
            table.read(file_offsets)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_place", _row_index_in_file(table))
            .join(row_offsets_df, "_file")
            .withColumn(FILE_NUMBER, F.floor(row_index / rows_per_file).cast("int"))
        )
        table.rewrite(compacted_df, file_offsets, files=num_files)
    return plan.drop("needed")


def _row_index_in_file(table: Table) -> Column:
    """Return the zero-based row index within `_file`. Only Parquet provides it without a shuffle."""
    if table.storage.table_format == "parquet":
        return F.col("_metadata.row_index")
    return (
        F.row_number().over(
            Window.partitionBy("_file").orderBy(F.xxhash64(*table.columns))
        )
        - 1
    )
