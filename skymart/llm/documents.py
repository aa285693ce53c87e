"""Column expressions and joins shared by the document operators."""

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1
DOCUMENT_KEY = ["doc_rank", "text_hash"]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, which order by ID and distinguish texts sharing an ID.

    Null IDs sort last. Rows with the same ID and text share a key and count as one document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc_rank"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def rank_to_doc_id(rank: Column) -> Column:
    """Convert a `doc_rank` back to the original document ID."""
    return F.nullif(rank, F.lit(MAX_DOC_ID))


def rewrite_texts(
    documents: DataFrame,
    removals: DataFrame,
    rewrite: Callable[[Column, Column], Column],
    removals_col: str | None,
) -> DataFrame:
    """Return all rows of `documents`, rewriting each text using its array of removals.

    `removals` is grouped by `DOCUMENT_KEY`, and its other columns are collected into an array in
    ascending order. Rows without removals are unchanged. If `removals_col` is set, the array is
    returned in that column, replacing any existing column of the same name.
    """
    detail_cols = [column for column in removals.columns if column not in DOCUMENT_KEY]
    removals_by_doc = removals.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*detail_cols))).alias("removed")
    )
    removed = F.col("removed")
    row = with_text(documents, F.col("row"), F.col("new_text"))
    if removals_col:
        row = row.withField(removals_col, F.coalesce(removed, F.array()))
    return (
        documents.select(*key_columns(), F.struct("*").alias("row"))
        .join(removals_by_doc, DOCUMENT_KEY, "left")
        .withColumn(
            "new_text", F.when(removed.isNotNull(), rewrite(F.col("row.text"), removed))
        )
        .select(F.inline(F.array(row)))
    )


def with_text(documents: DataFrame, row: Column, new_text: Column) -> Column:
    """Replace `text` in a row struct of `documents`, unless `new_text` is null.

    If an `n_chars` column exists, it is updated to the new text's length.
    """
    updated_row = row.withField("text", new_text)
    if "n_chars" in documents.columns:
        length = F.length(new_text).cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return F.when(new_text.isNull(), row).otherwise(updated_row)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from literal values, such as rules, without needing a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
