"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names.
Every stage handles nulls, empty texts and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.jobs import read_table, toxicity_model, training_recipe
from skymart.llm.mixing import Mix
from skymart.llm.near_duplicates import drop_near_duplicates
from skymart.llm.packing import pack, token_pieces
from skymart.llm.repeated_lines import remove_repeated_lines
from skymart.llm.toxicity import drop_toxic
from skymart.scratch import Workspace


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir` labels. Keep null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines. Keep every row, even if its text becomes empty."""
    return remove_repeated_lines(docs, listed_as=None)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Drop texts with no words."""
    return Mix(docs, training_recipe(whole_documents=True)).documents()


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and training sequence position."""
    return pack(token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, materializing each stage's output."""
    (_, first_stage), *remaining_stages = STAGES
    with Workspace(spark, "corpus") as workspace:
        docs = workspace.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in remaining_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return workspace.result(docs)
