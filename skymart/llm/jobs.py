"""Corpus jobs: each reads tables from a directory and applies one operator with standard settings.

The directory holds whichever of `documents`, `labels`, `pages` and `embeddings` the job reads, each
as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.embedding_duplicates import embedding_components
from skymart.llm.fingerprints import fingerprint_documents
from skymart.llm.licenses import scan_licenses
from skymart.llm.mixing import Mix, Recipe
from skymart.llm.near_duplicates import duplicate_classes
from skymart.llm.packing import pack, token_pieces
from skymart.llm.repeated_lines import remove_repeated_lines
from skymart.llm.repeated_passages import remove_repeated_passages
from skymart.llm.toxicity import (
    REJECT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from skymart.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_recipe(whole_documents: bool) -> Recipe:
    """Return a 150% corpus mix with source weights cycling 5, 2, 1 and up to 2 uses per document."""
    return Recipe(
        (5, 2, 1), total_share=1.5, max_repeats=2, whole_documents=whole_documents
    )


def is_held_out() -> Column:
    """Flag the third of document ids whose labels are held out for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks = token_pieces(read_table(spark, data_dir, "documents"))
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to host reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences detected in its text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("spans")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's shingle sketch and estimated distinct shingle count."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).withColumn(
        "n_removed", F.size("removed")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, and for which shards."""
    documents = read_table(spark, data_dir, "documents")
    return Mix(documents, training_recipe(whole_documents=False)).account()


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and list the removed lines."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).withColumn("n_removed", F.size("removed"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag those at or above the rejection threshold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its component, and whether it is kept."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))
