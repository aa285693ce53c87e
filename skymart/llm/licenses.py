"""Detect licence text in documents by diagonal voting, using only built-in Spark functions.

Each word n-gram is hashed and joined to an index of template n-grams. Each hit votes for a diagonal:
its position in the document minus its offset in the template. A verbatim copy puts all its votes on
one diagonal, and an inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are merged into a span, which is verified by counting the words that align with the
template in order. Document text is read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.llm.documents import ascii_lower, literal_table, text_or_empty
from skymart.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    Template,
)
from skymart.scratch import materialize

# Digits, lowercase letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TEMPLATE_SCHEMA = (
    "template: int, label: string, text: string, min_score: double, is_base: boolean"
)


def scan_licenses(
    documents: DataFrame,
    base: Sequence[Template] = BASE_PHRASES,
    further: Sequence[Template] = LICENSE_NAMES + LICENSE_NOTICES,
    gram_words: int = 3,
) -> DataFrame:
    """Return one row per row of `documents`, with the licence matches found in its text.

    `spans` lists the matches: `first_word` (0-based), `end_word`, `label`, `score` and `is_base`.
    `labels` holds all matched labels and `score` is the highest score, or 0. For `base` matches,
    `n_base` is the count, `base_labels` holds the labels, and `first_word` and `last_word` are the
    minimum and maximum start positions. Labels are deduplicated, sorted and comma-separated.

    Null or empty text has an `n_words` of 0 and no labels. Rows are scanned independently, so null
    and duplicate ids don't affect the result.
    """
    templates = _build_templates(documents.sparkSession, base, further, gram_words)
    votes = materialize(_match_ngrams(documents, templates), "license-votes")
    spans = _find_spans(votes.filter(F.col("template").isNotNull()), templates)
    details = F.struct("first_word", "end_word", "label", "score", "is_base")
    spans_by_row = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(details)).alias("spans")
    )
    return (
        votes.filter(F.col("place") == 0)
        .select("row", "doc_id", "n_words")
        .distinct()
        .join(spans_by_row, "row", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("base", F.filter("spans", lambda span: span["is_base"]))
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").cast("long").alias("first_word"),
            F.array_max("base.first_word").cast("long").alias("last_word"),
            _format_labels(F.col("base.label")).alias("base_labels"),
            _format_labels(F.col("spans.label")).alias("labels"),
            F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
            "spans",
        )
    )


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _build_templates(
    spark: SparkSession,
    base: Sequence[Template],
    further: Sequence[Template],
    gram_words: int,
) -> DataFrame:
    """Build the template table with `words`, `size` (word count) and `width` (n-gram length)."""
    rows = (
        asdict(template) | {"template": template_id, "is_base": template_id < len(base)}
        for template_id, template in enumerate([*base, *further])
    )
    return (
        literal_table(spark, rows, _TEMPLATE_SCHEMA)
        .withColumn("words", _words())
        .withColumn("size", F.size("words"))
        .withColumn("width", F.least("size", F.lit(gram_words)))
    )


def _match_ngrams(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Return n-gram hits (`row`, `place`, `template`, `offset`), plus position 0 of every row."""
    widths = sorted(row.width for row in templates.select("width").distinct().collect())
    if not widths or widths[0] < 1:
        raise ValueError("a scan needs templates, each with at least one word")
    fields = [f"word_{i}" for i in range(widths[-1])]

    def explode_ngrams(df: DataFrame, *columns: str | Column) -> DataFrame:
        """Emit the n-gram at each position (`place`), with one `hash` row per n-gram `width`."""
        shifted = [
            F.slice("words", n + 1, F.size("words")).alias(f)
            for n, f in enumerate(fields)
        ]
        zipped = F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "gram")
        hashes = [
            F.xxhash64(*(F.col("gram")[f] for f in fields[:width])) for width in widths
        ]
        return (
            df.select(*columns, zipped)
            .select("*", F.posexplode(F.array(*hashes)).alias("width", "hash"))
            .withColumn("width", F.lit(widths)[F.col("width")])
            .fillna(0, "place")
        )

    template_index = (
        explode_ngrams(templates, "template", "size", F.col("width").alias("own_width"))
        .filter("width = own_width AND place + width <= size")
        .selectExpr(
            "template", "place AS offset", "hash AS key", "own_width", "gram AS wanted"
        )
    )
    # Nondeterministic row ids are safe because the votes are materialized before grouping by them.
    tokenized = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _words().alias("words")
    )
    is_hit = (F.col("hash") == F.col("key")) & (
        F.col("width") - F.col("own_width") == 0
    )
    for i, field in enumerate(fields):
        is_hit &= (F.col("width") <= i) | (
            F.col("gram")[field] == F.col("wanted")[field]
        )
    return (
        explode_ngrams(
            tokenized.withColumn("n_words", F.size("words")), "row", "doc_id", "n_words"
        )
        .join(F.broadcast(template_index), is_hit, "left")
        .filter(F.col("template").isNotNull() | (F.col("place") == 0))
        .select("row", "doc_id", "n_words", "place", "template", "offset")
    )


def _find_spans(votes: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge diagonals within a template's edit tolerance into spans and filter by `min_score`."""
    diagonal = F.col("diagonal")
    window = Window.partitionBy("row", "template").orderBy(diagonal)
    max_gap = F.floor((1 - F.col("min_score")) * F.col("size"))
    is_new_band = diagonal - F.lag(diagonal).over(window) > max_gap
    hits = F.collect_list(F.struct("place", "offset"))
    length = F.greatest("size", F.col("end_word") - F.col("first_word"))
    return (
        votes.repartition("row")
        .groupBy(
            "row", "template", (F.col("place") - F.col("offset")).alias("diagonal")
        )
        .agg(hits.alias("hits"))
        .join(F.broadcast(templates.drop("text", "words")), "template")
        .withColumn("is_apart", is_new_band)
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(
            "row", "template", "band", "label", "is_base", "min_score", "size", "width"
        )
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
        .filter(F.size("hits") * F.col("width") >= F.col("min_score") * F.col("size"))
        .withColumn("first_word", F.array_min("hits.place"))
        .withColumn("end_word", F.array_max("hits.place") + F.col("width"))
        .withColumn(
            "score", _count_aligned_words(F.col("hits"), F.col("width")) / length
        )
        .filter(F.col("score") >= F.col("min_score"))
    )


def _count_aligned_words(hits: Column, width: Column) -> Column:
    """Count the words that the hits align monotonically between the document and the template."""

    def make_state(word_count: Column, position: Column, offset: Column) -> Column:
        return F.struct(
            word_count.alias("words"), position.alias("place"), offset.alias("offset")
        )

    def extend_alignment(acc: Column, hit: Column) -> Column:
        position = hit["place"] + width
        offset = hit["offset"] + width
        gain = F.least(width, position - acc["place"], offset - acc["offset"])
        return F.when(
            gain > 0, make_state(acc["words"] + gain, position, offset)
        ).otherwise(acc)

    return F.aggregate(
        hits, make_state(F.lit(0), F.lit(0), F.lit(0)), extend_alignment
    )["words"]
