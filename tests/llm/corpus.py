"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "root",
    "group",
    "size",
    "rank",
    "lot",
    "words",
    "line",
    "place",
    "count",
    "digest",
    "score",
    "removed",
    "kept",
    "doc_rank",
    "text_hash",
    "length",
    "offset",
    "scan",
    "host",
    "path",
    "rule",
    "vector",
    "new_text",
    "copy",
    "dotted.name",
)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n"),
    (9004, "?! — …"),
    (9005, "ÉCOLE İstanbul 漢字 🙂 a\x00b"),
    (9006, "this row was delivered twice"),
    (9006, "this row was delivered twice"),
    (9007, "one text under a shared id"),
    (9007, "and quite another beside it"),
    (None, "a row that has lost its id"),
    (-5, "x" * 5000),
]


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into words without using skymart. Lowercasing maps code points one-to-one."""
    lowered = "".join(character.lower()[0] for character in text or "")
    return regex.findall(r"[\p{L}\p{N}\p{M}\U00010000-\U0010FFFF]+", lowered)


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    stems = ("w", "wört", "longerthaneightbytes")
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return [f"{stems[word_id % 3]}{word_id}" for word_id in word_ids]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with new words at `num_edits` random positions."""
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.getrandbits(32)}"
    return edited


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]), adding n_chars and conflicting columns."""
    filled_rows = [
        (doc_id, text, *(source or ["web"])) for doc_id, text, *source in rows
    ]
    df = make_df(spark, "doc_id long, text string, source string", filled_rows)
    with_length_df = df.withColumn("n_chars", F.length("text").cast("long"))
    return add_conflicting_columns(with_length_df).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
