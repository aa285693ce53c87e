"""Mix sources to target weights and assign shards with a hypergeometric splitting tree.

A block is one document. Each source's blocks are sampled in a deterministic random order, wrapping
around at the end, until the source reaches its target word count. This gives an exact quota of
blocks per source.

The quotas are split between the two halves of the shard range by a multivariate hypergeometric
draw, recursing down to single shards. Each shard gets a disjoint range of every source's samples,
in the proportions a global shuffle would produce. Tree nodes are seeded by position, so each task
computes the nodes it needs and the tree is never materialized. Each shard is then shuffled
independently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.arrays import lengths_to_offsets, owners, ranges
from skymart.llm.documents import literal_table, text_or_empty, with_text
from skymart.llm.permutation import permute
from skymart.scratch import materialize

Source = str | None

MAX_SOURCES = 100_000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_ALLOCATION_SCHEMA = "name: string, source: int, source_size: long, target: double, passes: long, rest: long"


@dataclass(frozen=True)
class Recipe:
    """Configuration for how much to sample from each source.

    `weights` maps sources to weights; unlisted sources are excluded. If it is a sequence, it is
    cycled over the sources in code point order, nulls last.
    """

    weights: Mapping[Source, float] | Sequence[float]
    total_share: float = (
        1.0  # Output word count as a multiple of the corpus word count.
    )
    max_repeats: int = 1  # Maximum number of times a document is sampled.
    whole_documents: bool = (
        True  # If False, truncate each source's last sample to meet its target.
    )
    words_per_shard: int = 4_000_000
    seed: int = 0


def source_targets(
    sizes: Mapping[Source, int], recipe: Recipe
) -> dict[Source, Fraction]:
    """Allocate target word counts by weight, redistributing any shortfall to the other sources."""
    sources = _sort_sources(sizes)
    spec = recipe.weights
    raw_weights = spec if isinstance(spec, Mapping) else dict(zip(sources, cycle(spec)))
    if any(weight < 0 for weight in raw_weights.values()):
        raise ValueError("a weight cannot be negative")
    weights = {
        name: Fraction(raw_weights[name]) for name in sources if raw_weights.get(name)
    }
    remaining_words = Fraction(recipe.total_share) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    targets = dict.fromkeys(sources, Fraction(0))
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        allocation = remaining_words * weights[source] / remaining_weight
        targets[source] = min(allocation, Fraction(recipe.max_repeats * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


class Mix:
    """A weighted mix of `documents`, which must have `doc_id`, `source` and `text` columns.

    A document's size is its word count, split on ASCII whitespace; null or empty texts have size 0
    and are never sampled. Null is treated as a regular source. Each row is a separate document,
    even with a null or duplicate id. Results are deterministic regardless of input partitioning.
    """

    def __init__(self, documents: DataFrame, recipe: Recipe):
        self._documents = documents
        self._recipe = recipe
        self._blocks = documents.select(
            "doc_id",
            F.col("source").cast("string").alias("source_name"),
            F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(recipe.seed), "doc_id", text_or_empty()).alias("lot"),
            F.struct("*").alias("row"),
        )
        self._outline = materialize(self._blocks.drop("row"), "sizes")
        totals = self._outline.groupBy("source_name").agg(
            F.sum("size").alias("size"), F.count_if(F.col("size") > 0).alias("blocks")
        )
        source_stats = {
            row.source_name: row for row in totals.limit(MAX_SOURCES + 1).collect()
        }
        if len(source_stats) > MAX_SOURCES:
            raise ValueError(
                f"a mix takes at most {MAX_SOURCES} sources; group them first"
            )
        sizes = {name: row.size for name, row in source_stats.items()}
        targets = source_targets(sizes, recipe)
        allocations = (
            _share(i, name, sizes[name], targets[name])
            for i, name in enumerate(targets)
        )
        self._shares = literal_table(
            documents.sparkSession, allocations, _ALLOCATION_SCHEMA
        )
        self._block_counts = np.array(
            [source_stats[name].blocks for name in targets], np.int64
        )
        quotas = self._counted(self._outline).groupBy("source").sum("copies").collect()
        self.quotas = np.array([quota for _, quota in sorted(quotas)], np.int64)
        self.shards = max(1, -(-sum(targets.values()) // recipe.words_per_shard))

    def account(self) -> DataFrame:
        """Report each row's id, size, source, source size, target, sampled words and shards."""
        sampled_words = F.aggregate(
            "draws.words", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return self._drawn(self._outline).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            F.col("source_name").alias("source"),
            F.col("draws.shard").alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with their original columns, one shuffled partition per shard."""
        samples = self._drawn(self._blocks).select(
            "row", "lot", "size", F.posexplode_outer("draws").alias("copy", "draw")
        )
        is_truncated = F.col("draw.words") < F.col("size")
        prefix = F.slice(
            F.split("row.text", _WORD_END_PATTERN), 1, F.col("draw.words").cast("int")
        )
        return (
            samples.filter(F.col("copy").isNotNull())
            .withColumn("head", F.when(is_truncated, F.array_join(prefix, "")))
            .select(
                with_text(self._documents, F.col("row"), F.col("head")).alias("row"),
                "draw.shard",
                F.xxhash64("lot", "copy").alias("position"),
            )
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("position")
            .select("row.*")
        )

    def _counted(self, blocks: DataFrame) -> DataFrame:
        """Add each block's `rank` in its source, `copies` and partial-pass size (`last_words`)."""

        def join_allocations(df: DataFrame) -> DataFrame:
            same_source = F.col("source_name").eqNullSafe(F.col("name"))
            # Rank empty blocks separately so that non-empty blocks get contiguous ranks.
            pool_id = 2 * F.col("source") + (F.col("size") == 0).cast("int")
            return df.join(F.broadcast(self._shares), same_source, "left").withColumn(
                "pool", pool_id
            )

        size = F.col("size")
        remaining_words = F.col("rest") - F.col("amount_before")
        if self._recipe.whole_documents:
            last_words = F.when(2 * remaining_words > size, size).otherwise(0)
        else:
            last_words = F.greatest(F.least(size, remaining_words), F.lit(0))
        copies = F.when(
            size > 0, F.col("passes") + (last_words > 0).cast("int")
        ).otherwise(0)
        return permute(
            join_allocations(blocks), "pool", "size", join_allocations(self._outline)
        ).withColumns({"last_words": last_words, "copies": copies})

    def _drawn(self, blocks: DataFrame) -> DataFrame:
        """Add a `draws` array with the `shard` and number of `words` for each copy of a block."""
        block_counts = self._block_counts
        quotas = self.quotas
        num_shards, seed = self.shards, self._recipe.seed

        @F.arrow_udf("array<int>")
        def get_shard_ids(
            sources: pa.Array, ranks: pa.Array, copies: pa.Array
        ) -> pa.Array:
            counts = copies.to_numpy()
            source = sources.to_numpy()[owners(counts)]
            rank = ranks.to_numpy()[owners(counts)]
            sample_indices = ranges(0, counts) * block_counts[source] + rank
            shard_ids = assign_shards(source, sample_indices, quotas, num_shards, seed)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(counts).astype(np.int32), shard_ids
            )

        def build_sample(shard: Column, epoch: Column) -> Column:
            words = F.when(epoch < F.col("passes"), F.col("size")).otherwise(
                F.col("last_words")
            )
            return F.struct(shard.alias("shard"), words.alias("words"))

        df = self._counted(blocks).withColumn(
            "shards", get_shard_ids("source", "rank", "copies")
        )
        return df.withColumn("draws", F.transform("shards", build_sample))


def assign_shards(
    sources: np.ndarray,
    sample_indices: np.ndarray,
    quotas: np.ndarray,
    num_shards: int,
    seed: int,
) -> np.ndarray:
    """Return the shard for each source's n-th sample. Shard sizes differ by at most one block."""
    total = int(quotas.sum())
    shard_ids = np.zeros(len(sample_indices), np.int32)

    def split_range(
        start: int, end: int, counts: np.ndarray, rows: np.ndarray, ranks: np.ndarray
    ):
        if end - start == 1 or not len(rows):
            shard_ids[rows] = start
            return
        mid = (start + end) // 2
        left_size = total * mid // num_shards - total * start // num_shards
        left = hypergeometric_split(
            counts, left_size, np.random.default_rng([seed, start, end])
        )
        right_ranks = ranks - left[sources[rows]]
        split_range(start, mid, left, rows[right_ranks < 0], ranks[right_ranks < 0])
        split_range(
            mid,
            end,
            counts - left,
            rows[right_ranks >= 0],
            right_ranks[right_ranks >= 0],
        )

    split_range(0, num_shards, quotas, np.arange(len(sample_indices)), sample_indices)
    return shard_ids


def hypergeometric_split(counts: np.ndarray, num_draws: int, rng: np.random.Generator):
    """Sample `num_draws` items without replacement and return the count for each category.

    NumPy's sampler is limited to a billion items. This runs a Bernoulli trial for every item, then
    corrects the surplus or shortfall in the same way, which is exact for any population size.
    """
    result = np.zeros_like(counts)
    while num_draws:
        sampled = rng.binomial(counts, num_draws / counts.sum())
        if sampled.sum() > num_draws:
            counts = sampled
        else:
            result = result + sampled
            counts = counts - sampled
            num_draws = num_draws - sampled.sum()
    return result


def _sort_sources(sources) -> list[Source]:
    return sorted(sources, key=lambda source: (source is None, source))


def _share(source_id: int, name: Source, size: int, target: Fraction) -> dict:
    full_passes, remainder = divmod(round(target), max(size, 1))
    return {
        "name": name,
        "source": source_id,
        "source_size": size,
        "target": float(target),
        "passes": full_passes,
        "rest": remainder,
    }
