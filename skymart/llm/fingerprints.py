"""Bottom-k sketches of word shingles (Broder, 1997), with built-in functions alone.

A sketch is the ascending list of the k least distinct shingle hashes of a text. The sketch of a
union is the bottom k of its parts' sketches, so chapters add up to a book and documents to a
source. While a sketch is not full it holds every shingle, and all estimates are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.documents import evaluate_once, shuffle_partitions

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class BottomK:
    """Makes and compares sketches. An estimate's standard error is about `1 / sqrt(k)` at most."""

    k: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """The sketch of a whole text, ignoring case and punctuation.

        A text with fewer words than a shingle is one shingle. One without any word, such as a null
        or empty text, has the empty sketch.
        """

        def shingle_hashes(words: Column) -> Column:
            last = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            hashes = F.transform(
                F.sequence(F.lit(0), last),
                lambda at: F.xxhash64(
                    *(F.get(words, at + n) for n in range(self.shingle_words))
                ),
            )
            return F.when(F.size(words) > 0, hashes).otherwise(F.array())

        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        return self._bottom(F.array_distinct(evaluate_once(words, shingle_hashes)))

    def merge(self, one: Column, other: Column) -> Column:
        """The sketch of the shingles that either part has."""
        return self._bottom(F.array_union(one, other))

    def resemblance(self, one: Column, other: Column) -> Column:
        """The estimated share of all their shingles that both texts have; 1 if neither has any."""
        sample = F.least(F.size(F.array_union(one, other)), F.lit(self.k))
        shared = F.array_intersect(
            F.array_intersect(one, other), self.merge(one, other)
        )
        return F.coalesce(F.try_divide(F.size(shared), sample), F.lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of the shingles of `part` that `whole` has; 1 if `part` has none.

        It is null if `whole` is so much larger that its sketch ends before that of `part` begins.
        """
        is_complete = F.size(whole) < self.k
        decided = F.filter(
            part, lambda value: is_complete | (value <= F.get(whole, self.k - 1))
        )
        share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(decided))
        return F.when(F.size(part) == 0, 1.0).otherwise(share)

    def distinct_shingles(self, sketch: Column) -> Column:
        """The number of distinct shingles, by the unbiased estimate of Beyer et al. (2007)."""
        covered = F.get(sketch, self.k - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), covered), F.size(sketch).cast("double")
        )

    def merge_groups(
        self, parts: DataFrame, keys: Sequence[str], sketch: str
    ) -> DataFrame:
        """One merged `sketch` for each value of `keys`, nulls included.

        A group's hashes are dealt into slices, and each slice passes on only its k least. No task
        sorts a whole group, however many parts it has and however large k is.
        """
        hashes = parts.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch).alias("hash")
        )
        hash_slice = F.pmod("hash", F.lit(shuffle_partitions(parts)))
        of_slices = self._least_per(hashes.distinct(), "key", hash_slice)
        return (
            self._least_per(of_slices, "key")
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")).alias("merged"))
            .select("key.*", F.col("merged").alias(sketch))
        )

    def _least_per(self, hashes: DataFrame, *group: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group).orderBy(F.asc_nulls_last("hash"))
        )
        return (
            hashes.withColumn("rank", rank).filter(F.col("rank") <= self.k).drop("rank")
        )

    def _bottom(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(hashes), 1, self.k)


def sketch_to_hex(sketch: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """The sketch that `as_text` wrote."""
    hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hashes, lambda digits: F.conv(digits, 16, -10).cast("long"))


def fingerprint_documents(
    documents: DataFrame, sketcher: BottomK = BottomK()
) -> DataFrame:
    """Each row's `doc_id`, `sketch`, `fingerprint` and `distinct_shingles`, without a shuffle.

    Rows are taken one by one, so null and repeated ids make no difference.
    """
    sketch = F.col("sketch")
    return documents.select(
        "doc_id", sketcher.sketch(F.col("text")).alias("sketch")
    ).withColumns(
        {
            "fingerprint": sketch_to_hex(sketch),
            "distinct_shingles": sketcher.distinct_shingles(sketch),
        }
    )
