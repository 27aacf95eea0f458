"""Document fingerprinting with bottom-k sketches, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName, as_column, column_named
from starloom.llm.frames import text_or_empty

PART_SHINGLES = 4096
HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomKSketcher:
    """Build sketches of the ``k`` smallest distinct ``n``-word shingle hashes, sorted ascending.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``n`` words forms a
    single shingle. Null or blank text yields an empty sketch, and a null sketch is treated as
    empty. Estimates are exact below ``k`` shingles, and have an error of about ``k ** -0.5`` above.
    """

    k: int = 128
    n: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.n < 1:
            raise ValueError("k must be at least 2, and n at least 1")

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``sketch`` and estimated ``n_shingles`` columns for each ``text``."""
        sketches_df = docs.withColumn("sketch", self.sketch("text"))
        return sketches_df.withColumn("n_shingles", self.distinct_count("sketch"))

    def sketch(self, text: ColumnOrName) -> Column:
        """Compute the sketch of a full text. Long texts are sketched in chunks and merged."""

        def sketch_words(words: Column) -> Column:
            n_shingles = F.greatest(F.size(words) - self.n + 1, F.lit(1))

            def merge_chunk(acc: Column, first: Column) -> Column:
                starts = F.sequence(
                    first, F.least(first + PART_SHINGLES - 1, n_shingles)
                )
                hashes = F.transform(
                    starts, lambda pos: F.xxhash64(F.slice(words, pos, self.n))
                )
                return self.merge(acc, hashes)

            chunk_starts = F.sequence(F.lit(1), n_shingles, F.lit(PART_SHINGLES))
            return _sketch_or_empty(
                F.when(
                    F.size(words) > 0,
                    F.aggregate(chunk_starts, _empty_sketch(), merge_chunk),
                )
            )

        return _let(
            F.array_remove(F.split(F.lower(text_or_empty(text)), r"\s"), ""),
            sketch_words,
        )

    def merge(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return the sketch of the union of two sets."""
        return F.slice(
            F.sort_array(
                F.array_union(_sketch_or_empty(left), _sketch_or_empty(right))
            ),
            1,
            self.k,
        )

    def merge_by(self, sketches_df: DataFrame, *keys: str) -> DataFrame:
        """Merge ``sketch`` values grouped by ``keys``, e.g. for a document split across rows.

        Each task emits only its ``k`` smallest hashes per key, so a large group is never collected
        in full.
        """
        key_cols = [f"key_{i}" for i in range(len(keys))]
        hashes_df = sketches_df.select(
            *map(column_named, keys), F.explode_outer("sketch")
        )
        rank = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(F.asc_nulls_last("hash"))
        )
        ranked_df = (
            hashes_df.toDF(*key_cols, "hash").distinct().withColumn("rank", rank)
        )
        grouped = ranked_df.filter(F.col("rank") <= self.k).groupBy(*key_cols)
        return grouped.agg(F.sort_array(F.collect_list("hash"))).toDF(*keys, "sketch")

    def resemblance(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity, defined as 1 for two empty sets."""
        left = _sketch_or_empty(left)
        right = _sketch_or_empty(right)
        return self._share_in_both(F.array_union(left, right), left, right)

    def containment(self, part: ColumnOrName, whole: ColumnOrName) -> Column:
        """Estimate the fraction of ``part`` contained in ``whole``, or 1 if ``part`` is empty.

        The result is null if ``whole`` is so much larger that no hash of ``part`` can be compared.
        """
        part = _sketch_or_empty(part)
        whole = _sketch_or_empty(whole)
        return self._share_in_both(part, part, whole)

    def distinct_count(self, sketch: ColumnOrName) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        sketch = _sketch_or_empty(sketch)
        range_fraction = F.get(sketch, self.k - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), range_fraction), F.size(sketch)
        )

    def _share_in_both(self, hashes: Column, left: Column, right: Column) -> Column:
        """Return the fraction of ``hashes`` in both sets, within the range both sketches cover."""
        limit = F.least(
            F.get(left, self.k - 1), F.get(right, self.k - 1), F.lit(2**63 - 1)
        )
        sample_size = F.size(F.filter(hashes, lambda value: value <= limit))
        fraction = F.try_divide(F.size(F.array_intersect(left, right)), sample_size)
        return F.when(F.size(hashes) == 0, 1.0).otherwise(fraction)


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    digits = F.transform(
        _sketch_or_empty(sketch), lambda value: F.lpad(F.hex(value), HEX_DIGITS, "0")
    )
    return F.array_join(digits, "")


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


def _sketch_or_empty(sketch: ColumnOrName) -> Column:
    return F.coalesce(as_column(sketch), _empty_sketch())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]
