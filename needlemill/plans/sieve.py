"""Bloom filter joins for a large probe side in which few rows match."""

from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from needlemill.plans.joins import measure_table_size, hint_sort_merge
from needlemill.plans.limits import get_limits
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed, exists

KEYS_PER_WORD = 4
PAGE_WORDS = 64
# One 64-bit word plus its share of the page's row overhead in a hash table.
WORD_BYTES = 9
BIT_SHIFTS = (0, 6, 12)
WORD_SHIFT = 18
# A key takes roughly 30 times more space in a hash table than in a Bloom filter.
TABLE_TO_FILTER_RATIO = 32


@dataclass(frozen=True)
class BloomFilteredTable:
    """A materialized table that is broadcast if small, and otherwise joined via a Bloom filter.

    The driver rebuilds a broadcast for every action and micro-batch, so the table itself is only
    broadcast up to ``broadcast_bytes``, like any lookup table. The Bloom filter uses about two
    bytes per key. It is a broadcast table of ``pages`` of 64-bit words, and drops most probe rows
    before the shuffle. It is capped at ``index_bytes``; extra keys only raise its false positive
    rate.
    """

    table: DataFrame
    keys: list[str]
    pages: DataFrame | None = None
    n_words: int = 0

    @classmethod
    def of(cls, table: DataFrame, keys: list[str]) -> Self:
        """Measure a materialized table and build a Bloom filter if it is too large to broadcast."""
        limits = get_limits(table.sparkSession)
        size = measure_table_size(table)
        if size.n_bytes <= min(limits.broadcast_bytes, limits.index_bytes):
            return cls(table, keys)
        return cls(table, keys)._with_filter(size.n_rows, limits.index_bytes)

    @classmethod
    def of_batch(cls, keys: DataFrame) -> Self:
        """Like :meth:`of`, for a batch's materialized keys, whose broadcast would be used once.

        All but the smallest key sets get a Bloom filter, capped at ``broadcast_bytes``.
        """
        max_bytes = get_limits(keys.sparkSession).broadcast_bytes
        size = measure_table_size(keys)
        if size.n_bytes * TABLE_TO_FILTER_RATIO <= max_bytes:
            return cls(keys, keys.columns)
        return cls(keys, keys.columns)._with_filter(size.n_rows, max_bytes)

    @classmethod
    def load(cls, spark: SparkSession, path: str, keys: list[str]) -> Self:
        """Load a table and any Bloom filter written by :meth:`save`."""
        table = spark.read.parquet(f"{path}/table")
        if not exists(spark, f"{path}/pages"):
            return cls.of(table, keys)
        pages = spark.read.parquet(f"{path}/pages")
        return cls(table, keys, pages.drop("n_words"), pages.first()["n_words"])

    def save(self, path: str) -> None:
        """Write the table and its Bloom filter, if any, to a new folder."""
        self.table.write.parquet(f"{path}/table")
        if self.is_shuffled:
            self.pages.withColumn("n_words", lit(self.n_words)).write.parquet(
                f"{path}/pages"
            )

    @property
    def is_shuffled(self) -> bool:
        """Whether joins use the Bloom filter and a shuffle instead of broadcasting the table."""
        return self.pages is not None

    def join(
        self, probes: DataFrame, how: Literal["inner", "left_semi"] = "inner"
    ) -> DataFrame:
        """Join probe rows to the table on its join keys."""
        if not self.is_shuffled:
            return probes.join(broadcast(self.table), self.keys, how)
        return self.passing(probes).join(hint_sort_merge(self.table), self.keys, how)

    def passing(self, probes: DataFrame) -> DataFrame:
        """Return the probe rows that pass the Bloom filter. Requires :attr:`is_shuffled`."""
        joined = self._hashed(probes).join(broadcast(self.pages), "_page")
        word = get("_words", col("_slot"))
        return joined.where(
            word.bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask()
        ).select(*probes.columns)

    def _with_filter(self, n_rows: int, max_bytes: int) -> Self:
        n_words = max(1, min(n_rows // KEYS_PER_WORD, max_bytes // WORD_BYTES))
        resized = replace(self, n_words=n_words)
        pages = _build_filter_pages(
            resized._hashed(self.table), min(n_words, PAGE_WORDS)
        )
        return replace(resized, pages=checkpointed(pages))

    def _hashed(self, df: DataFrame) -> DataFrame:
        keys = (col(key).cast(self.table.schema[key].dataType) for key in self.keys)
        word_id = shiftrightunsigned("_hash", WORD_SHIFT) % self.n_words
        address = {
            "_page": range_bucket_id(word_id, PAGE_WORDS),
            "_slot": (word_id % PAGE_WORDS).cast("int"),
        }
        return df.withColumn("_hash", xxhash64(*keys)).withColumns(address)


def _build_filter_pages(hashed: DataFrame, n_slots: int) -> DataFrame:
    """Return ``(_page, _words)`` for the Bloom filter pages with at least one bit set."""
    words = hashed.groupBy("_page", "_slot").agg(
        bit_or(_bloom_bit_mask()).alias("_bits")
    )
    sparse_words = map_from_entries(collect_list(struct("_slot", "_bits"))).alias(
        "_words"
    )
    slots = sequence(lit(0), lit(n_slots - 1))
    dense_words = transform(slots, lambda slot: coalesce(col("_words")[slot], lit(0)))
    return words.groupBy("_page").agg(sparse_words).withColumn("_words", dense_words)


def _bloom_bit_mask() -> Column:
    """Return a mask of three bit positions, each selected by six bits of the hash."""
    bits = (
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    return expr(" | ".join(bits))
