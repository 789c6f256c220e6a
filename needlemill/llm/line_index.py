"""A compact index from each line of a corpus to its document frequency and maximum document id.

A line is identified by a 128-bit hash of its *key*: the line trimmed of ASCII whitespace and
ASCII-lowercased. The distinct hashes are partitioned into shards. Within a shard, a minimal perfect
hash maps a line to its slot in three arrays, at about 18 bytes per line. The fingerprint in that
slot distinguishes the indexed line from unindexed lines that map to it, with a false positive rate
of one in 2**64 probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod

from needlemill.functions.ragged import flat_lists
from needlemill.llm.frames import select_id_and_text, scratch_tables, split_batches
from needlemill.llm.perfect_hash import PerfectHash
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import checkpointed
from needlemill.sinks.tables import read_stored, store_table

SHARD_SCHEMA = (
    "shard long, level_words binary, words binary, fingerprints binary, counts binary, "
    "last_ids binary"
)
SLICE_BYTES = 4 << 20


class Lines(NamedTuple):
    """The source row index, zero-based line number and hash of each line in a batch of texts."""

    rows: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, least_chars: int) -> Self:
        """Split texts on newlines and hash the keys with at least ``least_chars`` code points."""
        lines, rows = flat_lists(pc.split_pattern(texts, "\n"))
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= least_chars)
        key_bytes = (
            keys.cast(pa.large_binary()).take(indices).to_numpy(zero_copy_only=False)
        )
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<u8")
        line_numbers = indices - np.searchsorted(rows, rows[indices])
        return cls(rows[indices], line_numbers, hashes.reshape(-1, 2))

    def as_batch(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return ``(doc_id, line, high, low)``, with the hash as two signed 64-bit integers."""
        columns = (
            doc_ids.take(self.rows),
            self.numbers.astype(np.int32),
            *self.hashes.view("<i8").T,
        )
        return pa.record_batch(list(columns), ["doc_id", "line", "high", "low"])


class Shard:
    """One row of an index, deserialized for probing."""

    def __init__(self, row: dict):
        words = np.frombuffer(row["words"], "<u8")
        self._hash = PerfectHash(words, np.frombuffer(row["level_words"], "<i8"))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self._last_ids = np.frombuffer(row["last_ids"], "<i8")
        count_bytes = len(row["counts"]) // len(self._last_ids)
        self._counts = np.frombuffer(row["counts"], f"<u{count_bytes}")

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's document count (0 if not indexed) and max id (valid if indexed)."""
        slots = self._hash.numbers(hashes)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        counts = np.where(is_indexed, self._counts[slots], 0)
        return counts.astype(np.int64), self._last_ids[slots]


@dataclass(frozen=True)
class LineIndex:
    """An index with one row per non-empty shard. Hashes are sharded by ``high % n_shards``."""

    shards: DataFrame
    n_shards: int
    least_chars: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by :meth:`save`.

        Raises:
            FileNotFoundError: if the folder contains no index.
        """
        index_df = read_stored(spark, folder, "line_index")
        settings = index_df.select("n_shards", "least_chars").first() or (1, 0)
        return cls(index_df.drop("n_shards", "least_chars"), *settings)

    def save(self, folder: str) -> None:
        """Write the index to ``<folder>/line_index``, overwriting any existing output."""
        settings = {
            "n_shards": lit(self.n_shards),
            "least_chars": lit(self.least_chars),
        }
        store_table(self.shards.withColumns(settings), folder, "line_index")

    def n_bytes(self) -> int:
        """Return the total size of the index arrays in bytes. Triggers a Spark job."""
        sizes = (
            octet_length(name)
            for name, dtype in self.shards.dtypes
            if dtype == "binary"
        )
        return self.shards.agg(F.sum(sum(sizes))).first()[0] or 0


def index_lines(
    docs: DataFrame,
    least_chars: int = 20,
    *,
    least_documents: int = 2,
    shard_lines: int = 1 << 16,
) -> LineIndex:
    """Index the lines of documents with distinct, non-null ids. Only hashes are shuffled.

    Args:
        least_chars: the minimum key length to index.
        least_documents: the minimum document frequency to index. Most lines occur once, and an
            index used only for its own corpus does not need them.
        shard_lines: the approximate number of lines per shard. Does not affect lookup results.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            lines = pa.table(
                Lines.of(batch["text"], least_chars).as_batch(batch["doc_id"])
            )
            distinct = lines.group_by(
                ["high", "low", "doc_id"], use_threads=False
            ).aggregate([])
            yield from distinct.to_batches()

    line_hashes = repartition_if_small(select_id_and_text(docs)).mapInArrow(
        hash_lines, "high long, low long, doc_id long"
    )
    line_counts = line_hashes.groupBy("high", "low").agg(
        count("*").alias("count"), F.max("doc_id").alias("last_id")
    )
    with scratch_tables(docs.sparkSession, "line-index") as store:
        lines = store(line_counts.where(col("count") >= least_documents))
        n_shards = lines.count() // shard_lines + 1
        lines_by_shard = lines.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
            "shard"
        )
        shards = checkpointed(lines_by_shard.applyInArrow(_build_shard, SHARD_SCHEMA))
    return LineIndex(shards, n_shards, least_chars)


def extract_hashes(lines: pa.Table) -> np.ndarray:
    """Return the ``high`` and ``low`` hash columns as an ``(n, 2)`` uint64 array."""
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = extract_hashes(lines)
    perfect_hash = PerfectHash.of(hashes)
    order = np.argsort(perfect_hash.numbers(hashes))
    counts = lines["count"].to_numpy()
    arrays = {
        "level_words": perfect_hash.level_words,
        "words": perfect_hash.words,
        "fingerprints": hashes[order, 1],
        "counts": counts[order].astype(np.min_scalar_type(counts.max())),
        "last_ids": lines["last_id"].to_numpy()[order],
    }
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"shard": lines["shard"][:1], **serialized})
