"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from needlemill.functions.ragged import offsets_from_lengths, ranges, run_offsets
from needlemill.llm.bin_completion import pack_bins
from needlemill.llm.buffers import binary_array
from needlemill.llm.frames import split_batches, sanitize_text
from needlemill.llm.tokenizing import ENCODED_BYTES, TextEncoder, broadcast_encoder
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import new_work_folder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACE_SCHEMA = "file_name string, row_index long, offset long, sequence_id long"
ROW_KEY = ["file_name", "row_index"]
ID_TYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Every row is treated as a document, even if its ``doc_id`` is null or duplicated, because mixing
    repeats documents on purpose. A null or empty text yields one piece containing only ``eos_id``.

    Returns:
        ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens, and ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODED_BYTES):
            yield _tokenize_and_split(batch, get_encoder(), capacity, eos_id)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return repartition_if_small(texts).mapInArrow(tokenize, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    shard_pieces: int = 16_384,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Pack pieces into the fewest sequences the search finds, adding ``sequence_id`` and ``offset``.

    The pieces are written to shared storage to avoid re-tokenizing after an executor is lost. Their
    lengths are hash-partitioned into shards. Each shard has roughly the overall length distribution
    and is packed independently with bin completion. Sharding wastes about half a sequence per shard.

    Args:
        pieces: rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
            length fails the job. Other columns are passed through, and duplicate rows are each
            packed. Existing ``sequence_id`` and ``offset`` columns are replaced. Empty input
            returns no rows.
        shard_pieces: the mean number of pieces per shard, which bounds a task's memory.
        steps_per_piece: the search budget per piece for improving on best-fit decreasing.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    path = new_work_folder(spark, "pieces")
    pieces.select(struct("*").alias("row")).write.parquet(path, compression="zstd")
    staged = spark.read.parquet(path).select(
        *(f"_metadata.{name}" for name in ROW_KEY), "row"
    )
    n_shards = staged.count() // shard_pieces + 1

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        bins, offsets = _assign_bins(
            shard, capacity, steps_per_piece * max(len(shard), 1_000)
        )
        assignments = shard.select(ROW_KEY).append_column("offset", [offsets])
        return assignments.append_column(
            "sequence_id", [bins * n_shards + key[0].as_py()]
        )

    shard = pmod(xxhash64("row.doc_id", "row.piece", "row_index"), n_shards).alias(
        "shard"
    )
    sizes = staged.select(shard, *ROW_KEY, "row.doc_id", "row.piece", "row.length")
    assignments = sizes.groupBy("shard").applyInArrow(pack_shard, PLACE_SCHEMA)
    return staged.join(assignments.hint("merge"), ROW_KEY).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: TextEncoder, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids.astype(ID_TYPE), offsets[1:], eos_id)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
    piece_indices = ranges(0, n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": binary_array(ids, ID_TYPE.itemsize * offsets_from_lengths(lengths)),
        }
    )


def _assign_bins(
    pieces: pa.Table, capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and its offset within that bin.

    Equal-length pieces are assigned round-robin in id order, to spread duplicates across bins.
    """
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    packed_bins = pack_bins(lengths.tolist(), capacity, max_steps)
    sizes = np.concatenate(packed_bins)
    counts = np.array([len(items) for items in packed_bins])
    bins = np.repeat(np.arange(len(packed_bins)), counts)
    starts = offsets_from_lengths(sizes)
    offsets = starts[:-1] - starts[offsets_from_lengths(counts)[bins]]

    order = pc.sort_indices(
        pieces, [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    slots = np.empty(len(pieces), np.int64)
    by_size = np.argsort(sizes, kind="stable")
    rounds = ranges(0, np.diff(run_offsets(sizes[by_size], bins[by_size])))
    slots[order.to_numpy()] = by_size[np.lexsort([rounds, sizes[by_size]])]
    return bins[slots], offsets[slots]
