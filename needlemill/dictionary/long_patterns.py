"""Build automata for single patterns of any length, such as whole sequences.

Each state is one small row. State ``s`` is an integer that represents the pattern's first ``s``
symbols. No task holds a whole pattern. Each block is compared with the pattern's *head*, its first
few thousand symbols, which gives all failure links up to that length. Longer links exist only where
the whole head occurs again, and :mod:`needlemill.dictionary.recurrences` extends those matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    left,
    length,
    lit,
    posexplode,
    right,
    struct,
    when,
)

from needlemill.dictionary.links import SUCCESS
from needlemill.dictionary.recurrences import find_prefix_matches
from needlemill.functions.borders import longest_prefix_ending_at, prefix_match_lengths
from needlemill.functions.ragged import bounded_slices, list_array, find_segment_indices
from needlemill.functions.strings import distinct_symbols, null_to_empty, symbols
from needlemill.operators.long_strings import LongStrings
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import prepare_lookup_table, salted_join
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import range_bucket_id, repartition_if_small
from needlemill.plans.storage import checkpointed
from needlemill.sinks.versions import (
    SUCCESS_MARKER,
    latest_version_path,
    next_version_path,
)

SLICE_BYTES = 1 << 19
FAR_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LongAutomata:
    """Tables holding one automaton per pattern. The first column of each is the pattern key.

    Attributes:
        states: ``(state, symbol, fail_state, accepting)``. ``symbol`` labels the success transition
            from the previous state. State 0 has neither a symbol nor a failure link.
        alphabet: ``(symbol)``.
        patterns: ``(n_chars)``.
    """

    states: DataFrame
    alphabet: DataFrame
    patterns: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest complete version written by :meth:`save`.

        Raises:
            FileNotFoundError: if the folder contains no complete version.
        """
        path = latest_version_path(
            spark, f"{folder}/long_automata", f"patterns/{SUCCESS_MARKER}"
        )
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in cls.__annotations__)
        )

    def save(self, folder: str) -> None:
        """Atomically replace ``<folder>/long_automata`` with a new version of all three tables."""
        spark = self.states.sparkSession
        path = next_version_path(spark, f"{folder}/long_automata")
        tables = vars(self).items()
        *writes, final_write = (
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables
        )
        run_concurrently(spark, *writes)
        final_write()

    @property
    def transitions(self) -> DataFrame:
        """The success transitions, as ``(state, symbol, to_state, kind)``."""
        state = col("state")
        key_col = self.states.columns[0]
        edges = self.states.where(state > 0).select(
            key_col, state - 1, "symbol", state, lit(SUCCESS)
        )
        return edges.toDF(key_col, "state", "symbol", "to_state", "kind")


def build_long_automata(chunks: DataFrame, key_col: str) -> LongAutomata:
    """Build an automaton for each pattern, given as ``(<key_col>, seq, text)`` chunks.

    Chunks are concatenated in ``seq`` order, ignoring gaps. Duplicate rows are dropped, null text
    is treated as empty, and an empty pattern has no automaton.
    """
    limits = get_limits(chunks.sparkSession)
    head_chars = max(limits.short_block_chars, 2)
    keyed_chunks = chunks.select(col(key_col).alias("key"), "seq", "text")
    patterns = LongStrings.of(keyed_chunks, max(limits.block_chars, head_chars))
    pattern_lengths = patterns.blocks.groupBy("key").agg(
        F.sum(length("text")).alias("n_chars")
    )
    blocks = _with_head_and_overlap(patterns, head_chars)
    blocks = checkpointed(blocks.join(prepare_lookup_table(pattern_lengths), "key"))

    head_starts = _find_head_occurrences(
        blocks.where(col("n_chars") > patterns.width), head_chars
    )
    if prefix_matches := list(find_prefix_matches(patterns, head_starts, head_chars)):
        block_spans = _group_spans_by_block(
            reduce(DataFrame.union, prefix_matches), patterns
        )
        blocks = blocks.join(block_spans, ["key", "block"], "left")
    else:
        blocks = blocks.withColumn("far", lit(None).cast(FAR_SPANS_TYPE))
    roots = pattern_lengths.select("key", lit(0), lit(None), lit(None), lit(False))
    used_symbols = patterns.blocks.select(
        "key", explode(distinct_symbols(col("text"))).alias("symbol")
    )
    tables = (
        _build_states(blocks).union(roots),
        used_symbols.distinct(),
        pattern_lengths,
    )
    return LongAutomata(*(df.withColumnRenamed("key", key_col) for df in tables))


def _with_head_and_overlap(patterns: LongStrings, head_chars: int) -> DataFrame:
    """Add the pattern's ``head`` to each block and prepend an overlap from the previous block.

    ``n_lead`` is the overlap length, and ``origin`` is the offset of the extended ``text`` in the
    pattern. The first block uses its own text as its head.
    """
    blocks, block = patterns.blocks, col("block")
    first_blocks = blocks.where(block == 0).withColumn("head", col("text"))
    heads = first_blocks.select("key", left("head", lit(head_chars)).alias("head"))
    full_blocks = blocks.where(length("text") == patterns.width)
    overlaps = full_blocks.select("key", block + 1, right("text", lit(head_chars - 1)))
    later_blocks = blocks.where(block > 0).join(
        overlaps.toDF("key", "block", "lead"), ["key", "block"]
    )
    blocks_with_head = salted_join(later_blocks, heads, ["key"], "block").unionByName(
        first_blocks, True
    )
    overlap_chars = length(null_to_empty(col("lead")))
    origin = (block * patterns.width - overlap_chars).alias("origin")
    text = concat_ws("", "lead", "text").alias("text")
    return repartition_if_small(
        blocks_with_head.select(
            "key", block, "head", text, overlap_chars.alias("n_lead"), origin
        )
    )


def _find_head_occurrences(blocks: DataFrame, head_chars: int) -> DataFrame:
    """Return ``(key, start)`` for every occurrence of the head except the one at offset 0."""

    @arrow_udf("array<bigint>")
    def find_heads(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for heads, texts in _slice_batches(batches):
            lengths, offsets = prefix_match_lengths(heads, texts)
            positions = np.flatnonzero(lengths >= head_chars)
            row_indices = find_segment_indices(positions, offsets)
            yield list_array(positions - offsets[row_indices], row_indices, len(texts))

    matches = blocks.withColumn("place", explode(find_heads("head", "text")))
    return matches.select("key", (col("origin") + col("place")).alias("start")).where(
        "start > 0"
    )


def _group_spans_by_block(spans: DataFrame, patterns: LongStrings) -> DataFrame:
    """Collect the prefix match spans for each block into ``far``.

    Keeps the earliest-starting span for each end position in the block, plus the earliest-starting
    span that ends after the block, clipped to the block's end.
    """
    block = col("block")
    span = struct("start", "end")
    earliest_spans = spans.groupBy("key", "end").agg(F.min("start").alias("start"))
    last_block = range_bucket_id(col("end") - 1, patterns.width).alias("block")
    spans_by_end_block = earliest_spans.groupBy("key", last_block).agg(
        collect_list(span).alias("far"), F.min("start").alias("start")
    )
    all_blocks = patterns.blocks.select("key", block).join(
        spans_by_end_block, ["key", "block"], "left"
    )
    bucket_id = range_bucket_id(-block, get_limits(spans.sparkSession).segment_pieces)
    # Negate blocks and starts so the max over preceding rows gives the min start of later blocks.
    max_exprs = {"later": -col("start")}
    aggregated = with_preceding_aggregates(
        all_blocks, ["key"], [-block], bucket=bucket_id, maxima=max_exprs
    )
    block_end = (block + 1) * patterns.width
    clipped_span = struct((-col("later")).alias("start"), block_end.alias("end"))
    span_arrays = array("far", when(col("later").isNotNull(), array(clipped_span)))
    return aggregated.select(
        "key", block, flatten(array_compact(span_arrays)).alias("far")
    )


def _build_states(blocks: DataFrame) -> DataFrame:
    links = arrow_udf(_compute_fail_links, "array<bigint>")(
        "head", "text", "origin", "far"
    )
    exploded = blocks.withColumn("links", links).select(
        "*", posexplode(symbols(col("text")))
    )
    state = col("origin") + col("pos") + 1
    return exploded.where(col("pos") >= col("n_lead")).select(
        "key",
        state.alias("state"),
        col("col").alias("symbol"),
        get("links", "pos").alias("fail_state"),
        (state == col("n_chars")).alias("accepting"),
    )


def _compute_fail_links(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Compute each state's failure link from the earliest-starting prefix match that covers it."""
    for heads, texts, origins, spans in _slice_batches(batches):
        (lengths, offsets), origins = (
            prefix_match_lengths(heads, texts),
            origins.to_numpy(),
        )
        lengths[offsets[:-1][origins == 0]] = 0
        links = longest_prefix_ending_at(lengths)
        for row in np.flatnonzero(spans.value_lengths().fill_null(0)):
            block_links = links[offsets[row] : offsets[row + 1]]
            starts, ends = (
                bounds.to_numpy() - origins[row]
                for bounds in spans[row].values.flatten()
            )
            min_starts = np.full(len(block_links), len(block_links))
            np.minimum.at(min_starts, ends - 1, starts)
            min_starts = np.minimum.accumulate(min_starts[::-1])[::-1]
            np.maximum(
                block_links,
                np.arange(1, len(block_links) + 1) - min_starts,
                out=block_links,
            )
        yield pa.ListArray.from_arrays(offsets.astype(np.int32), links)


def _slice_batches(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[tuple[pa.Array, ...]]:
    """Split batches by the byte size of their second column to bound NumPy's temporary arrays."""
    for columns in batches:
        for row_slice in bounded_slices(
            pc.binary_length(columns[1]).to_numpy(), SLICE_BYTES
        ):
            yield tuple(column[row_slice] for column in columns)
