"""Count how often each transition of a dictionary's automaton is taken when scanning texts.

The state after a symbol is the longest pattern prefix ending at that position, so searching for all
prefixes yields the full state sequence without scanning each text sequentially. If a list has too
many prefixes to ship with its texts, they are not materialized but found by binary search over its
sorted patterns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    inline_outer,
    left,
    lit,
    nvl2,
    right,
    when,
)

from needlemill.dictionary.links import FAILURE, SUCCESS
from needlemill.dictionary.states import build_trie_states
from needlemill.functions.ragged import (
    bounded_slices,
    code_points,
    flat_lists,
    list_array,
    offsets_from_lengths,
    find_segment_indices,
    ranges,
)
from needlemill.operators.blocks import split_blocks
from needlemill.operators.list_parts import ListParts
from needlemill.operators.patterns import active_entries
from needlemill.operators.search import PatternSearch
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.limits import get_limits
from needlemill.plans.storage import checkpointed

SYMBOLS_PER_STEP = 1 << 21
# The lowest code points that need two, three and four bytes in UTF-8.
UTF8_WIDTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_STEPS_TYPE = "array<struct<word: string, to_depth: bigint, n_steps: bigint>>"


def count_transition_usage(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the transitions each ``(doc_id, set_id, text)`` takes in its pattern list's automaton.

    Returns:
        ``(set_id, state, symbol, to_state, kind, n_steps, n_texts)`` for each transition taken.
    """
    entries = checkpointed(active_entries(patterns).dropna())
    length = F.length("pattern")
    total_prefix_chars = F.sum(length.cast("long") * (length + 1) / 2)
    is_large = (total_prefix_chars > get_limits(texts.sparkSession).list_chars).alias(
        "is_large"
    )
    lists = checkpointed(entries.groupBy("set_id").agg(is_large))

    def filter_by_lists(selected_lists: DataFrame) -> list[DataFrame]:
        set_ids = hint_join_by_size(selected_lists.select("set_id"))
        return [df.join(set_ids, "set_id", "left_semi") for df in (texts, entries)]

    blocks = _count_steps_by_search(*filter_by_lists(lists.where("not is_large")))
    if not (large_lists := lists.where("is_large")).isEmpty():
        blocks = blocks.union(_count_steps_by_bisection(*filter_by_lists(large_lists)))
    step_counts = blocks.select("*", inline_outer("steps"))

    # Only split texts keep doc_id in the shuffle key; the rest are pre-aggregated map-side.
    split_doc_id = when(col("is_split"), col("doc_id"))
    group_keys = ["set_id", "word", "to_depth"]
    n_steps = F.sum("n_steps").alias("n_steps")
    word, depth = col("word"), F.length("word")
    return (
        step_counts.where(word.isNotNull())
        .groupBy(*group_keys, split_doc_id.alias("text"))
        .agg(n_steps, count("*").alias("n_blocks"))
        .groupBy(*group_keys)
        .agg(n_steps, F.sum(nvl2("text", lit(1), "n_blocks")).alias("n_texts"))
        .select(
            "set_id",
            left(word, depth - 1).alias("state"),
            right(word, lit(1)).alias("symbol"),
            right(word, col("to_depth").cast("int")).alias("to_state"),
            when(col("to_depth") == depth, SUCCESS).otherwise(FAILURE).alias("kind"),
            "n_steps",
            "n_texts",
        )
    )


def _count_steps_by_search(texts: DataFrame, entries: DataFrame) -> DataFrame:
    states = checkpointed(
        build_trie_states(entries).select("set_id", col("state").alias("pattern"))
    )

    @arrow_udf(_STEPS_TYPE)
    def count_steps_udf(
        texts: pa.Array, overlaps: pa.Array, longest_matches: pa.Array
    ) -> pa.Array:
        offsets = offsets_from_lengths(pc.utf8_length(texts).to_numpy())
        matches, rows = flat_lists(longest_matches)
        ends, lengths = (field.to_numpy() for field in matches.flatten())
        depths = np.zeros(offsets[-1], np.int32)
        np.maximum.at(depths, offsets[rows] + ends - 1, lengths)
        return pa.concat_arrays(list(_count_steps(texts, overlaps, depths)))

    steps = count_steps_udf("text", "block_lead", "longest").alias("steps")
    blocks = PatternSearch(states, "set_id").longest_by_end(texts)
    return blocks.select("doc_id", "set_id", "is_split", steps)


def _count_steps_by_bisection(texts: DataFrame, entries: DataFrame) -> DataFrame:
    parts = ListParts(entries, "set_id")
    max_length_df = entries.agg(F.max(F.length("pattern")))

    @arrow_udf(_STEPS_TYPE)
    def count_steps_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, overlaps, set_ids in batches:
            lengths = pc.utf8_length(texts).to_numpy()
            depths = _compute_state_depths(texts, set_ids.to_numpy(), parts)
            offsets = offsets_from_lengths(lengths)
            for chunk in bounded_slices(lengths, SYMBOLS_PER_STEP):
                chunk_depths = depths[offsets[chunk.start] : offsets[chunk.stop]]
                yield from _count_steps(texts[chunk], overlaps[chunk], chunk_depths)

    steps = count_steps_udf("text", "block_lead", "set_id").alias("steps")
    block_size = get_limits(texts.sparkSession).short_block_chars
    blocks = split_blocks(texts, block_size, max_length_df.first()[0]).rows
    return blocks.select("doc_id", "set_id", "is_split", steps)


def _compute_state_depths(
    texts: pa.Array, set_ids: np.ndarray, parts: ListParts
) -> np.ndarray:
    """Return the state depth after each symbol as the maximum over all parts of the text's list."""
    lengths = pc.utf8_length(texts).to_numpy()
    offsets = offsets_from_lengths(lengths)
    depths = np.zeros(offsets[-1], np.int32)
    for part in parts:
        for set_id in np.unique(set_ids).tolist():
            if patterns := part.get(set_id):
                rows = np.flatnonzero(set_ids == set_id)
                for chunk in bounded_slices(lengths[rows], SYMBOLS_PER_STEP):
                    positions = ranges(offsets[rows[chunk]], lengths[rows[chunk]])
                    np.maximum.at(
                        depths, positions, patterns.depths(texts.take(rows[chunk]))
                    )
    return depths


def _count_steps(
    texts: pa.Array, overlaps: pa.Array, depths: np.ndarray
) -> Iterator[pa.Array]:
    """Count the transitions in each block, excluding its leading overlap.

    Counts are grouped by ``word``: the source state followed by the input symbol.
    """
    codepoints, offsets = code_points(texts)
    utf8_bytes = np.frombuffer(
        codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_offsets = offsets_from_lengths(
        sum((codepoints >= bound for bound in UTF8_WIDTH_BOUNDARIES), np.int8(1))
    )
    word_lengths = np.minimum(np.roll(depths, 1), ranges(0, np.diff(offsets))) + 1
    body_lengths = np.diff(offsets) - overlaps.to_numpy()
    body_starts = offsets[:-1] + overlaps.to_numpy()

    for chunk in bounded_slices(
        np.diff(offsets_from_lengths(word_lengths)[offsets]), SYMBOLS_PER_STEP
    ):
        positions = ranges(body_starts[chunk], body_lengths[chunk])
        byte_starts = byte_offsets[positions + 1 - word_lengths[positions]]
        n_bytes = byte_offsets[positions + 1] - byte_starts
        buffers = map(
            pa.py_buffer,
            (offsets_from_lengths(n_bytes), utf8_bytes[ranges(byte_starts, n_bytes)]),
        )
        words = pa.Array.from_buffers(
            pa.large_string(), len(positions), [None, *buffers]
        )
        block_indices = find_segment_indices(positions, offsets) - chunk.start
        group_keys = block_indices << 32 | words.dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            group_keys, return_index=True, return_counts=True
        )
        fields = (
            words.take(first_indices).cast(pa.string()),
            depths[positions[first_indices]].astype(int),
            counts,
        )
        steps = pa.StructArray.from_arrays(fields, ["word", "to_depth", "n_steps"])
        yield list_array(steps, block_indices[first_indices], chunk.stop - chunk.start)
