"""Strategies for selecting among overlapping matches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from needlemill.functions.ragged import flat_lists, list_array
from needlemill.functions.strings import WORD_CHARACTER, match_end
from needlemill.operators.search import PatternSearch
from needlemill.plans.limits import get_limits
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed


def keep_longest_per_end(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the longest match at each ``end_position`` of a text."""
    return (
        matches.groupBy(*keys, match_end().alias("end_position"))
        .agg(F.min(struct("position", "pattern")).alias("longest"))
        .select(*keys, "end_position", "longest.*")
    )


def find_whole_word_matches(texts: DataFrame, search: PatternSearch) -> DataFrame:
    """Find the matches that are not adjacent to a letter, mark, number or underscore."""
    adjacent_chars = concat("before", "after")
    matches = search.matches(texts, context=1)
    return matches.where(~adjacent_chars.rlike(WORD_CHARACTER)).drop("before", "after")


def select_leftmost_longest(
    matches: DataFrame, keys: list[str], longest: int
) -> DataFrame:
    """Select non-overlapping matches from left to right, taking the longest at each start.

    Each selection depends on the previous one, but the only state carried between position buckets
    is how far the last selected match extends past the boundary. Each bucket computes this for
    every possible entry point. A fold over these small transition tables resolves the actual entry
    points, and the buckets then select their matches independently.

    Args:
        longest: an upper bound on the length of a match.
    """
    bucket_size = get_limits(matches.sparkSession).bucket_chars
    candidate = struct("position", "pattern", match_end().alias("end"))
    # Matches with the same start are prefixes of one another, so the max pattern is the longest.
    buckets = checkpointed(
        matches.withColumn("bucket", range_bucket_id(col("position"), bucket_size))
        .repartition(*keys, "bucket")
        .groupBy(*keys, "bucket", "position")
        .agg(F.max("pattern").alias("pattern"))
        .groupBy(*keys, "bucket")
        .agg(sort_array(collect_list(candidate)).alias("options"))
    )
    select_udf = arrow_udf(_select_match_indexes, "array<int>")
    selected_indexes = select_udf(
        "options.position", "options.end", coalesce("free", lit(0))
    )
    return (
        buckets.join(
            _find_overlapped_buckets(buckets, keys, bucket_size, longest),
            [*keys, "bucket"],
            "left",
        )
        .withColumn("chosen", selected_indexes)
        .select(*keys, inline(transform("chosen", lambda index: get("options", index))))
        .drop("end")
    )


def _find_overlapped_buckets(
    buckets: DataFrame, keys: list[str], bucket_size: int, longest: int
) -> DataFrame:
    """Return the first ``free`` position of each bucket that a selected match extends into."""
    final_ends_udf = arrow_udf(_compute_final_ends, "array<bigint>")
    transitions = arrays_zip(col("options.position").alias("entry"), col("final_end"))
    # An earlier match overlaps fewer than `longest` candidates, so later ones are not entry points.
    transition_table = struct(
        "bucket", F.slice(transitions, 1, longest + 1).alias("ways")
    )
    tables_by_text = (
        buckets.where(array_max("options.end") > (col("bucket") + 1) * bucket_size)
        .withColumn("final_end", final_ends_udf("options.position", "options.end"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(transition_table)).alias("tables"))
    )

    def apply_transition(states: Column, table: Column) -> Column:
        free = coalesce(try_element_at(states, lit(-1))["free"], lit(0))
        transition = get(F.filter(table["ways"], lambda t: t["entry"] >= free), 0)
        next_state = struct(
            table["bucket"].alias("left"), transition["final_end"].alias("free")
        )
        return when(transition.isNull(), states).otherwise(
            array_append(states, next_state)
        )

    initial_states = array().cast("array<struct<left:bigint,free:bigint>>")
    first_bucket = col("left") + 1
    last_bucket = range_bucket_id(col("free") - 1, bucket_size)
    return (
        tables_by_text.select(
            *keys, inline(aggregate("tables", initial_states, apply_transition))
        )
        .where(first_bucket <= last_bucket)
        .select(
            *keys, explode(sequence(first_bucket, last_bucket)).alias("bucket"), "free"
        )
    )


def _select_match_indexes(starts: pa.Array, ends: pa.Array, free: pa.Array) -> pa.Array:
    """Return the indexes of the matches selected from ``free`` onward, using pointer doubling."""
    _, row_ids = flat_lists(starts)
    jumps = np.append(
        _first_index_at_or_after(starts, ends.flatten(), row_ids), len(row_ids)
    )
    selected = _first_index_at_or_after(starts, free, np.arange(len(starts)))
    while (jumps[selected] < len(row_ids)).any():
        selected = np.concatenate([selected, jumps[selected]])
        jumps = jumps[jumps]
        selected = selected[selected < len(row_ids)]
    selected = np.sort(selected[selected < len(row_ids)])
    local_indexes = selected - np.searchsorted(row_ids, row_ids[selected])
    return list_array(local_indexes.astype(np.int32), row_ids[selected], len(starts))


def _compute_final_ends(starts: pa.Array, ends: pa.Array) -> pa.Array:
    """For each candidate, return the end of the last selected match if selection starts there."""
    ends, row_ids = flat_lists(ends)
    next_indexes = _first_index_at_or_after(starts, ends, row_ids)
    last_indexes = np.where(
        next_indexes < len(row_ids), next_indexes, np.arange(len(row_ids))
    )
    while (last_indexes != last_indexes[last_indexes]).any():
        last_indexes = last_indexes[last_indexes]
    return list_array(ends.take(last_indexes).cast(pa.int64()), row_ids, len(starts))


def _first_index_at_or_after(
    starts: pa.Array, positions: pa.Array, row_ids: np.ndarray
) -> np.ndarray:
    """Return the flat index of the first candidate at or after each position in the given row.

    If the row has no such candidate, the index is one past the end of the flattened array.
    """
    values, value_row_ids = flat_lists(starts)
    values = values.to_numpy()
    base_offsets = values[np.searchsorted(value_row_ids, np.arange(len(starts)))]
    sort_keys = value_row_ids << 32 | values - base_offsets[value_row_ids]
    indexes = np.searchsorted(
        sort_keys,
        row_ids << 32 | np.maximum(positions.to_numpy() - base_offsets[row_ids], 0),
    )
    return np.where(
        np.append(value_row_ids, -1)[indexes] == row_ids, indexes, len(value_row_ids)
    )
