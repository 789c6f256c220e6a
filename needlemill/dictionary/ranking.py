"""Build automata for lists with long patterns, using prefix doubling to keep rows small.

As in :mod:`needlemill.dictionary.nesting`, states are sorted by their reversed text, and a state's
range covers all states that have it as a suffix. Here, however, the text is never materialized.
Pattern positions are first ranked by their last few symbols. Each iteration then pairs a rank with
the rank one key width earlier, doubling the number of symbols it represents. Each position also has
a closing marker that sorts after everything with the same suffix and marks the end of its range.

The number of iterations is logarithmic in the length of a list's longest repeated substring.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    length,
    lit,
    reverse,
    sequence,
    struct,
    when,
)

from needlemill.dictionary.links import FAILURE, SUCCESS
from needlemill.functions.fixed_width import (
    from_fixed_width,
    slice_fixed_width,
    to_fixed_width,
)
from needlemill.functions.strings import is_filled, symbols
from needlemill.operators.blocks import split_blocks
from needlemill.operators.intervals import join_innermost_interval
from needlemill.plans.joins import hint_sort_merge
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_row_number
from needlemill.plans.storage import checkpointed, written

FIRST_CHARS = 32
POSITION_KEY = ["set_id", "pattern_id", "depth"]
HIGH_SENTINEL = b"\xff"


def ranked_states(patterns: DataFrame) -> DataFrame:
    """Materialize the states for ``(set_id, pattern_id, pattern)``, numbered in insertion order.

    Pattern ids must be unique within a list. The columns are ``set_id``, ``state_id``,
    ``parent_id`` and ``symbol`` (null for a root), the ``start`` and ``end`` of the state's range,
    and ``accepts`` (the id of the accepted pattern, if any).
    """
    rank, is_closing = col("rank"), col("closes")
    start = F.max(when(~is_closing, 2 * rank))
    end = F.max(when(is_closing, 2 * rank + 1))
    by_position = _rank_positions(patterns).groupBy(*POSITION_KEY, "symbol", "accepts")
    positions = checkpointed(by_position.agg(start.alias("start"), end.alias("end")))
    states = positions.groupBy("set_id", "start", "end", "depth", "symbol").agg(
        F.min("pattern_id").alias("pattern_id"), F.max("accepts").alias("accepts")
    )
    numbered = with_row_number(states, ["set_id"], ["pattern_id", "depth"], "state_id")
    numbered = checkpointed(numbered.withColumn("state_id", col("state_id") - 1))

    predecessors = positions.select("set_id", "pattern_id", col("depth") + 1, "start")
    parent_ids = numbered.select("set_id", "start", "state_id").toDF(
        "set_id", "parent", "parent_id"
    )
    parents = predecessors.toDF(*POSITION_KEY, "parent").join(
        hint_sort_merge(parent_ids), ["set_id", "parent"]
    )
    with_parents = numbered.join(hint_sort_merge(parents), POSITION_KEY, "left")
    return written(with_parents.drop("pattern_id", "depth", "parent"))


def with_fail_ids(states: DataFrame) -> DataFrame:
    """Add ``fail_id``: the state with the innermost enclosing range, or null for a root."""
    ranges = states.select("set_id", "start", "end", col("state_id").alias("fail_id"))
    return join_innermost_interval(ranges, states, ["set_id"], col("start") - 1)


def ranked_transitions(states: DataFrame, alphabets: DataFrame) -> DataFrame:
    """Return ``(set_id, state_id, symbol, to_id, kind)`` for all success and failure transitions.

    Args:
        alphabets: ``(set_id, alphabet)`` for the lists that need failure transitions, prepared as
            a lookup table.
    """
    source = col("parent_id").alias("state_id")
    target = col("state_id").alias("to_id")
    edges = states.dropna(subset="parent_id").select("set_id", source, "symbol", target)
    sources = states.select("set_id", "state_id", "start", "end").join(
        alphabets, "set_id"
    )
    ranges = edges.join(
        hint_sort_merge(sources.drop("alphabet")), ["set_id", "state_id"]
    )
    state_symbols = sources.withColumn(
        "symbol", explode(symbols(col("alphabet")))
    ).drop("alphabet")
    join_keys = ["set_id", "symbol"]
    owner_ranges = ranges.withColumnRenamed("state_id", "owner")
    transitions = join_innermost_interval(
        owner_ranges, state_symbols, join_keys, col("start")
    ).fillna(0, "to_id")
    failures = transitions.where(~col("owner").eqNullSafe(col("state_id"))).select(
        edges.columns
    )
    return edges.withColumn("kind", lit(SUCCESS)).union(
        failures.select("*", lit(FAILURE))
    )


def _rank_positions(patterns: DataFrame) -> DataFrame:
    """Rank every position and its closing marker.

    Iterates until the only ties are between equal prefixes or a position and its own marker.
    """
    width = FIRST_CHARS
    join_keys = [*POSITION_KEY, "closes"]
    ranked = _ranked(_initial_sort_keys(patterns), width)
    while not (tied := ranked.where("is_tied")).isEmpty():
        shifted = ranked.withColumn("depth", col("depth") + width)
        earlier_ranks = hint_sort_merge(
            shifted.select(*join_keys, col("rank").alias("earlier"))
        )
        paired = tied.join(earlier_ranks, join_keys).unionByName(
            ranked.where("not is_tied"), True
        )
        keyed = paired.withColumn("key", struct("rank", "earlier"))
        width *= 2
        ranked = _ranked(keyed.drop("rank", "earlier", "is_tied"), width)
    return ranked


def _initial_sort_keys(patterns: DataFrame) -> DataFrame:
    """Key each position (from depth 0) and its closing marker by its last symbols, reversed."""
    non_empty = patterns.where(is_filled(col("pattern"))).withColumnRenamed(
        "pattern", "text"
    )
    entries = non_empty.groupBy("set_id", "text").agg(
        F.min("pattern_id").alias("pattern_id")
    )
    block_size = get_limits(patterns.sparkSession).short_block_chars
    blocks = split_blocks(
        entries.withColumn("n_chars", length("text")), block_size, FIRST_CHARS - 1
    ).rows

    offset = col("at")
    depth = col("block_start") + col("at")
    overlap = col("block_lead")
    reversed_suffix = slice_fixed_width(
        "mirrored", col("size") - offset, least(offset, lit(FIRST_CHARS))
    )
    needs_sentinel = col("closes") & (depth < FIRST_CHARS)
    return (
        blocks.repartition("set_id", "pattern_id", "block_start")
        .withColumns(
            {"mirrored": to_fixed_width(reverse("text")), "size": length("text")}
        )
        .withColumn("at", explode(sequence(overlap + least(overlap, lit(1)), "size")))
        .withColumn("closes", explode(lit([False, True])))
        .select(
            "set_id",
            "pattern_id",
            depth.alias("depth"),
            "closes",
            when(
                depth > 0,
                from_fixed_width(slice_fixed_width(reversed_suffix, lit(0), 1)),
            ).alias("symbol"),
            when(depth == col("n_chars"), col("pattern_id")).alias("accepts"),
            when(needs_sentinel, concat(reversed_suffix, lit(HIGH_SENTINEL)))
            .otherwise(reversed_suffix)
            .alias("key"),
        )
    )


def _ranked(keyed: DataFrame, width: int) -> DataFrame:
    """Replace ``key``, which represents ``width`` symbols, with ``rank`` and ``is_tied``."""
    keyed = checkpointed(keyed)
    is_shared = (F.min("pattern_id") != F.max("pattern_id")) | (
        F.min("depth") != F.max("depth")
    )
    is_tied = is_shared & (F.min("depth") >= width)
    distinct_keys = keyed.groupBy("set_id", "key").agg(is_tied.alias("is_tied"))
    ranks = with_row_number(distinct_keys, ["set_id"], ["key"], "rank")
    return written(keyed.join(hint_sort_merge(ranks), ["set_id", "key"]).drop("key"))
