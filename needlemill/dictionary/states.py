"""Build and number the trie states and success edges of each pattern list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    explode,
    left,
    lit,
    right,
    sequence,
    sort_array,
    substring,
)

from needlemill.functions.strings import is_filled
from needlemill.plans.ordered import with_row_number
from needlemill.plans.partitioning import with_range_partition_id, repartition_if_small
from needlemill.plans.storage import written


def parent_state() -> Column:
    """Return a non-root ``state`` without its last symbol."""
    return left("state", col("depth") - 1)


def last_symbol() -> Column:
    """Return the symbol on the success edge into a non-root ``state``."""
    return right("state", lit(1))


def build_trie_states(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Expand distinct ``(set_id, pattern, active)`` entries into one row per state.

    The columns are ``set_id``, ``state``, ``depth``, ``accepting`` (the state equals an active
    pattern) and any ``aggregates``, such as :func:`collect_child_symbols`, computed over the
    entries that have the state as a prefix.
    """
    depth = col("depth")
    length = F.length("pattern")
    return (
        repartition_if_small(entries)
        .withColumn("depth", explode(sequence(lit(0), length)))
        .groupBy("set_id", left("pattern", depth).alias("state"), depth)
        .agg(bool_or(col("active") & (depth == length)).alias("accepting"), *aggregates)
    )


def collect_child_symbols() -> Column:
    """Aggregate a state's outgoing symbols into one string, for :func:`build_trie_states`."""
    next_symbols = collect_set(substring("pattern", col("depth") + 1, 1))
    return array_join(sort_array(next_symbols), "").alias("children")


def breadth_first_edges(states: DataFrame) -> DataFrame:
    """Return the success edges with a 1-based ``edge_no``, assigned by depth, then code point."""
    targets = states.where(col("depth") > 0).select("set_id", "depth", "state")
    return with_row_number(targets, ["set_id"], ["depth", "state"], "edge_no").select(
        "set_id",
        "edge_no",
        "depth",
        parent_state().alias("from_state"),
        last_symbol().alias("symbol"),
        col("state").alias("to_state"),
    )


def build_numbered_states(patterns: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the :func:`build_trie_states` rows with a ``state_id`` assigned in insertion order.

    The root is state 0; each pattern then adds its new prefixes, in ``pattern_id`` order.
    """
    entries = (
        patterns.where(is_filled(col("pattern")))
        .groupBy("set_id", "pattern")
        .agg(F.min("pattern_id").alias("pattern_id"), lit(True).alias("active"))
    )
    states = build_trie_states(
        entries, F.min("pattern_id").alias("first_id"), *aggregates
    )
    sort_keys = ["first_id", "depth"]
    partitioned = with_range_partition_id(
        states.dropna(subset="set_id"), ["set_id", *sort_keys], written
    )
    numbered = with_row_number(
        partitioned, ["set_id"], sort_keys, "number", bucket=col("slice")
    )
    return numbered.withColumn("state_id", col("number") - 1).drop(
        "first_id", "slice", "number"
    )
