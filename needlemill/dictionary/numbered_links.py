"""Numbered automata for lists whose patterns are short enough to materialize every prefix.

Each state row includes its own id and its children's ids during the suffix sort in
:mod:`needlemill.dictionary.links`. Links and transitions then resolve directly to ids, so only
states are shuffled, never transitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from needlemill.dictionary.links import FAILURE, SUCCESS, map_in_suffix_order
from needlemill.dictionary.nesting import NUMBERED_LINK_SCHEMA, follow_numbered_suffixes
from needlemill.dictionary.states import (
    last_symbol,
    build_numbered_states,
    parent_state,
)
from needlemill.functions.strings import first_position, null_to_empty
from needlemill.plans.joins import hint_sort_merge
from needlemill.plans.storage import written


def link_numbered_states(patterns: DataFrame) -> DataFrame:
    """Materialize linked states for ``(set_id, pattern_id, pattern)``, numbered in insertion order.

    Each row has ``set_id``, ``state_id``, ``pattern`` (if accepting) and the columns of
    ``NUMBERED_LINK_SCHEMA``. ``children`` holds the symbols on the outgoing edges, ``child_ids``
    their target states, and ``child_accepts`` whether each target is accepting.
    """
    return link_trie(build_numbered_trie(patterns))


def build_numbered_trie(patterns: DataFrame) -> DataFrame:
    """Materialize each ``state`` with its id and children, without computing links."""
    state_key = ["set_id", "state"]
    states = written(build_numbered_states(patterns))
    child = struct(last_symbol().alias("symbol"), "state_id", "accepting").alias(
        "child"
    )
    children_by_parent = (
        states.where(col("depth") > 0)
        .select("set_id", parent_state().alias("state"), child)
        .repartition(*state_key)
        .groupBy(state_key)
        .agg(sort_array(collect_list("child")).alias("family"))
    )
    trie = states.join(hint_sort_merge(children_by_parent), state_key, "left").select(
        *state_key,
        "state_id",
        "accepting",
        null_to_empty(array_join("family.symbol", "")).alias("children"),
        col("family.state_id").alias("child_ids"),
        col("family.accepting").alias("child_accepts"),
    )
    return written(trie)


def link_trie(trie: DataFrame, with_moves: bool = True) -> DataFrame:
    """Link a :func:`build_numbered_trie` result. Child data is shuffled only if ``with_moves``."""
    if not with_moves:
        # Use empty arrays because a long run of null arrays is slow to write to Arrow.
        empty_children = {
            "children": lit(""),
            "child_ids": array().cast("array<bigint>"),
        }
        trie = trie.withColumns(empty_children).drop("child_accepts")
    linked = map_in_suffix_order(trie, follow_numbered_suffixes, NUMBERED_LINK_SCHEMA)
    pattern = when(col("accepting"), col("state"))
    return written(linked.withColumn("pattern", pattern).drop("state", "accepting"))


def stored_symbols() -> Column:
    """Return the symbols on which a linked state has transitions, given its list's options."""
    return when(col("precompute"), col("alphabet")).otherwise(col("children"))


def transition_on(symbol: Column) -> tuple[Column, Column]:
    """Return the ``to_id`` and ``kind`` columns for a linked state's transition on ``symbol``."""
    to_id = coalesce(
        get("move_ids", first_position(col("move_symbols"), symbol)), lit(0)
    )
    kind = when(col("children").contains(symbol), SUCCESS).otherwise(FAILURE)
    return to_id.alias("to_id"), kind.alias("kind")
