"""Export dictionaries with integer state IDs for use outside Spark.

If no pattern exceeds ``spelled_chars``, states are materialized as prefix strings and sorted once.
Otherwise they are ranked by :mod:`needlemill.dictionary.ranking`, which keeps the data size linear.
Both strategies produce the same rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from needlemill.automata.writing import DocumentTables
from needlemill.dictionary.links import link_states
from needlemill.dictionary.numbered_links import (
    link_numbered_states,
    transition_on,
    stored_symbols,
)
from needlemill.dictionary.ranking import (
    ranked_states,
    ranked_transitions,
    with_fail_ids,
)
from needlemill.dictionary.states import (
    last_symbol,
    build_numbered_states,
    parent_state,
)
from needlemill.dictionary.tables import compute_list_alphabets
from needlemill.functions.strings import symbols
from needlemill.operators.patterns import MULTI_PATTERN, SINGLE_PATTERN
from needlemill.plans.joins import (
    hint_join_by_size,
    prepare_lookup_table,
    hint_sort_merge,
)
from needlemill.plans.limits import get_limits
from needlemill.plans.storage import checkpointed

STATE_RECORD_SCHEMA = (
    "set_id bigint, state_id bigint, parent_id bigint, symbol string, fail_id bigint, "
    "accepting boolean"
)


def build_state_records(patterns: DataFrame) -> DataFrame:
    """Return each pattern list's automaton as one row per state, which scales to any list size."""
    if _has_long_pattern(patterns):
        return build_ranked_records(patterns)
    linked_states = checkpointed(link_states(build_numbered_states(patterns)))
    state_ids = _state_id_lookup(linked_states)
    has_parent = col("depth") > 0
    return (
        linked_states.withColumn("parent", when(has_parent, parent_state()))
        .join(
            state_ids.toDF("set_id", "parent", "parent_id"),
            ["set_id", "parent"],
            "left",
        )
        .join(
            state_ids.toDF("set_id", "fail_state", "fail_id"),
            ["set_id", "fail_state"],
            "left",
        )
        .withColumn("symbol", when(has_parent, last_symbol()))
        .select("set_id", "state_id", "parent_id", "symbol", "fail_id", "accepting")
    )


def build_ranked_records(patterns: DataFrame) -> DataFrame:
    """Return the same rows as :func:`build_state_records` without materializing prefix strings."""
    accepting = col("accepts").isNotNull().alias("accepting")
    linked_states = with_fail_ids(ranked_states(patterns))
    return linked_states.select(
        "set_id", "state_id", "parent_id", "symbol", "fail_id", accepting
    )


def build_list_documents(patterns: DataFrame, options: DataFrame) -> DocumentTables:
    """Build the JSON document tables for each list's automaton, with at most one row per state.

    Args:
        patterns: ``(set_id, pattern_id, pattern)``, already filtered to the entries to include.
        options: ``(set_id, is_single, alphabet, precompute)`` for every list.
    """
    lists = prepare_lookup_table(compute_list_alphabets(patterns, options))
    is_single = col("is_single")
    build_members = (
        _build_members_by_rank
        if _has_long_pattern(patterns)
        else _build_members_by_prefix
    )
    links, accepting_states, edges = build_members(patterns, lists)
    last_states = accepting_states.groupBy("set_id").agg(
        F.max(struct("state_id", "state")).alias("last")
    )
    headers = last_states.join(lists, "set_id").select(
        col("set_id").alias("automaton_id"),
        when(is_single, SINGLE_PATTERN).otherwise(MULTI_PATTERN).alias("algorithm"),
        when(is_single, col("last.state")).alias("pattern"),
        col("last.state_id").alias("highest_state"),
        lit(0).alias("initial_state"),
        symbols(col("alphabet")).alias("alphabet"),
        (~is_single).alias("has_patterns"),
        lit(True).alias("has_links"),
        (~is_single).alias("has_labels"),
    )

    def to_member_table(df: DataFrame, **columns: str) -> DataFrame:
        return df.select("set_id", *columns.values()).toDF("automaton_id", *columns)

    def filter_multi_pattern(df: DataFrame) -> DataFrame:
        return df.join(lists.where(~is_single), "set_id", "left_semi")

    return DocumentTables(
        headers,
        patterns=to_member_table(
            filter_multi_pattern(patterns), place="pattern_id", pattern="pattern"
        ),
        links=to_member_table(links, state="state_id", fail_state="fail_id"),
        labels=to_member_table(
            filter_multi_pattern(accepting_states), state="state_id", label="state"
        ),
        accepting=to_member_table(accepting_states, state="state_id"),
        rows=to_member_table(edges, state="state_id", edges="edges"),
    )


def _has_long_pattern(patterns: DataFrame) -> bool:
    max_chars = get_limits(patterns.sparkSession).spelled_chars
    return not patterns.where(length("pattern") > max_chars).isEmpty()


def _build_members_by_prefix(
    patterns: DataFrame, lists: DataFrame
) -> tuple[DataFrame, ...]:
    """Return failure links, accepting states and edges, each keyed by ``(set_id, state_id)``."""
    linked_states = link_numbered_states(patterns)
    accepting_states = linked_states.dropna(subset="pattern").withColumnRenamed(
        "pattern", "state"
    )
    edges = transform(
        symbols(stored_symbols()),
        lambda symbol: _edge_struct(symbol, *transition_on(symbol)),
    )
    state_edges = (
        linked_states.join(lists, "set_id")
        .where(stored_symbols() != "")
        .withColumn("edges", edges)
    )
    return linked_states.dropna(subset="fail_id"), accepting_states, state_edges


def _build_members_by_rank(
    patterns: DataFrame, lists: DataFrame
) -> tuple[DataFrame, ...]:
    states = ranked_states(patterns)
    pattern_texts = patterns.select("set_id", "pattern_id", "pattern").toDF(
        "set_id", "accepts", "state"
    )
    accepting_states = states.join(
        hint_sort_merge(pattern_texts), ["set_id", "accepts"]
    )
    transitions = ranked_transitions(
        states, lists.where("precompute").select("set_id", "alphabet")
    )
    edges = sort_array(
        collect_list(_edge_struct(*map(col, ("symbol", "to_id", "kind"))))
    )
    state_edges = transitions.groupBy("set_id", "state_id").agg(edges.alias("edges"))
    return with_fail_ids(states).dropna(subset="fail_id"), accepting_states, state_edges


def _edge_struct(symbol: Column, to_state: Column, kind: Column) -> Column:
    return struct(
        symbol.alias("symbol"), to_state.alias("to_state"), kind.alias("kind")
    )


def _state_id_lookup(linked_states: DataFrame) -> DataFrame:
    return hint_join_by_size(linked_states.select("set_id", "state", "state_id"))
