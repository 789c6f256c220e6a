"""Compute failure links, outputs and complete transitions with a single distributed sort.

The textbook construction traverses the trie breadth-first, which would take one Spark job per
level. Instead, states are sorted by their reversed text. Every suffix of a state then precedes it,
and all states in between share that suffix, so :mod:`needlemill.dictionary.nesting` finds all links
in one pass. The rows are range-partitioned evenly, regardless of list sizes. Each partition is made
self-contained by replicating into it the states that are suffixes of its first row.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    reverse,
    right,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from needlemill.dictionary.nesting import LINK_SCHEMA, follow_suffixes
from needlemill.dictionary.states import last_symbol, parent_state
from needlemill.functions.strings import first_position, symbols
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.partitioning import with_range_partition_id
from needlemill.plans.storage import written

SUCCESS = "success"
FAILURE = "failure"


def link_states(states: DataFrame) -> DataFrame:
    """Add the failure link, outputs and transitions to each ``(set_id, state, accepting)`` row.

    ``fail_state`` is the longest proper suffix that is a state, null for the root. ``output_sizes``
    are the lengths of the accepting suffixes. If the rows have ``children``, ``move_symbols`` lists
    the symbols that do not lead back to the root, and ``move_depths`` the depths of their targets.
    """
    return map_in_suffix_order(states, follow_suffixes, LINK_SCHEMA).drop("children")


def map_in_suffix_order(
    states: DataFrame, map_func: Callable, added_schema: pa.Schema
) -> DataFrame:
    """Apply a function from :mod:`needlemill.dictionary.nesting` to each sorted range partition.

    Partitions are materialized as Parquet because a checkpoint takes several times the disk space.
    """
    reversed_states = states.withColumn("reversed", reverse("state")).drop("state")
    partitioned_states = with_range_partition_id(
        reversed_states, ["set_id", "reversed"], written
    )
    n_partitions = (partitioned_states.agg(F.max("slice")).first()[0] or 0) + 1
    df = partitioned_states.withColumn("is_lent", lit(False))
    if n_partitions > 1:
        df = df.unionByName(
            _replicate_boundary_states(partitioned_states)
        ).repartitionById(n_partitions, "slice")
    else:
        df = df.coalesce(1)
    if "children" not in states.columns:
        df = df.withColumn("children", lit(""))
    sorted_states = (
        df.sortWithinPartitions("set_id", "reversed")
        .withColumn("state", reverse("reversed"))
        .drop("reversed", "slice")
    )
    schema = StructType([*sorted_states.schema, *from_arrow_schema(added_schema)])
    return (
        sorted_states.mapInArrow(map_func, schema)
        .where(~col("is_lent"))
        .drop("is_lent")
    )


def fail_links(linked_states: DataFrame) -> DataFrame:
    """Return ``(set_id, state, fail_state)`` for every non-root state."""
    return linked_states.where(col("fail_state").isNotNull()).select(
        "set_id", "state", "fail_state"
    )


def outputs(linked_states: DataFrame) -> DataFrame:
    """Return every ``pattern`` matched in each state, flagging proper suffixes as ``inherited``."""
    return linked_states.withColumn("n_chars", explode("output_sizes")).select(
        "set_id",
        "state",
        right("state", "n_chars").alias("pattern"),
        "n_chars",
        (col("n_chars") < col("depth")).alias("inherited"),
    )


def success_transitions(states: DataFrame) -> DataFrame:
    """Return the trie's edges as ``(set_id, state, symbol, to_state, kind)``."""
    return states.where(col("depth") > 0).select(
        "set_id",
        parent_state().alias("state"),
        last_symbol().alias("symbol"),
        col("state").alias("to_state"),
        lit(SUCCESS).alias("kind"),
    )


def complete_transitions(linked_states: DataFrame, alphabets: DataFrame) -> DataFrame:
    """Return the transition of every state on every symbol of its list's ``alphabet``.

    Args:
        linked_states: linked states with ``move_symbols`` and ``move_depths`` populated.
        alphabets: ``(set_id, alphabet)`` without duplicate symbols, prepared as a lookup table.
    """
    symbol = col("symbol")
    matched_depth = get("move_depths", first_position(col("move_symbols"), symbol))
    to_depth = coalesce(matched_depth, lit(0))
    return (
        linked_states.join(alphabets, "set_id")
        .withColumn("symbol", explode(symbols(col("alphabet"))))
        .select(
            "set_id",
            "state",
            symbol,
            right(concat("state", symbol), to_depth).alias("to_state"),
            when(to_depth > col("depth"), SUCCESS).otherwise(FAILURE).alias("kind"),
        )
    )


def stored_transitions(
    linked_states: DataFrame, precomputed_alphabets: DataFrame
) -> DataFrame:
    """Return all success transitions, plus failure transitions for the precomputed lists."""
    transitions = complete_transitions(linked_states, precomputed_alphabets)
    return success_transitions(linked_states).unionByName(
        transitions.where(col("kind") == FAILURE)
    )


def _replicate_boundary_states(partitioned_states: DataFrame) -> DataFrame:
    first_rows = partitioned_states.groupBy("slice").agg(
        F.min(struct("set_id", "reversed")).alias("first")
    )
    suffixes = (
        first_rows.select("slice", "first.*")
        .where(col("reversed") != "")
        .withColumn("size", explode(sequence(lit(0), length("reversed") - 1)))
        .select("slice", "set_id", left("reversed", "size").alias("reversed"))
    )
    replicas = partitioned_states.drop("slice").join(
        prepare_lookup_table(suffixes), ["set_id", "reversed"]
    )
    return replicas.withColumn("is_lent", lit(True))
