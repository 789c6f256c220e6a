"""Validate, resolve and apply a log of calls against saved automata.

Calls have the schema ``(call_id, automaton_id, op, state, symbol, to_state, kind)``. They are
joined to flattened tables on composite keys, which reduces skew by distributing a hot automaton's
calls across its states and symbols. The input automata should be readable and checkpointed, since
several tables are derived from them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from needlemill.automata.parsing import state_exists
from needlemill.automata.tables import accepting_table, edge_table
from needlemill.dictionary.links import SUCCESS
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.storage import checkpointed

STATE_KEY = ["automaton_id", "state"]
EDGE_KEY = ["automaton_id", "state", "symbol"]
ADDED = "added"


def resolve_lookups(calls: DataFrame, automata: DataFrame) -> DataFrame:
    """Return ``(call_id, status, next_state, kind, accepting)`` for each ``lookup`` call.

    ``status`` is no_automaton, no_state, no_transition or found.
    """
    state_ranges, edges, accepting_states = _measure_tables(
        _get_state_ranges(automata), edge_table(automata), accepting_table(automata)
    )
    is_valid_state = state_exists(col("state"))
    status = (
        when(col("is_known").isNull(), "no_automaton")
        .when(~is_valid_state, "no_state")
        .when(col("to_state").isNull(), "no_transition")
        .otherwise("found")
    )
    return (
        calls.where(col("op") == "lookup")
        .select("call_id", *EDGE_KEY)
        .join(state_ranges, "automaton_id", "left")
        .join(accepting_states, STATE_KEY, "left")
        .join(edges, EDGE_KEY, "left")
        .select(
            "call_id",
            status.alias("status"),
            when(is_valid_state, col("to_state")).alias("next_state"),
            when(is_valid_state, col("kind")).alias("kind"),
            when(is_valid_state, col("accepting").isNotNull()).alias("accepting"),
        )
    )


def validate_edge_calls(
    calls: DataFrame, automata: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each ``add_edge`` call with its ``result`` and, if it is added, its ``stored_kind``.

    The result is no_automaton, no_states, bad_source, bad_target, bad_symbol, exists or added.
    Rejected calls do not affect later ones, so for each state and symbol missing from ``edges``,
    the first valid call is added, as if the calls were applied sequentially.
    """
    state_ranges, symbols, existing_edges = _measure_tables(
        _get_state_ranges(automata),
        automata.select(
            "automaton_id",
            explode("alphabet").alias("symbol"),
            lit(True).alias("is_symbol"),
        ),
        edges.select(*EDGE_KEY, lit(True).alias("is_taken")),
    )
    rejection_reason = (
        when(col("is_known").isNull(), "no_automaton")
        .when(col("highest_state").isNull(), "no_states")
        .when(~state_exists(col("state")), "bad_source")
        .when(~state_exists(col("to_state")), "bad_target")
        .when(col("is_symbol").isNull(), "bad_symbol")
        .when(col("is_taken"), "exists")
    )
    validated_calls = checkpointed(
        calls.where(col("op") == "add_edge")
        .join(state_ranges, "automaton_id", "left")
        .join(symbols, ["automaton_id", "symbol"], "left")
        .join(existing_edges, EDGE_KEY, "left")
        .select(
            "call_id", *EDGE_KEY, "to_state", "kind", rejection_reason.alias("refusal")
        )
    )
    first_valid_calls = (
        validated_calls.where(col("refusal").isNull())
        .groupBy(*EDGE_KEY)
        .agg(F.min("call_id").alias("call_id"))
        .select("call_id", lit(True).alias("is_first"))
    )
    is_first = col("is_first")
    return validated_calls.join(first_valid_calls, "call_id", "left").select(
        "call_id",
        *EDGE_KEY,
        "to_state",
        coalesce("refusal", when(is_first, ADDED).otherwise("exists")).alias("result"),
        when(is_first, coalesce("kind", lit(SUCCESS))).alias("stored_kind"),
    )


def validate_mark_calls(calls: DataFrame, automata: DataFrame) -> DataFrame:
    """Return each ``mark`` and ``unmark`` call with its rejection ``reason``, or null if valid."""
    rejection_reason = when(col("is_known").isNull(), "no_automaton").when(
        ~state_exists(col("state")), "no_state"
    )
    return (
        calls.where(col("op").isin("mark", "unmark"))
        .join(hint_join_by_size(_get_state_ranges(automata)), "automaton_id", "left")
        .select("call_id", *STATE_KEY, "op", rejection_reason.alias("reason"))
    )


def get_latest_valid_marks(validated_calls: DataFrame) -> DataFrame:
    """Return ``last_call_id`` and ``accepting`` from the latest valid call for each state.

    Args:
        validated_calls: the output of :func:`validate_mark_calls`.
    """
    return (
        validated_calls.where(col("reason").isNull())
        .groupBy(*STATE_KEY)
        .agg(
            F.max("call_id").alias("last_call_id"),
            max_by(col("op") == "mark", "call_id").alias("accepting"),
        )
    )


def apply_calls(calls: DataFrame, automata: DataFrame) -> DataFrame:
    """Return the automata with their ``edges`` and ``accepting`` states updated by the calls.

    Calls are first deduplicated per edge or state, so the updates collected for an automaton are
    bounded by the size of its full transition table, regardless of the number of calls.
    ``has_new_marks`` indicates whether its accepting states have changed.
    """
    edge = struct("state", "symbol", "to_state", col("stored_kind").alias("kind"))
    added_edges = (
        validate_edge_calls(calls, automata, edge_table(automata))
        .where(col("result") == ADDED)
        .groupBy("automaton_id")
        .agg(collect_list(edge).alias("added"))
    )
    is_marked = col("accepting")
    state = col("state")
    mark_updates = (
        get_latest_valid_marks(validate_mark_calls(calls, automata))
        .groupBy("automaton_id")
        .agg(
            collect_list(when(is_marked, state)).alias("marked"),
            collect_list(when(~is_marked, state)).alias("unmarked"),
        )
    )
    updated_columns = {
        "edges": concat("edges", "added"),
        "accepting": array_except(concat("accepting", "marked"), "unmarked"),
    }
    return (
        automata.join(added_edges, "automaton_id", "left")
        .join(mark_updates, "automaton_id", "left")
        .withColumn("saved", sort_array("accepting"))
        .withColumns(
            {name: coalesce(value, name) for name, value in updated_columns.items()}
        )
        .withColumn("has_new_marks", sort_array("accepting") != col("saved"))
        .drop("added", "marked", "unmarked", "saved", "labels")
    )


def _get_state_ranges(automata: DataFrame) -> DataFrame:
    return automata.select("automaton_id", "highest_state", lit(True).alias("is_known"))


def _measure_tables(*tables: DataFrame) -> list[DataFrame]:
    sizing_tasks = (lambda table=table: hint_join_by_size(table) for table in tables)
    return run_concurrently(tables[0].sparkSession, *sizing_tasks)
