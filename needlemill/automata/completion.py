"""Derive a saved automaton's missing transitions from its stored failure links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    least,
    lit,
    nvl,
    sequence,
    size,
    struct,
    transform,
    when,
)

from needlemill.automata.parsing import state_exists
from needlemill.automata.tables import enumerate_states, unnest
from needlemill.automata.walks import inherited_targets
from needlemill.plans.joins import salted_join

SYMBOL_KEY = ["automaton_id", "symbol"]


def compute_missing_transitions(automata: DataFrame) -> DataFrame:
    """Return ``(automaton_id, state, symbol, to_state)`` for transitions that existing states lack.

    Failure links are followed as stored, even if incorrect, to the first state with a transition on
    the symbol. A state without a stored link falls back to state 0, which defaults to a self-loop.
    ``to_state`` is null if the links form a cycle or point to a nonexistent state.

    Each symbol of an automaton gets its own row, so a large alphabet is distributed across tasks.

    Args:
        automata: readable, checkpointed automata.
    """
    stored_edges = unnest(automata, "edges", "highest_state").where(
        state_exists(col("state"))
    )
    entry = struct("state", "to_state")
    entries = stored_edges.groupBy(*SYMBOL_KEY).agg(
        collect_list(entry).alias("entries")
    )
    root_loop = array(struct(lit(0).alias("state"), lit(0).alias("to_state")))
    with_root = when(array_contains("entries.state", 0), col("entries"))
    symbols = (
        automata.select("automaton_id", explode("alphabet").alias("symbol"))
        .join(entries.hint("merge"), SYMBOL_KEY, "left")
        .withColumn(
            "entries", coalesce(with_root, concat("entries", root_loop), root_loop)
        )
    )
    n_stored_links = coalesce(array_size("fail_functions"), lit(0))
    automata = automata.where(col("highest_state") >= 0).withColumn(
        "n_linked", least(n_stored_links, "highest_state")
    )
    resolved = _resolve_via_fail_links(automata, symbols).unionByName(
        _resolve_from_root(automata, symbols)
    )
    missing_edges = resolved.join(
        stored_edges.hint("merge"), [*SYMBOL_KEY, "state"], "left_anti"
    )
    return missing_edges.select("automaton_id", "state", "symbol", "to_state")


def _resolve_via_fail_links(automata: DataFrame, symbols: DataFrame) -> DataFrame:
    """Resolve states 1 to ``n_linked``, whose links may pass through higher, unlinked states."""
    n_linked = col("n_linked")
    links = transform(F.slice("fail_functions", 1, n_linked), lambda x: nvl(x, lit(0)))
    unlinked_states = array_distinct(
        F.filter(links, lambda x: (x > n_linked) & state_exists(x))
    )
    link_graphs = automata.where(n_linked > 0).select(
        "automaton_id",
        n_linked,
        concat(sequence(lit(1), n_linked), unlinked_states).alias("states"),
        concat(links, array_repeat(lit(0), size(unlinked_states))).alias("links"),
    )
    inherit_udf = arrow_udf(
        inherited_targets, "array<struct<state: int, to_state: int>>"
    )
    resolved = salted_join(symbols, link_graphs, ["automaton_id"], "symbol").withColumn(
        "found", inherit_udf("states", "links", "entries.state", "entries.to_state")
    )
    transitions = unnest(resolved, "found", "symbol", "n_linked")
    return transitions.where(col("state") <= n_linked).drop("n_linked")


def _resolve_from_root(automata: DataFrame, symbols: DataFrame) -> DataFrame:
    """Assign the root's transitions to state 0 and to states without a stored failure link."""
    state = col("state")
    root_entry = get(F.filter("entries", lambda entry: entry["state"] == 0), 0)
    root_transitions = symbols.select(
        *SYMBOL_KEY, root_entry["to_state"].alias("to_state")
    )
    states = enumerate_states(automata, "n_linked").where(
        ~state.between(1, col("n_linked"))
    )
    return salted_join(
        states.drop("n_linked"), root_transitions, ["automaton_id"], "state"
    )
