"""Flatten parsed automata into tables keyed by ``automaton_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    inline_outer,
    lit,
    map_from_arrays,
    posexplode,
    size,
    when,
)

from needlemill.automata.parsing import n_states, state_exists
from needlemill.dictionary.links import FAILURE, SUCCESS
from needlemill.functions.strings import is_filled
from needlemill.operators.patterns import ALGORITHMS, MULTI_PATTERN, SINGLE_PATTERN
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.partitioning import explode_range
from needlemill.plans.storage import checkpointed


def summary_table(automata: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Summarize each automaton. A missing or unknown algorithm is inferred from the labels."""
    is_known = coalesce(col("algorithm").isin(*ALGORITHMS), lit(False))
    inferred = when(col("labels").isNull(), SINGLE_PATTERN).otherwise(MULTI_PATTERN)
    exprs = {
        "algorithm": when(is_known, col("algorithm")).otherwise(inferred),
        "guessed": ~is_known,
        "n_states": n_states(),
        "n_symbols": size("alphabet").cast("long"),
        "n_transitions": size("edges").cast("long"),
        "n_accepting": size("accepting").cast("long"),
    }
    summary_cols = (
        when(col("readable"), expr).alias(name) for name, expr in exprs.items()
    )
    return automata.select("automaton_id", *passthrough_cols, "readable", *summary_cols)


def pattern_table(automata: DataFrame) -> DataFrame:
    """Return the distinct non-empty listed patterns, falling back to accepting-state labels."""
    patterns = F.filter(
        array_distinct(coalesce("listed_patterns", "labels")), is_filled
    )
    return automata.select("automaton_id", explode(patterns).alias("pattern"))


def edge_table(automata: DataFrame) -> DataFrame:
    """Return every stored transition as ``(automaton_id, state, symbol, to_state, kind)``."""
    return unnest(automata, "edges")


def accepting_table(automata: DataFrame) -> DataFrame:
    """Return ``(automaton_id, state, accepting)`` per accepting state, even if out of range."""
    return automata.select(
        "automaton_id",
        explode("accepting").alias("state"),
        lit(True).alias("accepting"),
    )


def edges_with_acceptance(automata: DataFrame) -> DataFrame:
    """Return :func:`edge_table` with a ``to_accepting`` flag for accepting target states."""
    automata = checkpointed(automata.select("automaton_id", "edges", "accepting"))
    edges = edge_table(automata)
    accepting = accepting_table(automata).toDF(
        "automaton_id", "to_state", "to_accepting"
    )
    joined = edges.join(
        hint_join_by_size(accepting), ["automaton_id", "to_state"], "left"
    )
    return joined.select(*edges.columns, "to_accepting").fillna(False)


def enumerate_states(automata: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``(automaton_id, state)`` from 0 to each automaton's highest state."""
    ranges = automata.select("automaton_id", "highest_state", *passthrough_cols)
    states = explode_range(ranges, "highest_state", "state")
    return states.select("automaton_id", col("state").cast("int"), *passthrough_cols)


def state_table(automata: DataFrame) -> DataFrame:
    """Return ``(automaton_id, state, accepting)`` for every existing state."""
    flags = accepting_table(automata).hint("merge")
    return (
        enumerate_states(automata)
        .join(flags, ["automaton_id", "state"], "left")
        .fillna(False)
    )


def fail_link_table(automata: DataFrame) -> DataFrame:
    """Return ``(automaton_id, state, fail_state)``; links default to 0 if none are stored."""
    stored = (
        automata.select("*", posexplode("fail_functions").alias("index", "fail_state"))
        .where(col("index") < col("highest_state"))
        .select("automaton_id", (col("index") + 1).alias("state"), "fail_state")
    )
    unlinked = enumerate_states(automata.where(col("fail_functions").isNull()))
    return stored.unionByName(
        unlinked.where(col("state") > 0).withColumn("fail_state", lit(0))
    )


def find_integrity_problems(automata: DataFrame) -> DataFrame:
    """Return ``(automaton_id, problem, n_cases)`` for each failed check, without a shuffle."""

    def count_edges(predicate) -> Column:
        return size(F.filter("edges", predicate))

    def in_alphabet(edge: Column) -> Column:
        return array_contains("alphabet", edge["symbol"])

    def has_invalid_kind(edge: Column) -> Column:
        return edge["kind"].isNull() | ~edge["kind"].isin(SUCCESS, FAILURE)

    n_defined = count_edges(
        lambda edge: state_exists(edge["state"]) & in_alphabet(edge)
    )
    checks = {
        "unknown_source": count_edges(lambda edge: ~state_exists(edge["state"])),
        "unknown_target": count_edges(lambda edge: ~state_exists(edge["to_state"])),
        "foreign_symbol": count_edges(lambda edge: ~in_alphabet(edge)),
        "bad_kind": count_edges(has_invalid_kind),
        "unknown_accepting": size(
            F.filter("accepting", lambda state: ~state_exists(state))
        ),
        "no_initial": ~state_exists(col("initial_state")),
        "incomplete": n_states() * size("alphabet") - n_defined,
    }
    problem_counts = map_from_arrays(
        lit(list(checks)), array(*(n.cast("long") for n in checks.values()))
    )
    unreadable = create_map(lit("unreadable"), lit(1))
    problems = explode(when(col("readable"), problem_counts).otherwise(unreadable))
    check_results = automata.select(
        "automaton_id", problems.alias("problem", "n_cases")
    )
    return check_results.where(col("n_cases") > 0)


def unnest(automata: DataFrame, array_col: str, *passthrough_cols: str) -> DataFrame:
    """Explode an array of structs with a ``state`` field into rows.

    A plain ``inline`` would make the optimizer compute the array twice, once to test its size.
    """
    exploded = automata.select(
        "automaton_id", *passthrough_cols, inline_outer(array_col)
    )
    return exploded.where(col("state").isNotNull())
