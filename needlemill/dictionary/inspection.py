"""Transition lookups and integrity checks for a dictionary's tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from needlemill.dictionary.tables import DictionaryTables
from needlemill.plans.joins import hint_join_by_size


def next_states(dictionary: DictionaryTables, queries: DataFrame) -> DataFrame:
    """Add ``accepting``, ``to_state`` and ``kind`` to ``(set_id, state, symbol)`` rows.

    ``accepting`` is null for an unknown state; the other two are null if no transition is stored.
    A numbered dictionary is queried by ``state_id`` and returns ``to_id``.
    """
    layout = dictionary.layout
    states = hint_join_by_size(dictionary.states.select(*layout.state_key, "accepting"))
    return (
        queries.join(states, layout.state_key, "left")
        .join(hint_join_by_size(dictionary.transitions), layout.edge_key, "left")
        .select(*queries.columns, "accepting", layout.target, "kind")
    )


def integrity_problems(dictionary: DictionaryTables) -> DataFrame:
    """Count violations in corrupted or manually edited tables as ``(set_id, problem, n_cases)``.

    Transitions are checked for unknown_source, unknown_target, foreign_symbol and
    repeated_transition, failure links for unknown_fail_state, and patterns for
    unknown_pattern_state.
    """
    transitions = dictionary.transitions
    layout = dictionary.layout

    def count_orphans(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
        # Aggregate before joining to avoid skew: many transitions and links point to the root.
        counts = df.groupBy("set_id", column).count()
        return counts.join(
            reference_df.toDF("set_id", column), ["set_id", column], "left_anti"
        )

    states = dictionary.states.select(layout.state_key)
    checks = {
        "unknown_source": count_orphans(transitions, layout.state, states),
        "unknown_target": count_orphans(transitions, layout.target, states),
        "foreign_symbol": count_orphans(transitions, "symbol", dictionary.alphabet),
        "repeated_transition": transitions.groupBy(layout.edge_key).agg(
            (count("*") - 1).alias("count")
        ),
        "unknown_fail_state": count_orphans(dictionary.fail_links, layout.fail, states),
        "unknown_pattern_state": count_orphans(
            dictionary.patterns, layout.acceptor, states
        ),
    }
    labeled_counts = (
        df.select("set_id", lit(name), "count") for name, df in checks.items()
    )
    return (
        reduce(DataFrame.union, labeled_counts)
        .toDF("set_id", "problem", "n_cases")
        .where(col("n_cases") > 0)
        .groupBy("set_id", "problem")
        .agg(F.sum("n_cases").alias("n_cases"))
    )
