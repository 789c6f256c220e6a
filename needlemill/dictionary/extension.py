"""Compute the dictionary rows to upsert for new patterns, without shuffling or relinking the rest.

A new state depends only on its own suffixes, so only existing states with a matching ending are
needed to link it.

An existing state's failure link changes only if it has a new state as a suffix that is longer than
its current link target. Reversed, the failure links form a tree in which each state is a child of
its link target, along an edge labeled with the symbol that precedes that suffix in the state. That
symbol plus the target form the state's *join key*. A new state can only be inserted between an
existing state and its target if both have the same key, so one equi-join finds all candidates. A
failure transition fits into the same tree as its source state followed by its input symbol.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    least,
    lit,
    right,
    sequence,
    transform,
)

from needlemill.dictionary import links
from needlemill.dictionary.states import (
    collect_child_symbols,
    last_symbol,
    parent_state,
    build_trie_states,
)
from needlemill.dictionary.tables import STATE_KEY, Dictionary, compute_list_alphabets
from needlemill.functions.strings import symbols
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size, prepare_lookup_table
from needlemill.plans.sieve import BloomFilteredTable
from needlemill.plans.storage import checkpointed

ENDING_CHARS = 16


def compute_upserts(
    dictionary: Dictionary, new_patterns: DataFrame, revised: Dictionary | None = None
) -> Dictionary:
    """Return the rows to upsert into ``dictionary`` in order to add ``new_patterns``.

    Args:
        new_patterns: materialized, distinct ``(set_id, pattern)`` rows that are not yet accepted.
            An unknown list is created without precomputed transitions, and new symbols extend a
            list's alphabet.
        revised: the upserts returned by earlier calls. If given, ``dictionary`` may still hold the
            superseded states, links and transitions alongside them, which avoids a full shuffle.
    """
    entries = new_patterns.withColumn("active", lit(True))
    existing = dictionary.among(
        prepare_lookup_table(new_patterns.select("set_id").distinct())
    )
    lists, prefixes = run_concurrently(
        new_patterns.sparkSession,
        lambda: checkpointed(
            compute_list_alphabets(entries, existing.lists).fillna(False)
        ),
        lambda: checkpointed(build_trie_states(entries, collect_child_symbols())),
    )
    alphabet = lists.select("set_id", explode(symbols(col("alphabet"))).alias("symbol"))
    new_symbols = alphabet.join(existing.alphabet, alphabet.columns, "left_anti")
    precomputed = hint_join_by_size(
        lists.where("precompute").select("set_id", "alphabet")
    )
    transitions = existing.transitions.join(precomputed, "set_id", "left_semi")

    linked_states = links.link_states(
        _with_existing_suffixes(prefixes, existing.states, transitions)
    )
    changed_states = checkpointed(
        linked_states.where(~col("accepting").eqNullSafe(col("was_accepting")))
    )
    new_states = changed_states.where(col("was_accepting").isNull())
    symbols_to_precompute = prepare_lookup_table(
        new_symbols.join(precomputed, "set_id", "left_semi")
    )
    affected_words = _find_affected_words(existing.fail_links, transitions, new_states)
    if revised is not None:
        affected_words = _with_revised_targets(checkpointed(affected_words), revised)
    words = affected_words.union(
        _words(
            existing.states.join(symbols_to_precompute, "set_id"),
            concat("state", "symbol"),
            lit(None),
        )
    )
    redirected = checkpointed(_find_redirected_words(words, new_states, lists))
    updated_links = redirected.where("is_link").select("set_id", "state", "to_state")
    return Dictionary(
        lists=lists,
        patterns=entries,
        alphabet=new_symbols,
        states=changed_states.select(dictionary.states.columns),
        transitions=links.stored_transitions(new_states, precomputed).union(
            _to_failure_transitions(redirected)
        ),
        fail_links=links.fail_links(new_states).union(updated_links),
        outputs=links.outputs(new_states).union(
            _compute_new_outputs(existing.states, new_patterns)
        ),
    )


def _with_existing_suffixes(
    prefixes: DataFrame, states: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Add existing states that may be suffixes of the prefixes; only they set ``was_accepting``."""
    suffix_lengths = sequence(lit(0), least("depth", lit(ENDING_CHARS)))
    suffixes = explode(transform(suffix_lengths, lambda length: right("state", length)))
    suffix_filter = _build_suffix_filter(prefixes, suffixes)
    suffix_key = right("state", lit(ENDING_CHARS))
    edges = transitions.where(col("kind") == links.SUCCESS).withColumnRenamed(
        "symbol", "children"
    )
    existing = states.withColumn("was_accepting", col("accepting")).unionByName(
        edges, True
    )
    combined = prefixes.unionByName(
        suffix_filter.join(existing.withColumn("ending", suffix_key)), True
    )
    return combined.groupBy("set_id", "state").agg(
        *(F.max(name).alias(name) for name in ("depth", "accepting", "was_accepting")),
        array_join(collect_list("children"), "").alias("children"),
    )


def _find_affected_words(
    fail_links: DataFrame, transitions: DataFrame, new: DataFrame
) -> DataFrame:
    """Return the existing links and failure transitions that share a join key with a new state."""
    words = _get_stored_words(fail_links, transitions)
    join_keys = _build_suffix_filter(
        links.fail_links(new), right("state", F.length("fail_state") + 1)
    )
    affected_words = join_keys.join(
        words.withColumn("ending", right("state", col("n_known") + 1))
    )
    return affected_words.select(words.columns)


def _with_revised_targets(words: DataFrame, revised: Dictionary) -> DataFrame:
    """Add earlier upserts for the given words. Targets only grow, so the longest is the latest."""
    revised_words = _get_stored_words(revised.fail_links, revised.transitions)
    return words.union(
        revised_words.join(
            hint_join_by_size(words.select(STATE_KEY)), STATE_KEY, "left_semi"
        )
    )


def _get_stored_words(fail_links: DataFrame, transitions: DataFrame) -> DataFrame:
    failure_transitions = transitions.where(col("kind") == links.FAILURE)
    return _words(fail_links, col("state"), col("fail_state"), is_link=True).union(
        _words(failure_transitions, concat("state", "symbol"), col("to_state"))
    )


def _words(
    rows: DataFrame, word: Column, target: Column, is_link: bool = False
) -> DataFrame:
    """Select words for a longest-suffix state lookup, with the length of their current target."""
    target_length = coalesce(F.length(target), lit(-1))
    words = rows.select("set_id", word, target_length, lit(is_link))
    return words.toDF("set_id", "state", "n_known", "is_link")


def _find_redirected_words(
    words: DataFrame, new: DataFrame, lists: DataFrame
) -> DataFrame:
    """Return the words whose ``to_state`` changes, excluding those that are new states themselves.

    The words are linked together with the new states, and only the new states are marked as
    accepting. A word's first output is therefore its longest suffix among the new states.
    """
    new_states = new.select("set_id", "state", (col("depth") > 0).alias("accepting"))
    roots = lists.select("set_id", lit(""), lit(False))
    combined = words.withColumn("accepting", lit(False)).unionByName(
        new_states.union(roots), True
    )
    agg_exprs = (
        F.max(name).alias(name) for name in ("accepting", "n_known", "is_link")
    )
    max_suffix_length = coalesce(get("output_sizes", 0), lit(0))
    return (
        links.link_states(combined.groupBy("set_id", "state").agg(*agg_exprs))
        .where(~col("accepting") & (max_suffix_length > col("n_known")))
        .select(
            "set_id",
            "state",
            "is_link",
            right("state", max_suffix_length).alias("to_state"),
        )
    )


def _to_failure_transitions(redirected: DataFrame) -> DataFrame:
    words = redirected.where(~col("is_link")).withColumn("depth", F.length("state"))
    return words.select(
        "set_id", parent_state(), last_symbol(), "to_state", lit(links.FAILURE)
    )


def _compute_new_outputs(states: DataFrame, new_patterns: DataFrame) -> DataFrame:
    """Return outputs for existing states ending in a new pattern, even if the link is unchanged."""
    lengths = new_patterns.groupBy("set_id").agg(
        collect_set(F.length("pattern")).alias("lengths")
    )
    states_with_lengths = states.join(
        prepare_lookup_table(lengths.toDF("set_id", "output_sizes")), "set_id"
    )
    candidates = links.outputs(states_with_lengths).where(
        col("n_chars") <= col("depth")
    )
    matches = BloomFilteredTable.of(new_patterns, new_patterns.columns).join(candidates)
    return matches.select(candidates.columns).distinct()


def _build_suffix_filter(rows: DataFrame, suffix: Column) -> BloomFilteredTable:
    suffixes = checkpointed(rows.select("set_id", suffix.alias("ending")).distinct())
    return BloomFilteredTable.of(suffixes, suffixes.columns)
