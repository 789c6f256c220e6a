"""Queries on the pattern sets themselves: validation, alphabets and dictionary tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    left,
    length,
    lit,
    right,
    sort_array,
    struct,
)

from needlemill.automata.writing import read_documents
from needlemill.dictionary import links
from needlemill.dictionary.catalog import CatalogDictionary
from needlemill.dictionary.export import build_ranked_records
from needlemill.dictionary.numbered import build_numbered
from needlemill.dictionary.states import (
    breadth_first_edges,
    collect_child_symbols,
    build_trie_states,
)
from needlemill.dictionary.store import (
    read_edited_states,
    extend_dictionary,
    load_dictionary,
    save_dictionary,
)
from needlemill.dictionary.tables import (
    DictionaryTables,
    as_single_list,
    build_dictionary,
    find_changed_states,
    compute_list_alphabets,
)
from needlemill.jobs import build
from needlemill.operators import alphabets
from needlemill.operators.patterns import (
    SINGLE_PATTERN,
    active_entries,
    classify_entries,
    distinct_patterns,
)
from needlemill.plans.joins import (
    hint_join_by_size,
    prepare_lookup_table,
    hint_sort_merge,
)
from needlemill.plans.ordered import with_row_number
from needlemill.plans.storage import new_work_folder
from needlemill.queries import inputs
from needlemill.sinks.versions import latest_version_path
from needlemill.sources.feeds import split_into_batches
from needlemill.sources.tables import read_table


def validate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pattern as null, empty, a duplicate of an earlier entry, or ok."""
    return classify_entries(read_table(spark, data_dir, "patterns"))


def set_alphabets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage of each symbol in each pattern set's explicit or derived alphabet."""
    return alphabets.alphabet_usage(*_read_pattern_tables(spark, data_dir))


def text_alphabet_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols in each text that a strict search with its pattern set would reject."""
    texts = inputs.texts(spark, data_dir, "set_id")
    allowed_symbols = alphabets.resolve_alphabets(
        *_read_pattern_tables(spark, data_dir)
    )
    return alphabets.find_text_violations(texts, allowed_symbols).drop("set_id")


def pattern_alphabet_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every position where a pattern uses a symbol outside its set's explicit alphabet."""
    pattern_sets, patterns = _read_pattern_tables(spark, data_dir)
    allowed_symbols = hint_join_by_size(alphabets.explicit_alphabets(pattern_sets))
    return alphabets.find_pattern_violations(patterns, allowed_symbols)


def dictionary_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary's states with their accepting flag, pattern count and child count."""
    states = _build_trie_states(
        spark, data_dir, count("*").alias("n_patterns"), collect_child_symbols()
    )
    return states.withColumn("n_children", length("children").cast("long")).drop(
        "children"
    )


def dictionary_edges_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary's goto transitions, numbered in breadth-first order."""
    return breadth_first_edges(_build_trie_states(spark, data_dir))


def dictionary_fail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's failure link: its longest proper suffix that is also a state."""
    return links.fail_links(links.link_states(_build_trie_states(spark, data_dir)))


def dictionary_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns that a search emits at each state."""
    return links.outputs(links.link_states(_build_trie_states(spark, data_dir)))


def dictionary_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary's full transition table: the next state per state and symbol."""
    pattern_sets, patterns = _read_pattern_tables(spark, data_dir)
    allowed_symbols = prepare_lookup_table(
        compute_list_alphabets(patterns, pattern_sets.select("set_id", "alphabet"))
    )
    linked_states = links.link_states(
        _build_trie_states(spark, data_dir, collect_child_symbols())
    )
    return links.complete_transitions(linked_states, allowed_symbols)


def patterns_within_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patterns that are substrings of a longer pattern in the same set.

    A match of the outer pattern implies a match of the inner one.
    """
    patterns = distinct_patterns(read_table(spark, data_dir, "patterns"), "set_id")
    outer = patterns.toDF("set_id", "outer_pattern").withColumn(
        "text", col("outer_pattern")
    )
    match_counts = inputs.build_pattern_set_search(spark, data_dir).tallies(outer)
    return match_counts.where(col("pattern") != col("outer_pattern")).select(
        "set_id",
        "outer_pattern",
        col("pattern").alias("inner_pattern"),
        col("n_matches").alias("n_occurrences"),
        "first_position",
    )


def build_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, build and save each pattern set with its own options; return each set's outcome."""
    return build.build_from_lists(
        *_read_pattern_tables(spark, data_dir), new_work_folder(spark, "dictionaries")
    )


def build_numbered_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each valid set with numbered states, then read back each state's pattern and links."""
    folder = new_work_folder(spark, "numbered-dictionaries")
    join_keys = ["set_id", "state_id"]
    build.build_from_lists(
        *_read_pattern_tables(spark, data_dir), folder, numbered=True
    )
    saved = load_dictionary(spark, folder)
    transition_counts = saved.transitions.groupBy(join_keys).agg(
        count("*").alias("n_transitions")
    )
    states = saved.states
    for state_attributes in (
        saved.patterns,
        saved.fail_links,
        saved.output_links,
        transition_counts,
    ):
        states = states.join(hint_sort_merge(state_attributes), join_keys, "left")
    return states.drop("accepting", "active").fillna(0, "n_transitions")


def build_single_pattern_automata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each single-pattern set as a JSON automaton, then read back its failure function."""
    pattern_sets, patterns = _read_pattern_tables(spark, data_dir)
    single_pattern_sets = pattern_sets.where(col("algorithm") == SINGLE_PATTERN)
    folder = new_work_folder(spark, "single-pattern-automata")
    build_results = build.build_documents(single_pattern_sets, patterns, folder)
    saved = read_documents(spark, latest_version_path(spark, f"{folder}/automata"))
    fail_states = sort_array(collect_list(struct("state", "fail_state")))["fail_state"]
    fail_functions = fail_states.cast("array<int>").alias("fail_functions")
    return (
        saved["pattern"]
        .join(
            saved["links"].groupBy("automaton_id").agg(fail_functions), "automaton_id"
        )
        .join(build_results, col("automaton_id") == col("set_id"))
        .select("set_id", "pattern", "n_ignored", "fail_functions")
    )


def build_multi_pattern_automata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each multi-pattern set as a JSON automaton, then read back state labels and edges."""
    pattern_sets, patterns = _read_pattern_tables(spark, data_dir)
    folder = new_work_folder(spark, "multi-pattern-automata")
    is_single = col("algorithm").eqNullSafe(SINGLE_PATTERN)
    build.build_documents(pattern_sets.where(~is_single), patterns, folder)
    saved = read_documents(spark, latest_version_path(spark, f"{folder}/automata"))
    join_keys = ["automaton_id", "state"]
    states = (
        saved["rows"]
        .join(saved["links"], join_keys, "full")
        .join(saved["labels"], join_keys, "left")
    )
    return states.select(
        col("automaton_id").alias("set_id"),
        "state",
        col("label").alias("pattern"),
        "fail_state",
        coalesce("edges", array()).alias("transitions"),
    )


def build_long_pattern_automata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each chunked text as a single-pattern automaton, then read back its non-root states."""
    chunks = read_table(spark, data_dir, "chunks")
    folder = new_work_folder(spark, "long-patterns")
    return build.build_long_patterns(chunks, "stream_id", folder).states.where(
        col("state") > 0
    )


def passage_automaton_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered states and links of one automaton built from all benchmark passages.

    The output size is linear in the total passage length.
    """
    passages = read_table(spark, data_dir, "benchmark").toDF("pattern_id", "pattern")
    numbered = with_row_number(
        as_single_list(passages), ["set_id"], passages.columns, "number"
    )
    return build_ranked_records(numbered.withColumn("pattern_id", col("number"))).drop(
        "set_id"
    )


def export_automata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each set's automaton as JSON Lines with integer states, then read it back."""
    patterns = read_table(spark, data_dir, "patterns")
    return build.export_state_records(
        patterns, new_work_folder(spark, "exported-automata")
    )


def extend_saved_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all dictionaries, apply the pattern edits in batches, and return the changed states."""
    entries = active_entries(read_table(spark, data_dir, "patterns"))
    edit_batches = split_into_batches(
        read_table(spark, data_dir, "pattern_edits"), "edit_id", inputs.FEED_BATCHES
    )
    return _state_changes_after_edits(
        build_dictionary(entries, precompute=False), edit_batches
    )


def extend_numbered_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all dictionaries with numbered states, apply the edits, and return changed states."""
    dictionary = build_numbered(
        read_table(spark, data_dir, "patterns"), precompute=False
    )
    return _state_changes_after_edits(
        dictionary, [read_table(spark, data_dir, "pattern_edits")]
    )


def lookup_edits_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dictionaries to the catalog; look up the transition on each edit's last symbol."""
    pattern_sets, patterns = _read_pattern_tables(spark, data_dir)
    options = pattern_sets.select("set_id", "alphabet", "precompute")
    dictionary = build_dictionary(active_entries(patterns), options)
    published = CatalogDictionary.publish(
        dictionary, "pattern_lists", new_work_folder(spark, "catalog")
    )
    edits = read_table(spark, data_dir, "pattern_edits").where(col("pattern") != "")
    lookup_keys = edits.select(
        "edit_id",
        "set_id",
        left("pattern", length("pattern") - 1).alias("state"),
        right("pattern", lit(1)).alias("symbol"),
    )
    return published.next_states(lookup_keys.distinct())


def _read_pattern_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pattern_sets"), read_table(
        spark, data_dir, "patterns"
    )


def _state_changes_after_edits(
    dictionary: DictionaryTables, edit_batches: list[DataFrame]
) -> DataFrame:
    spark = dictionary.lists.sparkSession
    save_dictionary(
        dictionary, folder := new_work_folder(spark, "extended-dictionaries")
    )
    before = load_dictionary(spark, folder)
    for edits in edit_batches:
        extend_dictionary(folder, edits)
    edited_states = read_edited_states(spark, folder)
    return find_changed_states(
        before.narrowed(edited_states), load_dictionary(spark, folder, edited_states)
    )


def _build_trie_states(
    spark: SparkSession, data_dir: str, *aggregates: Column
) -> DataFrame:
    return build_trie_states(
        active_entries(read_table(spark, data_dir, "patterns")), *aggregates
    )
