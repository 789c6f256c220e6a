"""Dictionaries with integer state ids, whose size is proportional to that of their patterns.

A :class:`~needlemill.dictionary.tables.Dictionary` keys each state by its prefix and stores all its
outputs, both of which can grow quadratically with pattern length. Here every table has at most one
small row per state and symbol. Lists with a pattern longer than ``spelled_chars`` are built by
:mod:`needlemill.dictionary.ranking`, which does not materialize prefixes; the others use the much
cheaper :mod:`needlemill.dictionary.numbered_links`. The trade-off is that adding a pattern rebuilds
its whole list, even though few rows change.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    xxhash64,
)

from needlemill.dictionary.links import SUCCESS
from needlemill.dictionary.numbered_links import (
    link_trie,
    transition_on,
    build_numbered_trie,
    stored_symbols,
)
from needlemill.dictionary.ranking import (
    ranked_states,
    ranked_transitions,
    with_fail_ids,
)
from needlemill.dictionary.tables import (
    TABLE_SCHEMAS,
    Dictionary,
    DictionaryTables,
    DictionaryLayout,
    resolve_list_options,
)
from needlemill.functions.strings import symbols
from needlemill.operators.intervals import join_innermost_interval
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import (
    hint_join_by_size,
    prepare_lookup_table,
    hint_sort_merge,
)
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_row_number
from needlemill.plans.storage import exists, written

NUMBERED_SCHEMAS = {
    "lists": TABLE_SCHEMAS["lists"],
    "patterns": f"{TABLE_SCHEMAS['patterns']}, state_id bigint",
    "alphabet": TABLE_SCHEMAS["alphabet"],
    "states": "set_id bigint, state_id bigint, parent_id bigint, symbol string, accepting boolean",
    "transitions": "set_id bigint, state_id bigint, symbol string, to_id bigint, kind string",
    "fail_links": "set_id bigint, state_id bigint, fail_id bigint",
    "output_links": "set_id bigint, state_id bigint, output_id bigint",
}
NUMBERED_ROW_KEYS = {
    "lists": ["set_id"],
    "states": ["set_id", "state_id"],
    "transitions": ["set_id", "state_id", "symbol"],
    "fail_links": ["set_id", "state_id"],
    "output_links": ["set_id", "state_id"],
}
AFTER_ALL_STATES = 1 << 62


@dataclass(frozen=True)
class NumberedDictionary(DictionaryTables):
    """The tables in ``NUMBERED_SCHEMAS``. A pattern's ``state_id`` is its accepting state.

    An *output link* points to the nearest state along the failure links that has a pattern, if any.
    A state outputs its own pattern and those along its chain of output links, filtered on
    ``active``, so activating or deactivating a pattern does not change any link.
    """

    layout = DictionaryLayout(
        NUMBERED_SCHEMAS, NUMBERED_ROW_KEYS, "state_id", "to_id", "fail_id", "state_id"
    )

    output_links: DataFrame

    def outputs_of(self, states: DataFrame) -> DataFrame:
        """Return ``(set_id, state_id, pattern)`` for every output of each ``(set_id, state_id)``.

        States are deduplicated, and unknown states produce no rows. Links are followed by pointer
        jumping, so a chain of a thousand nested patterns takes ten iterations.
        """
        state_key = self.layout.state_key
        output_key = ["set_id", "output_id"]

        def follow_links(df: DataFrame, links: DataFrame) -> DataFrame:
            joined = df.join(
                hint_sort_merge(links.toDF(*output_key, "next_id")), output_key
            )
            return joined.select(*state_key, col("next_id").alias("output_id"))

        requested = written(
            states.select(state_key).distinct().withColumn("output_id", col("state_id"))
        )
        inherited = written(follow_links(requested, self.output_links))
        jumps = written(
            self.output_links.join(
                hint_sort_merge(self.patterns), state_key, "left_semi"
            )
        )
        while not (new_outputs := written(follow_links(inherited, jumps))).isEmpty():
            inherited = inherited.union(new_outputs)
            jumps = written(follow_links(jumps, jumps))
        active_patterns = self.patterns.where("active").withColumnRenamed(
            "state_id", "output_id"
        )
        return (
            requested.union(inherited)
            .join(hint_sort_merge(active_patterns), output_key)
            .select(*state_key, "pattern")
        )


def stored_kind(spark: SparkSession, path: str) -> type[DictionaryTables]:
    """Return the dictionary class for the tables stored at ``path``."""
    return NumberedDictionary if exists(spark, f"{path}/output_links") else Dictionary


def build_numbered(
    patterns: DataFrame, options: DataFrame | None = None, precompute: bool = True
) -> NumberedDictionary:
    """Build automata from ``(set_id, pattern_id, pattern)`` entries with distinct ids.

    Each list's root is state 0; each pattern then adds its new prefixes, in id order. Null, empty
    and duplicate patterns are ignored. For the other arguments, see
    :func:`~needlemill.dictionary.tables.build_dictionary`.
    """
    lists = resolve_list_options(patterns, options, precompute)
    long_patterns = patterns.where(
        length("pattern") > get_limits(patterns.sparkSession).spelled_chars
    )
    patterns = patterns.dropna(subset="set_id")
    if long_patterns.isEmpty():
        tables = _build_tables_by_prefix(patterns, lists)
    else:
        long_set_ids = prepare_lookup_table(long_patterns.select("set_id").distinct())
        tables = _build_tables_by_rank(
            patterns.join(long_set_ids, "set_id", "left_semi"), lists
        )
        if not (
            remaining_patterns := patterns.join(long_set_ids, "set_id", "left_anti")
        ).isEmpty():
            prefix_tables = _build_tables_by_prefix(remaining_patterns, lists)
            tables = {
                name: df.unionByName(prefix_tables[name]) for name, df in tables.items()
            }
    alphabet = lists.select("set_id", explode(symbols(col("alphabet"))).alias("symbol"))
    return NumberedDictionary(lists=lists, alphabet=alphabet, **tables)


def compute_numbered_upserts(
    dictionary: NumberedDictionary, additions: DataFrame
) -> NumberedDictionary:
    """Return the rows to upsert into ``dictionary`` to add new patterns.

    Existing state ids are preserved without tracking the original insertion order: a pattern's new
    states get consecutive ids, so reinserting the existing patterns in order of their accepting
    states reproduces those ids. Only lists with additions are rebuilt.

    Args:
        additions: distinct ``(set_id, pattern, arrival)`` rows not yet in ``dictionary``, inserted
            in ``arrival`` order. An unknown list is created without precomputed transitions, and a
            new symbol extends its list's alphabet.
    """
    old = dictionary.among(prepare_lookup_table(additions.select("set_id").distinct()))
    arrivals = additions.withColumn("digest", xxhash64("pattern"))
    ordered_additions = with_row_number(
        arrivals, ["set_id"], ["arrival", "digest"], "place"
    )
    entries = old.patterns.select(
        "set_id", col("state_id").alias("pattern_id"), "pattern"
    ).union(
        ordered_additions.select("set_id", col("place") + AFTER_ALL_STATES, "pattern")
    )
    return _diff_dictionaries(
        old, build_numbered(written(entries), old.lists, precompute=False)
    )


def _diff_dictionaries(
    old: NumberedDictionary, extended: NumberedDictionary
) -> NumberedDictionary:
    """Return the rows missing from ``old``, without a full comparison of the per-state tables.

    New states have higher ids than the existing states of their list, and a link or transition can
    only be redirected to a new state. Changed rows can therefore be identified by their ids.
    """
    new = NumberedDictionary(
        **{
            name: getattr(extended, name).to(df.schema)
            for name, df in vars(old).items()
        }
    )
    alphabet = written(new.alphabet.subtract(old.alphabet))
    added_symbols = alphabet.groupBy("set_id").agg(
        concat_ws("", collect_list("symbol")).alias("added")
    )
    max_state_ids = old.patterns.groupBy("set_id").agg(
        F.max("state_id").alias("highest")
    )
    list_summaries = prepare_lookup_table(
        max_state_ids.join(added_symbols, "set_id", "left")
    )

    def has_new_state(*states: str) -> Column:
        return greatest(lit(0), *states) > coalesce("highest", lit(-1))

    def filter_changes(df: DataFrame, condition: Column) -> DataFrame:
        return (
            df.join(list_summaries, "set_id", "left")
            .where(condition)
            .select(df.columns)
        )

    is_new_transition = has_new_state("state_id", "to_id") | col("added").contains(
        col("symbol")
    )
    states = filter_changes(new.states, has_new_state("state_id") | col("accepting"))
    return NumberedDictionary(
        lists=new.lists.subtract(old.lists),
        patterns=new.patterns.subtract(old.patterns),
        alphabet=alphabet,
        states=states.subtract(old.states.where("accepting")),
        transitions=filter_changes(new.transitions, is_new_transition).distinct(),
        fail_links=filter_changes(new.fail_links, has_new_state("state_id", "fail_id")),
        output_links=new.output_links.subtract(old.output_links),
    )


def _build_tables_by_prefix(
    patterns: DataFrame, lists: DataFrame
) -> dict[str, DataFrame]:
    trie = build_numbered_trie(patterns)
    state_key = ["set_id", "state_id"]
    active = lit(True)
    children = arrays_zip(
        col("child_ids").alias("state_id"),
        symbols(col("children")).alias("symbol"),
        col("child_accepts").alias("accepting"),
    )
    non_roots = trie.select(
        "set_id", col("state_id").alias("parent_id"), inline(children)
    )
    roots = trie.where(col("state_id") == 0).select(
        *state_key, lit(False).alias("accepting")
    )
    if lists.where("precompute").isEmpty():
        linked = link_trie(trie, with_moves=False)
        edges = non_roots.select(
            "set_id", "parent_id", "symbol", "state_id", lit(SUCCESS)
        )
        transitions = edges.toDF(*state_key, "symbol", "to_id", "kind")
    else:
        linked = link_trie(trie)
        state_symbols = linked.join(hint_join_by_size(lists), "set_id").withColumn(
            "symbol", explode(symbols(stored_symbols()))
        )
        transitions = state_symbols.select(
            *state_key, "symbol", *transition_on(col("symbol"))
        )
    return {
        "patterns": linked.select(
            "set_id", "pattern", active.alias("active"), "state_id"
        ).dropna(),
        "states": non_roots.unionByName(roots, True).select(
            *state_key, "parent_id", "symbol", "accepting"
        ),
        "transitions": transitions,
        "fail_links": linked.select(*state_key, "fail_id").dropna(),
        "output_links": linked.select(*state_key, "output_id").dropna(),
    }


def _build_tables_by_rank(
    patterns: DataFrame, lists: DataFrame
) -> dict[str, DataFrame]:
    states = ranked_states(patterns)
    accepting_states = states.dropna(subset="accepts")
    is_accepting = isnotnull("accepts").alias("accepting")
    pattern_texts = patterns.select(
        "set_id", col("pattern_id").alias("accepts"), "pattern"
    )
    accepted = accepting_states.join(
        hint_sort_merge(pattern_texts), ["set_id", "accepts"]
    ).withColumn("active", lit(True))
    alphabets = hint_join_by_size(
        lists.where("precompute").select("set_id", "alphabet")
    )
    transitions, linked, output_links = run_concurrently(
        patterns.sparkSession,
        lambda: ranked_transitions(states, alphabets),
        lambda: with_fail_ids(states.select("set_id", "state_id", "start", "end")),
        lambda: _compute_output_links(states, accepting_states),
    )
    return {
        "patterns": accepted.select("set_id", "pattern", "active", "state_id"),
        "states": states.select(
            "set_id", "state_id", "parent_id", "symbol", is_accepting
        ),
        "transitions": transitions,
        "fail_links": linked.select("set_id", "state_id", "fail_id").dropna(),
        "output_links": output_links,
    }


def _compute_output_links(states: DataFrame, accepting_states: DataFrame) -> DataFrame:
    """Link each state to the accepting state with the innermost range enclosing its own."""
    ranges = accepting_states.select(
        "set_id", "start", "end", col("state_id").alias("output_id")
    )
    positions = states.select("set_id", "state_id", "start")
    return (
        join_innermost_interval(ranges, positions, ["set_id"], col("start") - 1)
        .drop("start")
        .dropna()
    )
