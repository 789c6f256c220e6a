"""A dictionary: the tables that store the automata for multiple pattern lists."""

from dataclasses import dataclass, replace
from functools import reduce
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    sort_array,
)

from needlemill.dictionary import links
from needlemill.dictionary.states import collect_child_symbols, build_trie_states
from needlemill.functions.strings import distinct_symbols, is_filled, symbols
from needlemill.operators.patterns import used_symbols
from needlemill.operators.search import PatternSearch
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.sieve import BloomFilteredTable
from needlemill.plans.storage import checkpointed, written
from needlemill.sinks.tables import empty_dataframe

SINGLE_LIST_ID = 0

OPTIONS_SCHEMA = "set_id bigint, alphabet string, precompute boolean"
TABLE_SCHEMAS = {
    "lists": f"{OPTIONS_SCHEMA}, is_explicit boolean",
    "patterns": "set_id bigint, pattern string, active boolean",
    "alphabet": "set_id bigint, symbol string",
    "states": "set_id bigint, state string, depth int, accepting boolean",
    "transitions": "set_id bigint, state string, symbol string, to_state string, kind string",
    "fail_links": "set_id bigint, state string, fail_state string",
    "outputs": "set_id bigint, state string, pattern string, n_chars int, inherited boolean",
}
STATE_KEY = ["set_id", "state"]
EDGE_KEY = [*STATE_KEY, "symbol"]
# Primary keys of tables whose rows can change when patterns are added. The rest are append-only.
ROW_KEYS = {
    "lists": ["set_id"],
    "patterns": ["set_id", "pattern"],
    "states": STATE_KEY,
    "transitions": EDGE_KEY,
    "fail_links": STATE_KEY,
}


class DictionaryLayout(NamedTuple):
    """Table schemas, row keys and state identifier columns for one dictionary type.

    Attributes:
        state: column holding the state that a row belongs to.
        target: column holding the target state of a transition.
        fail: column holding the target state of a failure link.
        acceptor: column in ``patterns`` holding each pattern's accepting state.
    """

    schemas: dict[str, str]
    row_keys: dict[str, list[str]]
    state: str
    target: str
    fail: str
    acceptor: str

    @property
    def state_key(self) -> list[str]:
        """The columns that uniquely identify a state across all lists."""
        return ["set_id", self.state]

    @property
    def edge_key(self) -> list[str]:
        """The columns that uniquely identify a transition."""
        return [*self.state_key, "symbol"]


@dataclass(frozen=True)
class DictionaryTables:
    """Tables common to all dictionary types, regardless of how states are identified.

    Only ``precompute`` lists have failure transitions. ``is_explicit`` distinguishes a
    user-supplied alphabet from one derived from the patterns.
    """

    layout: ClassVar[DictionaryLayout]

    lists: DataFrame
    patterns: DataFrame
    alphabet: DataFrame
    states: DataFrame
    transitions: DataFrame
    fail_links: DataFrame

    def search(self, per_list: bool = False) -> PatternSearch:
        """Create a search for the active patterns of all lists, or of each text's ``set_id``."""
        return PatternSearch(
            self.patterns.where("active"), "set_id" if per_list else None
        )

    def among(self, set_ids: DataFrame, how: str = "left_semi") -> Self:
        """Filter every table to the given lists, or exclude those lists with ``left_anti``."""
        tables = vars(self).items()
        return type(self)(
            **{name: df.join(set_ids, "set_id", how) for name, df in tables}
        )

    def narrowed(self, keys: BloomFilteredTable) -> Self:
        """Filter ``states`` and ``fail_links`` to the given distinct state keys.

        The results are materialized so the optimizer cannot move later joins ahead of the filter.
        """
        states, fail_links = (
            written(keys.join(df)) for df in (self.states, self.fail_links)
        )
        return replace(self, states=states, fail_links=fail_links)

    def sizes(self, **tables: str) -> DataFrame:
        """Count rows per list in the given tables, e.g. ``sizes(n_states="states")``."""
        tagged = (
            getattr(self, table).select("set_id", lit(table).alias("table"))
            for table in tables.values()
        )
        counts = (
            count_if(col("table") == table).alias(name)
            for name, table in tables.items()
        )
        return reduce(DataFrame.unionByName, tagged).groupBy("set_id").agg(*counts)


@dataclass(frozen=True)
class Dictionary(DictionaryTables):
    """The ``TABLE_SCHEMAS`` tables, with each state identified by its prefix string."""

    layout = DictionaryLayout(
        TABLE_SCHEMAS, ROW_KEYS, "state", "to_state", "fail_state", "pattern"
    )

    outputs: DataFrame


def as_single_list(patterns: DataFrame) -> DataFrame:
    """Assign all patterns to a single list."""
    return patterns.withColumn("set_id", lit(SINGLE_LIST_ID).cast("long"))


def compute_list_alphabets(entries: DataFrame, options: DataFrame) -> DataFrame:
    """Join each list to its ``options`` and add its patterns' symbols to ``alphabet``."""
    all_symbols = sort_array(distinct_symbols(concat_ws("", "alphabet", "symbols")))
    lists = used_symbols(entries, "set_id", "pattern").join(options, "set_id", "left")
    return lists.withColumn("alphabet", array_join(all_symbols, "")).drop("symbols")


def resolve_list_options(
    entries: DataFrame, options: DataFrame | None, precompute: bool
) -> DataFrame:
    """Return the checkpointed ``lists`` table, filling missing options with defaults."""
    if options is None:
        options = empty_dataframe(entries.sparkSession, OPTIONS_SCHEMA)
    if "is_explicit" not in options.columns:
        options = options.withColumn("is_explicit", is_filled(col("alphabet")))
    defaults = {"precompute": precompute, "is_explicit": False}
    return checkpointed(compute_list_alphabets(entries, options).fillna(defaults))


def build_dictionary(
    entries: DataFrame, options: DataFrame | None = None, precompute: bool = True
) -> Dictionary:
    """Build the automata from distinct ``(set_id, pattern, active)`` entries.

    The states are linked and checkpointed once; all tables are then projections without a shuffle.

    Args:
        options: ``(set_id, alphabet, precompute)`` for any subset of the lists, or an existing
            ``lists`` table.
        precompute: the default for lists whose options do not specify it.
    """
    entries = checkpointed(entries.select("set_id", "pattern", "active"))
    lists = resolve_list_options(entries, options, precompute)
    precomputed = lists.where("precompute")
    if precomputed.isEmpty():
        linked = checkpointed(links.link_states(build_trie_states(entries)))
        transitions = links.success_transitions(linked)
    else:
        linked = checkpointed(
            links.link_states(build_trie_states(entries, collect_child_symbols()))
        )
        transitions = links.stored_transitions(linked, hint_join_by_size(precomputed))
    return Dictionary(
        lists=lists,
        patterns=entries,
        alphabet=lists.select(
            "set_id", explode(symbols(col("alphabet"))).alias("symbol")
        ),
        states=linked.select("set_id", "state", "depth", "accepting"),
        transitions=transitions,
        fail_links=links.fail_links(linked),
        outputs=links.outputs(linked),
    )


def find_changed_states(
    old: DictionaryTables, new: DictionaryTables, among: DataFrame | None = None
) -> DataFrame:
    """Return non-root states that are new or whose failure link or accepting flag has changed.

    Args:
        among: state keys to restrict the comparison to, prepared as a lookup table.
    """
    key = new.layout.state_key

    def filter_to_candidates(df: DataFrame) -> DataFrame:
        return df if among is None else df.join(among, key, "left_semi")

    def select_state_attributes(dictionary: DictionaryTables, prefix: str) -> DataFrame:
        states = filter_to_candidates(dictionary.states).hint("merge")
        joined = filter_to_candidates(dictionary.fail_links).join(states, key)
        return joined.select(
            *key,
            col(dictionary.layout.fail).alias(f"{prefix}_fail"),
            col("accepting").alias(f"{prefix}_accepting"),
        )

    same_link = col("old_fail").eqNullSafe(col("new_fail"))
    return (
        select_state_attributes(new, "new")
        .join(select_state_attributes(old, "old").hint("merge"), key, "left")
        .where(~same_link | (col("old_accepting") != col("new_accepting")))
        .select(*key, "old_fail", "new_fail", "old_accepting", "new_accepting")
    )
