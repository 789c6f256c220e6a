"""Store dictionaries as Parquet tables under ``<folder>/tables/v<n>/<table>``.

Incremental changes are stored inside the current build:

* ``edits`` holds the latest edit of each edited pattern. Readers apply it to accepting flags and
  outputs, so toggling a pattern rewrites nothing else, and a late-arriving edit cannot overwrite a
  newer one.
* ``revisions/v<m>/<table>`` holds the rows upserted for new patterns. Every ``MOST_LAYERS``-th
  revision also merges in the earlier ones, so readers can skip those.
* ``index`` holds the prepared search for one snapshot of the dictionary.

A build or revision is committed once its ``lists`` table, which is written last, is complete.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from needlemill.dictionary.extension import compute_upserts
from needlemill.dictionary.numbered import (
    NumberedDictionary,
    compute_numbered_upserts,
    stored_kind,
)
from needlemill.dictionary.tables import (
    Dictionary,
    DictionaryTables,
    find_changed_states,
)
from needlemill.functions.strings import symbols_outside_alphabet
from needlemill.operators.patterns import latest_edits
from needlemill.operators.search import PatternSearch
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import (
    hint_join_by_size,
    prepare_lookup_table,
    hint_sort_merge,
)
from needlemill.plans.sieve import BloomFilteredTable
from needlemill.plans.storage import checkpointed
from needlemill.sinks.keyed_table import KeyedTable
from needlemill.sinks.versions import (
    SUCCESS_MARKER,
    list_complete_versions,
    latest_version_path,
    next_version_path,
)

LAST_TABLE = "lists"
MOST_LAYERS = 8
ENTRY_KEY = ["set_id", "pattern"]
EDIT_SCHEMA = (
    "set_id long, pattern string, edited_at timestamp_ntz, edit_id long, active boolean"
)
_COMPLETE = f"{LAST_TABLE}/{SUCCESS_MARKER}"


def save_dictionary(dictionary: DictionaryTables, folder: str) -> None:
    """Write all tables as a new build, superseding the folder's previous build and its changes."""
    _write_version(
        dictionary, next_version_path(dictionary.lists.sparkSession, f"{folder}/tables")
    )


def load_dictionary(
    spark: SparkSession, folder: str, edited: BloomFilteredTable | None = None
) -> Dictionary | NumberedDictionary:
    """Load the current snapshot of a dictionary, as the same type that was saved.

    Args:
        edited: the result of :func:`read_edited_states`, to restrict ``states`` and ``fail_links``
            to those states.

    Raises:
        FileNotFoundError: if the folder contains no committed dictionary.
    """
    build = _current_build_path(spark, folder)
    dictionary = _read_layers(spark, build, edited)
    edit_table = _edit_table(spark, build)
    if edit_table.next_number() == 0:
        return dictionary
    return _deactivate_entries(
        dictionary, edit_table.read().where(~col("active")).select(*ENTRY_KEY)
    )


def extend_dictionary(folder: str, edits: DataFrame) -> DataFrame:
    """Add, activate or deactivate patterns in a saved dictionary and return the changed states.

    Each pattern's latest edit by timestamp and id wins, regardless of which batch contains it, so a
    failed call is safe to retry. A deactivated pattern keeps its states but is no longer accepted.
    Only changed rows are written. For dictionaries keyed by prefix, only those rows are computed;
    see :mod:`needlemill.dictionary.extension`. Numbered states keep their ids, and new ids are
    assigned in order of each pattern's first ``edit_id``, independent of batch boundaries.

    A new symbol extends a derived alphabet. An edit with a symbol outside an explicit alphabet is
    rejected and recorded in :func:`rejected_edits_table`.
    """
    spark = edits.sparkSession
    build = _current_build_path(spark, folder)
    before = load_dictionary(spark, folder)
    edit_table = _edit_table(spark, build)
    valid_edits = _validate_edits(latest_edits(edits), before, folder)
    existing_edits = edit_table.read(among=valid_edits.select(*ENTRY_KEY))
    edit_table.merge(latest_edits(valid_edits.unionByName(existing_edits)))

    layers = _layers(spark, build)
    dictionary = _get_latest_rows(layers)
    edited_keys = valid_edits.select(*ENTRY_KEY)
    existing_entries = dictionary.patterns.where("active").join(
        hint_join_by_size(edited_keys), ENTRY_KEY, "left_semi"
    )
    new_entries = checkpointed(
        edited_keys.join(existing_entries, ENTRY_KEY, "left_anti")
    )
    changed_links = dictionary.fail_links.limit(0)
    if not new_entries.isEmpty():
        changes = _build_revision(dictionary, layers, new_entries, edits)
        _add_revision(spark, build, changes)
        changed_links = changes.fail_links
    after = load_dictionary(spark, folder)
    candidate_states = _find_accepting_states(after, edited_keys).union(
        changed_links.select(after.layout.state_key)
    )
    return find_changed_states(
        before, after, among=prepare_lookup_table(candidate_states)
    )


def read_edited_states(spark: SparkSession, folder: str) -> BloomFilteredTable:
    """Return the keys of all states edits may have changed since the last save or compaction."""
    build = _current_build_path(spark, folder)
    layers = _layers(spark, build)
    entries = _edit_table(spark, build).read().select(*ENTRY_KEY)
    state_key = layers[0].layout.state_key
    relinked_states = (revision.fail_links.select(state_key) for revision in layers[1:])
    states = reduce(
        DataFrame.union,
        relinked_states,
        _find_accepting_states(_union_layers(layers), entries),
    )
    return BloomFilteredTable.of(checkpointed(states.distinct()), state_key)


def rejected_edits_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of ``(set_id, pattern, reason)`` rejected by :func:`extend_dictionary`."""
    schema = "set_id long, pattern string, reason string"
    return KeyedTable(
        spark, f"{_current_build_path(spark, folder)}/refused", schema, ENTRY_KEY
    )


def compact_dictionary(spark: SparkSession, folder: str) -> None:
    """Merge a dictionary and its revisions into one new build, which is cheaper to read.

    Links are not recomputed. Each pattern's latest edit is kept, and rejected edits are cleared.
    """
    build = _current_build_path(spark, folder)
    path = next_version_path(spark, f"{folder}/tables")
    if (edit_table := _edit_table(spark, build)).next_number():
        _edit_table(spark, path).merge(edit_table.read())
    _write_version(_read_layers(spark, build), path)


def index_dictionary(
    spark: SparkSession,
    folder: str,
    per_list: bool = False,
    search: PatternSearch | None = None,
) -> None:
    """Save a search index for :func:`load_search`, building it if ``search`` is not provided."""
    search = search or load_dictionary(spark, folder).search(per_list)
    search.save(_index_folder(spark, folder, per_list))


def load_search(
    spark: SparkSession, folder: str, per_list: bool = False
) -> PatternSearch:
    """Load a dictionary's saved search index without rebuilding it.

    Falls back to building the search if there is no up-to-date index for this ``per_list`` mode.

    Args:
        per_list: match each text only against the list with its ``set_id``, not all patterns.
    """
    try:
        return PatternSearch.load(spark, _index_folder(spark, folder, per_list))
    except FileNotFoundError:
        return load_dictionary(spark, folder).search(per_list)


def _current_build_path(spark: SparkSession, folder: str) -> str:
    return latest_version_path(spark, f"{folder}/tables", _COMPLETE)


def _list_revisions(spark: SparkSession, build: str) -> list[str]:
    return list_complete_versions(spark, f"{build}/revisions", _COMPLETE)


def _edit_table(spark: SparkSession, build: str) -> KeyedTable:
    return KeyedTable(spark, f"{build}/edits", EDIT_SCHEMA, ENTRY_KEY)


def _index_folder(spark: SparkSession, folder: str, per_list: bool) -> str:
    build = _current_build_path(spark, folder)
    n_edits = _edit_table(spark, build).next_number()
    n_revisions = len(_list_revisions(spark, build))
    return f"{build}/index/{'by-list' if per_list else 'whole'}-{n_edits}-{n_revisions}"


def _validate_edits(
    edits: DataFrame, dictionary: DictionaryTables, folder: str
) -> DataFrame:
    """Checkpoint and return the edits that fit any explicit alphabet; log the rest as rejected."""
    explicit_alphabets = hint_join_by_size(
        dictionary.lists.where("is_explicit").select("set_id", "alphabet")
    )
    reason = when(
        symbols_outside_alphabet(col("pattern"), col("alphabet")) != "",
        "foreign_symbol",
    )
    checked_edits = edits.join(explicit_alphabets, "set_id", "left").select(
        *edits.columns, reason.alias("reason")
    )
    checked_edits = checkpointed(checked_edits)
    if not (rejected_edits := checked_edits.dropna(subset="reason")).isEmpty():
        rejected_edits_table(edits.sparkSession, folder).merge(rejected_edits)
    return checked_edits.where(col("reason").isNull()).drop("reason")


def _build_revision(
    dictionary: DictionaryTables,
    layers: list[DictionaryTables],
    new_entries: DataFrame,
    edits: DataFrame,
) -> DictionaryTables:
    if isinstance(dictionary, Dictionary):
        revisions = _union_layers(layers[1:]) if layers[1:] else None
        return compute_upserts(
            replace(_union_layers(layers), lists=dictionary.lists),
            new_entries,
            revisions,
        )
    arrivals = edits.groupBy(ENTRY_KEY).agg(F.min("edit_id").alias("arrival"))
    return compute_numbered_upserts(
        dictionary, checkpointed(arrivals.join(hint_sort_merge(new_entries), ENTRY_KEY))
    )


def _find_accepting_states(
    dictionary: DictionaryTables, entries: DataFrame
) -> DataFrame:
    """Return the key of the final state of each given stored ``(set_id, pattern)`` entry."""
    layout = dictionary.layout
    if layout.acceptor not in entries.columns:
        entries = dictionary.patterns.join(
            hint_join_by_size(entries), ENTRY_KEY, "left_semi"
        )
    return entries.select("set_id", col(layout.acceptor).alias(layout.state))


def _add_revision(spark: SparkSession, build: str, changes: DictionaryTables) -> None:
    """Write changed rows as a revision. Patterns are stored as active; ``edits`` may override."""
    if (len(_list_revisions(spark, build)) + 1) % MOST_LAYERS == 0:
        changes = _get_latest_rows([*_read_recent_revisions(spark, build), changes])
    _write_version(changes, next_version_path(spark, f"{build}/revisions"))


def _read_layers(
    spark: SparkSession, build: str, edited: BloomFilteredTable | None = None
) -> DictionaryTables:
    base, *revisions = _layers(spark, build)
    return _get_latest_rows([base.narrowed(edited) if edited else base, *revisions])


def _layers(spark: SparkSession, build: str) -> list[DictionaryTables]:
    return [_read_version(spark, build), *_read_recent_revisions(spark, build)]


def _read_recent_revisions(spark: SparkSession, build: str) -> list[DictionaryTables]:
    paths = _list_revisions(spark, build)
    n_merged = max(len(paths) // MOST_LAYERS * MOST_LAYERS - 1, 0)
    return [_read_version(spark, path) for path in paths[n_merged:]]


def _union_layers(layers: list[DictionaryTables]) -> DictionaryTables:
    """Union the rows of all layers, including rows superseded by a later layer."""

    def union_table(table: str) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (getattr(layer, table) for layer in layers)
        )

    return replace(
        layers[0], **{table: union_table(table) for table in vars(layers[0])}
    )


def _get_latest_rows(layers: list[DictionaryTables]) -> DictionaryTables:
    """Merge the layers, keeping the row from the latest layer for each key."""
    row_keys = layers[0].layout.row_keys

    def merge_table(table: str) -> DataFrame:
        *older_layers, merged = (getattr(layer, table) for layer in layers)
        newer_rows = merged
        for layer in reversed(older_layers):
            current_rows = (
                layer.join(newer_rows, row_keys[table], "left_anti")
                if table in row_keys
                else layer
            )
            merged = merged.unionByName(current_rows)
            newer_rows = newer_rows.unionByName(layer)
        return merged

    return replace(
        layers[0], **{table: merge_table(table) for table in vars(layers[0])}
    )


def _deactivate_entries(
    dictionary: DictionaryTables, entries: DataFrame
) -> DictionaryTables:
    def build_inactive_lookup(keys: DataFrame) -> DataFrame:
        return prepare_lookup_table(keys.withColumn("is_off", lit(True)))

    def clear_flag(df: DataFrame, lookup: DataFrame, flag: str) -> DataFrame:
        joined = df.join(lookup, lookup.drop("is_off").columns, "left")
        return joined.withColumn(flag, col(flag) & col("is_off").isNull()).drop(
            "is_off"
        )

    inactive_entries = build_inactive_lookup(entries)
    if isinstance(dictionary, Dictionary):
        inactive_states = inactive_entries.withColumnRenamed("pattern", "state")
        outputs = dictionary.outputs.join(
            inactive_entries, ENTRY_KEY, "left_anti"
        ).select(dictionary.outputs.columns)
        dictionary = replace(dictionary, outputs=outputs)
    else:
        inactive_states = build_inactive_lookup(
            _find_accepting_states(dictionary, entries)
        )
    return replace(
        dictionary,
        patterns=clear_flag(dictionary.patterns, inactive_entries, "active"),
        states=clear_flag(dictionary.states, inactive_states, "accepting"),
    )


def _write_version(dictionary: DictionaryTables, path: str) -> None:
    spark = dictionary.lists.sparkSession

    def write_table(table: str) -> None:
        getattr(dictionary, table).write.parquet(f"{path}/{table}")

    other_tables = (table for table in vars(dictionary) if table != LAST_TABLE)
    run_concurrently(spark, *(partial(write_table, table) for table in other_tables))
    write_table(LAST_TABLE)


def _read_version(spark: SparkSession, path: str) -> DictionaryTables:
    dictionary_cls = stored_kind(spark, path)
    tables = {
        table: spark.read.schema(schema).parquet(f"{path}/{table}")
        for table, schema in dictionary_cls.layout.schemas.items()
    }
    return dictionary_cls(**tables)
