"""Load JSON automata that are too large for one row, regardless of indentation or field order.

Validation follows :mod:`needlemill.automata.parsing`, except that numbers are 64-bit. Values from
:mod:`needlemill.sources.json_values` are traversed top-down, with one join per nesting level.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    desc,
    length,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from needlemill.automata.calls import STATE_KEY
from needlemill.functions.strings import fill_template
from needlemill.plans.joins import (
    hint_join_by_size,
    prepare_lookup_table,
    hint_sort_merge,
)
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_row_number
from needlemill.plans.partitioning import range_bucket_id, explode_range
from needlemill.plans.storage import checkpointed, new_work_folder
from needlemill.sinks.tables import store_table
from needlemill.sources.folders import file_id
from needlemill.sources.json_values import read_json_values

# Expected type per JSON path. Wildcards: * is an array element, # a state key and @ a symbol key.
JSON_PATH_TYPES = {
    "$": "object",
    "$.algorithm": "string",
    "$.pattern": "string",
    "$.patterns": "array",
    "$.patterns.*": "string",
    "$.dfa": "object",
    "$.dfa.states": "number",
    "$.dfa.alphabets": "array",
    "$.dfa.alphabets.*": "string",
    "$.dfa.transitions": "object",
    "$.dfa.transitions.#": "object",
    "$.dfa.transitions.#.@": "number",
    "$.dfa.transition_types": "object",
    "$.dfa.transition_types.#": "object",
    "$.dfa.transition_types.#.@": "string",
    "$.dfa.initial_state": "number",
    "$.dfa.accepting_states": "array",
    "$.dfa.accepting_states.*": "number",
    "$.fail_functions": "array",
    "$.fail_functions.*": "number",
    "$.pattern_map": "object",
    "$.pattern_map.#": "string",
}


@dataclass(frozen=True)
class AutomatonTables:
    """Tables keyed by ``automaton_id``. Only ``automata`` includes unreadable files.

    Attributes:
        automata: ``(file_name, problem, algorithm, highest_state, initial_state)``; ``problem``
            is the validation error, or null if the file is readable.
        alphabet: ``(symbol)``.
        states: see :mod:`needlemill.automata.tables` for this and the remaining tables.
    """

    automata: DataFrame
    alphabet: DataFrame
    states: DataFrame
    transitions: DataFrame
    fail_links: DataFrame
    patterns: DataFrame


def load_automata(spark: SparkSession, path: str) -> AutomatonTables:
    """Load automata from a single file or from every file under a folder.

    Raises:
        FileNotFoundError: if the path does not exist.
    """
    files, values = read_json_values(spark, path)
    files, values = (
        df.withColumn("automaton_id", file_id("json")) for df in (files, values)
    )
    levels = _extract_known_values(values)
    metadata = checkpointed(_with_file_metadata(files, levels))
    valid_metadata = hint_join_by_size(
        metadata.where(col("problem").isNull()).drop("file_name")
    )

    def select_path(json_path: str, **columns: str) -> DataFrame:
        rows = (
            levels[json_path.count(".")]
            .where(col("path") == json_path)
            .join(valid_metadata, "automaton_id")
        )
        return rows.select("automaton_id", *columns.values()).toDF(
            "automaton_id", *columns
        )

    accepting = (
        select_path("$.dfa.accepting_states.*", state="number").dropna().distinct()
    )
    accepting_flags = hint_sort_merge(accepting.withColumn("accepting", lit(True)))
    states = explode_range(
        select_path("$.dfa.states", last="number"), "last", "state"
    ).drop("last")
    edge_columns = {"state": "state", "symbol": "key"}
    targets = select_path(
        "$.dfa.transitions.#.@", **edge_columns, to_state="number"
    ).dropna()
    kinds = hint_sort_merge(
        select_path("$.dfa.transition_types.#.@", **edge_columns, kind="string")
    )

    def select_patterns(json_path: str) -> DataFrame:
        rows = select_path(
            json_path, state="state", pattern="string", source="pattern_source"
        )
        return rows.where((col("source") == json_path) & (col("pattern") != ""))

    labels = select_patterns("$.pattern_map.#").join(
        hint_sort_merge(accepting), STATE_KEY, "left_semi"
    )
    patterns = (
        select_patterns("$.patterns.*")
        .union(select_patterns("$.pattern"))
        .union(labels)
    )
    links = select_path("$.fail_functions.*", offset="offset", fail_state="number")
    return AutomatonTables(
        automata=metadata.drop("has_links", "pattern_source"),
        alphabet=select_path("$.dfa.alphabets.*", symbol="string").dropna().distinct(),
        states=states.join(accepting_flags, STATE_KEY, "left").fillna(False),
        transitions=targets.join(kinds, [*STATE_KEY, "symbol"], "left"),
        fail_links=_build_fail_links(links, states, valid_metadata),
        patterns=patterns.select("automaton_id", "pattern").distinct(),
    )


def load_automaton(spark: SparkSession, path: str) -> AutomatonTables:
    """Load an automaton from a single file.

    Raises:
        ValueError: if the file is unreadable or the path matches multiple files.
    """
    tables = load_automata(spark, path)
    errors = [row["problem"] for row in tables.automata.take(2)]
    if error := errors[0] if len(errors) == 1 else "it is not one file":
        raise ValueError(f"{path} is not a readable automaton: {error}")
    return tables


def _extract_known_values(values: DataFrame) -> list[DataFrame]:
    """Store one table per depth with the values whose ``path`` is in the schema.

    Duplicate keys keep their last occurrence. Each row gets its parsed ``number`` or ``string``,
    and the ``state`` taken from its own key or inherited from an ancestor.
    """
    folder = new_work_folder(values.sparkSession, "members")
    path = col("path")
    text = col("text")
    is_integer = (col("kind") == "number") & text.rlike(r"\A-?[0-9]+\z")
    typed_columns = {
        "number": when(is_integer, text.try_cast("long")),
        "string": when(col("kind") == "string", text),
        "state": when(path.endswith("#"), col("key").try_cast("long")).otherwise(
            col("state")
        ),
    }
    wildcards = (when(path == p[:-2], p) for p in JSON_PATH_TYPES if p[-1] in "*#@")
    child_path = coalesce(*wildcards, concat_ws(".", path, "key"))
    member_name = coalesce("key", col("offset").cast("string"))
    parent_key = ["automaton_id", "parent"]
    member_key = ["automaton_id", "parent", "name"]
    dedup_window = Window.partitionBy(member_key).orderBy(desc("offset"))

    levels = []
    max_depth = max(p.count(".") for p in JSON_PATH_TYPES)
    depth_counts = dict(
        values.where(col("depth") <= max_depth).groupBy("depth").count().collect()
    )
    for depth in range(max_depth + 1):
        rows = values.where(col("depth") == depth)
        if depth == max_depth:
            # Each parent holds only one state's symbols, so the join and window share a shuffle.
            rows = _repartition_by_count(rows, depth_counts.get(depth, 0), parent_key)
        if levels:
            parents = levels[-1].where(col("kind").isin("object", "array"))
            parents = parents.select(
                "automaton_id", col("offset").alias("parent"), path, "state"
            )
            rows = rows.join(prepare_lookup_table(parents), parent_key)
            rows = rows.withColumns({"path": child_path, "name": member_name})
            rows = rows.where(
                path.isin([p for p in JSON_PATH_TYPES if p.count(".") == depth])
            )
            if depth < max_depth:
                rows = _repartition_by_count(
                    rows, depth_counts.get(depth, 0), member_key
                )
            rows = rows.withColumn("place", row_number().over(dedup_window)).where(
                "place = 1"
            )
        else:
            rows = rows.withColumns({"path": lit("$"), "state": lit(None)})
        rows = rows.withColumns(typed_columns).select(
            "automaton_id", "offset", path, "key", "kind", *typed_columns
        )
        levels.append(store_table(rows, folder, str(depth)))
    return levels


def _repartition_by_count(
    values: DataFrame, n_values: int, keys: list[str]
) -> DataFrame:
    """Repartition by ``keys`` before sorting, sizing partitions by row count.

    The values compress so well that a default-sized scan or shuffle partition holds millions.
    """
    spark = values.sparkSession
    n_partitions = math.ceil(n_values / get_limits(spark).group_rows)
    return values.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _with_file_metadata(files: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add each file's ``problem``, scalar fields, ``has_links`` flag and ``pattern_source``."""
    path = col("path")
    kind = col("kind")
    key = col("key")
    expected_type = map_from_arrays(
        lit(list(JSON_PATH_TYPES)), lit(list(JSON_PATH_TYPES.values()))
    )[path]
    violates_schema = (
        ~kind.isin("null", expected_type)
        | ((kind == "number") & col("number").isNull())
        | (path.endswith("#") & ~col("state").cast("string").eqNullSafe(key))
        | (path.endswith("@") & (length(key) != 1))
    )

    def has_field(json_path: str) -> Column:
        return bool_or((path == json_path) & (kind != "null"))

    def get_field(json_path: str, column: str) -> Column:
        return F.max(when(path == json_path, col(column)))

    source = when(has_field("$.patterns"), "$.patterns.*").when(
        has_field("$.pattern"), "$.pattern"
    )
    fields = levels[1].union(levels[2].where(path.startswith("$.dfa")))
    metadata = fields.groupBy("automaton_id").agg(
        get_field("$.algorithm", "string").alias("algorithm"),
        get_field("$.dfa.states", "number").alias("highest_state"),
        get_field("$.dfa.initial_state", "number").alias("initial_state"),
        has_field("$.dfa.transitions").alias("has_transitions"),
        has_field("$.fail_functions").alias("has_links"),
        source.otherwise("$.pattern_map.#").alias("pattern_source"),
    )
    violations = (
        reduce(DataFrame.union, levels).where(violates_schema).groupBy("automaton_id")
    )
    error = coalesce(
        fill_template("malformed JSON from byte {}", col("bad_offset")),
        fill_template("the value at byte {} does not fit the layout", col("misfit")),
        when(~col("has_transitions").eqNullSafe(True), "it has no dfa.transitions"),
    )
    return (
        files.join(
            violations.agg(F.min("offset").alias("misfit")), "automaton_id", "left"
        )
        .join(metadata, "automaton_id", "left")
        .select(
            "automaton_id", "file_name", error.alias("problem"), *metadata.columns[1:]
        )
        .drop("has_transitions")
    )


def _build_fail_links(
    links: DataFrame, states: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Assign stored failure links to states from 1, defaulting to 0 if the array is absent."""
    bucket = range_bucket_id(
        col("offset"), get_limits(states.sparkSession).bucket_chars
    )
    numbered = with_row_number(
        links, ["automaton_id"], ["offset"], "state", bucket=bucket
    )
    stored = numbered.join(metadata, "automaton_id").where("state <= highest_state")
    unlinked = states.join(metadata, "automaton_id").where(
        "state > 0 and not has_links"
    )
    return stored.select(*STATE_KEY, "fail_state").union(
        unlinked.select(*STATE_KEY, lit(0))
    )
