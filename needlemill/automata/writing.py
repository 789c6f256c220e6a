"""Write automata of any size as the JSON documents that :mod:`needlemill.automata.parsing` reads.

A document is assembled from one line per pattern, link, label and state, so no task holds all of
it. :func:`read_documents` reads these lines back, in parallel even within one file.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    explode_outer,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
)

from needlemill.functions.strings import fill_template, to_json_text
from needlemill.operators.patterns import SINGLE_PATTERN
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.ordered import with_row_number
from needlemill.plans.storage import checkpointed
from needlemill.sinks.files import store_files, write_file

_EDGES_TYPE = "array<struct<symbol: string, to_state: bigint, kind: string>>"
_FRAGMENT_ORDER = ["section", "place"]


class DocumentTables(NamedTuple):
    """The fields of multiple JSON documents, as tables keyed by ``automaton_id``.

    Attributes:
        heads: one header row per document with ``algorithm``, its single ``pattern`` or null,
            ``highest_state``, ``initial_state``, ``alphabet``, and the flags ``has_patterns``,
            ``has_links`` and ``has_labels``.
        patterns: ``(place, pattern)``.
        links: ``(state, fail_state)``, for consecutive states starting at 1.
        labels: ``(state, label)``.
        accepting: ``(state)``.
        rows: ``(state, edges)``, with the state's ``(symbol, to_state, kind)`` in symbol order.
    """

    heads: DataFrame
    patterns: DataFrame
    links: DataFrame
    labels: DataFrame
    accepting: DataFrame
    rows: DataFrame


def as_documents(automata: DataFrame, edges: DataFrame) -> DocumentTables:
    """Split checkpointed, parsed automata into tables, replacing their edges with ``edges``."""
    patterns = col("listed_patterns")
    is_single = col("algorithm").eqNullSafe(SINGLE_PATTERN) & (
        array_size(patterns) == 1
    )
    headers = automata.withColumn(
        "pattern", when(is_single, get(patterns, 0))
    ).withColumns(
        {
            "has_patterns": patterns.isNotNull() & col("pattern").isNull(),
            "has_links": col("fail_functions").isNotNull(),
            "has_labels": col("pattern_map").isNotNull(),
        }
    )

    def flatten(generator: Column, *aliases: str) -> DataFrame:
        return headers.select("automaton_id", generator.alias(*aliases))

    links = flatten(posexplode("fail_functions"), "state", "fail_state")
    sorted_edges = sort_array(collect_list(struct("symbol", "to_state", "kind")))
    return DocumentTables(
        headers,
        patterns=flatten(
            posexplode(when(col("has_patterns"), patterns)), "place", "pattern"
        ),
        links=links.withColumn("state", col("state") + 1),
        labels=flatten(explode("pattern_map"), "state", "label"),
        accepting=flatten(explode("accepting"), "state"),
        rows=edges.groupBy("automaton_id", "state").agg(sorted_edges.alias("edges")),
    )


def store_documents(documents: DocumentTables, folder: str) -> str:
    """Overwrite ``<folder>/automata`` with ``<automaton_id>.json`` files and return their path."""
    fragments = _build_json_fragments(documents).withColumn(
        "file_name", fill_template("{}.json", col("automaton_id"))
    )
    return store_files(fragments, folder, "automata", order=_FRAGMENT_ORDER)


def write_document(document: DocumentTables, path: str, indented: bool = True) -> None:
    """Write one automaton to the file ``path``, on a single line if ``indented`` is false."""
    fragments = _build_json_fragments(document)
    if not indented:
        fragments = fragments.withColumn(
            "content", regexp_replace("content", "\n *", "")
        )
    write_file(fragments, _FRAGMENT_ORDER, path)


def read_documents(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the output of :func:`store_documents`. Only the fields that are used are parsed.

    Returns:
        A dict with the ``links``, ``labels`` and ``rows`` tables of :class:`DocumentTables`, and
        a ``pattern`` table for the single-pattern documents.
    """
    line = col("value")
    metadata = col("_metadata")
    lines = spark.read.text(folder, lineSep="\n").select(
        substring_index(metadata["file_name"], ".", 1)
        .cast("long")
        .alias("automaton_id"),
        metadata["file_block_start"].alias("block"),
        rtrim(line, lit(",")).alias("value"),
    )

    def parse_members(line_regex: str, value_col: str, value_type: str) -> DataFrame:
        member = from_json(
            fill_template("{{}}", line),
            f"map<string, {value_type}>",
            {"mode": "FAILFAST"},
        )
        matched = lines.where(line.rlike(line_regex))
        matched = matched.select(
            "automaton_id", explode_outer(member).alias("state", value_col)
        )
        return matched.withColumn("state", col("state").try_cast("long"))

    # Lines within a file block are read sequentially, so their IDs increase in line order.
    links = lines.where(line.rlike(r"\A {4}(-?\d|null)")).withColumns(
        {"at": monotonically_increasing_id(), "fail_state": line.try_cast("long")}
    )
    links = with_row_number(
        links, ["automaton_id"], ["block", "at"], "state", bucket=links.block
    )
    targets = parse_members(r'(?s)\A {6}".*\d}\z', "targets", "map<string, bigint>")
    kinds = parse_members(r'(?s)\A {6}".*"}\z', "kinds", "map<string, string>")
    edges = map_zip_with("targets", coalesce("kinds", create_map()), _edge_struct)
    return {
        "pattern": parse_members(r'\A  "pattern":', "pattern", "string").drop("state"),
        "links": links.select("automaton_id", "state", "fail_state"),
        "labels": parse_members(r'\A {4}"-?\d+":', "label", "string"),
        "rows": targets.join(
            kinds.hint("merge"), ["automaton_id", "state"], "left"
        ).select(
            "automaton_id", "state", map_values(edges).cast(_EDGES_TYPE).alias("edges")
        ),
    }


def _build_json_fragments(documents: DocumentTables) -> DataFrame:
    elements = checkpointed(_serialize_elements(documents))
    section_starts = elements.groupBy("automaton_id", "section").agg(
        F.min("place").alias("first")
    )
    comma = when(col("place") > col("first"), ",")
    lines = elements.join(
        prepare_lookup_table(section_starts), ["automaton_id", "section"]
    ).select(
        "automaton_id", "place", "section", concat_ws("", comma, lit("\n"), "line")
    )
    delimiters = posexplode(array(*_section_delimiters())).alias("section", "content")
    delimiters = documents.heads.select(
        "automaton_id", lit(None).alias("place"), delimiters
    )
    return delimiters.union(lines)


def _edge_struct(symbol: Column, to_state: Column, kind: Column) -> Column:
    return struct(symbol, to_state, kind)


def _section_delimiters() -> list[Column]:
    """Return the text before each section of :func:`_serialize_elements`, and after the last."""

    def optional_text(flag_col: str, text: str) -> Column:
        return when(col(flag_col), text)

    def optional_field(name: str) -> Column:
        return when(
            col(name).isNotNull(),
            fill_template(f'\n  "{name}": {{}},', to_json_text(col(name))),
        )

    dfa_header = fill_template(
        '\n  "dfa": {\n    "states": {},\n    "initial_state": {},\n    "alphabets": {},',
        *(
            to_json_text(col(name))
            for name in ("highest_state", "initial_state", "alphabet")
        ),
    )
    document_header = lit("{"), optional_field("algorithm"), optional_field("pattern")
    delimiters = [
        [*document_header, optional_text("has_patterns", '\n  "patterns": [')],
        [
            optional_text("has_patterns", "\n  ],"),
            optional_text("has_links", '\n  "fail_functions": ['),
        ],
        [
            optional_text("has_links", "\n  ],"),
            optional_text("has_labels", '\n  "pattern_map": {'),
        ],
        [
            optional_text("has_labels", "\n  },"),
            dfa_header,
            lit('\n    "accepting_states": ['),
        ],
        [lit('\n    ],\n    "transitions": {')],
        [lit('\n    },\n    "transition_types": {')],
        [lit("\n    }\n  }\n}\n")],
    ]
    return [concat_ws("", *parts) for parts in delimiters]


def _serialize_elements(documents: DocumentTables) -> DataFrame:
    """Return ``(automaton_id, place, section, line)`` for the elements of all lists and maps."""
    state, edges = col("state"), col("edges")
    typed_edges = F.filter(edges, lambda edge: edge["kind"].isNotNull())
    transition_lines = [
        fill_template(
            '      "{}": {}',
            state,
            to_json(map_from_arrays(edge_array["symbol"], edge_array[field])),
        )
        for edge_array, field in ((edges, "to_state"), (typed_edges, "kind"))
    ]
    sections = [
        (
            documents.patterns,
            col("place"),
            {0: fill_template("    {}", to_json_text(col("pattern")))},
        ),
        (
            documents.links,
            state,
            {1: fill_template("    {}", to_json_text(col("fail_state")))},
        ),
        (
            documents.labels,
            state,
            {2: fill_template('    "{}": {}', state, to_json_text(col("label")))},
        ),
        (documents.accepting, state, {3: fill_template("      {}", state)}),
        (documents.rows, state, dict(enumerate(transition_lines, 4))),
    ]
    tables = (
        df.select(
            "automaton_id",
            position.cast("long").alias("place"),
            explode(map_from_arrays(lit(list(lines)), array(*lines.values()))),
        )
        for df, position, lines in sections
    )
    return reduce(DataFrame.union, tables).toDF(
        "automaton_id", "place", "section", "line"
    )
