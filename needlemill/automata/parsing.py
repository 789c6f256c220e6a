"""Parse saved automata from JSON with strict validation, entirely in the JVM.

A body is readable if it is a single JSON object with a ``dfa.transitions`` object, and every known
field is absent, null or of the expected type. State keys must be decimal numbers, and symbol keys
must be a single code point. Null fields are treated as absent; duplicate keys keep the last value.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    create_map,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    struct,
    transform,
    when,
)

from needlemill.functions.strings import fill_template, to_json_text
from needlemill.functions.values import evaluate_once
from needlemill.plans.partitioning import repartition_if_small

# String fields are declared as variants, because Spark would otherwise coerce any JSON value to a
# string instead of rejecting it.
DOCUMENT_SCHEMA = """struct<
    algorithm: variant,
    pattern: variant,
    patterns: array<variant>,
    dfa: struct<
        states: int,
        alphabets: array<variant>,
        transitions: map<string, map<string, int>>,
        transition_types: map<string, map<string, variant>>,
        initial_state: int,
        accepting_states: array<int>
    >,
    fail_functions: array<int>,
    pattern_map: map<string, variant>
>"""

_SCHEMA_DEPTH = 4
_STRING_MARKER = "s"
_STRING_TAIL_REGEX = r'((?:[^"\\]++|\\.)*+")'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_automata(bodies: DataFrame) -> DataFrame:
    """Replace the ``body`` column with the parsed fields, which are null unless ``readable``.

    The fields are ``algorithm``, ``fail_functions`` and ``pattern_map`` as stored,
    ``listed_patterns`` (from ``patterns``, falling back to ``pattern``), ``highest_state``,
    ``initial_state``, the distinct entries of ``alphabet`` and ``accepting``, the accepting
    states' ``labels`` from the pattern map, and ``edges``: an array of
    ``(state, symbol, to_state, kind)``. States are not range-checked. Transition types without a
    matching transition are dropped.
    """
    passthrough = [name for name in bodies.columns if name != "body"]
    # The explode prevents downstream filters and projections from parsing a body more than once.
    documents = repartition_if_small(bodies).select(
        *passthrough, explode(_parse_body()).alias("document")
    )
    return documents.select(*passthrough, *_extract_document_fields())


def parse_readable_automata(bodies: DataFrame) -> DataFrame:
    """Parse with :func:`parse_automata` and filter out unreadable automata."""
    return parse_automata(bodies).where("readable")


def state_exists(state: Column) -> Column:
    """Check that a state is between 0 and the row's ``highest_state``; false if either is null."""
    return coalesce(state.between(0, col("highest_state")), lit(False))


def n_states() -> Column:
    """Return the number of states in the row's automaton."""
    return greatest(col("highest_state").cast("long") + 1, lit(0))


# Cache both expressions: they are constant, and building them takes hundreds of JVM calls.
@cache
def _extract_document_fields() -> tuple[Column, ...]:
    document = col("document")
    dfa = document["dfa"]
    pattern = _cast_to_string(document["pattern"])
    accepting = _distinct_non_null(dfa["accepting_states"])
    pattern_map = _deduplicate_map_keys(document["pattern_map"])
    fields = {
        "algorithm": _cast_to_string(document["algorithm"]),
        "listed_patterns": coalesce(
            document["patterns"].cast("array<string>"),
            when(pattern.isNotNull(), array(pattern)),
        ),
        "highest_state": dfa["states"],
        "initial_state": dfa["initial_state"],
        "alphabet": _distinct_non_null(dfa["alphabets"].cast("array<string>")),
        "accepting": accepting,
        "edges": _extract_edges(dfa["transitions"], dfa["transition_types"]),
        "fail_functions": document["fail_functions"],
        "pattern_map": pattern_map.cast("map<string,string>"),
        "labels": _extract_labels(accepting, pattern_map),
    }
    is_readable = document.isNotNull()
    columns = (when(is_readable, field).alias(name) for name, field in fields.items())
    return is_readable.alias("readable"), *columns


@cache
def _parse_body() -> Column:
    """Return a single-element array holding the document, or a null if the body is unreadable.

    A duplicate key may override an earlier value of the wrong type, so a body that fails to parse
    is retried with its keys deduplicated.
    """
    body = col("body")
    return array(
        coalesce(
            _parse_with_schema(body),
            evaluate_once(_deduplicate_json_keys(body), _parse_with_schema),
        )
    )


def _parse_with_schema(body: Column) -> Column:
    # Spark ignores anything after the first JSON value. To check that the body is exactly one
    # value, wrap it between two sentinels. The sentinel is its own hash, which it cannot contain.
    sentinel = sha2(body, 224)
    wrapped = fill_template(
        '{"documents":[{"pattern":"{}"},{},{"pattern":"{}"}]}', sentinel, body, sentinel
    )
    schema = f"documents array<{DOCUMENT_SCHEMA}>, malformed string"

    def unwrap(parsed: Column) -> Column:
        header, document, footer = (get(parsed["documents"], i) for i in range(3))
        has_sentinels = (_cast_to_string(header["pattern"]) == sentinel) & (
            _cast_to_string(footer["pattern"]) == sentinel
        )
        return when(
            parsed["malformed"].isNull() & has_sentinels & _matches_schema(document),
            document,
        )

    return evaluate_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def _deduplicate_json_keys(body: Column) -> Column:
    """Rewrite a JSON object keeping the last value per key, or return null if it is invalid.

    The string "1" and the number 1 are indistinguishable when parsed as text, so all strings are
    temporarily prefixed with a marker.
    """
    sentinel = sha2(body, 224)
    marked = regexp_replace(body, f'"{_STRING_TAIL_REGEX}', f'"{_STRING_MARKER}$1')
    values = from_json(
        fill_template('[{},"{}"]', marked, sentinel),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    root_value = evaluate_once(
        values, lambda parsed: when(get(parsed, 1) == sentinel, get(parsed, 0))
    )
    rewritten = evaluate_once(
        root_value, lambda value: _reserialize_json(value, _SCHEMA_DEPTH)
    )
    return regexp_replace(rewritten, f'"{_STRING_MARKER}?{_STRING_TAIL_REGEX}', '"$1')


def _reserialize_json(value: Column, depth: int) -> Column:
    """Serialize text with marker-prefixed strings back to JSON, recursing ``depth`` levels."""
    scalar = when(value.isNull(), "null").when(
        value.startswith(_STRING_MARKER), to_json_text(value)
    )
    if depth == 0:
        return scalar.otherwise(value)

    def serialize_member(entry: Column) -> Column:
        return fill_template(
            "{}:{}",
            to_json_text(entry["key"]),
            _reserialize_json(entry["value"], depth - 1),
        )

    deduplicated = evaluate_once(
        from_json(value, "map<string, string>", _STRICT_JSON_OPTIONS),
        _deduplicate_map_keys,
    )
    members = array_join(transform(map_entries(deduplicated), serialize_member), ",")
    return scalar.when(value.startswith("{"), fill_template("{{}}", members)).otherwise(
        value
    )


def _matches_schema(document: Column) -> Column:
    dfa = document["dfa"]
    return (
        dfa["transitions"].isNotNull()
        & _all_or_null(
            array(document["algorithm"], document["pattern"]), _is_string_or_null
        )
        & _all_or_null(document["patterns"], _is_string_or_null)
        & _all_or_null(dfa["alphabets"], _is_string_or_null)
        & _is_valid_state_map(document["pattern_map"], _is_string_or_null)
        & _is_valid_state_map(dfa["transitions"], _has_symbol_keys)
        & _is_valid_state_map(
            dfa["transition_types"],
            lambda row: _has_symbol_keys(row)
            & _all_or_null(map_values(row), _is_string_or_null),
        )
    )


def _all_or_null(values: Column, predicate) -> Column:
    return coalesce(forall(values, predicate), values.isNull())


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _is_valid_state_map(mapping: Column, predicate) -> Column:
    has_state_keys = _all_or_null(
        map_keys(mapping), lambda key: key.try_cast("int").cast("string") == key
    )
    return has_state_keys & _all_or_null(map_values(mapping), predicate)


def _has_symbol_keys(mapping: Column) -> Column:
    return _all_or_null(map_keys(mapping), lambda key: length(key) == 1)


def _cast_to_string(value: Column) -> Column:
    return value.cast("string")


def _distinct_non_null(values: Column) -> Column:
    return coalesce(array_distinct(array_compact(values)), array())


def _deduplicate_map_keys(mapping: Column) -> Column:
    keys = map_keys(mapping)
    last_entries = F.filter(
        map_entries(mapping),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(mapping)


def _extract_labels(states: Column, pattern_map: Column) -> Column:
    """Return the label of each state, in the order of ``states``.

    ``map_zip_with`` runs in linear time and preserves the first map's order, whereas a lookup per
    state would scan the map each time.
    """
    state_map = map_from_arrays(states.cast("array<string>"), states)
    zipped = map_zip_with(state_map, pattern_map, lambda key, state, label: label)
    return F.slice(map_values(zipped), 1, size(states)).cast("array<string>")


def _zip_values(targets: Column, kinds: Column, combine) -> Column:
    """Combine the entries of two maps by key, for keys with a non-null value in ``targets``."""
    zipped = map_zip_with(
        _deduplicate_map_keys(targets),
        coalesce(_deduplicate_map_keys(kinds), create_map()),
        lambda key, target, kind: when(target.isNotNull(), combine(key, target, kind)),
    )
    return array_compact(map_values(zipped))


def _extract_edges(transitions: Column, transition_types: Column) -> Column:
    def build_state_edges(state: Column, targets: Column, kinds: Column) -> Column:
        return _zip_values(
            targets,
            kinds,
            lambda symbol, target, kind: struct(
                state.cast("int").alias("state"),
                symbol.alias("symbol"),
                target.alias("to_state"),
                _cast_to_string(kind).alias("kind"),
            ),
        )

    return flatten(_zip_values(transitions, transition_types, build_state_edges))
