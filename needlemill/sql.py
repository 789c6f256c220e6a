"""SQL interface for pattern search: table functions for ``LATERAL`` joins, and views of matches.

::

    SELECT t.doc_id, m.position, m.pattern FROM texts t, LATERAL find_all_matches(t.text) m
    SELECT id, position, pattern FROM find_all_matches_in(TABLE(SELECT doc_id, text FROM texts))

A table function's output has its own alias, so it cannot collide with input columns. Spark does not
allow an Arrow UDTF after ``LATERAL``, and calls a plain Python UDTF once per row. The first form is
therefore a SQL table function wrapping an Arrow UDF that returns an array. The optimizer inlines
it, leaving no join or shuffle in the plan. The second form is an Arrow UDTF.

To keep unmatched rows, use ``LATERAL find_all_matches_outer(text)``. Spark 4.1 drops them when it
inlines a ``LEFT JOIN LATERAL`` that has no join condition.

All functions and views are temporary, and replace any of the same name in the session.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from needlemill.functions import scanning
from needlemill.operators.row_search import RowSearch
from needlemill.operators.search import PatternSearch
from needlemill.plans.storage import exists
from needlemill.sources.literals import patterns_from_values
from needlemill.sources.tables import SCHEMAS, read_table

TABLE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}{form}({parameters})
RETURNS TABLE (position INT, pattern STRING)
RETURN SELECT inline{form}({name}_array({arguments}))
"""
# Scanner arguments: text, zero leading overlap, a hash of the pattern list, the non-empty patterns,
# and no precompiled automaton.
INLINE_SCAN = """
text, 0, sha2(to_json(patterns), 256), array_except(patterns, array('', NULL)),
CAST(NULL AS ARRAY<BINARY>)
"""


def register_list(
    spark: SparkSession,
    patterns: DataFrame | Sequence[str],
    name: str = "find_all_matches",
    id_type: str = "bigint",
) -> None:
    """Register the table function ``name(text)`` for a pattern list, which is loaded eagerly.

    ``name_array(text)`` returns the matches as an array, for use in ``WHERE`` or a streaming
    aggregation. ``name_in(TABLE(...))`` takes two columns, an ID of ``id_type`` and a text, and
    returns ``(id, position, pattern)``. ``name_outer(text)`` emits a null row for unmatched texts.

    Raises:
        ValueError: if the name is not a valid identifier, or literal patterns are missing or empty.
    """
    if not isinstance(patterns, DataFrame):
        patterns = patterns_from_values(spark, patterns)
    name = _validate_identifier(name)
    search = RowSearch(patterns)
    _create_function(spark, name, search.matches, "text STRING", "text")
    spark.udtf.register(f"{name}_in", search.table_function(id_type))


def register_inline_search(spark: SparkSession, name: str = "find_patterns") -> None:
    """Register the table function ``name(text, patterns)``, which takes an array of patterns.

    The array may be a literal or vary by row; null and empty elements are ignored. It is serialized
    to Python with every row, so use :func:`register_list` for large pattern lists.
    """
    scanner = scanning.make_scanner(scanning.MATCHES, scanning.WHOLE_TEXT, None)
    parameters = "text STRING, patterns ARRAY<STRING>"
    _create_function(
        spark, _validate_identifier(name), scanner, parameters, INLINE_SCAN
    )


def create_match_view(
    name: str, df: DataFrame, column: str, patterns: DataFrame | PatternSearch
) -> None:
    """Register the result of :func:`match_table` as a session-scoped temporary view."""
    match_table(df, column, patterns).createOrReplaceTempView(name)


def match_table(
    df: DataFrame, column: str, patterns: DataFrame | PatternSearch
) -> DataFrame:
    """Return the matches in one column: ``position``, ``pattern`` and the ``searched`` row.

    ``searched`` is a struct of the other input columns. Unlike the SQL functions, this splits long
    texts into blocks and may use join-based matching, so it scales to the largest lists and texts.
    Passing the result to ``spark.sql`` needs no view name, so concurrent queries cannot collide.

    Args:
        patterns: a single pattern list, or any prepared search, such as one loaded from a saved
            dictionary or one that selects a pattern list per row.

    Raises:
        ValueError: if the text column or the pattern list key column is missing.
    """
    search = (
        patterns if isinstance(patterns, PatternSearch) else PatternSearch(patterns)
    )
    keys = [search.by] if search.by else []
    if missing := [name for name in (column, *keys) if name not in df.columns]:
        raise ValueError(f"The searched table has no column {missing[0]}")
    other_cols = struct(*(df[i] for i, name in enumerate(df.columns) if name != column))
    text = df[df.columns.index(column)].cast("string")
    texts = df.select(other_cols.alias("searched"), *keys, text.alias("text"))
    return search.matches(texts).drop(*keys)


def register_warehouse(spark: SparkSession, data_dir: str) -> None:
    """Register a view per existing warehouse table, and ``find_all_matches`` for its ``motifs``."""
    existing_tables = [
        table for table in SCHEMAS if exists(spark, f"{data_dir}/{table}.parquet")
    ]
    for table in existing_tables:
        read_table(spark, data_dir, table).createOrReplaceTempView(table)
    if "motifs" in existing_tables:
        register_list(spark, spark.table("motifs"))
    register_inline_search(spark)


def _create_function(
    spark: SparkSession, name: str, udf: Callable, parameters: str, arguments: str
) -> None:
    spark.udf.register(f"{name}_array", udf)
    template_args = {"name": name, "parameters": parameters, "arguments": arguments}
    for suffix in ("", "_outer"):
        spark.sql(TABLE_FUNCTION.format(form=suffix, **template_args))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} cannot name a function; use letters, digits and underscores"
        )
    return name
