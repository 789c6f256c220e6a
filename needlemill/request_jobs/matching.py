"""Join requests to their pattern lists and texts.

Lists and texts are shared across requests with heavy skew, so requests only reference them by
``list_key`` and ``text_key``, and each distinct (list, text) pair is searched once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, nullif

from needlemill.operators.pieces import as_segments, find_in_segments
from needlemill.operators.search import PatternSearch
from needlemill.plans.joins import prepare_lookup_table, salted_join
from needlemill.sources.text_files import MISSING, OK, filter_decodable


def source_key(source_type: str, source_id: Column | str) -> Column:
    """Build a key such as ``file:17`` that is unique across source types."""
    return concat_ws(":", lit(source_type), source_id)


def literal_segments(requests: DataFrame) -> DataFrame:
    """Convert the requests' inline texts to segments keyed by ``text_key``."""
    with_text = requests.where(col("text").isNotNull())
    return as_segments(
        with_text.select(source_key("literal", "request_id").alias("text_key"), "text")
    )


def file_segments(files: DataFrame) -> DataFrame:
    """Convert successfully decoded files to segments keyed by ``text_key``."""
    keyed_files = files.withColumn("text_key", source_key("file", "file_id"))
    return as_segments(filter_decodable(keyed_files, "text_key"))


def with_file_error(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``file_problem`` of each ``file_id``: missing_text, undecodable_text or null."""
    statuses = prepare_lookup_table(
        files.select("file_id", col("status").alias("file_problem"))
    )
    error_status = nullif(coalesce("file_problem", lit(MISSING)), lit(OK))
    joined = requests.join(statuses, "file_id", "left")
    return joined.withColumn("file_problem", concat(error_status, lit("_text")))


def match_requests(
    requests: DataFrame, search: PatternSearch, segments: DataFrame
) -> DataFrame:
    """Join each request to its matches' ``position`` and ``pattern``.

    Args:
        requests: ``request_id``, ``list_key``, ``text_key`` and any small pass-through columns.
        search: a pattern search keyed by ``list_key``.
        segments: text segments keyed by ``text_key``.
    """
    join_keys = ["list_key", "text_key"]
    search_inputs = salted_join(
        requests.select(*join_keys).distinct(), segments, ["text_key"], "list_key"
    )
    matches = find_in_segments(search_inputs, search).select(
        *join_keys, "position", "pattern"
    )
    return salted_join(requests, matches, join_keys, "request_id").drop(*join_keys)
