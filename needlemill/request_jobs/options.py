"""Validate search request options before processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from needlemill.operators.patterns import ALGORITHMS, MULTI_PATTERN
from needlemill.sinks.reports import REPORT_FORMATS

PATTERN_SOURCES = {
    "inline": "inline_patterns",
    "file": "list_id",
    "automaton": "automaton_id",
}
TEXT_SOURCES = {"literal": "text", "file": "file_id"}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``error``, ``pattern_source`` and ``text_source``, and fill in the default options.

    An option is set if it is not null. Exactly one pattern source is required, and the text source
    defaults to ``pipe``. For invalid requests, the sources and options are set to null.
    """
    error = (
        when(_count_non_null_sources(PATTERN_SOURCES) != 1, "pattern_source")
        .when(array_size("inline_patterns") == 0, "no_patterns")
        .when(_count_non_null_sources(TEXT_SOURCES) > 1, "text_source")
        .when(~col("algorithm").isin(*ALGORITHMS), "algorithm")
        .when(~col("output_format").isin(*REPORT_FORMATS), "output_format")
    )
    resolved_options = {
        "pattern_source": _first_non_null_source(PATTERN_SOURCES),
        "text_source": coalesce(_first_non_null_source(TEXT_SOURCES), lit("pipe")),
        "algorithm": coalesce("algorithm", lit(MULTI_PATTERN)),
        "output_format": coalesce("output_format", lit("text")),
    }
    return requests.withColumn("error", error).withColumns(
        {
            name: when(col("error").isNull(), value)
            for name, value in resolved_options.items()
        }
    )


def _count_non_null_sources(sources: dict[str, str]) -> Column:
    return sum(col(column).isNotNull().cast("int") for column in sources.values())


def _first_non_null_source(sources: dict[str, str]) -> Column:
    source_names = (
        when(col(column).isNotNull(), name) for name, column in sources.items()
    )
    return coalesce(*source_names)
