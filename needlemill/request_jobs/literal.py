"""Process requests that provide both their patterns and their text inline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, size, when

from needlemill.functions import scanning
from needlemill.functions.strings import symbols_outside_alphabet
from needlemill.operators.patterns import (
    SINGLE_PATTERN,
    check_options,
    describe_inline,
    warn_of_ignored_patterns,
)
from needlemill.plans.partitioning import repartition_if_small


def process_literal_requests(requests: DataFrame) -> DataFrame:
    """Search each ``text`` for its ``inline_patterns``, using its algorithm and a strict alphabet.

    Each request row is self-contained, so no join or grouping is needed.

    Returns:
        ``(request_id, status, matches)``. The matches are in report order, and null unless the
        status is ok; the other statuses are no_patterns, empty_pattern, foreign_pattern_symbol
        and foreign_text_symbol.
    """
    patterns = col("inline_patterns")
    text = col("text")
    literal_requests = requests.where(patterns.isNotNull() & text.isNotNull())
    with_ignored_patterns = literal_requests.where(
        (col("algorithm") == SINGLE_PATTERN) & (size(patterns) > 1)
    )
    warn_of_ignored_patterns(with_ignored_patterns.count())

    status = coalesce(
        replace("problem", lit("foreign_symbol"), lit("foreign_pattern_symbol")),
        when(
            symbols_outside_alphabet(text, col("allowed")) != "", "foreign_text_symbol"
        ),
        lit("ok"),
    )
    is_ok = col("status") == "ok"
    active_patterns = when(col("is_single"), F.slice(patterns, 1, 1)).otherwise(
        patterns
    )
    matches = scanning.matches_in_row(
        text, when(is_ok, active_patterns), col("request_id")
    )
    return (
        check_options(
            repartition_if_small(literal_requests).withColumns(
                describe_inline(patterns)
            )
        )
        .withColumn("status", status)
        .select("request_id", "status", when(is_ok, matches).alias("matches"))
    )
