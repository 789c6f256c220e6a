"""Add match numbers and line and column numbers to matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from needlemill.functions.strings import match_end
from needlemill.operators.search import find_literal
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates, with_row_number
from needlemill.plans.partitioning import range_bucket_id


def number_matches(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``match_no``, a 1-based row number per text in report order: by end, then start."""
    bucket = range_bucket_id(match_end(), get_limits(matches.sparkSession).bucket_chars)
    return with_row_number(
        matches, keys, [match_end(), "position"], "match_no", bucket=bucket
    )


def with_line_and_column(
    matches: DataFrame, texts: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the 1-based ``line_no`` and ``column_no`` of the start of each match.

    Newlines are found like any other pattern and sorted together with the matches. A running count
    of newlines then gives the line, and a running maximum of their positions gives the column.
    """
    position = col("position")
    is_newline = col("is_break")
    newlines = find_literal(texts.select(*keys, "text"), "\n").withColumn(
        "is_break", lit(True)
    )
    events = matches.withColumn("is_break", lit(False)).unionByName(
        newlines, allowMissingColumns=True
    )
    annotated_events = with_preceding_aggregates(
        events,
        keys,
        [position, is_newline],
        bucket=range_bucket_id(position, get_limits(matches.sparkSession).bucket_chars),
        sums={"n_breaks": is_newline.cast("int")},
        maxima={"last_break": when(is_newline, position)},
    )
    return annotated_events.where(~is_newline).select(
        *matches.columns,
        (col("n_breaks") + 1).cast("int").alias("line_no"),
        (position - coalesce("last_break", lit(-1))).alias("column_no"),
    )
