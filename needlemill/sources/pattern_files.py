"""Parse pattern files: one trimmed pattern per line, blank lines skipped, no comment syntax."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, posexplode, split, when

from needlemill.functions.strings import strip_white_space
from needlemill.sources.text_files import OK, filter_decodable

NO_PATTERNS = "no_patterns"


def parse_pattern_lines(files: DataFrame, key: str) -> DataFrame:
    """Return ``(key, line_no, pattern)`` for each non-blank line.

    Args:
        files: decoded files, or their line-aligned pieces with a ``lines_before`` column.
    """
    if "lines_before" not in files.columns:
        files = filter_decodable(files, key).withColumn("lines_before", lit(0))
    return (
        files.select("*", posexplode(split("text", "\n")).alias("index", "line"))
        .select(
            key,
            (col("lines_before") + col("index") + 1).alias("line_no"),
            strip_white_space(col("line")).alias("pattern"),
        )
        .where(col("pattern") != "")
    )


def distinct_file_patterns(files: DataFrame, key: str) -> DataFrame:
    """Return each file's distinct patterns with ``first_line``, ``n_lines`` and ``n_chars``."""
    return (
        parse_pattern_lines(files, key)
        .groupBy(key, "pattern")
        .agg(F.min("line_no").alias("first_line"), count("*").alias("n_lines"))
        .withColumn("n_chars", length("pattern"))
    )


def build_load_report(files: DataFrame, patterns: DataFrame, key: str) -> DataFrame:
    """Add ``n_loaded`` per file, counting duplicates; blank files get status ``no_patterns``."""
    pattern_counts = patterns.groupBy(key).agg(F.sum("n_lines").alias("n_loaded"))
    has_no_patterns = (col("status") == OK) & col("n_loaded").isNull()
    return (
        files.drop("content", "text", "n_bytes")
        .join(pattern_counts, key, "left")
        .withColumn(
            "status", when(has_no_patterns, NO_PATTERNS).otherwise(col("status"))
        )
    )
