"""Create pattern and text DataFrames from Python values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def check_literals(patterns: Sequence[str]) -> None:
    """Raise ``ValueError`` if no patterns are given or any pattern is empty."""
    if isinstance(patterns, str):
        raise TypeError("Give a list of patterns, not one string")
    if not patterns:
        raise ValueError("At least one pattern is needed")
    if not all(patterns):
        raise ValueError("Patterns must not be empty")


def patterns_from_values(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Validate inline patterns and return ``(pattern_id, pattern)``, preserving whitespace."""
    check_literals(patterns)
    return _create_indexed_df(spark, "pattern_id", "pattern", patterns)


def texts_from_values(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Return ``(doc_id, text)`` for literal texts, numbered from 0."""
    return _create_indexed_df(spark, "doc_id", "text", texts)


def _create_indexed_df(
    spark: SparkSession, number: str, value_col: str, values: Sequence
) -> DataFrame:
    schema = pa.schema({number: pa.int64(), value_col: pa.string()})
    return spark.createDataFrame(pa.table([range(len(values)), values], schema=schema))
