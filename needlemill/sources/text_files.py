"""Load raw files and decode them as UTF-8 text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    length,
    octet_length,
    try_validate_utf8,
    when,
)

from needlemill.functions.strings import normalize_line_endings
from needlemill.plans.storage import new_work_folder
from needlemill.sinks.tables import store_table
from needlemill.sources.folders import read_folder

OK = "ok"
MISSING = "missing"
UNDECODABLE = "undecodable"


def decode_files(files: DataFrame) -> DataFrame:
    """Add ``status``, ``n_bytes`` and ``text`` to rows with binary ``content``.

    Content must be valid UTF-8. Line endings are normalized to LF so that positions match across
    platforms; everything else is preserved, including a byte-order mark. ``content`` is kept only
    for undecodable files, so that they can be quarantined.
    """
    content = col("content")
    is_valid = is_valid_utf8(content.cast("string"))
    return files.withColumns(
        {
            "status": when(content.isNull(), MISSING)
            .when(is_valid, OK)
            .otherwise(UNDECODABLE),
            "n_bytes": octet_length(content).cast("long"),
            "text": normalize_line_endings(try_validate_utf8(content.cast("string"))),
            "content": when(~is_valid, content),
        }
    )


def filter_decodable(files: DataFrame, *keys: str) -> DataFrame:
    """Return ``(keys, text)`` for the files that were decoded successfully."""
    return files.where(col("status") == OK).select(*keys, "text")


def undecodable(files: DataFrame) -> DataFrame:
    """Return the files that failed UTF-8 decoding, with their raw content."""
    return files.where(col("status") == UNDECODABLE).drop("text")


def load_text_folder(
    spark: SparkSession, folder: str, expected: DataFrame | None = None
) -> DataFrame:
    """Read and decode a folder once, so later steps share a snapshot without reopening the files.

    The result is stored as Parquet, so a step that needs only ``status`` does not scan the text.
    """
    files = decode_files(read_folder(spark, folder, expected))
    return store_table(files, new_work_folder(spark, "decoded"), "files")


def ingest_text_folder(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Load a folder and write its undecodable files to ``<output_folder>/quarantine``."""
    files = load_text_folder(spark, folder, expected)
    store_table(undecodable(files).hint("rebalance"), output_folder, "quarantine")
    return files.withColumn("n_chars", length("text").cast("long"))
