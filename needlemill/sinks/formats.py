"""Read and write tables in interchange formats, with options that round-trip strings losslessly."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from needlemill.sinks.versions import latest_version_path, next_version_path

FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "quoteAll": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
    "parquet": {},
}


def check_formats(
    formats: Iterable[str], allowed: Iterable[str] = tuple(FORMAT_OPTIONS)
) -> None:
    """Raise ``ValueError`` if any format is not in ``allowed``."""
    if unknown := sorted(set(formats) - set(allowed)):
        raise ValueError(
            f"Unknown format {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )


def write_as(rows: DataFrame, folder: str, file_format: str) -> str:
    """Write a new version of ``<folder>/<file_format>`` and return its path."""
    check_formats([file_format])
    path = next_version_path(rows.sparkSession, f"{folder}/{file_format}")
    rows.write.save(path, file_format, **FORMAT_OPTIONS[file_format])
    return path


def read_as(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read the latest version written by :func:`write_as`, failing fast on malformed records."""
    check_formats([file_format])
    path = latest_version_path(spark, f"{folder}/{file_format}")
    return spark.read.load(
        path, file_format, schema, mode="FAILFAST", **FORMAT_OPTIONS[file_format]
    )
