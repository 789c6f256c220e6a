"""Read folders of serialized automata, one JSON document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8, when

from needlemill.automata.parsing import parse_automata
from needlemill.sources.folders import file_id, read_folder


def read_automaton_folder(
    spark: SparkSession, folder: str, expected_files: DataFrame | None = None
) -> DataFrame:
    """Parse each file, including ``file_name``, ``automaton_id`` and, if unreadable, ``content``."""
    content = col("content")
    files = read_folder(spark, folder, expected_files).withColumns(
        {
            "automaton_id": file_id("json"),
            "body": try_validate_utf8(content.cast("string")),
        }
    )
    return parse_automata(files).withColumn("content", when(~col("readable"), content))
