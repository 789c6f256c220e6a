"""Named Parquet tables inside a job's output folder; see :mod:`needlemill.sinks.versions`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from needlemill.plans.limits import get_limits
from needlemill.sinks.versions import (
    latest_version_path,
    latest_version_paths,
    next_version_path,
)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_row = lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(null_row.alias("row")).select("row.*").limit(0)


def store_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new version of ``<folder>/<name>`` and read it back, which truncates the lineage."""
    spark = rows.sparkSession
    path = next_version_path(spark, f"{folder}/{name}")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_stored(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the latest complete version of the table ``<folder>/<name>``.

    Raises:
        FileNotFoundError: if no complete version exists.
    """
    return spark.read.load(
        latest_version_path(spark, f"{folder}/{name}"), "parquet", schema
    )


def store_batch(rows: DataFrame, folder: str, name: str, batch_id: int) -> DataFrame:
    """Append a micro-batch idempotently: replaying a batch ID replaces its earlier output.

    Earlier batches can no longer be replayed. Every ``bundle_batches`` batches, they are compacted
    into a few large files under ``<name>/bundles/<last id>``, which readers use instead.
    """
    spark = rows.sparkSession
    table_path = f"{folder}/{name}"
    if batch_id % get_limits(spark).bundle_batches == 0:
        _, batch_paths = _list_compacted_and_batch_paths(spark, table_path)
        if paths_to_compact := [
            path for number, path in batch_paths.items() if number < batch_id
        ]:
            compacted = (
                spark.read.schema(rows.schema)
                .parquet(*paths_to_compact)
                .hint("rebalance")
            )
            store_table(compacted, table_path, f"bundles/{batch_id - 1}")
    return store_table(rows, table_path, str(batch_id))


def read_batches(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from all batches in a single scan."""
    compacted_paths, batch_paths = _list_compacted_and_batch_paths(
        spark, f"{folder}/{name}"
    )
    paths = [*compacted_paths.values(), *batch_paths.values()]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def _list_compacted_and_batch_paths(
    spark: SparkSession, table_path: str
) -> tuple[dict[int, str], dict[int, str]]:
    """Return the paths of compacted bundles and of the batches after them, keyed by batch ID."""
    compacted_paths = latest_version_paths(spark, f"{table_path}/bundles")
    return compacted_paths, latest_version_paths(
        spark, table_path, after=max(compacted_paths, default=-1)
    )
