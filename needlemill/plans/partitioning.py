"""Balanced partitioning for small inputs, ordered data and generated ranges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from needlemill.plans.limits import get_limits
from needlemill.plans.storage import checkpointed

TINY_INPUT_BYTES = 96 * 1024
FULL_TASK_BYTES = 32 * 1024 * 1024


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input that is already large enough to use every core is returned without a shuffle.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = TINY_INPUT_BYTES < _largest_source_bytes(df) < n_cores * FULL_TASK_BYTES
    return df.repartition(n_cores) if is_small else df


def range_bucket_id(value: Column, width: int) -> Column:
    """Return the bucket ID ``floor(value / width)``, exact for all 64-bit integers.

    The result is non-nullable, so joins on it add no null filters that would prevent shuffle reuse.
    """
    quotient = call_function("div", value, lit(width))
    return coalesce(quotient - (value % width < 0).cast("long"), lit(0))


def with_range_partition_id(
    df: DataFrame,
    order_by: list[Column | str],
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized parts and add their ID as ``slice``.

    Range boundaries are sampled, so the result is passed to ``materialize`` to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Repeat each row for the integers 0 through ``end_col``, splitting long ranges across tasks."""
    step = get_limits(df.sparkSession).bucket_rows
    end = col(end_col).cast("long")
    chunks = df.where(end >= 0).withColumn(
        "_first", explode(sequence(lit(0).cast("long"), end, lit(step).cast("long")))
    )
    numbers = sequence("_first", least(end, col("_first") + step - 1))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(output_col, explode(numbers))
        .drop("_first")
    )


def _largest_source_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame's largest source, without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(_source_bytes(sources.apply(index)) for index in range(sources.size()))


def _source_bytes(source) -> int:
    size = int(str(source.computeStats().sizeInBytes()))
    if source.nodeName() != "LogicalRDD":
        return size
    # A checkpoint inherits its plan's estimate, which joins inflate, so cap it by partition count.
    return min(size, source.rdd().getNumPartitions() * FULL_TASK_BYTES)
