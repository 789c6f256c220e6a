"""Running aggregates and row numbers that avoid sorting all of a key's rows in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from needlemill.plans.partitioning import with_range_partition_id


def with_preceding_aggregates(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    *,
    bucket: Column | None = None,
    sums: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key.

    One window runs within each bucket of a key, and a second runs over the per-bucket totals.
    Both reuse the same shuffle, and the totals are joined back without reshuffling the rows.

    Args:
        keys: columns to partition by. Rows with a null key are dropped.
        order_by: ascending sort order within a key. The remaining columns break ties, so results
            are deterministic across task retries.
        bucket: a bucket ID that is non-decreasing in ``order_by`` and covers a bounded number of
            rows. If omitted, buckets come from range partitioning, at the cost of a checkpoint.
        sums: maps output column names to non-negative values to sum; 0 for the first row.
        maxima: maps output column names to values to take the maximum of; null until a preceding
            row has a value.
    """
    sums, maxima = sums or {}, maxima or {}
    columns = df.columns
    for key in keys:
        df = df.where(col(key).isNotNull())
    if bucket is None:
        df = with_range_partition_id(df, [*keys, *order_by]).withColumnRenamed(
            "slice", "_bucket"
        )
    else:
        df = df.withColumn("_bucket", bucket)

    row_window = _preceding_rows_window([*keys, "_bucket"], [*order_by, *columns])
    partial_aggs = df.select(
        "*",
        *(
            _coalesce_zero(F.sum(value).over(row_window)).alias(name)
            for name, value in sums.items()
        ),
        *(F.max(value).over(row_window).alias(name) for name, value in maxima.items()),
    )
    bucket_totals = partial_aggs.groupBy(*keys, "_bucket").agg(
        *(F.max(col(name) + value).alias(name) for name, value in sums.items()),
        *(F.max(greatest(name, value)).alias(name) for name, value in maxima.items()),
    )
    bucket_window = _preceding_rows_window(keys, ["_bucket"])
    preceding_totals = bucket_totals.select(
        *keys,
        "_bucket",
        count("*").over(bucket_window).alias("_n_earlier"),
        *(F.sum(name).over(bucket_window).alias(f"_{name}") for name in sums),
        *(F.max(name).over(bucket_window).alias(f"_{name}") for name in maxima),
    ).where(col("_n_earlier") > 0)
    return partial_aggs.join(preceding_totals, [*keys, "_bucket"], "left").select(
        *columns,
        *((col(name) + _coalesce_zero(col(f"_{name}"))).alias(name) for name in sums),
        *(greatest(name, f"_{name}").alias(name) for name in maxima),
    )


def with_row_number(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    output_col: str,
    *,
    bucket: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number per key. See :func:`with_preceding_aggregates` for the arguments."""
    counted = with_preceding_aggregates(
        df, keys, order_by, bucket=bucket, sums={output_col: lit(1)}
    )
    return counted.withColumn(output_col, col(output_col) + 1)


def _preceding_rows_window(partition_by: list[str], order_by: list[Column | str]):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
