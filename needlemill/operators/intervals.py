"""Merge intervals and join points to their innermost enclosing interval, even with skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import range_bucket_id


def merge_intervals(
    intervals: DataFrame, keys: list[str], sum_cols: list[str], width: int
) -> DataFrame:
    """Merge overlapping or adjacent ``(keys, start, end)`` intervals, summing ``sum_cols``.

    Intervals are clipped to buckets of ``width`` and merged within each. Only those that touch a
    bucket boundary, at most two per bucket, are then merged across the whole key.
    """
    start, end = col("start"), col("end")
    bucket_start = col("bucket") * width
    bucket_end = bucket_start + width
    clipped_df = intervals.withColumn(
        "bucket",
        explode(sequence(range_bucket_id(start, width), range_bucket_id(end, width))),
    ).select(
        *keys,
        "bucket",
        greatest(start, bucket_start).alias("start"),
        least(end, bucket_end).alias("end"),
        *(
            when(start >= bucket_start, col(name)).otherwise(0).alias(name)
            for name in sum_cols
        ),
    )
    merged_df = merge_within_groups(clipped_df, [*keys, "bucket"], sum_cols)
    regrouped_df = merged_df.withColumn(
        "bucket", when((start > bucket_start) & (end < bucket_end), col("bucket"))
    )
    return merge_within_groups(regrouped_df, [*keys, "bucket"], sum_cols).drop("bucket")


def merge_within_groups(
    intervals: DataFrame, group_cols: list[str], sum_cols: list[str]
) -> DataFrame:
    """Merge intervals using one window partition per group. Groups must be of bounded size."""
    by_start = Window.partitionBy(*group_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        intervals.withColumn("opening", run_start)
        .withColumn("start", F.max("opening").over(by_start))
        .groupBy(*group_cols, "start")
        .agg(F.max("end").alias("end"), *(F.sum(name).alias(name) for name in sum_cols))
    )


def join_innermost_interval(
    intervals: DataFrame, points: DataFrame, keys: list[str], position: Column
) -> DataFrame:
    """Left join each point to the value columns of the innermost interval containing its position.

    The ``(keys, start, end)`` intervals are end-exclusive, and must nest without sharing a start.
    A running count of starts and ends gives each point's nesting depth; its interval is the latest
    one opened at that depth.
    """
    value_cols = [
        name for name in intervals.columns if name not in (*keys, "start", "end")
    ]
    is_start = col("_opening").isNotNull().cast("long")
    is_end = col("_turn") == 0

    def to_events(
        df: DataFrame, event_pos: Column, priority: int, *extra_cols: Column
    ) -> DataFrame:
        return df.select(
            *keys, event_pos.alias("_at"), lit(priority).alias("_turn"), *extra_cols
        )

    start_events = to_events(
        intervals, col("start"), 1, struct("start", *value_cols).alias("_opening")
    )
    point_events = to_events(
        points, position, 2, struct(*points.columns).alias("_point")
    )
    events = (
        to_events(intervals, col("end"), 0)
        .unionByName(start_events, True)
        .unionByName(point_events, True)
    )
    order_cols = ["_at", "_turn"]
    sums = {"_n_opened": is_start, "_n_closed": is_end.cast("long")}
    counts_df = with_preceding_aggregates(events, keys, order_cols, sums=sums).where(
        ~is_end
    )
    depth_df = counts_df.withColumn(
        "_level", col("_n_opened") + is_start - col("_n_closed")
    )
    joined_df = with_preceding_aggregates(
        depth_df, [*keys, "_level"], order_cols, maxima={"_around": col("_opening")}
    )
    return joined_df.where("_turn = 2").select(
        "_point.*", *(f"_around.{name}" for name in value_cols)
    )
