"""Emit final totals for each hourly window exactly once, after the watermark passes it.

The state store holds only open windows, with three aggregates each. Partial aggregation before the
shuffle keeps a high-volume hour from becoming a hot key.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    size,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from needlemill.functions.times import from_micros, to_micros
from needlemill.operators.row_search import RowSearch
from needlemill.streaming.runner import start

HOURS_SCHEMA = "window_start timestamp_ntz, n_texts bigint, n_texts_matched bigint, n_matches bigint"
# Watermarks require TIMESTAMP and start at the Unix epoch, so TIMESTAMP_NTZ values are interpreted
# as UTC and shifted forward by 2,000 years.
SHIFT_MICROS = timedelta(days=730_485) // timedelta(microseconds=1)
# With stateful operator chaining enabled, Spark drops late rows using the previous batch's
# watermark. Whether a row is counted would then depend on whether a no-data batch ran before it.
CHAINING_SETTING = "spark.sql.streaming.statefulOperator.allowMultiple"


def start_closed_hours(
    texts: DataFrame,
    search: RowSearch,
    folder: str,
    interval: str | None = None,
    watermark_delay: str = "2 hours",
) -> StreamingQuery:
    """Append counts of texts, matched texts and matches per hourly window of ``created_at``.

    After each batch, windows that ended at least ``watermark_delay`` before the maximum event time
    are closed. Rows that arrive after their window has closed, or have a null timestamp, are
    dropped. Query progress reports late drops as ``numRowsDroppedByWatermark``.
    """
    event_time = timestamp_micros(to_micros("created_at") + SHIFT_MICROS).alias(
        "instant"
    )
    match_count = size(search.matches("text")).alias("n_found")
    match_counts = texts.where(col("created_at").isNotNull()).select(
        event_time, match_count
    )
    totals = (
        match_counts.withWatermark("instant", watermark_delay)
        .groupBy(window("instant", "1 hour").alias("window_start"))
        .agg(
            count("*").alias("n_texts"),
            count_if(col("n_found") > 0).alias("n_texts_matched"),
            F.sum("n_found").alias("n_matches"),
        )
        .withColumn(
            "window_start",
            from_micros(unix_micros("window_start.start") - SHIFT_MICROS),
        )
    )
    writer = totals.writeStream.format("parquet").option(
        "path", f"{folder}/closed_hours"
    )

    # A query copies the session config on start, so the setting can be restored right after.
    conf = texts.sparkSession.conf
    previous_value = conf.get(CHAINING_SETTING)
    conf.set(CHAINING_SETTING, False)
    try:
        return start(writer, folder, interval)
    finally:
        conf.set(CHAINING_SETTING, previous_value)


def read_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly totals that :func:`start_closed_hours` has written so far."""
    return spark.read.schema(HOURS_SCHEMA).parquet(f"{folder}/closed_hours")
