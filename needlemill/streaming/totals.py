"""Running match aggregates, stored in tables that each micro-batch updates exactly once.

Each merge uses the batch ID as its version number, so replaying a batch is idempotent.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from needlemill.functions.times import from_micros, start_of_hour, to_micros
from needlemill.operators.intervals import merge_within_groups
from needlemill.operators.search import PatternSearch
from needlemill.plans.joins import prepare_lookup_table, hint_sort_merge
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed
from needlemill.sinks.keyed_table import KeyedTable
from needlemill.streaming.runner import start_batches


def hourly_counts(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of :func:`start_hourly_counts`."""
    schema = (
        "window_start timestamp_ntz, pattern string, n_matches bigint, n_texts bigint"
    )
    return KeyedTable(
        spark, f"{folder}/hourly_counts", schema, ["window_start", "pattern"]
    )


def start_hourly_counts(
    texts: DataFrame, search: PatternSearch, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count matches and matching texts per pattern and hour of ``created_at``, skipping nulls."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_aggregates(
            hourly_counts(batch_df.sparkSession, folder),
            batch_id,
            search.pattern_totals(batch_df, "window_start"),
            n_matches=F.sum,
            n_texts=F.sum,
        )

    created_at = col("created_at")
    windowed_df = texts.where(created_at.isNotNull()).withColumn(
        "window_start", start_of_hour(created_at)
    )
    return start_batches(
        windowed_df.select("doc_id", "window_start", "text"),
        process_batch,
        folder,
        interval,
    )


def final_hourly_counts(
    texts: DataFrame, search: PatternSearch, watermark_delay: str
) -> DataFrame:
    """Return a stream of ``(window_start, pattern, n_matches)`` for append-only sinks.

    Unlike :func:`start_hourly_counts`, this emits each hourly window once, after the watermark
    (delayed by ``watermark_delay``) has passed it. Texts that arrive after that are dropped.
    """
    # Watermarks require TIMESTAMP, so read TIMESTAMP_NTZ values as UTC and convert back afterwards.
    events_df = texts.select(
        timestamp_micros(to_micros("created_at")).alias("instant"), "text"
    )
    matches_df = search.matches(events_df.withWatermark("instant", watermark_delay))
    window_start = from_micros(unix_micros("window.start")).alias("window_start")
    counts_df = matches_df.groupBy(window("instant", "1 hour"), "pattern").count()
    return counts_df.select(window_start, "pattern", col("count").alias("n_matches"))


def running_totals(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of :func:`start_running_totals`."""
    schema = (
        "set_id bigint, pattern string, n_matches bigint, n_texts bigint, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz"
    )
    return KeyedTable(spark, f"{folder}/running_totals", schema, ["set_id", "pattern"])


def start_running_totals(
    texts: DataFrame, search: PatternSearch, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals per set and pattern, with the first and last arrival of a matching text."""
    received_at = col("received_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metric_columns = {
            "n_texts": lit(1),
            "first_seen": received_at,
            "last_seen": received_at,
        }
        _upsert_aggregates(
            running_totals(batch_df.sparkSession, folder),
            batch_id,
            search.tallies(batch_df).withColumns(metric_columns),
            n_matches=F.sum,
            n_texts=F.sum,
            first_seen=F.min,
            last_seen=F.max,
        )

    input_df = texts.select("doc_id", "set_id", received_at, "text")
    return start_batches(input_df, process_batch, folder, interval)


def bursts(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of :func:`start_bursts`."""
    schema = (
        "origin string, first_at timestamp_ntz, last_at timestamp_ntz, n_texts bigint, "
        "n_matches bigint"
    )
    return KeyedTable(spark, f"{folder}/bursts", schema, ["origin", "first_at"])


def start_bursts(
    texts: DataFrame,
    search: PatternSearch,
    folder: str,
    interval: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each origin's matching texts into bursts separated by gaps in ``created_at``.

    A late text may extend a burst or merge two. Texts are pre-aggregated into time buckets of
    width ``max_gap``, so the row count per origin is bounded by its time range, not its volume.
    """
    gap_micros = max_gap // timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = bursts(batch_df.sparkSession, folder)
        buckets_df = checkpointed(
            search.text_totals(batch_df)
            .where(col("n_matches") > 0)
            .groupBy(
                "origin",
                range_bucket_id(to_micros("created_at"), gap_micros).alias("cell"),
            )
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                count("*").alias("n_texts"),
                F.sum("n_matches").alias("n_matches"),
            )
            .drop("cell")
        )
        existing_df = table.read(
            before=batch_id,
            among=_find_adjacent_burst_keys(table, buckets_df, gap_micros, batch_id),
        )
        intervals_df = (
            buckets_df.withColumn("n_new", lit(1))
            .unionByName(existing_df.withColumn("n_new", lit(0)))
            .withColumns(
                {
                    "start": to_micros("first_at"),
                    "end": to_micros("last_at") + gap_micros,
                }
            )
        )
        merged_df = merge_within_groups(
            intervals_df, ["origin"], ["n_texts", "n_matches", "n_new"]
        ).withColumns(
            {
                "first_at": from_micros(col("start")),
                "last_at": from_micros(col("end") - gap_micros),
            }
        )
        superseded_df = existing_df.join(
            hint_sort_merge(merged_df), table.keys, "left_anti"
        )
        table.merge(
            merged_df.where(col("n_new") > 0), deletes=superseded_df, number=batch_id
        )

    valid_df = texts.select("doc_id", "set_id", "origin", "created_at", "text").dropna()
    return start_batches(valid_df, process_batch, folder, interval)


def _find_adjacent_burst_keys(
    table: KeyedTable, buckets_df: DataFrame, gap_micros: int, batch_id: int
) -> DataFrame:
    """Return the keys of stored bursts within ``gap_micros`` of their origin's batch time range."""
    first_micros = to_micros("first_at")
    last_micros = to_micros("last_at")
    ranges_df = buckets_df.groupBy("origin").agg(
        F.min(first_micros).alias("since"), F.max(last_micros).alias("until")
    )
    versions_df = table.versions(batch_id, among=ranges_df.select("origin"))
    is_adjacent = (first_micros - gap_micros <= col("until")) & (
        last_micros + gap_micros >= col("since")
    )
    adjacent_df = versions_df.join(prepare_lookup_table(ranges_df), "origin").where(
        is_adjacent
    )
    return checkpointed(adjacent_df.select(table.keys))


def _upsert_aggregates(
    table: KeyedTable,
    batch_id: int,
    updates_df: DataFrame,
    **agg_funcs: Callable[[str], Column],
) -> None:
    """Merge a batch into the stored aggregates, shuffling only the affected keys."""

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        return df.groupBy(*table.keys).agg(*agg_exprs)

    updates_df = checkpointed(aggregate_by_key(updates_df))
    existing_df = table.read(before=batch_id, among=updates_df.select(*table.keys))
    table.merge(aggregate_by_key(updates_df.unionByName(existing_df)), number=batch_id)
