"""Tests that a large batch's keys stay on the executors and only their filter is collected."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2

from needlemill.operators.history import PatternHistory
from needlemill.sinks.keyed_table import KeyedTable
from needlemill.streaming import totals
from tests.support import assert_rows_equal, override_limits, settings, task_counts

N_KEYS = 30_000
PATTERN_BYTES = 64


def entries(spark, start, end):
    pattern = sha2(col("id").cast("string"), 256).alias("pattern")
    return spark.range(start, end).select(
        "id", (col("id") % 100).alias("set_id"), pattern
    )


def task_result_bytes(spark, folder):
    return task_counts(spark, folder, None, "Result Size")


def test_running_totals_do_not_collect_batch_keys(spark, tmp_path):
    table = totals.running_totals(spark, str(tmp_path))
    agg_funcs = {
        "n_matches": F.sum,
        "n_texts": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
    }
    timestamp = lit("2025-03-01").cast("timestamp_ntz")
    metrics = dict(zip(agg_funcs, (lit(3), lit(1), timestamp, timestamp)))
    first_df, second_df = (
        entries(spark, start, start + N_KEYS).withColumns(metrics)
        for start in (0, N_KEYS // 2)
    )
    totals._upsert_aggregates(table, 0, first_df, **agg_funcs)
    with task_result_bytes(spark, tmp_path / "events") as result_sizes:
        totals._upsert_aggregates(table, 1, second_df, **agg_funcs)
    assert 0 < sum(result_sizes) < N_KEYS * PATTERN_BYTES / 4
    assert table.changes(1).count() == N_KEYS
    counts_df = table.read().groupBy("n_matches", "n_texts").count()
    assert_rows_equal(counts_df, [(3, 1, N_KEYS), (6, 2, N_KEYS // 2)])


@pytest.mark.parametrize("broadcast_bytes", [1, 1_000])
def test_key_filter_handles_duplicates_nulls_and_narrower_types(
    spark, tmp_path, broadcast_bytes
):
    table = KeyedTable(spark, str(tmp_path), "value string, key bigint", ["key"])
    rows = [("kept", key) for key in (*range(200), 2**40, None)]
    table.merge(spark.createDataFrame(rows, table.schema))
    keys_df = spark.createDataFrame(
        [(key,) for key in (7, 7, None, *range(190, 210))], "key int"
    )
    with override_limits(spark, broadcast_bytes=broadcast_bytes):
        assert_rows_equal(
            table.read(among=keys_df), [("kept", key) for key in (7, *range(190, 200))]
        )


def test_historical_search_does_not_collect_matched_patterns(spark, tmp_path):
    day, next_day = (lit(f"2025-03-0{n}").cast("timestamp_ntz") for n in (1, 2))
    deactivation_cols = {"edit_id": col("id"), "active": lit(False), "edited_at": day}
    edits_df = entries(spark, 0, 1_000).withColumns(deactivation_cols)
    history = PatternHistory(entries(spark, 0, N_KEYS + 5_000), edits_df)
    texts_df = (
        entries(spark, 0, N_KEYS)
        .toDF("doc_id", "set_id", "text")
        .withColumn("at", next_day)
    )
    # Shrink the fixed-size range partitioning sample so it doesn't mask growth with batch size.
    sample_conf = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": 5}
    with settings(spark, sample_conf), task_result_bytes(
        spark, tmp_path / "events"
    ) as result_sizes:
        match_stats = (
            history.matches(texts_df, "at").agg(count("*"), F.min("doc_id")).first()
        )
    assert 0 < sum(result_sizes) < N_KEYS * PATTERN_BYTES / 2
    assert tuple(match_stats) == (N_KEYS - 1_000, 1_000)
