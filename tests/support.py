"""Shared test helpers."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql.types import StructType

from needlemill.plans.limits import SETTING_PREFIX
from tests.brute_force import (
    automata,
    commands,
    dictionaries,
    folders,
    matches,
    statistics,
    streams,
)
from tests.query_columns import QUERY_SCHEMAS

# Thresholds low enough for a few rows to exercise the code paths meant for terabyte-scale data.
TINY_LIMITS = {
    "broadcast_chars": 12,
    "broadcast_bytes": 1,
    "index_bytes": 100,
    "list_chars": 10,
    "spelled_chars": 20,
    "block_chars": 8,
    "short_block_chars": 5,
    "bucket_chars": 7,
    "bucket_rows": 3,
    "piece_bytes": 11,
    "segment_pieces": 2,
    "salt_rows": 2,
    "group_rows": 4,
    "bundle_batches": 2,
}


@contextmanager
def settings(spark, values):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_limits(spark, **values):
    return settings(
        spark, {SETTING_PREFIX + name: value for name, value in values.items()}
    )


def as_tuples(value):
    return tuple(map(as_tuples, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(df):
    return [as_tuples(row) for row in df.collect()]


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame or list has the expected rows, in any order, with float tolerance."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=non_float_key
    )
    expected = sorted(map(as_tuples, expected), key=non_float_key)
    for row, expected_row in zip(actual, expected):
        assert non_float_key(row) == non_float_key(expected_row), (row, expected_row)
        floats = [
            (a, b)
            for a, b in zip(row, expected_row, strict=True)
            if isinstance(a, float)
        ]
        assert all(math.isclose(a, b) for a, b in floats), (row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_schema_equal(df, schema):
    """Assert that column names, order and types match a DDL schema string."""
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()


def assert_matches_brute_force(rows, query_name, house):
    for module in (
        matches,
        statistics,
        dictionaries,
        automata,
        commands,
        folders,
        streams,
    ):
        if hasattr(module, f"verify_{query_name}"):
            return getattr(module, f"verify_{query_name}")(house, rows)
        if hasattr(module, query_name):
            return assert_rows_equal(rows, getattr(module, query_name)(house))
    raise LookupError(f"{query_name} has no brute-force version")


@contextmanager
def running(request, queries, spark, house):
    """Run the selected tests' queries concurrently, check schemas, and yield futures by name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]

    def run_query(name):
        result_df = queries[name](spark, house.data_dir)
        assert_schema_equal(result_df, QUERY_SCHEMAS[name])
        return collect_rows(result_df)

    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def collect_with_shuffle_loss(df):
    """Collect a DataFrame and assert that recomputing it after shuffle loss gives the same rows."""
    spark = df.sparkSession
    original_rows = df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark._jsc.getPersistentRDDs()
    assert_rows_equal(df, original_rows)
    return original_rows


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_records_written(spark, folder):
    return task_counts(
        spark, folder, "Shuffle Write Metrics", "Shuffle Records Written"
    )


def input_records_read(spark, folder):
    return task_counts(spark, folder, "Input Metrics", "Records Read")


@contextmanager
def task_counts(spark, folder, group, metric):
    """Yield a list that is populated on exit with an event log metric for each task run."""
    folder.mkdir()
    sc, jvm, counts = spark._jsc.sc(), spark._jvm, []
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        sc.getConf().set("spark.eventLog.compress", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for path in folder.rglob("events_*"):
        metrics = (
            json.loads(line).get("Task Metrics")
            for line in path.read_bytes().splitlines()
        )
        counts += [(m[group] if group else m)[metric] for m in metrics if m]
