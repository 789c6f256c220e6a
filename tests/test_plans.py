"""Tests for partitioning, skew handling, size limits, reliable checkpoints and physical plans."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from needlemill.operators.intervals import merge_intervals
from needlemill.operators.routing import route_patterns
from needlemill.plans.joins import prepare_lookup_table, salted_join
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import (
    range_bucket_id,
    explode_range,
    with_range_partition_id,
    repartition_if_small,
)
from needlemill.plans.storage import (
    CHECKPOINT_SETTING,
    ensure_shared_folder,
    new_work_folder,
)
from needlemill.queries.catalog import QUERIES
from needlemill.session import configure
from tests.brute_force.basics import covered_regions
from tests.support import (
    assert_rows_equal,
    final_plan,
    override_limits,
    collect_with_shuffle_loss,
    collect_rows,
    settings,
)


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_range_bucket_id_is_exact_across_bigint_range(spark):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**53 + 1, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert_rows_equal(
        df.select("value", range_bucket_id(col("value"), 7)),
        [(v, v // 7) for v in values],
    )


@pytest.mark.parametrize("by_range", [False, True])
def test_running_aggregates_carry_across_buckets(cramped, by_range):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), position, rng.randrange(9))
        for position in rng.sample(range(-99, 99), 80)
    ]
    result_df = with_preceding_aggregates(
        cramped.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        bucket=None if by_range else range_bucket_id(col("at"), 10),
        sums={"total": col("value")},
        maxima={"last_zero": when(col("value") == 0, col("at"))},
    )
    expected = []
    for key, position, value in rows:
        preceding_rows = [row for row in rows if row[0] == key and row[1] < position]
        last_zero = max((row[1] for row in preceding_rows if row[2] == 0), default=None)
        expected.append(
            (key, position, value, sum(row[2] for row in preceding_rows), last_zero)
        )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_intervals_merge_across_buckets(spark, width):
    rng = random.Random(width)
    spans = [
        (rng.randrange(-150, 150), "x" * rng.choice([1, 2, 4, 15])) for _ in range(60)
    ]
    rows = [(0, start, start + len(span), 1) for start, span in spans]
    intervals_df = spark.createDataFrame(rows, "key int, start int, end int, n int")
    expected = [
        (0, a, b, sum(a <= start < b for start, _ in spans))
        for a, b in covered_regions(spans)
    ]
    assert_rows_equal(merge_intervals(intervals_df, ["key"], ["n"], width), expected)


def test_large_range_is_generated_by_multiple_tasks(cramped):
    exploded_df = explode_range(
        cramped.createDataFrame([(299,), (-1,), (None,)], "last int"), "last", "n"
    )
    assert_rows_equal(exploded_df, [(299, n) for n in range(300)])
    assert get_max_partition_fraction(exploded_df) < 0.6


def test_range_partitioning_splits_hot_key(cramped):
    skewed_df = cramped.range(3000).withColumn("key", lit("hot"))
    assert (
        get_max_partition_fraction(with_range_partition_id(skewed_df, ["key", "id"]))
        < 0.5
    )


def test_salted_join_splits_hot_key(cramped):
    skewed_df = cramped.range(900).withColumn("key", least("id", lit(5)))
    payloads_df = cramped.createDataFrame(
        [(0, "a"), (5, "b"), (5, "c")], "key bigint, payload string"
    )
    joined_df = salted_join(skewed_df, payloads_df, ["key"], "id")
    assert_rows_equal(
        joined_df,
        [(0, 0, "a"), *((5, n, payload) for n in range(5, 900) for payload in "bc")],
    )
    assert get_max_partition_fraction(joined_df) < 0.7


@pytest.mark.parametrize("set_id", [None, 2])
def test_duplicate_texts_without_small_list_do_not_cause_skew(cramped, set_id):
    patterns_df = cramped.createDataFrame(
        [(1, "ab"), (2, "acgt" * 5)], "set_id long, pattern string"
    )
    rows = [(0, 1, "same"), *((n, set_id, "same") for n in range(1, 900))]
    duplicates_df = cramped.createDataFrame(rows, "id long, set_id long, text string")
    joined_df = route_patterns(patterns_df, "set_id").attach_small_lists(duplicates_df)
    assert_rows_equal(
        joined_df.where("_patterns is not null").select("id", "_patterns"),
        [(0, ("ab",))],
    )
    assert get_max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (10**3, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(spark, limit, join):
    exploded_df = spark.range(1).select(explode(sequence(lit(0), lit(999))).alias("id"))
    with override_limits(spark, broadcast_bytes=limit):
        assert join in final_plan(
            spark.range(5).join(prepare_lookup_table(exploded_df), "id")
        )


def test_configured_session_optimizes_skew_join_followed_by_aggregation(spark):
    session = spark.newSession()
    force_skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    aqe_conf = {
        force_skew_join_key: False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = session.range(100_000).withColumn("key", least("id", lit(99)))
    with settings(session, aqe_conf), override_limits(session, broadcast_bytes=1):
        joined_df = skewed_df.join(
            prepare_lookup_table(skewed_df.groupBy("key").count()), "key"
        )
        assert session.conf.get(force_skew_join_key) == "false"
        configure(session)
        assert "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
        )


@pytest.mark.parametrize(
    "n_rows, is_shuffled", [(10, False), (10**5, True), (10**12, False)]
)
def test_repartition_if_small_skips_tiny_and_large_inputs(spark, n_rows, is_shuffled):
    df = spark.range(n_rows)
    assert (repartition_if_small(df) is not df) == is_shuffled


def test_limits_must_be_positive(spark):
    with override_limits(spark, block_chars=0), pytest.raises(
        ValueError, match="block_chars"
    ):
        get_limits(spark)


def test_work_folders_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    ensure_shared_folder(session)
    with settings(session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert new_work_folder(session, "job").startswith(f"{tmp_path}/job-")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["dictionary_edges_by_depth", "matches_across_turns"])
def test_queries_recover_from_loss_of_all_shuffle_output(cramped, odd, name):
    assert collect_with_shuffle_loss(QUERIES[name](cramped, odd.data_dir))


def test_broadcast_search_prunes_columns_and_avoids_shuffle(spark, odd):
    plan = final_plan(QUERIES["find_one_overlapping"](spark, odd.data_dir))
    assert "Exchange" not in plan
    assert "StringContains(text,TATATA)" in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_single_short_pattern_search_runs_in_jvm_without_window(spark, odd):
    plan = final_plan(QUERIES["find_one_overlapping"](spark, odd.data_dir))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Window"))
    assert plan.count("split(") == 1


def test_pattern_list_search_uses_single_scan_without_shuffle(spark, odd):
    plan = final_plan(QUERIES["find_fragments_in_documents"](spark, odd.data_dir))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_pattern_list_over_broadcast_limit_uses_only_joins(spark, odd):
    with override_limits(spark, broadcast_chars=1, index_bytes=100):
        plan = final_plan(QUERIES["find_fragments_in_documents"](spark, odd.data_dir))
    assert re.findall(r"SortMergeJoin \[(\w+)", plan) == [
        "symbols",
        "_block",
        "_anchor",
    ]
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_anchor_shuffle_excludes_text(spark, odd):
    with override_limits(spark, broadcast_chars=1, index_bytes=100):
        plan = final_plan(QUERIES["find_fragments_in_documents"](spark, odd.data_dir))
    probe_projection = re.search(
        r"Exchange hashpartitioning\(_anchor.*\n.*Project \[(.*)]", plan
    )[1]
    assert re.findall(r"(\w+)#", probe_projection) == [
        "_anchor",
        "_block",
        "_at",
        "block_lead",
        "_own_end",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "find_all_motifs",
        "find_in_chunks",
        "covered_spans",
        "match_density_windows",
        "approx_match_gap_quantiles",
        "whole_word_matches",
        "match_totals_rollup",
        "texts_without_match",
    ],
)
def test_texts_are_read_and_scanned_once(spark, odd, name):
    with override_limits(spark, bucket_chars=7, segment_pieces=2, bucket_rows=2):
        plan = final_plan(QUERIES[name](spark, odd.data_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("ArrowEvalPython") == 1


def test_top_texts_applies_partial_limit_before_shuffle(spark, odd):
    plan = final_plan(QUERIES["top_texts_per_pattern"](spark, odd.data_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_automata_are_validated_in_jvm_and_parsed_in_one_operator(spark, odd):
    result_df = QUERIES["check_saved_automata"](spark, odd.data_dir)
    plan = final_plan(result_df)
    assert collect_rows(result_df) and "Python" not in plan and "Exchange" not in plan
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


def test_highlighting_runs_in_jvm(spark, odd):
    assert (
        final_plan(QUERIES["highlight_matches"](spark, odd.data_dir)).count(
            "EvalPython"
        )
        == 1
    )
