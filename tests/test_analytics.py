"""Tests for sketches and models on large or degenerate inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from needlemill.analytics import approximate, clustering
from needlemill.analytics.association import compute_cooccurrence
from needlemill.analytics.classifier import MatchClassifier
from needlemill.analytics.clustering import cluster_profiles
from needlemill.analytics.summaries import rollup_totals
from tests.brute_force.basics import group_by_key
from tests.support import assert_rows_equal, collect_rows

MATCH_COUNTS_SCHEMA = "doc_id bigint, label string, pattern string, n_matches bigint"


def make_labeled_match_counts(n_texts):
    """Yield match counts for texts with three labels, each biased toward its own patterns."""
    rng = random.Random(0)
    for doc_id in range(n_texts):
        label = "xyz"[doc_id % 3]
        patterns = (
            f"{rng.choice(label * 5 + 'xyz')}{rng.randrange(6)}" for _ in range(12)
        )
        yield from (
            (doc_id, label, *pattern_count)
            for pattern_count in Counter(patterns).items()
        )


def test_frequent_patterns_stay_within_error_bound_when_sketch_is_full(spark):
    rng = random.Random(0)
    rows = [
        (f"p{int(rng.paretovariate(0.4))}", rng.randint(1, 5)) for _ in range(20_000)
    ]
    exact_counts = {
        pattern: sum(counts) for pattern, counts in group_by_key(rows).items()
    }
    total = sum(exact_counts.values())
    df = spark.createDataFrame(rows, "pattern string, n_matches bigint")
    estimates = dict(
        collect_rows(approximate.find_frequent_patterns(df, share=0.03, error=0.01))
    )
    assert {pattern for pattern, n in exact_counts.items() if n >= 0.03 * total} <= set(
        estimates
    )
    for pattern, estimate in estimates.items():
        assert exact_counts[pattern] >= 0.02 * total
        assert 0 < exact_counts[pattern] - estimate <= 0.01 * total


def test_daily_sketches_count_distinct_origins_across_days(spark):
    matches_df = spark.range(200_000).select(
        (col("id") % 7).alias("day"),
        lit("p").alias("pattern"),
        (col("id") % 50_000).alias("origin"),
    )
    [(_, n_days, estimate)] = collect_rows(
        approximate.combine_sketches(
            approximate.build_daily_sketches(matches_df, "origin")
        )
    )
    assert n_days == 7 and estimate == pytest.approx(50_000, rel=0.03)


def test_tiled_cooccurrence_matches_brute_force(spark):
    rows = list(make_labeled_match_counts(60))
    by_doc = group_by_key((r[0], r[2]) for r in rows)
    support = Counter(r[2] for r in rows)
    pairs = Counter(
        pair
        for patterns in by_doc.values()
        for pair in combinations(sorted(patterns), 2)
    )
    expected = [
        (a, b, n, n / (support[a] + support[b] - n)) for (a, b), n in pairs.items()
    ]
    counts_df = spark.createDataFrame(rows, MATCH_COUNTS_SCHEMA)
    assert_rows_equal(
        compute_cooccurrence(counts_df, "doc_id", tile_patterns=5), expected
    )


def test_classifier_predicts_held_out_texts(spark, tmp_path):
    counts_df = spark.createDataFrame(
        list(make_labeled_match_counts(300)), MATCH_COUNTS_SCHEMA
    )
    MatchClassifier.train(counts_df.where("doc_id < 200"), "doc_id", 18).save(
        str(tmp_path)
    )
    model = MatchClassifier.load(spark, str(tmp_path))
    predictions = collect_rows(
        model.predict(counts_df.where("doc_id >= 200").drop("label"), "doc_id")
    )
    assert len(predictions) == 100
    assert (
        sum(predicted == "xyz"[doc_id % 3] for doc_id, predicted, _ in predictions)
        >= 95
    )


def test_classifier_predicts_null_without_training_data(spark):
    counts_df = spark.createDataFrame(
        [(1, None, "a", 2), (2, None, None, 0)], MATCH_COUNTS_SCHEMA
    )
    model = MatchClassifier.train(counts_df.limit(0), "doc_id", 1)
    assert_rows_equal(
        model.predict(counts_df, "doc_id"), [(1, None, None), (2, None, None)]
    )


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    by_doc = {
        1: {"a": 1, "b": 3},
        2: {"a": 7, "b": 21},
        3: {"a": 3, "b": 1},
        4: {"b": 5},
    }
    rows = [
        (doc_id, None, *item)
        for doc_id, counts in by_doc.items()
        for item in counts.items()
    ]
    assignments = collect_rows(
        cluster_profiles(
            spark.createDataFrame(rows, MATCH_COUNTS_SCHEMA), "doc_id", "label", 8
        )
    )
    members = group_by_key(
        (cluster, doc_id) for doc_id, cluster, _ in sorted(assignments)
    )
    assert sorted(members.values()) == [[1, 2], [3], [4]]
    assert {distance for _, _, distance in assignments} == {0.0}


def test_clusters_do_not_depend_on_partitioning(spark, cramped):
    rows = list(make_labeled_match_counts(90))
    first, second = (
        collect_rows(
            cluster_profiles(
                session.createDataFrame(rows, MATCH_COUNTS_SCHEMA), "doc_id", "label", 5
            )
        )
        for session in (spark, cramped)
    )
    assert sorted(first) == sorted(second)
    assert {cluster for _, cluster, _ in first} == set(range(5))


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "NEARER_BY", -1.0)
    counts_df = spark.createDataFrame(
        [(1, None, "a", 1), (2, None, "b", 1)], MATCH_COUNTS_SCHEMA
    )
    with pytest.raises(ArithmeticError, match="0 of 2"):
        cluster_profiles(counts_df, "doc_id", "label", 2)


def test_rollup_of_empty_input_returns_one_row_of_zeros(spark):
    totals_df = spark.createDataFrame([], "kind string, n_matches bigint")
    assert_rows_equal(rollup_totals(totals_df, ["kind"]), [("all", None, 0, 0, 0)])
