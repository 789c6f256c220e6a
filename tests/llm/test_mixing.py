import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from needlemill.llm.cube import (
    MAX_LANDING_UNITS,
    run_flight_phase,
    run_landing_phase,
    undecided_indices,
)
from needlemill.llm.mixing import apply_mix, cyclic_weights, plan_mix, word_count
from tests.brute_force.basics import group_by_key
from tests.llm import brute_force
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

DOC_SIZES_SCHEMA = "doc_id long, source string, n_tokens long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    initial_probs = rng.random(60)
    sizes = rng.choice([5.0, 5.0, 5.0, 80.0, 300.0, 7.0], 60)
    trials = [run_flight_phase(initial_probs, sizes, rng) for _ in range(1_500)]
    for probs in trials[:50]:
        assert (
            len(undecided_indices(probs)) <= MAX_LANDING_UNITS
            and 0 <= probs.min() <= probs.max() <= 1
        )
        assert (probs.sum(), probs @ sizes) == pytest.approx(
            (initial_probs.sum(), initial_probs @ sizes)
        )
    assert np.abs(np.mean(trials, axis=0) - initial_probs).max() < 0.05


def test_landing_phase_selects_optimal_rounding():
    sizes = np.array([100.0, 60.0, 41.0, 1.0, 9.0])
    rounded = run_landing_phase(
        np.array([0.5, 0.5, 0.5, 0.5, 1.0]), sizes, np.random.default_rng(0)
    )
    assert rounded.tolist() in ([1, 0, 0, 1, 1], [0, 1, 1, 0, 1])


def test_meets_token_and_document_targets_regardless_of_partitioning(spark, cramped):
    rng = np.random.default_rng(0)
    sources = rng.choice(
        ["hot", "b", "c", "rare", None], 4_000, p=[0.6, 0.2, 0.1, 0.02, 0.08]
    )
    sizes = np.ceil(rng.lognormal(5, 1, 4_000)).astype(int).tolist()
    docs = list(zip(range(4_000), sources.tolist(), sizes))
    weights = {"hot": 3.0, "b": 1.4, "c": 1.2, "rare": 5.0, None: 0.3}

    def build_plan(session, rows):
        dfs = table(session, rows, DOC_SIZES_SCHEMA), table(
            session, weights.items(), WEIGHTS_SCHEMA
        )
        options = {"budget": 1.1, "most_repeats": 2, "block_docs": 60}
        return plan_mix(dfs[0], col("n_tokens"), dfs[1], **options)

    rows = build_plan(spark, docs).collect()
    totals = {
        source: sum(sizes)
        for source, sizes in group_by_key(doc[1:] for doc in docs).items()
    }
    targets = brute_force.targets(totals, weights, 1.1, 2)
    for source, source_rows in group_by_key((row.source, row) for row in rows).items():
        rate = targets[source] / totals[source]
        assert {row.source_size for row in source_rows} == {totals[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], rel=0.005
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=4
        )
    assert_rows_equal(build_plan(cramped, docs[::-1]), rows)


def test_handles_edge_case_rows(spark):
    docs = [
        (1, "a", "one two\tthree"),
        (1, "a", "one two\tthree"),
        (None, "a", "no id"),
    ]
    docs += [
        (2, "a", None),
        (3, "blank", " \n"),
        (4, "unweighed", "x"),
        (5, None, "w " * 500_000),
    ]
    docs_df = table(spark, docs, "doc_id long, source string, text string")
    conflicting_df = with_conflicting_columns(
        docs_df, "size stratum target copies weight"
    )
    weights = [("a", 1.0), ("a", 1.0), ("blank", 1.0), (None, 1.0), ("z", None)]
    size = word_count(col("text"))
    plan_df = plan_mix(
        conflicting_df,
        size,
        table(spark, weights, WEIGHTS_SCHEMA),
        budget=9,
        most_repeats=2,
    )
    expected = [
        (1, "a", 3, 3, 6.0, 2, 6),
        (2, "a", 0, 3, 6.0, 0, 0),
        (3, "blank", 0, 0, 0.0, 0, 0),
        (4, "unweighed", 1, 1, 0.0, 0, 0),
        (5, None, 500_000, 500_000, 1e6, 2, 1_000_000),
    ]
    assert_rows_equal(plan_df, expected)
    mixed_df = apply_mix(conflicting_df.distinct(), plan_df)
    assert mixed_df.columns == conflicting_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "copies"), [(1, "mine"), (5, "mine")] * 2
    )


def test_handles_empty_input(spark):
    docs_df = table(spark, [], DOC_SIZES_SCHEMA)
    assert (
        plan_mix(docs_df, col("n_tokens"), cyclic_weights(docs_df, [1])).collect() == []
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(cramped):
    sorted_sources = ["", "Z", "a", "src10", "src2", "\N{FULLWIDTH TILDE}", "😀", None]
    docs_df = table(cramped, zip(sorted_sources[::-1] * 2), "source string")
    assert dict(collect_rows(cyclic_weights(docs_df, [5, 2, 1]))) == dict(
        zip(sorted_sources, [5, 2, 1] * 3)
    )
