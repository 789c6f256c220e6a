import math

import numpy as np
import pytest

from needlemill.llm.neighbours import build_index, nearest_neighbours, recall
from needlemill.llm.queries import PRUNING_FACTOR
from needlemill.llm.regions import Regions
from needlemill.llm.vantage_tree import TreeSearch, build_tree
from tests.llm import brute_force
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows_equal, shuffle_records_written

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def points(n_points, n_dims):
    return np.random.default_rng(n_dims).normal(size=(n_points, n_dims))


def test_larger_factor_prunes_more_and_bounds_approximation_ratio():
    vectors = points(20_000, 4)
    ids = np.arange(20_000)
    tree = build_tree(ids, vectors)
    exact, approx = (
        TreeSearch(tree, ids[:50], vectors[:50], 10, factor) for factor in (1, 3)
    )
    expected = np.sort(np.linalg.norm(vectors[:50, None] - vectors, axis=2))[:, 1:11]
    assert np.allclose(exact.distances, expected, rtol=1e-12)
    assert (expected * (1 - 1e-12) <= approx.distances).all() and (
        approx.distances <= 3 * expected
    ).all()
    assert approx.n_compared < exact.n_compared / 2 < 50 * 20_000 / 10


def test_factor_one_is_exact_with_ties_and_a_hot_vector(cramped, tmp_path):
    grid = np.random.default_rng(0).integers(1, 6, (900, 3)).astype(float).tolist()
    vectors = {
        n - 99: [2.0, 2.0, 2.0] if n % 3 == 0 else point for n, point in enumerate(grid)
    }
    vectors_df = table(cramped, list(vectors.items())[::-1], VECTORS_SCHEMA)
    build_index(vectors_df, shard_vectors=300).write.parquet(f"{tmp_path}/index")
    index_df = cramped.read.parquet(f"{tmp_path}/index")
    neighbours_df = nearest_neighbours(
        index_df, vectors_df.where("vec_id % 20 = 0"), 7, block_queries=16
    )
    assert_rows_equal(
        neighbours_df,
        brute_force.exact_knn(vectors, [n for n in vectors if n % 20 == 0], 7),
    )


def test_distance_bound_reduces_comparisons_and_keeps_neighbours_in_range():
    vectors = points(20_000, 4)
    ids = np.arange(20_000)
    tree = build_tree(ids, vectors)
    unbounded = TreeSearch(tree, ids[:50], vectors[:50], 10, 1)
    bounded = TreeSearch(tree, ids[:50], vectors[:50], 10, 1, unbounded.distances[:, 1])
    assert (bounded.ids[:, :2] == unbounded.ids[:, :2]).all()
    assert (
        np.isinf(bounded.distances[:, 2:]).all()
        and bounded.n_compared < unbounded.n_compared
    )


@pytest.mark.parametrize("origin", [0, 1e8])
def test_regions_with_points_in_search_radius_are_not_pruned(origin):
    vectors = points(5_000, 3) + origin
    regions = Regions(np.arange(500) - 7, vectors[:500])
    queries = vectors[::2]
    assignments = regions.homes(vectors)
    probes = set(zip(*regions.within(queries, np.full(len(queries), 0.2))))
    for row, query in enumerate(queries):
        in_radius = np.linalg.norm(vectors - query, axis=1) <= 0.2
        assert {(row, region) for region in assignments[in_radius]} <= probes


def test_clustered_queries_prune_most_shards_and_stay_exact(spark, tmp_path):
    clustered_points = np.repeat(points(12, 32), 200, axis=0) + 0.05 * points(2_400, 32)
    vectors = dict(enumerate(clustered_points.tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 4 = 0")
    expected = list(brute_force.exact_knn(vectors, range(0, 2_400, 4), 3))
    shuffle_counts = []
    for pivot_values in (0, 10_000):
        index_df = build_index(vectors_df, shard_vectors=20, pivot_values=pivot_values)
        with shuffle_records_written(spark, tmp_path / str(pivot_values)) as counts:
            assert_rows_equal(nearest_neighbours(index_df, queries_df, 3), expected)
        shuffle_counts.append(sum(counts))
    single_region_count, multi_region_count = shuffle_counts
    assert multi_region_count < single_region_count / 3


@pytest.mark.parametrize("shard_vectors", [8_192, 150])
@pytest.mark.parametrize("n_dims", [3, 8, 64])
def test_recall_with_production_pruning_factor(spark, n_dims, shard_vectors):
    vectors = dict(enumerate(points(3_000, n_dims).tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    index_df = build_index(vectors_df, shard_vectors=shard_vectors)
    neighbours_df = nearest_neighbours(index_df, queries_df, factor=PRUNING_FACTOR)
    exact_df = table(
        spark,
        brute_force.exact_knn(vectors, range(0, 3_000, 100), 10),
        NEIGHBOURS_SCHEMA,
    )
    assert (
        recall(neighbours_df, exact_df) >= 0.9
        and recall(exact_df.where("rank > 5"), exact_df) == 0.5
    )


@pytest.mark.parametrize("shard_vectors", [8_192, 1])
def test_handles_edge_case_rows(spark, shard_vectors):
    valid = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 0.0], 4: [5.0], 5: [1.0] * 9_000}
    valid[6] = [2.0] * 9_000
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    vectors = [*valid.items(), *enumerate(invalid, 10), (None, [1.0, 1.0])]
    vectors += [(1, [1.0, 0.0]), (2, [9.0, 9.0]), (3, None)]
    conflicting_columns = "shard block n_dims score rank region limit pivot"
    vectors_df = with_conflicting_columns(
        table(spark, vectors, VECTORS_SCHEMA), conflicting_columns
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, shard_vectors=shard_vectors), vectors_df
    )
    assert_rows_equal(neighbours_df, brute_force.exact_knn(valid, valid, 10))


def test_handles_empty_input(spark):
    vectors_df = table(spark, [], VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(build_index(vectors_df), vectors_df)
    assert neighbours_df.collect() == [] and recall(neighbours_df, neighbours_df) == 1


def test_rejects_pruning_factor_below_one():
    with pytest.raises(ValueError):
        nearest_neighbours(None, None, factor=0.5)
