import math
import random

import numpy as np
import pyarrow as pa
import pytest

from needlemill.llm import minhash, tiles
from needlemill.llm.components import connected_components, local_roots
from needlemill.llm.frames import scratch_tables
from needlemill.llm.jaccard_join import (
    class_ids,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from needlemill.llm.minhash import SimilarityConfig
from tests.llm import brute_force
from tests.llm.support import random_prose, table, with_conflicting_columns, words
from tests.support import assert_rows_equal, shuffle_records_written


def make_edited_text(n_words, seed, n_edits, rng):
    edited = words(n_words, seed)
    for position in rng.sample(range(n_words), n_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


@pytest.fixture(scope="module")
def docs():
    """A large cluster near the threshold, small clusters, and a chain with dissimilar endpoints."""
    rng = random.Random(0)
    texts = [make_edited_text(120, 0, rng.choice([1, 1, 2, 3]), rng) for _ in range(70)]
    texts += [make_edited_text(60 + n // 3, 1 + n // 3, n % 3, rng) for n in range(45)]
    texts += [
        " ".join(words(400, "chain")[start : start + 100])
        for start in range(0, 300, 10)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def compute_band_words(texts):
    hashes = minhash.shingle_hashes(pa.array(map(" ".join, texts)), 5)
    return minhash.pack_bands(
        minhash.compute_signatures(*hashes, SimilarityConfig()), SimilarityConfig()
    )


@pytest.mark.parametrize("block_docs", [8, 512])
def test_classes_and_link_counts_match_brute_force(cramped, docs, block_docs):
    docs = docs + [
        (1_000 + n, docs[n % 3][1].upper().replace(" ", "\n")) for n in range(9)
    ]
    classes_df = near_duplicate_classes(table(cramped, docs), block_docs=block_docs)
    assert_rows_equal(classes_df, brute_force.classes(docs))


@pytest.mark.parametrize("n_envoys", [0, 1])
def test_class_ids_match_brute_force_with_cross_block_links(
    cramped, docs, monkeypatch, n_envoys
):
    monkeypatch.setattr(tiles, "ENVOYS_PER_BLOCK", n_envoys)
    classes_df = class_ids(table(cramped, docs), block_docs=1 + 3 * n_envoys)
    assert_rows_equal(classes_df, [row[:2] for row in brute_force.classes(docs)])


def test_class_ids_shuffle_scales_linearly_with_cluster_size(spark, tmp_path):
    def count_shuffle_records(n_docs):
        rng = random.Random(0)
        cluster_df = table(
            spark, [(n, make_edited_text(150, 0, 1, rng)) for n in range(n_docs)]
        )
        with shuffle_records_written(spark, tmp_path / str(n_docs)) as counts:
            assert_rows_equal(
                class_ids(cluster_df, block_docs=32), [(n, 0) for n in range(n_docs)]
            )
        return sum(counts)

    assert count_shuffle_records(2_000) < 4.5 * count_shuffle_records(500)


def test_cluster_is_tiled_once_across_all_bands(spark, tmp_path):
    rng, n_docs, n_blocks = random.Random(0), 512, 64
    cluster = [(n, make_edited_text(150, 0, 1, rng)) for n in range(n_docs)]
    with shuffle_records_written(spark, tmp_path / "log") as counts:
        classes_df = near_duplicate_classes(
            table(spark, cluster), block_docs=n_docs // n_blocks
        )
        assert_rows_equal(classes_df, [(n, 0, n_docs - 1) for n in range(n_docs)])
    n_bucket_rows = n_docs * SimilarityConfig().n_bands
    n_tile_rows = n_docs * n_blocks
    assert sum(counts) < 9 * n_bucket_rows + 4 * n_tile_rows


def test_family_buckets_require_repeated_collisions(spark):
    recurring = [(bucket, doc_id) for bucket in range(10) for doc_id in range(10, 30)]
    outlier = [(0, 5)]
    incidental = [
        (100 + n // 10, doc_id) for n in range(100) for doc_id in (100, 101 + n)
    ]
    rows = [(*row, 1) for row in {*recurring, *outlier, *incidental}]
    hot_buckets_df = table(spark, rows, "bucket long, doc_id long, n_shingles long")
    with scratch_tables(spark, "test") as store:
        families_df = tiles.family_buckets(hot_buckets_df, 512, store).select(
            "bucket", "doc_id"
        )
        assert_rows_equal(families_df, [(5, doc_id) for doc_id in (5, *range(10, 30))])


def test_similar_pairs_match_brute_force_with_custom_config(spark, docs):
    config = SimilarityConfig(n_words=3, threshold=0.6, band_values=3)
    pairs_df = similar_pairs(table(spark, docs), config, block_docs=16)
    assert_rows_equal(pairs_df, brute_force.similar_pairs(docs, 0.6, 3))


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "two words"),
        (5, "Two  words"),
        (6, "two"),
    ]
    docs += [(7, "a b c d e f g h"), (8, "a b c d e f g h i")]
    docs += [(9, random_prose(200_000, 0)), (10, random_prose(200_001, 0))]
    docs_df = with_conflicting_columns(
        table(spark, [*docs, docs[3], (None, "two")]), "class_id band content node"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), zip([1, 2, 3, 4, 6, 7, 9]))
    assert_rows_equal(near_duplicate_classes(docs_df), brute_force.classes(docs))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(
        near_duplicate_classes(table(spark, rows)), [(n, n, 0) for n, _ in rows]
    )
    assert_rows_equal(class_ids(table(spark, rows)), [(n, n) for n, _ in rows])


def test_pruning_thresholds_match_beta_posterior():
    config = SimilarityConfig(tolerance=1e-3)
    similarities = np.linspace(0, 1, 200_001)

    def tail_probability(n_matches, n_values):
        density = similarities**n_matches * (1 - similarities) ** (n_values - n_matches)
        return density[similarities >= 0.8].sum() / density.sum()

    for band in (1, 5, config.n_bands - 1):
        min_matches, n_values = config.least_matches[band], 5 * (band + 1)
        assert (
            tail_probability(min_matches - 1, n_values)
            < 1e-3
            <= tail_probability(min_matches, n_values)
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_each_similar_pair_once():
    signatures = compute_band_words(
        [words(300, 0)[start : start + 200] for start in (0, 15, 100)]
    )
    left, right = np.array([0, 0]), np.array([1, 2])
    candidates = [
        minhash.prune_pairs(
            left[collides],
            right[collides],
            signatures,
            np.full(3, band),
            SimilarityConfig(),
        )[1]
        for band, collides in enumerate(signatures[:, left] == signatures[:, right])
    ]
    assert np.concatenate(candidates).tolist() == [1]
    assert minhash.prune_pairs(
        left, right, signatures, np.zeros(3), SimilarityConfig()
    )[1].tolist() == [1]


def test_pair_in_family_bucket_requires_a_matching_band():
    signatures = np.zeros((SimilarityConfig().n_bands, 3), np.uint64)
    signatures[:, 1], signatures[:-1, 2] = 1, 1
    pairs = (np.array([0, 0]), np.array([1, 2]))
    collision_bands = np.full(3, minhash.ANY_BAND)
    assert minhash.prune_pairs(*pairs, signatures, collision_bands, SimilarityConfig())[
        1
    ].tolist() == [2]


def test_signature_mismatches_have_binomial_mean_and_variance():
    texts = [words(184, seed) for seed in range(300)]
    left = compute_band_words([t[:-20] for t in texts])
    right = compute_band_words([t[20:] for t in texts])
    n_mismatches = ((left ^ right).T.copy().view(np.uint8) != 0).sum(axis=1)
    jaccard = 140 / 180
    expected = 5 * SimilarityConfig().n_bands * (1 - jaccard)
    assert n_mismatches.mean() == pytest.approx(expected, rel=0.03)
    assert n_mismatches.std() == pytest.approx(math.sqrt(expected * jaccard), rel=0.15)


def test_exact_jaccard_accumulates_across_matrix_chunks(monkeypatch, docs):
    monkeypatch.setattr(minhash, "MATRIX_CELLS", 64)
    texts = [text for _, text in docs[:6]]
    left, right, expected = map(
        np.array, zip(*brute_force.similar_pairs(enumerate(texts), 0))
    )
    assert np.array_equal(
        minhash.exact_jaccard(pa.array(texts), left, right, 5), expected
    )


def test_connected_components_of_chains_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *(rng.sample(range(60, 160), 2) for _ in range(60))]
    roots = brute_force.components(range(160), edges)
    assert local_roots(160, *np.array(edges).T).tolist() == list(roots.values())
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    with scratch_tables(spark, "test") as store:
        expected = [(node, root) for node, root in roots.items() if node != root]
        assert_rows_equal(connected_components(edges_df, store), expected)
