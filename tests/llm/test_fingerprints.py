import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substr

from needlemill.llm import fingerprints
from needlemill.llm.buffers import hash_slices, mix64, text_bytes
from needlemill.llm.fingerprints import (
    entropy_scores,
    fingerprint,
    fit_entropy_ranks,
    fingerprint_similarity,
)
from needlemill.llm.neighbouring import DocumentRing
from needlemill.llm.queries import revision_similarity
from tests.llm.support import random_prose, table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_entropy_ranks(
        table(spark, [(n, random_prose(500, n)) for n in range(40)] + [(None, None)])
    )


def compute_entropy_scores(text, width=64):
    return entropy_scores(*text_bytes(pa.array([text])), width)[: 1 - width].tolist()


def hash_features(features):
    data, offsets = text_bytes(pa.array(features, pa.binary()))
    return hash_slices(data, offsets[:-1], offsets[1:]).tolist()


def reference_digest(text, entropy_ranks):
    content = text.encode()
    ranks = [entropy_ranks.wide[score] for score in compute_entropy_scores(text)]
    windows = (
        range(max(n, 0), min(n + 64, len(ranks))) for n in range(-63, len(ranks))
    )
    votes = Counter(min(window, key=ranks.__getitem__) for window in windows if window)
    hashes = hash_features(
        dict.fromkeys(
            content[pos : pos + 64] for pos in sorted(votes) if votes[pos] >= 16
        )
    )

    narrow_hashes = hash_features(
        [content[pos : pos + 8] for pos in range(len(content) - 7)] or [content]
    )
    ranked = sorted(
        set(
            zip(
                [
                    entropy_ranks.narrow[score]
                    for score in compute_entropy_scores(text, 8)
                ]
                or [0],
                narrow_hashes,
            )
        )
    )
    fallback_hashes = [value for _, value in ranked[: max(32 - len(hashes), 0)]]
    hashes += mix64(np.array(fallback_hashes, np.uint64)).tolist()
    bits = np.zeros((math.ceil(len(hashes) / 160), 2_048), bool)
    for index, value in enumerate(hashes):
        bits[index // 160, [value >> shift & 2_047 for shift in range(0, 55, 11)]] = (
            True
        )
    return np.packbits(bits).tobytes()


def reference_similarity(*digests):
    left_filters, right_filters = (
        [int.from_bytes(d[pos : pos + 256]) for pos in range(0, len(d), 256)]
        for d in digests
    )

    def score_pair(left, right):
        min_bits, max_bits = sorted([left.bit_count(), right.bit_count()])
        overlap = (left & right).bit_count() / min_bits
        expected = max_bits / 2_048
        tail_bound = math.prod(
            (b / a) ** (a * min_bits)
            for a, b in [(overlap, expected), (1 - overlap, 1 - expected)]
            if a
        )
        return (
            max(overlap - expected, 0) / (1 - expected)
            if tail_bound * len(left_filters) * len(right_filters) <= 1e-6
            else 0.0
        )

    def compute_containment(filters, candidates):
        weighted_scores = (
            bloom.bit_count() * max(score_pair(bloom, other) for other in candidates)
            for bloom in filters
        )
        return sum(weighted_scores) / sum(bloom.bit_count() for bloom in filters)

    return max(
        compute_containment(left_filters, right_filters),
        compute_containment(right_filters, left_filters),
    )


def compute_similarities(spark, entropy_ranks, pairs):
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    digests = (fingerprint(col(name), entropy_ranks) for name in "ab")
    return [
        value
        for _, value in sorted(
            collect_rows(pairs_df.select("n", fingerprint_similarity(*digests)))
        )
    ]


@pytest.mark.parametrize("width", [8, 64])
def test_entropy_scores_match_sliding_window_entropy(width):
    text = random_prose(60, 0) + "a" * 70 + "".join(map(chr, range(32, 112)))
    content = text.encode()
    histograms = (
        Counter(content[pos : pos + width]).values()
        for pos in range(len(content) - width + 1)
    )
    expected = [
        -1_000 * sum(n / width * math.log(n / width, width) for n in counts)
        for counts in histograms
    ]
    assert compute_entropy_scores(text, width) == pytest.approx(expected, abs=1.1)


def test_rare_entropies_rank_first_and_padding_last(rarity):
    most_common_score = Counter(
        compute_entropy_scores(random_prose(3_000, "other"))
    ).most_common(1)[0][0]
    assert sorted(rarity.wide) == sorted(rarity.narrow) == list(range(1_001))
    assert rarity.wide[990] < rarity.wide[most_common_score] < rarity.wide[0]


@pytest.mark.parametrize("block_bytes", [100, 1 << 17])
def test_digests_match_reference_regardless_of_batching(
    rarity, monkeypatch, block_bytes
):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", block_bytes)
    texts = [
        "",
        "short",
        "x" * 63,
        "x" * 64,
        random_prose(2_500, 1),
        "ab" * 300,
        random_prose(30, 2) * 4,
        "",
    ]
    texts += [
        "tiny",
        *(
            random_prose(40, 3).encode("ascii", "ignore").decode()[:n]
            for n in (127, 128)
        ),
    ]
    digests = fingerprints._compute_digests(
        pa.array(texts), np.array([[*r, 1_001] for r in rarity], np.int32)
    )
    assert digests.to_pylist() == [reference_digest(text, rarity) for text in texts]
    assert len(digests[4].as_py()) > 256


def test_similarity_is_proportional_to_overlap(spark, rarity):
    text = random_prose(1_200, 1)
    other = random_prose(1_200, 2)
    prefix_lengths = [len(text) * quarters // 4 for quarters in range(5)]
    pairs = [(text, text[:length] + other[length:]) for length in prefix_lengths]
    scores = compute_similarities(spark, rarity, pairs + [pair[::-1] for pair in pairs])
    assert scores[:5] == scores[5:] == sorted(scores[:5])
    assert scores[:5] == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.12)


@pytest.mark.parametrize("n_words", [4, 10, 18])
def test_short_text_is_similar_to_edited_copy_but_not_unrelated_text(
    spark, rarity, n_words
):
    text = random_prose(n_words, 1)
    other = random_prose(n_words, 2)
    prefix_length = 2 * len(text) // 3
    candidates = [
        text[:prefix_length] + other[prefix_length:],
        other,
        random_prose(900, 3),
    ]
    edited_score, *unrelated_scores = compute_similarities(
        spark, rarity, [(text, candidate) for candidate in candidates]
    )
    assert 0.4 < edited_score < 0.8 and max(unrelated_scores) < 0.2


def test_edit_similarity_is_stable_across_text_lengths(spark, rarity):
    sizes = [40, 63, 64, 110, 127, 128, 150, 250, 500, 1_000, 2_000, 4_000]
    pairs = []
    for size, seed in product(sizes, range(30)):
        text = random_prose(2_000, size + seed).encode("ascii", "ignore").decode()
        pairs.append((text[:size], text[: size - size // 3] + text[-(size // 3) :]))
    scores = np.reshape(compute_similarities(spark, rarity, pairs), (len(sizes), -1))
    assert scores.mean(axis=1) == pytest.approx([0.6] * len(sizes), abs=0.08)
    assert scores.min() > 0.2


def test_short_texts_have_no_false_positives_against_long_text(spark, rarity):
    digest = fingerprint(col("text"), rarity)
    long_text_digest = (
        table(spark, [(0, random_prose(200_000, 0))]).select(digest).first()[0]
    )
    short_texts_df = table(spark, enumerate(["", *(f"{i:x}" for i in range(500))]))
    assert (
        short_texts_df.agg(
            F.max(fingerprint_similarity(digest, lit(long_text_digest)))
        ).first()[0]
        == 0
    )


def test_revision_similarity_matches_reference(cramped, rarity):
    shared = random_prose(2_200, 0)
    texts = [
        None,
        "",
        "ab",
        shared,
        shared[2_000:] + random_prose(900, 1),
        shared[:90],
        random_prose(20, 2),
    ]
    ring = DocumentRing.of(
        table(cramped, [*((-n, text) for n, text in enumerate(texts)), (None, "x")])
    )
    edited = concat(substr("text", lit(30)), F.left(ring.of_next("text"), lit(40)))
    expected = []
    for index, (text, next_text) in enumerate(
        pairwise(text or "" for text in texts + texts[:1])
    ):
        digest, *other_digests = (
            reference_digest(t, rarity)
            for t in (text, text[29:] + next_text[:40], next_text)
        )
        expected.append(
            (-index, *(reference_similarity(digest, other) for other in other_digests))
        )
    result_df = revision_similarity(ring, edited, rarity)
    assert_rows_equal(result_df.select("doc_id", "near_edited", "near_next"), expected)


def test_handles_edge_case_rows(spark, rarity):
    long_text = random_prose(300_000, 0)
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", "a"),
        (long_text, long_text),
        (long_text, random_prose(99, 1)),
    ]
    *scores, excerpt_score = compute_similarities(
        spark, rarity, [*pairs, (long_text, long_text[-900:])]
    )
    assert scores == pytest.approx([1, 0, 1, 1, 0], abs=0.05) and excerpt_score > 0.4
    df = with_conflicting_columns(table(spark, [(1, "a")]), "score n")
    assert fit_entropy_ranks(df) == fit_entropy_ranks(table(spark, []))
    null_digest = lit(None).cast("binary")
    assert (
        df.select(
            fingerprint_similarity(fingerprint(df.text, rarity), null_digest)
        ).first()[0]
        == 0
    )


def test_empty_input_returns_no_rows(spark, rarity):
    assert table(spark, []).select(fingerprint(col("text"), rarity)).collect() == []
