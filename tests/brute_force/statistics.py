import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.brute_force.basics import group_by_key, search, starts, non_empty_patterns
from tests.brute_force.matches import dna_patterns


def counts(matches):
    return Counter(pattern for _, pattern in matches)


def texts_by_pattern(search_results):
    """Map each pattern to a ``(row, match count)`` pair for every text that contains it."""
    return group_by_key(
        (pattern, (row, n))
        for row, matches in search_results
        for pattern, n in counts(matches).items()
    )


def match_totals_rollup(warehouse):
    groups = {("all", None, None): []} | group_by_key(
        (key, len(matches))
        for row, matches in warehouse.standing_matches
        for key in [
            ("origin", row.kind, row.origin),
            ("kind", row.kind, None),
            ("all", None, None),
        ]
    )
    return [
        (*key, len(totals), sum(n > 0 for n in totals), sum(totals))
        for key, totals in groups.items()
    ]


def matches_per_pattern(warehouse):
    by_pattern = dict.fromkeys(warehouse.standing, []) | texts_by_pattern(
        warehouse.standing_matches
    )
    return [
        (pattern, sum(n for _, n in texts), len(texts))
        for pattern, texts in by_pattern.items()
    ]


def count_all_registered_patterns(warehouse):
    patterns = non_empty_patterns(row.pattern for row in warehouse.patterns)
    by_pattern = texts_by_pattern(
        (row, search(row.text, patterns)) for row in warehouse.texts
    )
    return [
        (pattern, sum(n for _, n in texts), len(texts))
        for pattern, texts in by_pattern.items()
    ]


def matches_per_text(warehouse):
    for row, matches in warehouse.standing_matches:
        pattern_counts = counts(matches)
        top_pattern = min(
            pattern_counts, key=lambda p: (-pattern_counts[p], p), default=None
        )
        yield row.doc_id, len(matches), len(pattern_counts), top_pattern


def texts_with_match(warehouse):
    return [
        (row.doc_id, row.set_id) for row, matches in warehouse.own_matches if matches
    ]


def texts_without_match(warehouse):
    return [
        (row.doc_id, None if row.text is None else len(row.text))
        for row, matches in warehouse.standing_matches
        if not matches
    ]


def first_last_occurrence(warehouse):
    return [
        (row.doc_id, pattern, row.text.find(pattern), row.text.rfind(pattern), n)
        for row, matches in warehouse.standing_matches
        for pattern, n in counts(matches).items()
    ]


def top_texts_per_pattern(warehouse):
    for pattern, texts in texts_by_pattern(warehouse.standing_matches).items():
        top_texts = sorted((-n, row.doc_id) for row, n in texts)[:5]
        yield from (
            (pattern, rank, doc_id, -n) for rank, (n, doc_id) in enumerate(top_texts, 1)
        )


def pattern_cooccurrence(warehouse):
    by_pattern = texts_by_pattern(warehouse.standing_matches)
    pair_counts = Counter(
        pair
        for _, matches in warehouse.standing_matches
        for pair in combinations(sorted(counts(matches)), 2)
    )
    return [
        (a, b, n, n / (len(by_pattern[a]) + len(by_pattern[b]) - n))
        for (a, b), n in pair_counts.items()
    ]


def nearby_match_pairs(warehouse):
    pairs = []
    for row, matches in warehouse.standing_matches:
        patterns_by_start = group_by_key(matches)
        for start, first in matches:
            for gap in range(21):
                for second in patterns_by_start.get(start + len(first) + gap, ()):
                    pairs.append(((first, second), (gap, row.doc_id)))
    return [
        (
            *pair,
            len(occurrences),
            len({doc_id for _, doc_id in occurrences}),
            min(occurrences)[0],
        )
        for pair, occurrences in group_by_key(pairs).items()
    ]


def pattern_set_hit_rates(warehouse):
    matches_by_set = group_by_key(
        (row.set_id, matches) for row, matches in warehouse.own_matches
    )
    for row in warehouse.pattern_sets:
        patterns, match_lists = warehouse.lists.get(
            row.set_id, set()
        ), matches_by_set.get(row.set_id, [])
        unmatched = patterns - {
            pattern for matches in match_lists for _, pattern in matches
        }
        n_matched = sum(map(bool, match_lists))
        hit_rate = n_matched / len(match_lists) if match_lists else None
        yield row.set_id, len(patterns), len(unmatched), len(
            match_lists
        ), n_matched, hit_rate


def markup_counts_in_pages(warehouse):
    for row in warehouse.pages:
        for pattern in ("<p", "<p>", "</p>", "<a ", "<script", "<!--"):
            positions = starts(row.html, pattern)
            yield row.page_id, pattern, len(positions), min(positions, default=None)


def match_density_windows(warehouse):
    for stream, text in warehouse.streams.items():
        by_window = group_by_key(
            (pos // 1000, pattern) for pos, pattern in warehouse.stream_matches[stream]
        )
        for start in range(0, len(text), 1000):
            patterns = by_window.get(start // 1000, [])
            yield stream, start, len(text[start : start + 1000]), len(patterns), len(
                set(patterns)
            )


def motif_enrichment(warehouse):
    texts = [row.text for row in warehouse.texts if row.kind == "dna" and row.text]
    runs = [run for text in texts for run in re.findall("[ACGT]+", text)]
    base_counts = Counter("".join(runs))
    pair_counts = Counter(pair for run in runs for pair in pairwise(run))
    for pattern in dna_patterns(warehouse):
        expected = float(sum(max(len(run) - len(pattern) + 1, 0) for run in runs))
        expected *= base_counts[pattern[0]] / max(base_counts.total(), 1)
        for a, b in pairwise(pattern):
            expected *= pair_counts[a, b] / max(
                sum(pair_counts[a, base] for base in "ACGT"), 1
            )
        observed = sum(len(starts(text, pattern)) for text in texts)
        yield pattern, observed, expected, observed / expected if expected else None


def verify_approx_origins_per_pattern(warehouse, rows):
    by_pattern = texts_by_pattern(
        pair for pair in warehouse.standing_matches if pair[0].origin is not None
    )
    assert sorted(pattern for pattern, _, _ in rows) == sorted(by_pattern)
    for pattern, n_days, n_origins in rows:
        assert n_days == len({row.received_at.date() for row, _ in by_pattern[pattern]})
        exact_count = len({row.origin for row, _ in by_pattern[pattern]})
        assert abs(n_origins - exact_count) <= max(0.05 * exact_count, 2)


def verify_approx_frequent_patterns(warehouse, rows):
    exact_counts = {
        pattern: n for pattern, n, _ in count_all_registered_patterns(warehouse)
    }
    total = sum(exact_counts.values())
    estimates = dict(rows)
    assert len(estimates) == len(rows)
    assert {
        pattern for pattern, n in exact_counts.items() if n >= 0.0005 * total
    } <= set(estimates)
    for pattern, estimate in rows:
        assert exact_counts[pattern] >= 0.0004 * total
        assert abs(estimate - exact_counts[pattern]) <= 0.0001 * total


def verify_approx_match_gap_quantiles(warehouse, rows):
    gaps = group_by_key(
        (pattern, later - earlier)
        for matches in warehouse.stream_matches.values()
        for pattern, positions in group_by_key(match[::-1] for match in matches).items()
        for earlier, later in pairwise(positions)
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (p, len(values)) for p, values in gaps.items()
    )
    for pattern, n_gaps, *quantiles in rows:
        sorted_gaps = sorted(gaps[pattern])
        tolerance = 0.01 * n_gaps + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_gaps, value) + 1
            max_rank = bisect_right(sorted_gaps, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n_gaps <= max_rank + tolerance
            )


def verify_estimate_matches_from_sample(warehouse, rows):
    expected = {
        row.doc_id: (row.kind, len(matches))
        for row, matches in warehouse.standing_matches
    }
    assert len({row[0] for row in rows}) == len(rows)
    assert all(expected[doc_id] == (kind, n) for doc_id, kind, n, _ in rows)
    for kind, totals in group_by_key(expected.values()).items():
        sample = [row for row in rows if row[1] == kind]
        assert abs(len(sample) - len(totals) / 10) <= 1.5 * math.sqrt(len(totals)) + 1
        estimate = 10 * sum(row[2] for row in sample)
        assert all(row[3] == estimate for row in sample)
        assert abs(estimate - sum(totals)) <= 15 * math.hypot(*totals)


def verify_prefilter_candidate_texts(warehouse, rows):
    candidates = {doc_id for (doc_id,) in rows}
    non_empty = [row for row in warehouse.texts if row.text]
    hits = {
        row.doc_id
        for row in non_empty
        if any(probe in row.text for probe in warehouse.probes)
    }
    assert len(candidates) == len(rows)
    assert hits <= candidates <= {row.doc_id for row in non_empty}
    assert len(candidates - hits) <= 5 + 0.02 * (len(warehouse.texts) - len(hits))


def verify_classify_texts_by_matches(warehouse, rows):
    """Check predictions against naive Bayes with add-one smoothing, up to rounding and ties."""
    features = {
        row.doc_id: counts(matches) for row, matches in warehouse.standing_matches
    }
    training = group_by_key(
        (row.label, features.pop(row.doc_id))
        for row in warehouse.texts
        if row.label is not None and row.doc_id % 5
    )
    totals = {
        label: sum(doc_features, Counter()) for label, doc_features in training.items()
    }
    assert sorted(row[0] for row in rows) == sorted(features)
    for doc_id, predicted, confidence in rows:
        scores = {
            label: math.log(len(training[label]))
            + sum(
                n
                * math.log(
                    (pattern_counts[pattern] + 1)
                    / (pattern_counts.total() + len(warehouse.standing))
                )
                for pattern, n in features[doc_id].items()
            )
            for label, pattern_counts in totals.items()
        }
        if not scores:
            assert predicted is None and confidence is None
            continue
        assert scores[predicted] == pytest.approx(max(scores.values()), abs=1e-6)
        normalizer = sum(
            math.exp(score - scores[predicted]) for score in scores.values()
        )
        assert confidence == pytest.approx(1 / normalizer, abs=1e-6)


def verify_cluster_texts_by_matches(warehouse, rows):
    matched = [
        (row, counts(matches)) for row, matches in warehouse.standing_matches if matches
    ]
    assert sorted(row[0] for row in rows) == sorted(row.doc_id for row, _ in matched)
    if not matched:
        return
    assignments = {doc_id: (cluster, distance) for doc_id, cluster, distance in rows}
    clusters, distances = np.array([assignments[row.doc_id] for row, _ in matched]).T
    count_vectors = np.array(
        [[counter[pattern] for pattern in warehouse.standing] for _, counter in matched]
    )
    features = count_vectors / np.linalg.norm(count_vectors, axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        indices = np.unique(labels, return_inverse=True)[1]
        centroids = [
            features[indices == index].mean(axis=0)
            for index in range(indices.max() + 1)
        ]
        distance_matrix = np.array(
            [np.linalg.norm(features - centroid, axis=1) for centroid in centroids]
        )
        return distance_matrix[indices, range(len(indices))], distance_matrix.min(
            axis=0
        )

    directions = (tuple(vector // np.gcd.reduce(vector)) for vector in count_vectors)
    clusters_by_direction = group_by_key(zip(directions, clusters))
    assert all(
        len(set(cluster_ids)) == 1 for cluster_ids in clusters_by_direction.values()
    )
    assert set(clusters) <= set(range(8)) and len(set(clusters)) == min(
        len(clusters_by_direction), 8
    )
    assigned_distances, nearest_distances = compute_centroid_distances(clusters)
    assert distances == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances - nearest_distances <= 0.001) >= 0.95
    kinds = [repr(row.kind) for row, _ in matched]
    if len(set(kinds)) <= 8:
        assert (assigned_distances**2).sum() <= (
            compute_centroid_distances(kinds)[0] ** 2
        ).sum() + 1e-9
