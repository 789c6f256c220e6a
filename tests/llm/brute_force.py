"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import math
import re
from collections import defaultdict
from functools import cache
from itertools import combinations, groupby
from operator import eq

import numpy as np

from needlemill.llm.buffers import hash_slices
from tests.llm.support import positions_to_ranges


def deduplicate_bytes(docs, window):
    """Yield ``(doc_id, removed ranges, remaining bytes)`` per ``(doc_id, text)``. IDs must be unique."""
    seen = set()
    for doc_id, text in sorted(docs):
        content, covered = (text or "").encode(), set()
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                covered.update(range(start, start + window))
            seen.add(content[start : start + window])
        yield doc_id, positions_to_ranges(covered), _remove_covered_bytes(
            content, covered
        )


def deduplicate_sentences(docs, rule):
    """Remove duplicate sentence spans and yield ``(doc_id, remaining text, removed ranges)``."""
    seen = set()
    for doc_id, text in sorted(docs):
        content, covered = (text or "").encode(), set()
        starts = _sentence_starts(content, rule.longest_sentence)
        boundaries = [*starts, len(content)]
        for start_index, start in enumerate(starts):
            for end_index in range(start_index + 1, len(boundaries)):
                span = tuple(content[start : boundaries[end_index]].split())
                if (
                    end_index - start_index >= rule.n_sentences
                    and len(span) >= rule.least_words
                ):
                    if span in seen:
                        covered.update(range(start, boundaries[end_index]))
                    seen.add(span)
                    break
        yield doc_id, text and _remove_covered_bytes(
            content, covered
        ).decode(), positions_to_ranges(covered)


def shingles(text, n_words=5):
    tokens = (text or "").lower().encode().split()
    starts = range(max(len(tokens) - n_words + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + n_words]) for start in starts}


def similar_pairs(docs, threshold=0.8, n_words=5):
    shingle_sets = [(doc_id, shingles(text, n_words)) for doc_id, text in sorted(docs)]
    return [
        (left_id, right_id, jaccard)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and (jaccard := len(left & right) / len(left | right)) >= threshold
    ]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def classes(docs, threshold=0.8, n_words=5):
    edges = [pair[:2] for pair in similar_pairs(docs, threshold, n_words)]
    roots = components([doc_id for doc_id, _ in docs], edges)
    return [
        (node, root, sum(node in edge for edge in edges))
        for node, root in roots.items()
    ]


def exact_knn(vectors, query_ids, k):
    """Yield the top-k ``(query_id, rank, vec_id, distance)`` per query from a dict of valid vectors."""
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        neighbours = sorted(
            (float(np.sqrt(np.square(np.array(vector, float) - query).sum())), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        for rank, (distance, vec_id) in enumerate(neighbours[:k], 1):
            yield query_id, rank, vec_id, distance


def targets(sizes, weights, budget, max_repeats):
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    capped = set()
    while True:
        remaining = budget * sum(sizes.values()) - sum(
            max_repeats * sizes[source] for source in capped
        )
        total_weight = (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        shares = {
            source: remaining * weights[source] / total_weight
            for source in sizes.keys() - capped
        }
        over_cap = {
            source
            for source, share in shares.items()
            if share > max_repeats * sizes[source]
        }
        if not over_cap:
            return shares | {
                source: float(max_repeats * sizes[source]) for source in capped
            }
        capped |= over_cap


def min_bin_count(items, capacity, loads=()):
    if not items:
        return len(loads)
    first, *rest = items
    packings = [(*loads, first)] + [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        min_bin_count(rest, capacity, packing)
        for packing in {tuple(sorted(p)) for p in packings}
    )


def periodic_runs(words, min_words=6, min_copies=4):
    """Return ``(start, length, period)`` runs sorted by start and period, trying shorter periods first."""
    min_periods = {}
    for period in range(1, len(words) // min_copies + 1):
        start = 0
        for is_equal, pairs in groupby(map(eq, words, words[period:])):
            n_pairs = len(list(pairs))
            if is_equal and n_pairs + period >= max(min_words, min_copies * period):
                min_periods.setdefault((start, n_pairs + period), period)
            start += n_pairs
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def remove_repeated_words(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def run_report(doc_id, words):
    """Build a document's row of the periodic run report from its words, given as bytes."""
    runs = periodic_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1_000 * longest[1] // longest[2]) if runs else (None,) * 4
    )
    payloads = b"".join(b"%d,%d,%d\n" % run for run in runs), b" ".join(
        remove_repeated_words(words, runs)
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(p).hexdigest() for p in payloads),
    )


def deduplicate_lines(docs, min_documents=3, min_chars=20):
    """Deduplicate lines across documents and yield ``(doc_id, remaining text, dropped line numbers)``."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").encode().split(b"\n"):
            doc_ids_by_line[line.strip().lower()].add(doc_id)
    for doc_id, text in docs:
        retained_lines, dropped_line_numbers = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            key = line.encode().strip().lower()
            is_duplicate = (
                len(key.decode()) >= min_chars
                and len(doc_ids_by_line[key]) >= min_documents
            )
            if is_duplicate and doc_id != max(doc_ids_by_line[key]):
                dropped_line_numbers.append(line_number)
            else:
                retained_lines.append(line)
        yield doc_id, text and "\n".join(retained_lines), dropped_line_numbers


def principal_axes(vectors):
    """Return the covariance eigenvalues in descending order and their eigenvectors as rows."""
    centred = np.array(vectors, float) - np.mean(vectors, axis=0)
    eigenvalues, axes = np.linalg.eigh(centred.T @ centred / len(centred))
    axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[::-1]]
    return eigenvalues[::-1], np.array(axes)


def whitening_report(vectors):
    """Yield ``(vec_id, component, n, deviation, whitened, explained)`` for ``(vec_id, vector)`` pairs."""
    points = [
        (vec_id, tuple(math.floor(256 * entry) for entry in vector))
        for vec_id, vector in vectors
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    distinct = list({point for _, point in points})
    n = len(distinct)
    sums = [sum(entries) for entries in zip(*distinct)]
    eigenvalues, axes = principal_axes(distinct)
    for vec_id, point in points:
        deviations = [n * entry - total for entry, total in zip(point, sums)]
        for component, (variance, axis) in enumerate(zip(eigenvalues[:4], axes), 1):
            whitened = float(axis @ deviations / n / variance**0.5)
            explained = float(variance / eigenvalues.sum())
            yield vec_id, component, n, sum(
                d * d for d in deviations
            ), whitened, explained


def _remove_covered_bytes(content, covered):
    return bytes(byte for offset, byte in enumerate(content) if offset not in covered)


@cache
def _word_hash(word):
    (value,) = hash_slices(
        np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
    )
    return int(value) >> 36


def _sentence_starts(content, max_words):
    words = list(re.finditer(rb"\S+", content))
    ends = {
        index
        for index, (word, next_word) in enumerate(zip(words, [*words[1:], None]))
        if next_word is None
        or re.search(rb"""[.!?]["')\]]?\Z""", word[0])
        or re.search(rb"[\r\n]", content[word.end() : next_word.start()])
    }
    windows = (
        range(start, start + max_words) for start in range(len(words) - max_words + 1)
    )
    forced_splits = {
        min(
            window,
            key=lambda i: (words[i][0][-1] not in b",:;", _word_hash(words[i][0])),
        )
        for window in windows
        if ends.isdisjoint(window)
    }
    ends |= {-1, *forced_splits}
    return [word.start() for index, word in enumerate(words) if index - 1 in ends]
