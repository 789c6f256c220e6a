"""Compare binary search over sorted patterns with a brute-force scan of every position."""

import random

import pyarrow as pa
import pytest

from needlemill.functions import sorted_patterns
from needlemill.functions.sorted_patterns import SortedPatterns


@pytest.mark.parametrize("alphabet", ["a", "ab", "a\x00é", "éè😀😁\ufeff\U0010ffff"])
@pytest.mark.parametrize("shortest", [1, 5, 17])
def test_occurrences_and_depths_match_brute_force(alphabet, shortest, monkeypatch):
    monkeypatch.setattr(sorted_patterns, "TEXT_BYTES_PER_STEP", 150)
    monkeypatch.setattr(sorted_patterns, "WINDOW_BYTES_PER_STEP", 500)
    rng = random.Random(shortest)
    non_empty_texts = [
        "".join(rng.choices(alphabet, k=size)) for size in (1, 16, 40, 90, 200)
    ]
    corpus = "".join(non_empty_texts)
    texts = [None, *non_empty_texts, "", None]
    starts = rng.choices(range(200), k=60)
    patterns = sorted(
        {
            corpus[pos : pos + shortest + extra_chars]
            for pos in starts
            for extra_chars in (0, pos % 70)
        }
    )
    rng.shuffle(patterns)
    index = SortedPatterns(pa.array(patterns))
    text_array = pa.array(texts)

    matches = [
        (row_slice.start + row, start, patterns[pattern_idx])
        for row_slice, *columns in index.occurrences(text_array)
        for row, start, pattern_idx in zip(*columns)
    ]
    positions = [
        (row, text, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text or ""))
    ]
    assert sorted(matches) == sorted(
        (row, pos, pattern)
        for row, text, pos in positions
        for pattern in patterns
        if text.startswith(pattern, pos)
    )
    states = {
        pattern[:size] for pattern in patterns for size in range(len(pattern) + 1)
    }
    assert index.depths(text_array).tolist() == [
        max(size for size in range(pos + 2) if text[pos + 1 - size : pos + 1] in states)
        for _, text, pos in positions
    ]
