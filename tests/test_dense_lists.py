"""Tests for a list of short patterns, too large to compile on one worker, that match everywhere."""

import random
from collections import Counter
from itertools import product

import pytest

from needlemill.operators.search import PatternSearch
from tests.support import assert_rows_equal, override_limits, shuffle_records_written

BASES = "".join(random.Random(0).choices("AC😀", k=6_000))
TEXTS = [*(BASES[pos : pos + 60] for pos in range(0, 6_000, 60)), BASES[:450], None, ""]
PATTERNS = [*map("".join, product("AC😀", repeat=4)), "A", "AC", BASES[190:215]]
EXPECTED_MATCHES = [
    (doc_id, pos, pattern)
    for doc_id, text in enumerate(TEXTS)
    for pos in range(len(text or ""))
    for pattern in PATTERNS
    if text.startswith(pattern, pos)
]
EXPECTED_MATCH_COUNTS = Counter(pattern for *_, pattern in EXPECTED_MATCHES)
LIMITS = {"broadcast_chars": 100, "block_chars": 200}


@pytest.fixture(scope="module")
def search(spark):
    with override_limits(spark, **LIMITS):
        return PatternSearch(spark.createDataFrame(zip(PATTERNS), "pattern string"))


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string")


def test_totals_are_aggregated_before_shuffle(spark, search, texts, tmp_path):
    n_texts = Counter(
        pattern for _, pattern in {(doc_id, pat) for doc_id, _, pat in EXPECTED_MATCHES}
    )
    expected = [
        (pattern, n, n_texts[pattern]) for pattern, n in EXPECTED_MATCH_COUNTS.items()
    ]
    with shuffle_records_written(spark, tmp_path / "log") as shuffle_counts:
        assert_rows_equal(search.pattern_totals(texts), expected)
    assert sum(shuffle_counts) < n_texts.total() / 3


def test_saved_search_finds_all_matches(spark, search, texts, tmp_path):
    with override_limits(spark, **LIMITS):
        search.save(str(tmp_path))
        assert_rows_equal(
            PatternSearch.load(spark, str(tmp_path)).matches(texts), EXPECTED_MATCHES
        )


def test_partial_counts_are_preaggregated_and_sum_to_totals(search, texts):
    rows = search.partial_counts(texts).collect()
    totals = Counter()
    for pattern, n_matches in rows:
        totals[pattern] += n_matches
    assert totals == EXPECTED_MATCH_COUNTS
    assert len(rows) < 10 * len(PATTERNS)
