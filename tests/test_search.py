import random
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit

from needlemill import PatternSearch, find_literal, find_matches
from needlemill.analytics.summaries import count_literal_matches
from needlemill.functions import scanning
from needlemill.functions.scanning import LONGEST_SCANNED_PATTERN, MATCHES_PER_BATCH
from needlemill.operators.anchors import (
    AnchorIndex,
    LengthClass,
    length_classes,
    with_rarest_anchors,
)
from needlemill.operators.blocks import split_blocks
from needlemill.operators.lookahead import MAX_LOOKAHEAD
from needlemill.operators.selection import select_leftmost_longest
from needlemill.plans.sketch import CountMinSketch
from needlemill.sources.literals import patterns_from_values, texts_from_values
from tests.brute_force import matches as brute_force
from tests.brute_force.basics import group_by_key, search, starts
from tests.support import assert_rows_equal, override_limits, collect_rows

# Each example is (patterns, text, expected start positions by pattern).
EXAMPLES = [
    (["ABC"], "ABCABCABC", {"ABC": [0, 3, 6]}),
    (["ABC"], "", {}),
    (["XYZ"], "ABCABCABC", {}),
    (["AAAA"], "AAAAAA", {"AAAA": [0, 1, 2]}),
    (["A"], "CTAGTTC", {"A": [2]}),
    (["ACGT"], "GC", {}),
    (["ACA"], "ACACAGGACAGT", {"ACA": [0, 2, 7]}),
    (["XYZ"], "ABCXYZ", {"XYZ": [3]}),
    (["AA"], "AAAA", {"AA": [0, 1, 2]}),
    (["ABC"], "AABCDEF", {"ABC": [1]}),
    (["ABBAB", "BABBA"], "ABABBABBBA", {"BABBA": [1], "ABBAB": [2]}),
    (["ABABAC", "ABAB"], "ABABAC", {"ABAB": [0], "ABABAC": [0]}),
    (["AB"], "ABABAB", {"AB": [0, 2, 4]}),
    (["ABC", "AXXA", "ABX"], "XXXXABC", {"ABC": [4]}),
    (["ABC", "BC"], "ABC", {"ABC": [0], "BC": [1]}),
    (["ABABAC", "ABAB"], "ABAB", {"ABAB": [0]}),
    (["AB", "CD"], "ACD", {"CD": [1]}),
    (["AABAAA"], "AABAAABAAA", {"AABAAA": [0, 4]}),
    (["AA"], "AAB", {"AA": [0]}),
    (["ABACABD"], "ABACABBACABD", {}),
    (["ABC"], None, {}),
    (["abc"], "ABC", {}),
    (["AB", "AB", "", None], "AB", {"AB": [0]}),
    (["éA", "A"], "éAéAé😀A", {"éA": [0, 2], "A": [1, 3, 6]}),
    (["C\nA"], "ABC\nABC", {"C\nA": [2]}),
    (["a.b", "(", r"\Q", r"x\Ey"], r"axb(\Qx\Ey", {"(": [3], r"\Q": [4], r"x\Ey": [6]}),
]
STRATEGIES = {
    "broadcast": {},
    "short blocks": {"block_chars": 1, "short_block_chars": 1},
    "attached lists": {"broadcast_chars": 1},
    "anchor joins": {"broadcast_chars": 1, "list_chars": 1, "short_block_chars": 1},
    "sieved joins": {"broadcast_chars": 1, "list_chars": 1, "index_bytes": 1000},
    "mixed and shuffled": {
        "broadcast_chars": 60,
        "list_chars": 150,
        "broadcast_bytes": 1,
    },
}


def create_case_tables(spark, cases):
    """Build text and pattern DataFrames from ``(patterns, text)`` cases, keyed by case index."""
    pattern_rows = [
        (case, pattern)
        for case, (patterns, _) in enumerate(cases)
        for pattern in patterns
    ]
    texts_df = texts_from_values(spark, [text for _, text in cases]).toDF(
        "case", "text"
    )
    return texts_df, spark.createDataFrame(pattern_rows, "case bigint, pattern string")


def generate_random_case(rng):
    text = "".join(rng.choices(["a", "b", "😀", "ab" * 20], [9, 5, 2, 0.3], k=150))
    spans = [
        (rng.randrange(len(text)), rng.choice([1, 2, 3, 7, 17, 31, 70]))
        for _ in range(6)
    ]
    substrings = [text[start : start + length] for start, length in spans]
    return [*substrings, *(pattern[:-1] + "c" for pattern in substrings[:2])], text


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_find_matches_on_known_examples(spark, strategy):
    texts_df, patterns_df = create_case_tables(
        spark, [example[:2] for example in EXAMPLES]
    )
    expected = [
        (case, start, pattern)
        for case, (_, _, positions) in enumerate(EXAMPLES)
        for pattern in positions
        for start in positions[pattern]
    ]
    with override_limits(spark, **STRATEGIES[strategy]):
        assert_rows_equal(find_matches(texts_df, patterns_df, by="case"), expected)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_matches_context_and_tallies_on_random_cases(spark, strategy):
    rng = random.Random(strategy)
    cases = [generate_random_case(rng) for _ in range(25)]
    texts_df, patterns_df = create_case_tables(spark, cases)
    expected = [
        (case, start, pattern, text[:start][-3:], text[start + len(pattern) :][:3])
        for case, (patterns, text) in enumerate(cases)
        for start, pattern in search(text, patterns)
    ]
    positions_by_key = group_by_key(
        ((case, pattern), start) for case, start, pattern, _, _ in expected
    )
    with override_limits(spark, **STRATEGIES[strategy]):
        pattern_search = PatternSearch(patterns_df, by="case")
        assert_rows_equal(pattern_search.matches(texts_df, context=3), expected)
        tallies = [
            (*key, min(positions), max(positions), len(positions))
            for key, positions in positions_by_key.items()
        ]
        assert_rows_equal(pattern_search.tallies(texts_df), tallies)


@pytest.mark.parametrize(
    "strategy", ["broadcast", "sieved joins", "mixed and shuffled"]
)
def test_saved_search_runs_without_rebuilding_indexes(
    spark, tmp_path, monkeypatch, strategy
):
    rng = random.Random(strategy)
    cases = [generate_random_case(rng) for _ in range(25)]
    texts_df, patterns_df = create_case_tables(spark, cases)
    expected = [
        (n, *match)
        for n, case in enumerate(cases)
        for match in search(case[1], case[0])
    ]
    with override_limits(spark, **STRATEGIES[strategy]):
        PatternSearch(patterns_df, by="case").save(str(tmp_path))
        monkeypatch.delattr(scanning, "_compile")
        monkeypatch.delattr(AnchorIndex, "of")
        assert_rows_equal(
            PatternSearch.load(spark, str(tmp_path)).matches(texts_df), expected
        )


@pytest.mark.parametrize("patterns", [[], [""], ["A", ""], ["A", None]])
def test_rejects_missing_and_empty_literals(spark, patterns):
    with pytest.raises(ValueError):
        find_matches(texts_from_values(spark, ["A"]), patterns)


def test_find_literal_rejects_empty_pattern(spark):
    with pytest.raises(ValueError, match="empty"):
        find_literal(texts_from_values(spark, ["A"]), "")


def test_table_without_valid_patterns_matches_nothing(spark):
    pattern_search = PatternSearch(
        spark.createDataFrame([("",), (None,)], "pattern string")
    )
    assert_rows_equal(
        pattern_search.text_totals(texts_from_values(spark, ["A", None])),
        [(0, 0), (1, 0)],
    )


@pytest.mark.parametrize("strategy", ["broadcast", "anchor joins"])
def test_null_join_key_matches_no_pattern_list(spark, strategy):
    texts_df = spark.createDataFrame(
        [(None, "AB"), ("k", "AB")], "list string, text string"
    )
    with override_limits(spark, **STRATEGIES[strategy]):
        matches_df = find_matches(texts_df, texts_df.toDF("list", "pattern"), by="list")
        assert_rows_equal(matches_df, [("k", 0, "AB")])


def test_rows_with_duplicate_keys_are_searched_separately(spark):
    texts_df = spark.createDataFrame([(1, "AB"), (1, "AB")], "doc_id int, text string")
    assert_rows_equal(find_matches(texts_df, ["AB", "BA"]), [(1, 0, "AB")] * 2)


def test_returns_all_matches_across_multiple_batches(spark):
    n_chars = MATCHES_PER_BATCH * 5
    pattern_search = PatternSearch(patterns_from_values(spark, ["A", "AAA"]))
    matches_df = pattern_search.matches(texts_from_values(spark, ["A" * n_chars]))
    totals_df = matches_df.groupBy("pattern").agg(count("*"), F.sum("position"))
    expected = [
        (p, n, n * (n - 1) // 2) for p, n in [("A", n_chars), ("AAA", n_chars - 2)]
    ]
    assert_rows_equal(totals_df, expected)


def test_finds_pattern_exceeding_automaton_length_limit(spark):
    pattern = "".join(random.Random(0).choices("ACGT", k=LONGEST_SCANNED_PATTERN * 4))
    texts_df = texts_from_values(spark, [f"xx{pattern}y{pattern}{pattern[:-1]}"])
    matches_df = find_matches(texts_df, [pattern, "y"]).select(
        "position", F.length("pattern")
    )
    assert_rows_equal(
        matches_df,
        [(2, len(pattern)), (len(pattern) + 2, 1), (len(pattern) + 3, len(pattern))],
    )


@given(st.integers(1, 10**6))
def test_shortest_pattern_contains_full_anchor_at_every_offset(min_length):
    length_class = LengthClass(min_length, min_length, min_length)
    assert length_class.stride >= 1
    assert length_class.stride - 1 + length_class.gram == min_length


def test_literal_counts_include_overlaps(spark):
    texts = ["aaaa😀😀😀abab a.a.a", "", None]
    patterns = ["aa", "😀😀", "ab", "a.a", "z"]
    expected = [
        (
            doc_id,
            pattern,
            len(starts(text, pattern)),
            min(starts(text, pattern), default=None),
        )
        for doc_id, text in enumerate(texts)
        for pattern in patterns
    ]
    assert_rows_equal(
        count_literal_matches(texts_from_values(spark, texts), patterns), expected
    )


@pytest.mark.parametrize("bucket_chars", [1, 5, 64])
def test_selects_leftmost_longest_across_buckets(spark, bucket_chars):
    rng = random.Random(bucket_chars)
    texts = ["".join(rng.choices("ab", [12, 1], k=200)) for _ in range(20)] + [
        "a" * 300
    ]
    patterns = ["aaa", "aaaaaaa", "ab", "baa", "a" * 17 + "b"]
    matches_df = find_matches(texts_from_values(spark, texts), patterns)
    with override_limits(spark, bucket_chars=bucket_chars):
        actual = collect_rows(
            select_leftmost_longest(matches_df, ["doc_id"], longest=18)
        )
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in brute_force.leftmost_longest(search(text, patterns))
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("short_block_chars", [1, 4_096])
def test_find_literal_lookahead_and_automaton_match_brute_force(
    spark, short_block_chars
):
    texts = [text for _, text, _ in EXAMPLES] + [
        "ab" * 1_500,
        "😀" * 9,
        "A\r\n\0\x85" * 3,
    ]
    patterns = [
        "A",
        "AAAA",
        "AABAAA",
        "😀",
        "😀😀",
        "éA",
        "C\nA",
        "a.b",
        r"x\Ey",
        "\r\n\0\x85A",
    ]
    patterns += [("ab" * 99)[: MAX_LOOKAHEAD + extra_chars] for extra_chars in (0, 1)]
    with override_limits(spark, short_block_chars=short_block_chars):
        texts_df = texts_from_values(spark, texts).coalesce(1)
        matches_df = reduce(
            DataFrame.union, (find_literal(texts_df, pattern) for pattern in patterns)
        )
    expected = [
        (n, *match) for n, text in enumerate(texts) for match in search(text, patterns)
    ]
    assert_rows_equal(matches_df, expected)


@pytest.mark.parametrize("strategy", ["broadcast", "sieved joins"])
def test_passes_through_columns_with_arbitrary_names(spark, strategy):
    names = [
        "position",
        "Pattern",
        "text_position",
        "n_matches",
        "block_start",
        "symbols",
        "a.`b",
    ]
    values = tuple(range(len(names)))
    texts_df = spark.createDataFrame([(*values, "ABAB")]).toDF(*names, "text")
    with override_limits(spark, **STRATEGIES[strategy]):
        pattern_search = PatternSearch(patterns_from_values(spark, ["AB", "X" * 99]))
        for matches_df in (
            pattern_search.matches(texts_df),
            find_literal(texts_df, "AB"),
        ):
            renamed = ["text_text_position", "text_Pattern", *names[2:]]
            assert matches_df.columns == [*renamed, "position", "pattern"]
            assert_rows_equal(matches_df, [(*values, 0, "AB"), (*values, 2, "AB")])
        totals_df = pattern_search.text_totals(texts_df)
        assert totals_df.columns == [
            *names[:3],
            "text_n_matches",
            *names[4:],
            "n_matches",
        ]
        assert_rows_equal(totals_df, [(*values, 2)])
        assert_rows_equal(pattern_search.tallies(texts_df), [(*values, "AB", 0, 2, 2)])
        assert_rows_equal(
            pattern_search.pattern_totals(texts_df, "Pattern"), [(1, "AB", 2, 1)]
        )


def test_count_min_sketch_never_undercounts_and_identifies_heavy_hitters(spark):
    values_df = spark.range(20_000).select(least("id", lit(2_000)).alias("value"))
    with override_limits(spark, broadcast_bytes=50_000):
        sketch = CountMinSketch.of(values_df, "value")
    estimates = dict(
        collect_rows(sketch.with_estimate(values_df.distinct(), "value", "n"))
    )
    assert estimates.pop(2_000) >= 18_000 and sketch.cells.count() < 1_100
    assert 1 <= min(estimates.values()) and max(estimates.values()) < 20


def test_rarest_anchors_reduce_candidates_on_periodic_text(spark):
    rng = random.Random(0)
    patterns = ["CAG" * 6 + "".join(rng.choices("ACGT", k=10)) for _ in range(20)] + [
        "ACGT" * 4
    ]
    texts_df = texts_from_values(
        spark, ["CAG" * 2_000 + pattern for pattern in patterns]
    )
    patterns_df = patterns_from_values(spark, patterns)
    classes = length_classes(patterns_df)

    def count_candidates(patterns_df):
        index = AnchorIndex.of(patterns_df, [], classes)
        return index.candidates(split_blocks(texts_df, 999, 27)).count()

    assert count_candidates(patterns_df) > 39_000
    assert (
        count_candidates(with_rarest_anchors(patterns_df, texts_df, [], classes)) < 50
    )


@pytest.mark.parametrize("strategy", ["anchor joins", "sieved joins"])
def test_rarest_anchors_from_sample_do_not_change_matches(spark, strategy):
    rng = random.Random(strategy)
    cases = [generate_random_case(rng) for _ in range(25)]
    texts_df, patterns_df = create_case_tables(spark, cases)
    expected = [
        (case, start, pattern, text[:start][-2:], text[start + len(pattern) :][:2])
        for case, (patterns, text) in enumerate(cases)
        for start, pattern in search(text, patterns)
    ]
    with override_limits(spark, **STRATEGIES[strategy]):
        pattern_search = PatternSearch(
            patterns_df, by="case", like=texts_df.where("case < 20")
        )
        assert_rows_equal(pattern_search.matches(texts_df, context=2), expected)
