import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from needlemill.functions.ragged import find_segment_indices
from needlemill.llm import suffix_dedup
from needlemill.llm.buffers import text_bytes
from needlemill.llm.bwt import sort_suffixes
from needlemill.llm.suffix_dedup import remove_repeated_bytes, remove_repeated_text
from tests.llm.brute_force import deduplicate_bytes
from tests.llm.support import random_prose, table, with_conflicting_columns
from tests.support import assert_rows_equal, final_plan

RESULT_COLUMNS = ["doc_id", "removed", "kept"]


def assert_sorted(strings, folder, block_symbols):
    data, offsets = text_bytes(pa.array(strings, pa.binary()))
    filesystem = SubTreeFileSystem(str(folder), LocalFileSystem())
    suffix_array = sort_suffixes(data, offsets, filesystem, block_symbols)
    suffixes = [
        bytes(data[pos : offsets[find_segment_indices(pos, offsets) + 1]])
        for pos in suffix_array.starts
    ]
    assert sorted(suffix_array.starts) == list(range(len(data))) and suffixes == sorted(
        suffixes
    )
    adjacent_pairs = zip([b"", *suffixes], suffixes)
    assert suffix_array.common.tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]
    assert not list(folder.iterdir())


@pytest.mark.parametrize("block_symbols", [1, 3, 1_000])
def test_bwt_sorts_all_suffixes(tmp_path, block_symbols):
    rng = random.Random(block_symbols)
    for n_strings in range(1, 12):
        strings = [
            bytes(rng.choices(b"ab\0", k=rng.randrange(10))) for _ in range(n_strings)
        ]
        assert_sorted(strings, tmp_path, block_symbols)


def test_bwt_handles_all_byte_values_and_long_strings(tmp_path):
    assert_sorted([bytes(range(256)), b"x" * 300, b"x" * 299 + b"\xff"], tmp_path, 200)


def test_bwt_handles_large_alphabet(tmp_path):
    data = np.array([70_000, 5, 70_000, 5, 2**24, 5], np.int32)
    offsets = np.array([0, 4, 6])
    suffix_array = sort_suffixes(
        data, offsets, SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    )
    assert suffix_array.starts.tolist() == [3, 5, 1, 2, 0, 4]
    assert suffix_array.common.tolist() == [0, 1, 1, 0, 2, 0]


@pytest.mark.parametrize("window", [8, 30, 31, 100])
def test_matches_brute_force(cramped, tmp_path, window):
    rng = random.Random(window)
    source_text = random_prose(600, 0) + "ab" * 120 + "é" * 130

    def random_excerpt():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randrange(2 * window)] + random_prose(
            2, rng.random()
        )

    docs = [
        (n - 20, "".join(random_excerpt() for _ in range(n % 6))) for n in range(120)
    ]
    docs_df = table(cramped, docs[::-1], n_partitions=3)
    cleaned_df = remove_repeated_bytes(docs_df, window, scratch_folder=str(tmp_path))
    assert_rows_equal(
        cleaned_df.select(*RESULT_COLUMNS), deduplicate_bytes(docs, window)
    )
    assert not list(tmp_path.iterdir())


def test_duplicate_requires_full_window_within_one_document(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=400))
    docs = [
        (1, text[:200]),
        (2, text[200:]),
        (3, f"<{text[:99]}>"),
        (4, f"({text[:100]})"),
    ]
    docs += [(5, text[150:250]), (6, "z" * 101)]
    modified_df = remove_repeated_bytes(table(spark, docs)).where("size(removed) > 0")
    assert_rows_equal(
        modified_df.select(*RESULT_COLUMNS),
        [(4, [(1, 101)], b"()"), (6, [(1, 101)], b"z")],
    )
    assert final_plan(modified_df).count("ArrowEvalPython") == 1


def test_hot_anchors_do_not_change_results(spark):
    line = random_prose(9, "line")
    passage = random_prose(30, "passage")
    docs = [
        (
            n,
            " ".join(
                [
                    random_prose(9, n),
                    passage,
                    random_prose(n % 9, 0),
                    line,
                    random_prose(9, f"after {n}"),
                ]
            ),
        )
        for n in range(400)
    ]
    docs_df = table(spark, docs)
    assert len(suffix_dedup._estimate_hot_anchors(docs_df, 100, crowd=32)) > 0
    assert_rows_equal(
        remove_repeated_bytes(docs_df, crowd=32).select(*RESULT_COLUMNS),
        deduplicate_bytes(docs, 100),
    )


def test_only_identical_documents_and_frequent_duplicates_bypass_bwt(
    spark, monkeypatch
):
    rare = random_prose(200, "rare")
    common = random_prose(200, "common")
    docs = [(n, f"{n} {rare if n < 5 else common} {n}") for n in range(45)] + [
        (99, f"0 {rare} 0")
    ]
    docs_df = table(spark, docs, n_partitions=3)
    assert_rows_equal(
        remove_repeated_bytes(docs_df).select(*RESULT_COLUMNS),
        deduplicate_bytes(docs, 100),
    )
    original_fetch = suffix_dedup._fetch
    monkeypatch.setattr(
        suffix_dedup, "_fetch", lambda *dfs: original_fetch(*dfs).limit(0)
    )
    fast_path_df = (
        remove_repeated_bytes(docs_df).where("size(removed) > 0").select("doc_id")
    )
    assert_rows_equal(fast_path_df, [(n,) for n in (*range(6, 45), 99)])


def test_handles_edge_case_rows(spark):
    long_text = random_prose(40_000, 1)
    docs = [
        (1, None),
        (2, ""),
        (3, random_prose(40, 0)),
        (4, random_prose(40, 0)),
        (5, long_text),
    ]
    docs += [(6, "a" * 200_000), (2**62, f"x{long_text[:120_000]}y")]
    docs_df = with_conflicting_columns(
        table(spark, [*docs, docs[2], (None, long_text)]), "anchor start kept"
    )
    cleaned_df = remove_repeated_bytes(docs_df)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "anchor",
        "start",
        "removed",
        "kept",
    ]
    assert_rows_equal(cleaned_df.select(*RESULT_COLUMNS), deduplicate_bytes(docs, 100))


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(table(spark, [])).collect() == []


def test_text_deduplication_respects_utf8_character_boundaries(spark):
    # In UTF-8, the characters before the duplicate share a last byte; those after it, a first byte.
    docs = [(1, "éabcdefghä"), (2, "1ĩabcdefghö2"), (3, None)]
    cleaned_df = remove_repeated_text(
        with_conflicting_columns(table(spark, docs), "kept"), 8
    )
    assert_rows_equal(
        cleaned_df.where("kept = 'mine'").select("doc_id", "text"),
        [docs[0], (2, "12"), docs[2]],
    )


@pytest.mark.parametrize("window", [8, 23, 100])
def test_splitting_long_fragments_preserves_each_window_exactly_once(window):
    sizes = [window, 3 * window - 1, 3 * window, 3 * window + 1, 60 * window]
    offsets = np.cumsum([0, *sizes])
    starts, ends = suffix_dedup._split_long_fragments(offsets, window)

    def get_window_starts(starts, ends):
        return [
            pos
            for start, end in zip(starts, ends)
            for pos in range(start, end - window + 1)
        ]

    assert get_window_starts(starts, ends) == get_window_starts(
        offsets[:-1], offsets[1:]
    )
    assert max(ends - starts) < 3 * window
