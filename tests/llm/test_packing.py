import random
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from needlemill.llm import tokenizing
from needlemill.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from needlemill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from needlemill.llm.tokenizing import TextEncoder, tokenizer_path
from tests.brute_force.basics import group_by_key
from tests.llm.brute_force import min_bin_count
from tests.llm.support import random_prose, table, with_conflicting_columns
from tests.support import assert_rows_equal

PIECES_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}aZ7é.'Σİ😀",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("word_bpe_49k.json")


def assert_contiguous(rows, capacity):
    for spans in group_by_key(
        (row.sequence_id, (row.offset, row.length)) for row in rows
    ).values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(file_name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MOST_CACHED_BYTES", 5_000)
    tokenizer_json = Path(tokenizer_path(file_name)).read_text("utf-8")
    rng = random.Random(0)
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(6):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(7, 14), max_size=9))
def test_bin_completion_is_optimal_with_sufficient_search_budget(items):
    bins = pack_bins(items, 30, 10**7)
    assert sorted(chain(*bins)) == sorted(items) and all(
        sum(bin_items) <= 30 for bin_items in bins
    )
    assert bin_count_lower_bound(items, 30) <= len(bins) == min_bin_count(items, 30)


def test_bin_completion_beats_best_fit_and_falls_back_with_zero_budget():
    items = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert len(best_fit_decreasing(items, 100)) == len(pack_bins(items, 100, 0)) == 11
    assert len(pack_bins(items, 100, 10_000)) == 9


def test_packs_many_small_items_per_bin():
    items = [1] * 5_000 + [700] * 10
    assert len(pack_bins(items, 2_048, 100_000)) == 6


def test_all_rows_round_trip_through_packed_sequences(spark, tokenizer_file):
    docs = [(n, random_prose(n % 23, n)) for n in range(80)] + [
        (99, random_prose(30_000, 0))
    ]
    docs += [
        (5, random_prose(5, 5)),
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "a " * 63),
    ]
    pieces_df = split_into_pieces(
        with_conflicting_columns(table(spark, docs), "piece ids"), tokenizer_file, 64, 0
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "row shard offset"), 64, shard_pieces=500
    )
    rows = packed_df.collect()
    assert_contiguous(rows, 64)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, start // 64, start, len(ids[start:][:64]), ids[start:][:64].tobytes())
        for doc_id, text in docs
        for ids in [
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
            )
        ]
        for start in range(0, len(ids), 64)
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    assert {(row.row, row.shard) for row in rows} == {("mine", "mine")}
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_overhead_is_under_one_sequence_per_shard_with_identical_ids(spark):
    lengths = np.random.default_rng(0).integers(1, 700, 3_000).tolist()
    pieces_df = table(spark, [(7, 0, length) for length in lengths], PIECES_SCHEMA)
    rows = pack_pieces(pieces_df, 2_048, shard_pieces=1_000).collect()
    assert_contiguous(rows, 2_048)
    assert len({row.sequence_id for row in rows}) < sum(lengths) / 2_048 + 4
    assert (
        max(map(len, group_by_key((row.sequence_id % 4, row) for row in rows).values()))
        < 1_000
    )


def test_empty_input_produces_no_pieces(spark, tokenizer_file):
    packed_df = pack_pieces(
        split_into_pieces(table(spark, []), tokenizer_file, 8, 0), 8
    )
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]


def test_rejects_oversized_piece(spark):
    with pytest.raises(PythonException, match="from 1 to 8 tokens"):
        pack_pieces(table(spark, [(1, 0, 9)], PIECES_SCHEMA), 8).collect()


def test_duplicate_pieces_are_packed_into_separate_sequences(spark):
    rows = [(doc_id, 0, 5) for doc_id in range(12)] * 2
    packed_df = pack_pieces(
        table(spark, rows, "doc_id long, piece int, length long"), 20
    )
    assert packed_df.select("doc_id", "sequence_id").distinct().count() == 24
    assert packed_df.select("sequence_id").distinct().count() == 6
