"""Numbered automata for short patterns are built by shuffling states, not transitions."""

import random

from pyspark.sql.functions import inline

from needlemill.dictionary import numbered
from needlemill.dictionary.export import build_list_documents
from tests.support import (
    assert_rows_equal,
    override_limits,
    collect_rows,
    settings,
    shuffle_records_written,
)

PATTERN_SCHEMA = "set_id long, pattern_id long, pattern string"
ALPHABET = "".join(map(chr, range(0x100, 0x164)))
N_STATES = 1 + 2 * len(ALPHABET)
N_TRANSITIONS = N_STATES * len(ALPHABET)


def create_large_alphabet_patterns_df(spark):
    return spark.createDataFrame(
        [(1, n, symbol * 2) for n, symbol in enumerate(ALPHABET)], PATTERN_SCHEMA
    )


def test_build_does_not_shuffle_transitions(spark, tmp_path):
    with shuffle_records_written(spark, tmp_path / "log") as counts:
        assert (
            len(
                numbered.build_numbered(
                    create_large_alphabet_patterns_df(spark)
                ).transitions.collect()
            )
            == N_TRANSITIONS
        )
    assert sum(counts) < N_TRANSITIONS / 4


def test_mixed_prefix_and_rank_based_build_matches_prefix_based_build(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("a😀\0", k=rng.randint(0, 6))) for _ in range(60)]
    rows = [(n % 3, n, word) for n, word in enumerate(words)] + [
        (1, 99, "a" * 9),
        (2, 98, None),
    ]
    patterns_df = spark.createDataFrame(rows, PATTERN_SCHEMA)
    prefix_based = numbered.build_numbered(patterns_df)
    with override_limits(spark, spelled_chars=8):
        mixed = numbered.build_numbered(patterns_df)
    for name, df in vars(mixed).items():
        assert_rows_equal(df, collect_rows(getattr(prefix_based, name)))


def test_extending_with_short_patterns_skips_state_ranking(spark, monkeypatch):
    monkeypatch.delattr(numbered, "ranked_states")
    base = numbered.build_numbered(
        spark.createDataFrame([(1, 1, "ab")], PATTERN_SCHEMA), precompute=False
    )
    added_df = spark.createDataFrame(
        [(1, "b", 1)], "set_id long, pattern string, arrival long"
    )
    assert_rows_equal(
        numbered.compute_numbered_upserts(base, added_df).fail_links,
        [(1, 2, 3), (1, 3, 0)],
    )


def test_document_export_does_not_shuffle_transitions(spark, tmp_path):
    schema = "set_id long, is_single boolean, alphabet string, precompute boolean"
    options_df = spark.createDataFrame([(1, False, None, True)], schema)
    with shuffle_records_written(spark, tmp_path / "log") as counts:
        edges_df = build_list_documents(
            create_large_alphabet_patterns_df(spark), options_df
        ).rows.select(inline("edges"))
        assert len(edges_df.collect()) == N_TRANSITIONS
    assert sum(counts) < N_TRANSITIONS / 4


def test_upserts_are_computed_without_shuffling_unchanged_rows(spark, tmp_path):
    rng = random.Random(0)
    rows = [(1, n, "".join(rng.choices("ACGT", k=60))) for n in range(100)]
    base = numbered.build_numbered(spark.createDataFrame(rows, PATTERN_SCHEMA))
    added = [(1, "GATTACA", 1), (1, rows[0][2][:30], 2)]
    added = spark.createDataFrame(added, "set_id long, pattern string, arrival long")
    upserts = numbered.compute_numbered_upserts(base, added)
    auto_broadcast_disabled = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    with auto_broadcast_disabled, shuffle_records_written(
        spark, tmp_path / "log"
    ) as counts:
        actual = {name: collect_rows(df) for name, df in vars(upserts).items()}
    assert sum(counts) < base.states.count() / 2

    rows += [(1, 100, "GATTACA"), (1, 101, rows[0][2][:30])]
    rebuilt = numbered.build_numbered(spark.createDataFrame(rows, PATTERN_SCHEMA))
    for name, df in vars(rebuilt).items():
        assert_rows_equal(
            actual[name], set(collect_rows(df)) - set(collect_rows(getattr(base, name)))
        )
