import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from needlemill.llm.token_rollups import (
    TokenRollup,
    build_upserts,
    token_count,
    build_deletes,
)
from needlemill.llm.tokenizing import tokenizer_path
from tests.brute_force.basics import group_by_key
from tests.llm.support import random_prose, table, with_conflicting_columns
from tests.support import assert_rows_equal

CHANGES_SCHEMA = "doc_id long, tokenizer string, source string, lang string, n_tokens long, is_deleted boolean"


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path))


def expected_rollups(counts):
    groups = group_by_key(
        ((source, lang, name), n) for (_, name), (source, lang, n) in counts.items()
    )
    return [(*group, len(sizes), sum(sizes)) for group, sizes in groups.items()]


def test_totals_match_full_recompute_after_changes_and_replays(spark, rollup):
    rng, counts = random.Random(0), {}
    keys = [(doc_id, tokenizer) for doc_id in range(15) for tokenizer in ("v1", "v2")]
    for batch_id in (0, 1, 5, 6):
        changes = [
            (*key, rng.choice(["web", None]), rng.choice(["en", "de", None]))
            + (rng.randrange(99), rng.random() < 0.3)
            for key in rng.sample(keys, 20)
        ]
        for change in changes:
            counts[change[:2]] = change[2:5]
            if change[5]:
                del counts[change[:2]]
        assert rollup.commit(batch_id, table(spark, changes, CHANGES_SCHEMA))
        assert not rollup.commit(batch_id, table(spark, changes, CHANGES_SCHEMA))
        assert not rollup.commit(0, table(spark, changes[:3], CHANGES_SCHEMA))
        assert_rows_equal(rollup.totals(), expected_rollups(counts))
    assert_rows_equal(
        rollup.document_counts(), [(*key, *value) for key, value in counts.items()]
    )


def test_update_emits_negative_and_positive_deltas(spark, rollup):
    rollup.commit(
        0,
        table(
            spark, [(n, "v1", "web", "en", 10, False) for n in (1, 2)], CHANGES_SCHEMA
        ),
    )
    rollup.commit(1, table(spark, [(1, "v1", "web", "de", 7, False)], CHANGES_SCHEMA))
    assert_rows_equal(
        rollup.deltas(1), [("web", "en", "v1", -1, -10), ("web", "de", "v1", 1, 7)]
    )


def test_out_of_order_batch_is_rejected_not_treated_as_replay(spark, rollup, tmp_path):
    # Simulate the directory left by a commit that failed before writing its counts.
    (tmp_path / "counts/changes/2/v0").mkdir(parents=True)
    rollup.commit(3, table(spark, [(1, "v1", "web", "en", 10, False)], CHANGES_SCHEMA))
    with pytest.raises(ValueError, match="never committed"):
        rollup.commit(
            2, table(spark, [(2, "v1", "web", "en", 5, False)], CHANGES_SCHEMA)
        )
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 1, 10)])


def test_next_commit_recovers_partial_commit(spark, rollup, monkeypatch):
    def fail(self, batch_id):
        raise RuntimeError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="planned"):
        patch.setattr(TokenRollup, "deltas", fail)
        rollup.commit(
            0, table(spark, [(1, "v1", "web", "en", 10, False)], CHANGES_SCHEMA)
        )
    assert rollup.totals().collect() == []
    rollup.commit(1, table(spark, [(2, "v1", "web", "en", 5, False)], CHANGES_SCHEMA))
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 2, 15)])


def test_edge_case_rows(spark, rollup):
    path = tokenizer_path("word_bpe_49k.json")
    long_text = random_prose(200_000, 0)
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, "shorter"),
        (3, long_text),
        (None, "no id"),
    ]
    docs_df = table(spark, [*docs, (4, "deleted at once")]).withColumns(
        {"source": lit(None).cast("string"), "lang": lit("en")}
    )
    docs_df = with_conflicting_columns(
        docs_df, "tokenizer n_tokens is_deleted sign cell"
    )
    changes = build_upserts(docs_df, "v1", token_count(spark, path))
    rollup.commit(
        0, changes.union(build_deletes(table(spark, [(4, None), (99, None)]), "v1"))
    )
    n_tokens = len(
        Tokenizer.from_file(path).encode(long_text, add_special_tokens=False)
    )
    assert_rows_equal(rollup.totals(), [(None, "en", "v1", 3, n_tokens)])


def test_empty_batch(spark, rollup):
    assert rollup.commit(0, table(spark, [], CHANGES_SCHEMA))
    assert rollup.totals().collect() == []
