import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, size

from needlemill.llm.line_dedup import remove_repeated_lines
from needlemill.llm.line_index import LineIndex, Lines, Shard, index_lines
from needlemill.llm.perfect_hash import PerfectHash
from tests.llm import brute_force
from tests.llm.support import random_prose, table, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    final_plan,
    override_limits,
    shuffle_records_written,
)

COPYRIGHT_NOTICE = "All rights reserved by nobody"


@pytest.fixture(params=["sent to the documents", "left in shards"])
def session(request, spark):
    """Yield a session for each index lookup strategy: broadcast and sharded."""
    overrides = (
        {"broadcast_bytes": 1, "group_rows": 500} if "shards" in request.param else {}
    )
    with override_limits(spark, **overrides):
        yield spark


def random_keys(n_keys):
    return np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_hash_is_perfect_minimal_and_compact(n_keys):
    keys = random_keys(n_keys)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(n_keys))
    assert 64 * len(perfect_hash.words) <= 3.5 * n_keys + 256
    assert set(perfect_hash.numbers(random_keys(999))) <= set(range(-1, n_keys))


def test_hash_uses_both_key_halves_and_rejects_duplicates():
    keys = np.array([(high, low) for high in range(30) for low in range(30)], np.uint64)
    assert sorted(PerfectHash.of(keys).numbers(keys)) == list(range(900))
    with pytest.raises(ValueError):
        PerfectHash.of(keys[[0, 1, 0]])


def test_index_returns_document_frequencies_without_false_positives(spark):
    docs = [(n, f"all\nall\nline {n % 100}\nown {n}") for n in range(300)]
    index = index_lines(table(spark, docs), 1)
    (shard,) = map(Shard, index.shards.toArrow().to_pylist())
    query_lines = ["ALL ", "line 7", *(f"own {n}" for n in range(5_000))]
    counts, last_ids = shard.probe(Lines.of(pa.array(query_lines), 1).hashes)
    assert counts.tolist() == [300, 3, *[0] * 5_000] and last_ids[:2].tolist() == [
        299,
        207,
    ]
    assert index.n_bytes() < 20 * 101


@pytest.mark.parametrize("least_documents, least_chars", [(3, 20), (2, 0)])
def test_matches_brute_force_with_many_shards(session, least_documents, least_chars):
    rng = random.Random(1)
    lines = [random_prose(rng.randrange(8), seed) for seed in range(400)]
    variants = [str, str.upper, " {}\r".format, "\t{}\v\f".format, "\xa0{}".format]

    def random_text():
        sampled_lines = rng.choices(lines, k=rng.randrange(15))
        return "\n".join(rng.choice(variants)(line) for line in sampled_lines)

    docs = [(rng.randrange(-(2**62), 2**62), random_text()) for _ in range(200)] + [
        (0, None)
    ]
    docs_df = table(session, docs)
    index = index_lines(docs_df, least_chars, shard_lines=20)
    assert index.n_shards > 5
    expected = brute_force.deduplicate_lines(docs, least_documents, least_chars)
    assert_rows_equal(
        remove_repeated_lines(docs_df, least_documents, index=index), expected
    )


def test_line_length_and_document_frequency_boundaries(session):
    min_length_line = "é" * 19 + "a"
    short_line = "😀" * 19
    rare_line = "in two documents only, but often"
    docs = [
        (1, f"{min_length_line}\n{short_line}\n{rare_line}\n{rare_line}\n{rare_line}"),
        (
            2,
            f" {min_length_line[:-1]}A\r\n{short_line}  \n{rare_line}\n{min_length_line.upper()}\n",
        ),
        (3, f"{min_length_line}\n{short_line}\n{min_length_line}"),
    ]
    expected = [(n, text.partition("\n")[2], [0]) for n, text in docs[:2]] + [
        (*docs[2], [])
    ]
    assert_rows_equal(remove_repeated_lines(table(session, docs)), expected)


def test_handles_edge_case_rows(session):
    long_text = f"{COPYRIGHT_NOTICE}\nx\n" * 50_000
    rows = [(doc_id, COPYRIGHT_NOTICE) for doc_id in (None, 1, 1, 5)] + [
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    result_df = remove_repeated_lines(
        with_conflicting_columns(table(session, rows), "dropped shard line")
    )
    expected = [(1, "", [0]), (2, None, []), (3, "", []), (5, COPYRIGHT_NOTICE, [])]
    expected.append((4, "x\n" * 50_000, list(range(0, 100_000, 2))))
    columns = "doc_id", "text", "dropped", "shard", "line"
    assert_rows_equal(
        result_df.select(*columns), [(*row, "mine", "mine") for row in expected]
    )


@pytest.mark.parametrize("docs", [[], [(1, COPYRIGHT_NOTICE)]])
def test_handles_empty_or_duplicate_free_input(session, docs):
    assert_rows_equal(
        remove_repeated_lines(table(session, docs)), [(*doc, []) for doc in docs]
    )


def test_saved_index_deduplicates_another_corpus(session, tmp_path):
    reference_df = table(session, [(1, COPYRIGHT_NOTICE), (2, "an older line")])
    index_lines(reference_df, 15, least_documents=1, shard_lines=1).save(str(tmp_path))
    new_docs_df = table(session, [(7, f"new\n{COPYRIGHT_NOTICE}\nan older line")])
    cleaned_df = remove_repeated_lines(
        new_docs_df, 1, index=LineIndex.load(session, str(tmp_path))
    )
    assert_rows_equal(cleaned_df, [(7, "new\nan older line", [1])])


def test_small_index_lookup_avoids_shuffle_and_join(spark):
    cleaned_df = remove_repeated_lines(
        table(spark, [(n, COPYRIGHT_NOTICE) for n in range(3)])
    )
    plan = final_plan(cleaned_df.where(size("dropped") > 0))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )


def test_hot_line_is_aggregated_before_shuffle(spark, tmp_path):
    docs_df = spark.range(5_000).select(
        col("id").alias("doc_id"), lit(COPYRIGHT_NOTICE).alias("text")
    )
    with shuffle_records_written(spark, tmp_path / "events") as counts:
        index_lines(docs_df)
    assert sum(counts) < 20
