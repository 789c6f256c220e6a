"""Compare production queries on the sample tables with brute-force or SQL reference results."""

import hashlib
import math
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from needlemill.llm import duckdb_sql, queries
from needlemill.llm.sentence_dedup import SpanConfig
from needlemill.llm.tokenizing import tokenizer_path
from needlemill.sources.tables import read_table
from tests.brute_force.basics import Warehouse, group_by_key
from tests.llm import brute_force
from tests.llm.support import table
from tests.support import (
    assert_schema_equal,
    assert_rows_equal,
    collect_with_shuffle_loss,
)


@pytest.fixture(scope="module")
def docs(sample):
    return [(row.doc_id, row.text) for row in sample.documents]


def query_duckdb(warehouse, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "conversations"):
            conn.read_parquet(f"{warehouse.data_dir}/{name}.parquet").create_view(name)
        return conn.execute(sql).fetchall()


def total_run_length(runs):
    return sum(end - start for start, end in runs)


def test_packed_documents(spark, sample, docs):
    packed_df = queries.packed_documents(spark, sample.data_dir)
    assert_schema_equal(
        packed_df,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long",
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for index, piece in enumerate(np.split(ids, range(2_048, len(ids), 2_048))):
            expected.append(
                (doc_id, index, 2_048 * index, len(piece), zlib.crc32(piece))
            )
    rows = collect_with_shuffle_loss(packed_df)
    assert_rows_equal([row[:5] for row in rows], expected)
    n_tokens = sum(row.length for row in rows)
    assert len({row.sequence_id for row in rows}) == math.ceil(n_tokens / 2_048)


def test_sentence_deduplicated_documents(spark, sample, docs):
    cleaned = brute_force.deduplicate_sentences(docs, SpanConfig())
    expected = [
        (doc_id, text, total_run_length(runs), len(runs))
        for doc_id, text, runs in cleaned
    ]
    result_df = queries.sentence_deduplicated_documents(spark, sample.data_dir)
    assert_rows_equal(collect_with_shuffle_loss(result_df), expected)


def test_document_classes(spark, sample, docs):
    classes_df = queries.document_classes(spark, sample.data_dir)
    assert_schema_equal(classes_df, "doc_id long, class_id long, n_links long")
    assert_rows_equal(collect_with_shuffle_loss(classes_df), brute_force.classes(docs))


def test_source_mix(spark, sample):
    mix_df = queries.source_mix(spark, sample.data_dir)
    columns = "doc_id long, size long, source_size long, target double, taken long"
    assert_schema_equal(mix_df, f"{columns}, source string, copies long")
    rows = collect_with_shuffle_loss(mix_df)
    assert_rows_equal(
        [row[:4] for row in rows], query_duckdb(sample, duckdb_sql.SOURCE_TARGETS)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source_rows in group_by_key((row.source, row) for row in rows).values():
        error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert error <= max(row.size for row in source_rows) / 2


def test_toxicity_scores_predict_held_out_labels(spark, data_folder):
    warehouse = Warehouse(data_folder / "sf0.01")
    scored_df = queries.toxicity_scores(spark, warehouse.data_dir)
    assert_schema_equal(
        scored_df, "doc_id long, held_out boolean, score double, predicted int"
    )
    rows = scored_df.collect()
    labels = {row.doc_id: row.toxic for row in warehouse.labels}
    assert len(rows) == len(warehouse.documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.9


def test_repeated_bytes_report(spark, sample, docs):
    report_df = queries.repeated_bytes_report(spark, sample.data_dir)
    assert_schema_equal(
        report_df,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )
    expected = [
        (
            doc_id,
            len(kept_bytes) + total_run_length(runs),
            total_run_length(runs),
            len(runs),
        )
        + (hashlib.sha256(kept_bytes).hexdigest(),)
        for doc_id, runs, kept_bytes in brute_force.deduplicate_bytes(docs, 100)
    ]
    assert_rows_equal(collect_with_shuffle_loss(report_df), expected)


def test_nearest_embeddings(spark, sample):
    neighbours_df = queries.nearest_embeddings(spark, sample.data_dir)
    assert_schema_equal(
        neighbours_df, "query_id long, rank int, vec_id long, score double"
    )
    assert_rows_equal(
        collect_with_shuffle_loss(neighbours_df),
        query_duckdb(sample, duckdb_sql.EXACT_NEAREST_EMBEDDINGS),
    )


@pytest.mark.parametrize("house", ["sample", "odd"])
def test_conversation_digests(spark, request, monkeypatch, house):
    monkeypatch.setattr(queries, "PART_TURNS", 4)
    house = request.getfixturevalue(house)
    digests_df = queries.conversation_digests(
        read_table(spark, house.data_dir, "conversations")
    )
    assert_rows_equal(
        digests_df.drop("formatted_chars"),
        query_duckdb(house, duckdb_sql.CONVERSATION_DIGESTS),
    )


def test_periodic_run_report(spark, sample, docs):
    extra_docs = [
        (-1, "a b " * 4 + "c\t" * 8),
        (-2, None),
        (-3, " \v"),
        (-4, "é\xa0x " * 9 + "\r\ny"),
    ]
    report_df = queries.periodic_run_report(table(spark, docs + extra_docs))
    assert_schema_equal(
        report_df,
        "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
        "runs_sha256 string, collapsed_sha256 string",
    )
    tokenized_docs = (
        (doc_id, (text or "").encode().split()) for doc_id, text in docs + extra_docs
    )
    assert_rows_equal(
        report_df, [brute_force.run_report(*document) for document in tokenized_docs]
    )


def test_whitened_embeddings(spark, sample):
    report_df = queries.whitened_embeddings(spark, sample.data_dir)
    assert_schema_equal(
        report_df,
        "vec_id long, component int, n long, deviation long, whitened double, explained double, "
        "identity_error double",
    )
    rows = sorted(collect_with_shuffle_loss(report_df))
    vectors = [(row.vec_id, row.embedding) for row in sample.embeddings]
    expected = sorted(brute_force.whitening_report(vectors))
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    assert np.abs(np.array(rows)[:, 4:6] - np.array(expected)[:, 4:]).max() < 1e-10
    assert {row.identity_error < 1e-12 for row in rows} == {True}


def test_repeated_lines_report(spark, sample):
    report_df = queries.repeated_lines_report(spark, sample.data_dir)
    assert_schema_equal(
        report_df, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"
    )
    rows = collect_with_shuffle_loss(report_df)
    assert any(row.n_dropped for row in rows)
    assert_rows_equal(rows, query_duckdb(sample, duckdb_sql.REPEATED_LINES))
