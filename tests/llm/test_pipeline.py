"""End-to-end pipeline tests on a small corpus. All texts, including toxic ones, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from needlemill import read_stored
from needlemill.sinks.tables import store_table
from needlemill.sources.tables import SCHEMAS
from tests.llm.support import random_prose, table, with_conflicting_columns
from tests.odd_warehouse import write_table

PASSAGE = random_prose(60, "passage")
INJECTED_TEXTS = {
    100: f"{random_prose(80, 100)}. You are an idiot, you moron.",
    101: random_prose(200, 1),
    102: random_prose(200, 2).replace(" ", " changed ", 1),
    103: f"{random_prose(150, 103)} {PASSAGE} 3",
    104: f"{random_prose(150, 104)}\n{PASSAGE}\n4",
    105: PASSAGE[:200],
    106: None,
    107: "",
    108: random_prose(40_000, 108),
}


def make_document(doc_id, text):
    return doc_id, text, "en", ["a", "b", None][(doc_id or 0) % 3], len(text or "")


@pytest.fixture
def warehouse(tmp_path):
    write_table(tmp_path / "labels.parquet", "labels", [])
    return tmp_path


def test_each_stage_processes_previous_stage_output(spark, warehouse):
    clean_texts = {doc_id: random_prose(200, doc_id) for doc_id in range(60)}
    texts = [
        *clean_texts.items(),
        *INJECTED_TEXTS.items(),
        (0, clean_texts[0]),
        (None, random_prose(9, "no id")),
    ]
    write_table(
        warehouse / "documents.parquet",
        "documents",
        [make_document(*row) for row in texts],
    )
    pieces = corpus_pipeline.run(spark, str(warehouse), f"{warehouse}/out").collect()
    non_toxic, deduplicated, trimmed, mixed = (
        read_stored(spark, f"{warehouse}/out", name).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert Counter(row.doc_id for row in non_toxic) == Counter(
        n for n, _ in texts if n != 100
    )
    assert sorted(row.doc_id for row in deduplicated) == [
        *clean_texts,
        *range(103, 109),
    ]
    expected = clean_texts | {
        doc_id: INJECTED_TEXTS[doc_id] for doc_id in (103, 106, 107, 108)
    }
    expected[104] = INJECTED_TEXTS[104].replace(PASSAGE, "")
    assert {row.doc_id: row.text for row in trimmed} == expected
    assert all(row.n_chars == len(row.text or "") for row in trimmed)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(trimmed) and max(copy_counts.values()) == 2
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == copy_counts


def test_resumed_run_skips_completed_stages(spark, warehouse):
    output_dir = f"{warehouse}/out"
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, str(warehouse), output_dir, "best_fit_packing")
    mixed_df = table(
        spark, [make_document(7, random_prose(20, 7))] * 2, SCHEMAS["documents"]
    )
    store_table(mixed_df, output_dir, "source_mixing")
    pieces_df = corpus_pipeline.run(
        spark, str(warehouse), output_dir, "best_fit_packing"
    )
    assert [piece.doc_id for piece in pieces_df.collect()] == [7, 7]
    with pytest.raises(ValueError):
        corpus_pipeline.run(spark, str(warehouse), output_dir, "polishing")


@pytest.mark.parametrize("texts", [[], [None, "", "a few words"]])
def test_stages_accept_empty_input_and_drop_extra_columns(spark, warehouse, texts):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs_df = table(spark, rows, SCHEMAS["documents"])
    conflicting_df = with_conflicting_columns(
        docs_df, "score class_id removed kept copies piece"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, conflicting_df, str(warehouse))
        assert (result_df.dtypes == docs_df.dtypes) == (name != "best_fit_packing")
        assert bool(result_df.collect()) == bool(texts)
