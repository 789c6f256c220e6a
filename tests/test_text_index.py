import random

import pytest

from needlemill.functions.grams import GramLayout
from needlemill.jobs.text_index import TextIndex
from needlemill.sources.literals import patterns_from_values, texts_from_values
from tests.brute_force.basics import search
from tests.support import assert_rows_equal, final_plan

TINY_LAYOUT = GramLayout(
    n_lengths=3, hash_bits=6, slot_chars=7, shard_slots=11, probe_chars=6, probe_grams=4
)


def find_expected_matches(texts, patterns):
    return [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in search(text, patterns)
    ]


def read_directory_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(0)
    return ["".join(rng.choices("ACGT", k=k)) for k in (300_000, *[500] * 399)]


@pytest.fixture(scope="module")
def folder(spark, sequences, tmp_path_factory):
    folder = tmp_path_factory.mktemp("indexed texts")
    TextIndex.build(texts_from_values(spark, sequences), str(folder), file_rows=20)
    return folder


@pytest.mark.parametrize("layout", [TINY_LAYOUT, GramLayout()], ids=["tiny", "usual"])
def test_search_finds_matches_of_any_length_at_any_offset(spark, tmp_path, layout):
    patterns = ["é", "😀y", "abc", "0123456", "QRSTUVWXYZ" * 4]
    offsets = [*range(16), *range(1_000, 1_026)]
    texts = [
        "-" * offset + pattern + "-" * (offset % 2)
        for pattern in patterns
        for offset in offsets
    ]
    texts += [None, ""]
    index = TextIndex.build(
        texts_from_values(spark, texts), str(tmp_path), layout, file_rows=50
    )
    assert_rows_equal(index.search(patterns), find_expected_matches(texts, patterns))


def test_search_scans_only_candidate_files_and_is_read_only(spark, folder, sequences):
    files_before = read_directory_files(folder)
    index = TextIndex.load(spark, str(folder))
    patterns = [sequences[7][100:120], sequences[333][-18:], "N"]
    assert_rows_equal(
        index.search(patterns), find_expected_matches(sequences, patterns)
    )
    candidates_df = index.candidates(patterns)
    assert_rows_equal(candidates_df.select("doc_id"), [(7,), (333,)])
    assert len([path for path in candidates_df.inputFiles() if "/texts/" in path]) == 2
    assert (
        index.candidates(["N"]).collect() == []
        and read_directory_files(folder) == files_before
    )


def test_search_returns_same_matches_above_probe_limit(spark, folder, sequences):
    patterns = [text[9:30] for text in sequences[:9]]
    matches_df = TextIndex.load(spark, str(folder)).search(
        patterns_from_values(spark, patterns), 8
    )
    assert_rows_equal(matches_df, find_expected_matches(sequences, patterns))


def test_add_preserves_all_columns_and_rebuild_overwrites_texts(spark, tmp_path):
    def create_texts_df(*rows):
        return spark.createDataFrame(rows, "_row int, text string, position string")

    index = TextIndex.build(create_texts_df(), str(tmp_path))
    assert index.search(["b"]).collect() == []
    index.add(create_texts_df((1, "ab", "x"), (1, "ab", "x")))
    index.add(create_texts_df((None, "b", None), (3, "c", "z")))
    matches_df = TextIndex.load(spark, str(tmp_path)).search(["b"])
    assert matches_df.columns == ["_row", "text_position", "position", "pattern"]
    assert_rows_equal(
        matches_df, [(1, "x", 1, "b"), (1, "x", 1, "b"), (None, None, 0, "b")]
    )
    TextIndex.build(create_texts_df((5, "b", "y")), str(tmp_path))
    assert_rows_equal(
        TextIndex.load(spark, str(tmp_path)).search(["b"]), [(5, "y", 0, "b")]
    )


def test_search_rejects_missing_and_empty_patterns(spark, folder):
    index = TextIndex.load(spark, str(folder))
    for patterns in ([], ["A", ""], spark.sql("SELECT '' AS pattern")):
        with pytest.raises(ValueError):
            index.search(patterns)


def versions(session, rows_sql):
    return session.sql(f"VALUES {rows_sql} AS versions(key, _row, text)")


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_merge_replaces_text_only_with_newer_version(request, session, tmp_path):
    session = request.getfixturevalue(session)
    initial_sql = "('a', 1, 'b'), ('a', 1, 'b'), ('late', 5, '-b'), ('gone', 1, 'b'), (NULL, NULL, 'b')"
    updates_sql = """
        ('a', 2, 'b'), ('a', 3, '--b'), ('a', 3, '--b'), ('late', 4, 'bb'), ('gone', 2, NULL),
        (NULL, 1, '---b'), ('new', 1, 'b')
    """
    index = TextIndex.build(versions(session, initial_sql), str(tmp_path), TINY_LAYOUT)
    for rows_sql in (updates_sql, "('a', 3, '--b'), ('gone', 1, 'b')"):
        index.merge(versions(session, rows_sql), ["key"], ["_row"])
    expected = [
        ("a", 3, 2, "b"),
        ("late", 5, 1, "b"),
        (None, 1, 3, "b"),
        ("new", 1, 0, "b"),
    ]
    assert_rows_equal(index.search(["b"]), expected)
    assert_rows_equal(index.search(["b", "c"], most_probes=1), expected)


def test_delete_does_not_affect_later_inserts_and_persists_after_compaction(
    spark, tmp_path
):
    initial_df = versions(spark, "('a', 1, 'xy'), (NULL, 1, 'xy'), ('b', 1, 'y')")
    index = TextIndex.build(initial_df, str(tmp_path), file_rows=1)
    files_before = read_directory_files(tmp_path)
    index.remove(spark.sql("VALUES ('a'), ('a'), (NULL), ('unknown') AS keys(key)"))
    assert files_before.items() <= read_directory_files(tmp_path).items()
    assert not index.candidates(["x"]).inputFiles()
    assert "text:string" not in final_plan(index.texts().select("key"))
    index.add(versions(spark, "('a', 2, '-y')"))
    compacted_index = index.compacted()
    assert (
        TextIndex.load(spark, str(tmp_path)).path == compacted_index.path != index.path
    )
    assert "Join" not in final_plan(compacted_index.texts())
    assert_rows_equal(
        compacted_index.search(["y"]), [("b", 1, 0, "y"), ("a", 2, 1, "y")]
    )
    with pytest.raises(ValueError, match="A key needs"):
        compacted_index.remove(spark.range(1))


def test_uncommitted_merge_leaves_index_unchanged(spark, tmp_path):
    index = TextIndex.build(versions(spark, "('a', 1, 'old')"), str(tmp_path))
    index.merge(versions(spark, "('a', 2, 'new')"), ["key"], ["_row"])
    (tmp_path / "text_index/v0/segments/v1/postings/_SUCCESS").unlink()
    assert_rows_equal(index.texts(), [("a", 1, "old")])
    index.merge(versions(spark, "('a', 2, 'new'), ('b', 1, NULL)"), ["key"], ["_row"])
    assert_rows_equal(index.texts(), [("a", 2, "new"), ("b", 1, None)])
