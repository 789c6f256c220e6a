"""Tests for keyed tables, file sources and sinks, and report files."""

import sys

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from needlemill.functions.strings import WHITE_SPACE
from needlemill.sinks.files import write_files, write_fragments
from needlemill.sinks.keyed_table import KeyedTable
from needlemill.sinks.reports import (
    read_csv_reports,
    read_text_reports,
    format_report_files,
)
from needlemill.sinks.tables import read_batches, read_stored, store_batch, store_table
from needlemill.sources import folders
from needlemill.sources.feeds import split_into_batches
from needlemill.sources.folders import file_id, read_folder
from tests.brute_force.folders import text_report
from tests.support import (
    assert_rows_equal,
    final_plan,
    override_limits,
    input_records_read,
    collect_rows,
)

KEY_VALUE_SCHEMA = "key int, value string"
FILE_SCHEMA = "file_name string, content binary"
MATCH_SCHEMA = "report string, position int, pattern string"


def create_single_partition_df(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema).coalesce(1)


def test_table_overwrite_is_atomic_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table/unrelated.txt").write_text("kept")
    store_table(spark.range(1), str(tmp_path), "table")
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="lost"):
        store_table(
            spark.range(1).where("raise_error('lost') IS NULL"), str(tmp_path), "table"
        )
    assert read_stored(spark, str(tmp_path), "table").count() == 1
    store_table(spark.range(3), str(tmp_path), "table")
    assert read_stored(spark, str(tmp_path), "table").count() == 3
    assert files_before < set(tmp_path.rglob("*"))


def test_committed_batches_are_read_from_compacted_files_after_replays_and_crashes(
    spark, tmp_path
):
    # Simulate partial output from a run that crashed during compaction.
    (tmp_path / "log/bundles/5/v0").mkdir(parents=True)
    (tmp_path / "log/bundles/5/v0/part-0.parquet").write_text("cut short")
    with override_limits(spark, bundle_batches=3):
        for batch_id in (0, 1, 2, 2, 3, 3, 4, 5, 6, 6, 7):
            store_batch(
                spark.range(batch_id, batch_id + 1, 1, 1),
                str(tmp_path),
                "log",
                batch_id,
            )
            stored_df = read_batches(spark, str(tmp_path), "log", "id long")
            assert_rows_equal(stored_df, zip(range(batch_id + 1)))
    input_dirs = sorted(
        path.split("/log/")[1].rpartition("/")[0] for path in stored_df.inputFiles()
    )
    assert input_dirs == ["6/v1", "7/v0", "bundles/2/v0", "bundles/5/v1"]


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    merges = [
        ({1: "a", 2: "b"}, [1, 9]),
        ({2: None, 3: "c"}, [1]),
        ({}, [3]),
        ({1: "d", 2: "e"}, [2]),
        ({}, []),
    ]
    history = [{}]
    for upserts, deletes in merges:
        deletes_df = create_single_partition_df(spark, "key int", *zip(deletes))
        table.merge(
            create_single_partition_df(spark, KEY_VALUE_SCHEMA, *upserts.items()),
            deletes_df,
        )
        history.append(
            {k: v for k, v in history[-1].items() if k not in deletes} | upserts
        )
    assert (tmp_path / "snapshots/3/v0/_SUCCESS").exists()
    for version, expected in enumerate(history):
        assert_rows_equal(table.read(before=version), expected.items())
    assert_rows_equal(
        table.read(among=create_single_partition_df(spark, "key int", (2,), (3,))),
        [(2, "e")],
    )


def test_compaction_rewrites_older_rows_less_often_and_preserves_deletes(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=1
    )
    history = [{}]
    table.merge(spark.range(0, 50, 1, 1).selectExpr("int(id) AS key", "'old' AS value"))
    history.append(dict.fromkeys(range(50), "old"))
    for key in range(1, 9):
        changes_sql = f"VALUES ({key}, NULL, true), (0, '{key}', false) AS t(key, value, is_deleted)"
        table.write(spark.sql(changes_sql).coalesce(1))
        history.append(
            {k: v for k, v in history[-1].items() if k != key} | {0: str(key)}
        )
    snapshot_row_counts = [
        pq.read_table(tmp_path / f"snapshots/{n}/v0").num_rows for n in range(1, 9)
    ]
    assert snapshot_row_counts == [50, 49, 2, 47, 2, 3, 2, 43]
    for version in (3, 6, 7, 9):
        assert_rows_equal(table.read(before=version), history[version].items())


def test_aborted_merges_are_ignored_after_later_commit(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for version in (1, 2):
        (tmp_path / f"changes/{version}/v0").mkdir(parents=True)
    assert table.next_number() == 0
    table.merge(create_single_partition_df(spark, KEY_VALUE_SCHEMA, (1, "a")), number=4)
    assert_rows_equal(table.read(), [(1, "a")])
    assert [version for version in range(6) if table.has_merge(version)] == [4]


def test_small_key_lookup_is_pushed_down_to_snapshot_despite_version_gaps(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=1
    )
    table.merge(
        spark.range(5_000).selectExpr("int(id) AS key", "'old' AS value"), number=3
    )
    table.merge(
        create_single_partition_df(spark, KEY_VALUE_SCHEMA, (1, "new")), number=7
    )
    result_df = table.read(among=spark.range(1, 3).toDF("key"))
    assert_rows_equal(result_df, [(1, "new"), (2, "old")])
    assert "PushedFilters: [In(_bucket" in final_plan(result_df)


def test_merge_is_idempotent_and_atomic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge(create_single_partition_df(spark, KEY_VALUE_SCHEMA, (1, "a")), number=0)
    table.merge(
        create_single_partition_df(spark, KEY_VALUE_SCHEMA, (1, "replayed")), number=0
    )
    (tmp_path / "changes/1/v0").mkdir(parents=True)
    (tmp_path / "changes/1/v0/part-0.parquet").write_text("cut short")
    assert_rows_equal(table.read(), [(1, "a")])
    table.merge(create_single_partition_df(spark, KEY_VALUE_SCHEMA, (2, "b")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_split_into_batches_returns_each_row_once_in_order(spark):
    batches = [
        sorted(collect_rows(batch_df))
        for batch_df in split_into_batches(spark.range(100), "id", 4)
    ]
    assert len(batches) == 4 and sum(batches, []) == list(zip(range(100)))


def test_file_round_trip_preserves_names_and_includes_empty_and_hidden_files(
    spark, tmp_path
):
    files = [
        ("a b+c%20.txt", b"x"),
        ("sub dir/empty", b""),
        ("7.gz", b"\x00\xff"),
        ("none", b""),
    ]
    files += [("_b.txt", b"b"), (".c.txt", b"c"), ("_sub/.deeper/d.txt", b"d")]
    folder = f"{tmp_path}/in box"
    write_files(create_single_partition_df(spark, FILE_SCHEMA, *files), folder)
    expected_files_df = create_single_partition_df(
        spark, "file_name string", ("none",), ("lost",)
    )
    assert_rows_equal(
        read_folder(spark, folder, expected_files_df), [*files, ("lost", None)]
    )
    assert_rows_equal(read_folder(spark, f"file:{folder}/7.gz"), [files[2]])
    assert "LocalTableScan" not in final_plan(read_folder(spark, folder))


def test_read_folder_fails_fast_with_name_of_oversized_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "MOST_ROW_BYTES", 3)
    (tmp_path / "fitting").write_text("abc")
    (tmp_path / "genome").write_text("ACGT")
    with pytest.raises(ValueError, match="genome is too large"):
        read_folder(spark, str(tmp_path))


def test_write_fragments_assembles_files_across_tasks(cramped, tmp_path):
    contents = {
        "a": range(3),
        "b/large": range(500),
        **{f"c{n}": range(n + 1) for n in range(9)},
    }
    rows = [(name, n, f"{n},") for name, numbers in contents.items() for n in numbers]
    fragments_df = create_single_partition_df(
        cramped, "file_name string, n int, content string", *rows[::-1]
    )
    write_fragments(fragments_df, ["n"], str(tmp_path))
    written_files = {
        path: path.read_text() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert written_files == {
        tmp_path / k: "".join(f"{n}," for n in v) for k, v in contents.items()
    }


@pytest.mark.parametrize("name", ["../outside", "/absolute", "a//b"])
def test_write_files_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(PythonException, match="inside the output folder"):
        write_files(
            create_single_partition_df(spark, FILE_SCHEMA, (name, b"x")),
            f"{tmp_path}/out",
        )


def test_file_id_is_unique_per_file_name(spark):
    names = ["17.txt", "-3.txt", "017.txt", "17.lst", "a/17.txt", f"{2**70}.txt"]
    files_df = create_single_partition_df(spark, "file_name string", *zip(names))
    ids = [value for (value,) in collect_rows(files_df.select(file_id("txt")))]
    assert ids[:2] == [17, -3] and len(set(ids)) == len(names)


def test_whitespace_constant_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_single_and_multipart_text_reports_use_same_format(cramped, tmp_path):
    matches_by_report = {
        f"{n}.txt": [(start, "ab") for start in range(n)] for n in (0, 4, 9)
    }
    match_rows = [
        (report, *match)
        for report, matches in matches_by_report.items()
        for match in matches
    ]
    reports_df = create_single_partition_df(
        cramped, "report string", *zip(matches_by_report)
    )
    write_files(
        format_report_files(
            reports_df, create_single_partition_df(cramped, MATCH_SCHEMA, *match_rows)
        ),
        str(tmp_path),
    )
    assert (
        tmp_path / "0.part-00001-of-00001.txt"
    ).read_text() == "\nTotal matches found: 0\n"
    parts = sorted(tmp_path.glob("9*"))
    assert [path.name for path in parts] == [
        f"9.part-0000{n}-of-00003.txt" for n in (1, 2, 3)
    ]
    assert "".join(path.read_text() for path in parts).splitlines() == text_report(
        matches_by_report["9.txt"]
    )
    expected = [
        (report, *line)
        for report, matches in matches_by_report.items()
        for line in enumerate(text_report(matches), 1)
    ]
    assert_rows_equal(read_text_reports(cramped, str(tmp_path)), expected)


def test_csv_reports_round_trip_special_characters(cramped, tmp_path):
    patterns = ["a,b", '"', 'q"x', '""', "\\", '\\"', "a\nb", "\r\n"]
    patterns += [" x ", " ", "null", "#", "\0", "é"]
    match_rows = [("r.csv", i * 10, pattern) for i, pattern in enumerate(patterns)]
    reports_df = create_single_partition_df(
        cramped, "report string", ("r.csv",), ("none.csv",)
    )
    write_files(
        format_report_files(
            reports_df, create_single_partition_df(cramped, MATCH_SCHEMA, *match_rows)
        ),
        str(tmp_path),
    )
    assert (
        tmp_path / "none.part-00001-of-00001.csv"
    ).read_text() == "position,pattern\n"
    first_part = (tmp_path / "r.part-00001-of-00004.csv").read_text()
    assert first_part.startswith('position,pattern\n0,"a,b"\n10,""""\n')
    expected = [
        ("r.csv", row_number, *match[1:])
        for row_number, match in enumerate(match_rows, 1)
    ]
    assert_rows_equal(read_csv_reports(cramped, str(tmp_path)), expected)


def test_point_lookup_reads_few_pages_of_large_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "id bigint, n bigint", ["id"])
    table.merge(
        spark.range(0, 500_000, 1, 1).selectExpr("id * 7919 % 500000 AS id", "id AS n")
    )
    with input_records_read(spark, tmp_path / "events") as record_counts:
        assert_rows_equal(table.read(among=spark.range(7_919, 7_920)), [(7_919, 1)])
    assert sum(record_counts) < 25_000
