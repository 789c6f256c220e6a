import random

import pytest

from needlemill import PatternSearch, find_in_pieces
from needlemill.sources.large_files import load_text_pieces, read_file_pieces
from needlemill.sources.literals import patterns_from_values
from tests.brute_force.basics import decode, search
from tests.support import assert_rows_equal, override_limits, collect_rows


@pytest.mark.parametrize("segment_pieces, bucket_rows", [(1, 1), (3, 2), (64, 8192)])
def test_matches_are_independent_of_piece_boundaries(
    spark, segment_pieces, bucket_rows
):
    rng = random.Random(segment_pieces)
    text = "".join(rng.choices("ab😀", [5, 3, 1], k=200))
    patterns = ["a", "aba", "😀b", text[20:60], text]
    pieces, expected = [], []
    for case_id, n_boundaries in enumerate([0, 3, 40, 600]):
        boundaries = sorted(rng.choices(range(len(text) + 1), k=n_boundaries))
        pieces_by_seq = dict(
            enumerate(
                (text[a:b] for a, b in zip([0, *boundaries], [*boundaries, None])), -70
            )
        )
        pieces += [(case_id, seq, piece) for seq, piece in pieces_by_seq.items()] * 2
        seq_by_position = [seq for seq, piece in pieces_by_seq.items() for _ in piece]
        for start, pattern in search(text, patterns):
            end_seq = seq_by_position[start + len(pattern) - 1]
            expected.append(
                (case_id, start, pattern, end_seq, end_seq != seq_by_position[start])
            )
    pieces_df = spark.createDataFrame(pieces, "cutting int, seq bigint, text string")
    with override_limits(spark, segment_pieces=segment_pieces, bucket_rows=bucket_rows):
        pattern_search = PatternSearch(patterns_from_values(spark, patterns))
        assert_rows_equal(
            find_in_pieces(pieces_df, "cutting", pattern_search), expected
        )


@pytest.mark.parametrize("piece_bytes", [1, 2, 5, 1000])
def test_file_pieces_do_not_split_code_points_or_line_endings(
    spark, tmp_path, piece_bytes
):
    content = "".join(
        random.Random(0).choices(["a", "é", "€", "😀", "\r", "\n", "\r\n"], k=200)
    )
    (tmp_path / "a b.txt").write_bytes(content.encode())
    pieces = sorted(
        collect_rows(read_file_pieces(spark, f"{tmp_path}/a b.txt", piece_bytes))
    )
    assert "".join(text for _, text in pieces) == decode(content.encode())


def test_empty_file_has_no_pieces(spark, tmp_path):
    (tmp_path / "empty").touch()
    assert read_file_pieces(spark, f"{tmp_path}/empty").collect() == []


# Intentionally invalid UTF-8.
@pytest.mark.parametrize("content", [b"\x80abc", b"ab" + b"\x80" * 9, b"abc\xe2\x82"])
def test_invalid_utf8_file_raises(spark, tmp_path, content):
    (tmp_path / "bad").write_bytes(content)
    with pytest.raises(ValueError, match="not UTF-8"):
        read_file_pieces(spark, f"{tmp_path}/bad", 2)


@pytest.mark.parametrize("whole_lines", [False, True])
@pytest.mark.parametrize("piece_bytes", [1, 6])
def test_loads_directory_with_any_piece_size(spark, tmp_path, piece_bytes, whole_lines):
    texts = {
        "a": "é\r\n\r\r\n😀x\n\nyz\r",
        "below/b": "x" * 2_500 + "\ry",
        "empty": "",
        "c": "\n",
    }
    (tmp_path / "below").mkdir()
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    # Intentionally invalid UTF-8.
    corrupt_content = b"fine\nso far\n\xff\nand again"
    (tmp_path / "bad").write_bytes(corrupt_content)
    expected_files_df = spark.createDataFrame([("a",), ("lost",)], "file_name string")
    with override_limits(spark, piece_bytes=piece_bytes):
        loaded = load_text_pieces(spark, str(tmp_path), expected_files_df, whole_lines)

    failed_files = [("bad", "undecodable"), ("lost", "missing")]
    assert_rows_equal(loaded.files, [(name, "ok") for name in texts] + failed_files)
    assert (
        b"".join(row.content for row in sorted(loaded.undecodable.collect()))
        == corrupt_content
    )
    reassembled = dict.fromkeys(texts, "")
    for piece in sorted(loaded.pieces.collect()):
        if whole_lines:
            assert reassembled[piece.file_name][-1:] in "\n"
            assert piece.lines_before == reassembled[piece.file_name].count("\n")
        reassembled[piece.file_name] += piece.text
    assert reassembled == {name: decode(text.encode()) for name, text in texts.items()}
