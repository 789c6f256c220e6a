"""Distributed reader that splits text files of any size into numbered pieces."""

import re
import shutil
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    isnull,
    lit,
    try_validate_utf8,
    when,
)

from needlemill.functions.strings import count_disjoint, normalize_line_endings
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import arrow_uri, checkpointed, new_work_folder
from needlemill.sinks.tables import store_table
from needlemill.sources.folders import look_up_files
from needlemill.sources.ranges import RANGE_KEY, FileRanges
from needlemill.sources.text_files import MISSING, OK, UNDECODABLE

MAX_CONTINUATION_BYTES = 3
LINE_END = re.compile(rb"\n|\r(?=[^\n])")
LINE_LOOKAHEAD_BYTES = 1_024


class TextFiles(NamedTuple):
    """The result of loading a folder of text files.

    Attributes:
        files: ``(file_name, status)``, one row per file. The status is ok, missing or undecodable.
        pieces: ``(file_name, seq, text)`` for the valid files, with line endings normalized to LF.
        undecodable: ``(file_name, seq, content)``, the full raw content of the files that are not
            valid UTF-8.
    """

    files: DataFrame
    pieces: DataFrame
    undecodable: DataFrame


def load_text_pieces(
    spark: SparkSession,
    folder: str,
    expected: DataFrame | None = None,
    whole_lines: bool = False,
) -> TextFiles:
    """Load every file under a folder, or a single file, reading each only once.

    Args:
        expected: expected ``file_name`` values. Those not found are reported as missing.
        whole_lines: split only at line boundaries, and add ``lines_before``, the number of lines
            preceding each piece.
    """
    limits = get_limits(spark)
    ranges = FileRanges.of(spark, folder, limits.piece_bytes)
    text = col("content").cast("string")
    raw = ranges.read(_read_lines if whole_lines else _read_piece, "content binary")
    derived_cols = {"is_valid": is_valid_utf8(text)}
    if whole_lines:
        derived_cols["n_lines"] = count_disjoint(
            normalize_line_endings(text), lit("\n")
        )
    raw = store_table(
        raw.withColumns(derived_cols), new_work_folder(spark, "pieces"), "raw"
    )
    text_files = _build_text_files(raw, ranges.files, expected)
    if not whole_lines:
        return text_files
    line_offsets = with_preceding_aggregates(
        raw.select(*RANGE_KEY, "n_lines"),
        ["file_name"],
        ["seq"],
        bucket=range_bucket_id(col("seq"), limits.bucket_rows),
        sums={"lines_before": col("n_lines")},
    )
    pieces = text_files.pieces.join(
        prepare_lookup_table(line_offsets.drop("n_lines")), RANGE_KEY
    )
    return text_files._replace(pieces=pieces)


def load_named_files(folder: str, names: DataFrame) -> TextFiles:
    """Load only the named files, reading each once. ``file_name`` values must be distinct."""
    piece_bytes = get_limits(names.sparkSession).piece_bytes
    ranges = FileRanges.of_listing(*look_up_files(folder, names), piece_bytes)
    is_valid = is_valid_utf8(col("content").cast("string"))
    raw = ranges.read(_read_piece, "content binary").withColumn("is_valid", is_valid)
    return _build_text_files(checkpointed(raw), ranges.files, names)


def read_file_pieces(
    spark: SparkSession, path: str, piece_bytes: int | None = None
) -> DataFrame:
    """Read one file as consecutive ``(seq, text)`` pieces, with line endings normalized to LF.

    Raises:
        ValueError: if an initial validation pass finds that the file is not valid UTF-8.
    """
    ranges = FileRanges.of(spark, path, piece_bytes or get_limits(spark).piece_bytes)
    if ranges.files.count() != 1:
        raise ValueError(f"{path} is not one file")
    raw = ranges.read(_read_piece, "content binary")
    pieces = raw.select(
        "seq", try_validate_utf8(col("content").cast("string")).alias("text")
    )
    first_invalid_seq = pieces.where(col("text").isNull()).agg(F.min("seq")).first()[0]
    if first_invalid_seq is not None:
        raise ValueError(
            f"{path} is not UTF-8 after byte {first_invalid_seq * ranges.range_bytes}"
        )
    return pieces.withColumn("text", normalize_line_endings(col("text")))


def spool(spark: SparkSession, source: BinaryIO) -> str:
    """Copy a stream to a new file in the shared folder, buffer by buffer, and return its path."""
    folder = new_work_folder(spark, "pipe")
    file_system, root = FileSystem.from_uri(arrow_uri(spark, folder))
    file_system.create_dir(root)
    with file_system.open_output_stream(f"{root}/text") as target:
        shutil.copyfileobj(source, target)
    return f"{folder}/text"


def _build_text_files(
    raw: DataFrame, files: DataFrame, expected: DataFrame | None
) -> TextFiles:
    """Split materialized ranges by file validity; one invalid range makes a file undecodable."""
    invalid = prepare_lookup_table(
        raw.where(~col("is_valid")).select("file_name", "is_valid").distinct()
    )
    if expected is not None:
        files = files.join(expected.select("file_name").distinct(), "file_name", "full")
    status = (
        when(isnull("size"), MISSING)
        .when(isnull("is_valid"), OK)
        .otherwise(UNDECODABLE)
    )
    text = normalize_line_endings(col("content").cast("string")).alias("text")
    return TextFiles(
        files.join(invalid, "file_name", "left").select(
            "file_name", status.alias("status")
        ),
        raw.join(invalid, "file_name", "left_anti").select(*RANGE_KEY, text),
        raw.join(invalid, "file_name", "left_semi").select(*RANGE_KEY, "content"),
    )


def _read_piece(file: pa.NativeFile, start: int, size: int) -> dict:
    """Read a byte range, advancing both boundaries to avoid splitting a code point or CRLF."""
    lookbehind = min(start, 1)
    data = file.read_at(lookbehind + size + MAX_CONTINUATION_BYTES, start - lookbehind)
    begin = _next_safe_boundary(data, lookbehind) if start else 0
    return (
        {"content": [data[begin : _next_safe_boundary(data, lookbehind + size)]]}
        if data
        else {}
    )


def _next_safe_boundary(data: bytes, offset: int) -> int:
    if data[offset - 1 : offset + 1] == b"\r\n":
        return offset + 1
    next_bytes = data[offset : offset + MAX_CONTINUATION_BYTES]
    return offset + len(next_bytes) - len(next_bytes.lstrip(bytes(range(0x80, 0xC0))))


def _read_lines(file: pa.NativeFile, start: int, size: int) -> dict:
    """Read the complete lines that start within a byte range."""
    lookbehind = min(start, 1)
    lookahead = LINE_LOOKAHEAD_BYTES
    while True:
        data = file.read_at(lookbehind + size + lookahead, start - lookbehind)
        end = lookbehind + size
        first_eol = LINE_END.search(data)
        last_eol = LINE_END.search(data, end - 1)
        begin = 0 if not start else first_eol.end() if first_eol else end
        if begin >= end:
            return {}
        if last_eol or len(data) < end + lookahead:
            return {"content": [data[begin : last_eol.end() if last_eol else None]]}
        lookahead *= 2
