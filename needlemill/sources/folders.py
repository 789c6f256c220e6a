"""List, stream and read folders of files, loading whole files as ``(file_name, content)``.

``file_name`` is the path relative to the folder. A row must be smaller than 2 GiB, so searches read
their files through :mod:`needlemill.sources.ranges` instead.

Spark's built-in file sources hold the listing on the driver, return no row for an empty file, and
skip names that start with a dot or an underscore. This module lists and reads on executors instead.
"""

import posixpath
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from needlemill.functions.ragged import bounded_slices
from needlemill.plans.partitioning import FULL_TASK_BYTES
from needlemill.plans.storage import absolute_uri, arrow_uri, checkpointed, exists
from needlemill.sinks.versions import SUCCESS_MARKER, IN_PROGRESS_PREFIX

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_SCHEMA = "file_name string, size long"
FILES_PER_TASK = 1_024
MOST_ROW_BYTES = 2**31 - 2**20


def read_folder(
    spark: SparkSession, folder: str, expected: DataFrame | None = None
) -> DataFrame:
    """Read a folder recursively, or a single file, including hidden and empty files.

    Only this library's internal files are skipped: empty ``_SUCCESS`` markers and in-progress
    output from its writers.

    Args:
        expected: expected ``file_name`` values. Each missing file gets a row with null content.

    Raises:
        FileNotFoundError: if the folder or file does not exist.
        ValueError: if a file exceeds the row size limit. Raised before any file is opened.
    """
    uri, listing = list_files(spark, folder)
    too_large = (
        listing.where(col("size") > MOST_ROW_BYTES).agg(F.min("file_name")).first()[0]
    )
    if too_large:
        raise ValueError(
            f"{too_large} is too large for a row, and has to be read by ranges"
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row_slice in bounded_slices(batch["size"].to_numpy(), FULL_TASK_BYTES):
                names = batch["file_name"][row_slice]
                contents = [
                    _read_bytes(file_system, f"{root}/{name}")
                    for name in names.to_pylist()
                ]
                yield pa.record_batch({"file_name": names, "content": contents})

    n_tasks = estimate_read_tasks(listing, lit(1))
    files = listing.repartition(n_tasks).mapInArrow(
        read_files, "file_name string, content binary"
    )
    if expected is None:
        return files
    missing = (
        expected.select("file_name").distinct().join(listing, "file_name", "left_anti")
    )
    return files.unionByName(missing, allowMissingColumns=True)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader for new files of any age; Spark's default age limit is one week."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files in a folder; use :func:`batch_file_names` to list a micro-batch's files.

    A file whose name starts with a dot or an underscore is treated as still being written, and is
    picked up once it is renamed.
    """
    reader = file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA).select("path")


def batch_file_names(
    spark: SparkSession, folder: str, checkpoint: str, batch_id: int
) -> DataFrame:
    """List a :func:`watch_folder` micro-batch from the source log, including empty files."""
    log = f"{checkpoint}/sources/0/{batch_id}"
    log = log if exists(spark, log) else f"{log}.compact"
    entries = spark.read.json(log, "path string, batchId long").where(
        col("batchId") == batch_id
    )
    return entries.select(
        relative_file_path(spark, folder, col("path")).alias("file_name")
    )


def file_id(extension: str) -> Column:
    """Derive an ID from ``file_name``: 17 for ``17.<extension>``, otherwise a hash of the name."""
    # Cast only numeric names: for any other, try_cast would throw and catch an exception per row.
    is_numbered = col("file_name").rlike(rf"\A(0|-?[1-9]\d*)\.{extension}\z")
    number = when(is_numbered, substring_index("file_name", ".", 1))
    return coalesce(number.try_cast("long"), xxhash64("file_name"))


def relative_file_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a file URI to a decoded path relative to ``folder``."""
    root = unquote(urlsplit(absolute_uri(spark, folder)).path).rstrip("/")
    encoded = regexp_replace(uri, "^[^/]*(//[^/]*)?", "")
    path = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return substr(path, lit(len(root) + 2))


def estimate_read_tasks(files: DataFrame, n_splits: Column) -> int:
    """Estimate the number of tasks needed to read ``files``, given ``n_splits`` per file."""
    totals = files.agg(count("*"), F.sum(n_splits), F.sum("size")).first()
    n_files, n_splits, n_bytes = (total or 0 for total in totals)
    parallelism = min(n_splits, files.sparkSession.sparkContext.defaultParallelism)
    return max(1, parallelism, n_files // FILES_PER_TASK, n_bytes // FULL_TASK_BYTES)


def list_files(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Return a folder's URI and ``(file_name, size)`` rows, listed level by level on executors."""
    uri = arrow_uri(spark, folder)
    file_system, path = FileSystem.from_uri(uri)
    info = file_system.get_file_info(path)
    one_row = spark.range(0, 1, 1, 1)
    if info.type == FileType.NotFound:
        raise FileNotFoundError(f"{folder} does not exist")
    if info.is_file:
        cols = lit(info.base_name).alias("file_name"), lit(info.size).cast(
            "long"
        ).alias("size")
        return posixpath.dirname(uri), one_row.select(*cols)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _list_children(batches, *FileSystem.from_uri(uri))

    folders = one_row.select(lit("").alias("file_name"))
    files = None
    while files is None or not folders.isEmpty():
        children = checkpointed(folders.mapInArrow(list_children, LISTING_SCHEMA))
        child_files = children.where(col("size").isNotNull())
        files = child_files if files is None else files.union(child_files)
        folders = children.where(col("size").isNull())
        folders = folders.repartition(spark.sparkContext.defaultParallelism)
    return uri, files


def look_up_files(folder: str, names: DataFrame) -> tuple[str, DataFrame]:
    """Like :func:`list_files`, but stat the given names without listing; omit missing files."""
    spark = names.sparkSession
    uri = arrow_uri(spark, folder)

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
            sizes = [entry.size for entry in file_system.get_file_info(paths)]
            yield batch.append_column("size", pa.array(sizes, pa.int64()))

    repartitioned = names.select("file_name").repartition(
        spark.sparkContext.defaultParallelism
    )
    return (
        uri,
        checkpointed(repartitioned.mapInArrow(stat_files, LISTING_SCHEMA)).dropna(),
    )


def _list_children(
    folders: Iterator[pa.RecordBatch], file_system: FileSystem, root: str
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each folder. Subfolders have a null size."""
    schema = pa.schema({"file_name": pa.string(), "size": pa.int64()})
    root = root.rstrip("/")
    for batch in folders:
        for name in batch["file_name"].to_pylist():
            entries = file_system.get_file_info(FileSelector(f"{root}/{name}"))
            entries = [entry for entry in entries if not _is_internal_file(entry)]
            names = [posixpath.join(name, entry.base_name) for entry in entries]
            yield pa.record_batch(
                [names, [entry.size for entry in entries]], schema=schema
            )


def _is_internal_file(entry: FileInfo) -> bool:
    return entry.base_name.startswith(IN_PROGRESS_PREFIX) or (
        entry.base_name,
        entry.size,
    ) == (SUCCESS_MARKER, 0)


def _read_bytes(file_system: FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as file:
        return file.read()
