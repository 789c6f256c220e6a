"""Write named files directly from the executors, from one or more rows per file.

Spark's writers choose their own file names, and ``partitionBy`` would create a folder per file and
rename them sequentially when the job commits.

Writes are atomic and idempotent: a file gets its final name only when complete, and a retried task
writes the same bytes. Streaming readers never see a partial file, even after an executor is lost.
"""

import posixpath
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array

from needlemill.plans.storage import arrow_uri, checkpointed
from needlemill.sinks.versions import (
    SUCCESS_MARKER,
    IN_PROGRESS_PREFIX,
    next_version_path,
)

COPY_BUFFER_BYTES = 8 * 1024 * 1024


def store_files(
    files: DataFrame, folder: str, name: str, order: list[str] | None = None
) -> str:
    """Write the files as a new version of ``<folder>/<name>`` and return its path.

    If ``order`` is given, the rows are treated as file fragments; see :func:`write_fragments`.
    """
    spark = files.sparkSession
    path = next_version_path(spark, f"{folder}/{name}")
    if order:
        write_fragments(files, order, path)
    else:
        write_files(files, path)
    file_system, root = FileSystem.from_uri(arrow_uri(spark, path))
    file_system.open_output_stream(f"{root}/{SUCCESS_MARKER}").close()
    return path


def write_files(files: DataFrame, folder: str) -> None:
    """Write each ``(file_name, content)`` row as a file in ``folder``, encoding text as UTF-8."""
    uri = arrow_uri(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_dir = _OutputFolder(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                with target_dir.writing(name) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    _OutputFolder(uri).create()
    encoded = files.select("file_name", col("content").cast("binary"))
    encoded.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def write_file(fragments: DataFrame, order: list[str], path: str) -> None:
    """Write ordered ``content`` rows to a single file at ``path``; see :func:`write_fragments`."""
    folder, name = posixpath.split(path)
    write_fragments(fragments.withColumn("file_name", lit(name)), order, folder or ".")


def write_fragments(fragments: DataFrame, order: list[str], folder: str) -> None:
    """Write each file's ``content`` rows sorted by ``order``, which must have no ties.

    Rows are range-partitioned and sorted, and each task streams its partition to storage. Its first
    and last files may span other partitions, so they are staged as part files. The only serial step
    per file is concatenating the bytes of its parts.
    """
    uri = arrow_uri(fragments.sparkSession, folder)
    staging_uri = f"{uri}/{IN_PROGRESS_PREFIX}{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_range(batches, _OutputFolder(uri), _OutputFolder(staging_uri))

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_dir = _OutputFolder(uri)
        for batch in batches:
            for name, paths in zip(*batch.to_pydict().values()):
                with target_dir.writing(name) as stream:
                    for path in paths:
                        with target_dir.file_system.open_input_stream(path) as part:
                            shutil.copyfileobj(part, stream, COPY_BUFFER_BYTES)
            yield batch.select(["file_name"])

    staging_dir = _OutputFolder(staging_uri)
    staging_dir.create()
    sort_cols = ["file_name", *order]
    sorted_df = fragments.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    encoded = sorted_df.select("file_name", col("content").cast("binary"))
    parts = checkpointed(
        encoded.mapInArrow(write_partition, "file_name string, path string")
    )
    manifest = parts.groupBy("file_name").agg(sort_array(collect_list("path")))
    manifest.mapInArrow(concat_parts, "file_name string").write.format("noop").mode(
        "append"
    ).save()
    staging_dir.file_system.delete_dir(staging_dir.root)


class _OutputFolder:
    def __init__(self, uri: str):
        self.file_system, self.root = FileSystem.from_uri(uri)

    def create(self) -> None:
        self.file_system.create_dir(self.root)

    def unfinished_path(self) -> str:
        return f"{self.root}/{IN_PROGRESS_PREFIX}{uuid.uuid4().hex}"

    def publish(self, temp_path: str, name: str) -> str:
        """Move a fully written temporary file to its final name and return the new path."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a file inside the output folder")
        if "/" in name:
            self.file_system.create_dir(f"{self.root}/{posixpath.dirname(name)}")
        self.file_system.move(temp_path, f"{self.root}/{name}")
        return f"{self.root}/{name}"

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        temp_path = self.unfinished_path()
        with self.file_system.open_output_stream(temp_path) as stream:
            yield stream
        self.publish(temp_path, name)


def _write_range(
    batches: Iterator[pa.RecordBatch],
    target_dir: _OutputFolder,
    staging_dir: _OutputFolder,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition's files, staging the first and last and yielding their paths."""
    boundary_files = []
    for name, runs in groupby(_concat_file_runs(batches), itemgetter(0)):
        if len(boundary_files) == 2:
            target_dir.publish(*boundary_files.pop())
        boundary_files.append((staging_dir.unfinished_path(), name))
        with staging_dir.file_system.open_output_stream(
            boundary_files[-1][0]
        ) as stream:
            stream.writelines(content.as_buffer() for _, content in runs)
    for index, (temp_path, name) in enumerate(boundary_files):
        path = staging_dir.publish(
            temp_path, f"{TaskContext.get().partitionId():010}-{index}"
        )
        yield pa.record_batch({"file_name": [name], "path": [path]})


def _concat_file_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.BinaryScalar]]:
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["file_name"])
        run_contents = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["content"]
        )
        yield from zip(runs.values.to_pylist(), pc.binary_join(run_contents, b""))
