"""Split any number of files, of any size, into byte ranges that tasks read in parallel."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needlemill.plans.partitioning import range_bucket_id, explode_range
from needlemill.sources.folders import FILES_PER_TASK, list_files, estimate_read_tasks

RANGE_KEY = ["file_name", "seq"]
BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class FileRanges:
    """The byte ranges of every file under a folder, or of a single file.

    Attributes:
        files: ``(file_name, size)``.
        ranges: ``(file_name, seq, start)``. An empty file still has one range.
    """

    uri: str
    range_bytes: int
    n_tasks: int
    files: DataFrame
    ranges: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, path: str, range_bytes: int) -> Self:
        """List the files at ``path`` and split them into ranges.

        Raises:
            FileNotFoundError: if the folder or file does not exist.
        """
        return cls.of_listing(*list_files(spark, path), range_bytes)

    @classmethod
    def of_listing(cls, uri: str, files: DataFrame, range_bytes: int) -> Self:
        """Build ranges from a materialized ``(file_name, size)`` listing of files under ``uri``."""
        last_seq = greatest(range_bucket_id(col("size") - 1, range_bytes), lit(0))
        listing = files.withColumn("last", last_seq)
        n_tasks = estimate_read_tasks(listing, col("last") + 1)
        start = (col("seq") * range_bytes).alias("start")
        ranges = explode_range(listing, "last", "seq").select(*RANGE_KEY, start)
        return cls(uri, range_bytes, n_tasks, files, ranges)

    def read(
        self,
        read_range: Callable[..., dict],
        schema: str,
        ranges: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``read_range`` to each range and return its rows with ``file_name`` and ``seq``.

        Args:
            read_range: called with the open file, plus the range's ``size`` and non-key columns as
                keyword arguments. Returns a dict of the columns in ``schema``; omitted columns are
                filled with nulls.
            ranges: the ranges to read, with any extra columns. Defaults to ``self.ranges``.
        """
        uri, size = self.uri, self.range_bytes
        spark_schema = StructType.fromDDL(f"file_name string, seq bigint, {schema}")
        arrow_schema = to_arrow_schema(spark_schema)
        batch_size = min(BATCH_BYTES // size, FILES_PER_TASK)

        def read_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for name, rows in groupby(batch.to_pylist(), itemgetter("file_name")):
                with file_system.open_input_file(f"{root}/{name}") as file:
                    for row in rows:
                        key = {column: row.pop(column) for column in RANGE_KEY}
                        yield _to_record_batch(
                            key, read_range(file, size=size, **row), arrow_schema
                        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    pa.concat_batches, batched(read_batch(batch), max(batch_size, 1))
                )

        partitioned = (self.ranges if ranges is None else ranges).repartition(
            self.n_tasks
        )
        return partitioned.sortWithinPartitions(RANGE_KEY).mapInArrow(
            read_partition, spark_schema
        )


def _to_record_batch(key: dict, columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = max(map(len, columns.values()), default=0)
    missing = (field for field in schema if field.name not in columns)
    constants = {
        f.name: pa.repeat(pa.scalar(key.get(f.name), f.type), n_rows) for f in missing
    }
    return pa.record_batch(constants | columns, schema=schema)
