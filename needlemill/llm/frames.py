"""Shared Spark helpers for the corpus operators: deduplication, scratch tables and batching."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from needlemill.functions.ragged import bounded_slices, run_offsets
from needlemill.plans.storage import new_work_folder

BATCH_BYTES = 1 << 20


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the smallest ``content`` value for each id.

    Null content sorts last, and a row hash breaks ties. Only the id column is shuffled unless there
    are duplicates, in which case each task keeps only its top row per id before the shuffle.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    packed_df = df.select(key, struct("*").alias("row"))
    order = col(f"row.{content}").asc_nulls_last(), xxhash64(to_json("row"))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return packed_df.withColumn("place", row_number).where("place = 1").select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


def sanitize_text(name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD for Arrow string functions."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to the shared folder as Parquet and reads it back.

    These tables are several times smaller than checkpoints. They are stored in a temporary folder
    that is deleted on exit, so checkpoint any result that must outlive the context.
    """
    folder = new_work_folder(spark, purpose)
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def text_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split a column into slices of about ``target_bytes`` to limit numpy's temporary memory."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty batches with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for rows in text_slices(batch["text"], target_bytes):
            yield batch[rows]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by non-null integer keys so that no group spans two batches.

    Yields each batch with its group offsets. Unlike ``applyInArrow``, this lets a single numpy
    call process thousands of small groups.
    """
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(*(pending[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield pending[: offsets[-1]], offsets
            pending = pending[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
