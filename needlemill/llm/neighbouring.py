"""Pair each document with the next one, avoiding a single-partition sort."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lead, lit, spark_partition_id

from needlemill.llm.frames import select_id_and_text, deduplicate_by_id


class DocumentRing(NamedTuple):
    """Documents in descending id order, wrapping around from the last to the first.

    Texts are range-partitioned by id in a single shuffle. Each partition also gets a boundary row,
    flagged by ``is_guest``: a copy of the first document of the next range, used only for lookahead.

    Attributes:
        rows: ``doc_id``, a non-null ``text``, ``range`` and ``is_guest``.
    """

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "DocumentRing":
        """Build the ring, dropping rows with a null id and deduplicating by id."""
        docs = select_id_and_text(deduplicate_by_id(docs.select("doc_id", "text")))
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ids = docs.select("doc_id").repartitionByRange(n_partitions, "doc_id")
        max_ids = ids.groupBy(spark_partition_id()).agg(F.max("doc_id")).collect()
        upper_bounds = sorted(max_id for _, max_id in max_ids)

        @arrow_udf("int")
        def assign_range(doc_ids: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(upper_bounds, doc_ids.to_numpy()), pa.int32()
            )

        assigned = docs.select(
            "*", assign_range("doc_id").alias("range"), lit(False).alias("is_guest")
        )
        boundary_cols = {
            "range": (col("range") + 1) % max(len(upper_bounds), 1),
            "is_guest": lit(True),
        }
        boundary_rows = assigned.where(col("doc_id").isin(upper_bounds)).withColumns(
            boundary_cols
        )
        return cls(assigned.union(boundary_rows).repartitionById(n_partitions, "range"))

    @staticmethod
    def of_next(col_name: str) -> Column:
        """Return the next document's value in a column, or null for a boundary row."""
        return lead(col_name).over(
            Window.partitionBy("range").orderBy("is_guest", desc("doc_id"))
        )
