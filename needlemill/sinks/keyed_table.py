"""Merge-on-read upserts and deletes on plain Parquet.

Each merge writes only its changed rows under its own sequence number, so a crash or a replay leaves
the table unchanged. Readers deduplicate by key, keeping the latest row.

Merges are periodically compacted into snapshots on a binary-counter schedule: every second snapshot
also compacts the previous one, every fourth the previous three, and so on. Both read amplification
(snapshots per read) and write amplification (rewrites per row) are logarithmic in the merge count.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod
from pyspark.sql.types import StructType

from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.pruning import MAX_EQUALITY_PREDICATES, build_in_predicate
from needlemill.plans.sieve import BloomFilteredTable
from needlemill.sinks.tables import empty_dataframe, read_stored, store_table
from needlemill.sinks.versions import (
    list_complete_versions,
    latest_version_paths,
    list_output_numbers,
)

N_BUCKETS = 1_024


@dataclass(frozen=True)
class KeyedTable:
    """A table with ``keys`` as its primary key. Concurrent writers are not supported.

    Attributes:
        folder: contains ``changes/<number>`` for each merge, and ``snapshots/<number>`` with
            compacted merges that precede that number.
        schema: all columns, as a DDL string.
        snapshot_every: the number of merges between snapshots.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: list[str]
    snapshot_every: int = 10

    def next_number(self) -> int:
        """Return the sequence number for the next merge."""
        return max(self._numbers("changes"), default=-1) + 1

    def has_merge(self, number: int) -> bool:
        """Return whether a merge with this sequence number was committed."""
        return bool(
            list_complete_versions(self.spark, f"{self.folder}/changes/{number}")
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table state, or its state prior to merge number ``before``.

        Args:
            among: values of one or more key columns to filter by before the shuffle.
        """
        snapshots, merges = self._layers(before)
        df = self._ranked(snapshots, merges, among)
        if len(snapshots) + len(merges) > 1:
            df = self._newest(df)
        return df.where(~col("is_deleted")).drop("is_deleted", "_rank")

    def versions(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the row versions that :meth:`read` deduplicates.

        Includes ``is_deleted`` and ``_rank``, which is higher for newer versions.
        """
        return self._ranked(*self._layers(before), among)

    def changes(self, number: int) -> DataFrame:
        """Return the rows written by one merge, including ``is_deleted``."""
        return read_stored(
            self.spark, self.folder, f"changes/{number}", self._stored_schema
        )

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        number: int | None = None,
    ) -> None:
        """Apply deletes, then upserts, which must have unique keys. Extra columns are ignored.

        Args:
            number: sequence number, such as a micro-batch ID. The merge is skipped if this or a
                higher number has already been committed.
        """
        changes = upserts.withColumn("is_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.withColumn("is_deleted", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.write(changes, number)

    def write(self, changes: DataFrame, number: int | None = None) -> None:
        """Like :meth:`merge`, but ``is_deleted`` marks each row as a delete or an upsert."""
        next_number = self.next_number()
        number = next_number if number is None else number
        if number < next_number:
            return
        snapshots, merges = self._layers(number)
        if len(merges) >= self.snapshot_every:
            self._write_snapshot(snapshots, merges)
        target_schema = StructType.fromDDL(self._stored_schema)
        sorted_changes = changes.to(target_schema).sortWithinPartitions(self.keys[0])
        store_table(sorted_changes, self.folder, f"changes/{number}")

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, is_deleted boolean"

    @property
    def _bucket(self) -> Column:
        key_field = StructType.fromDDL(self.schema)[self.keys[0]]
        return pmod(F.hash(col(key_field.name).cast(key_field.dataType)), N_BUCKETS)

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the numbers of the snapshots not yet superseded and of the merges after them."""
        end = math.inf if before is None else before
        numbers = [n for n in self._numbers("snapshots") if n <= end]
        snapshots = [n for i, n in enumerate(numbers, 1) if i + (i & -i) > len(numbers)]
        merges = latest_version_paths(
            self.spark, f"{self.folder}/changes", max(numbers, default=0) - 1
        )
        return snapshots, [n for n in merges if n < end]

    def _ranked(
        self, snapshots: list[int], merges: list[int], among: DataFrame | None = None
    ) -> DataFrame:
        if not (
            layers := self._snapshots(snapshots, among)
            + [self.changes(n) for n in merges]
        ):
            return empty_dataframe(self.spark, f"{self._stored_schema}, _rank int")

        # Within one merge, an upsert takes precedence over a delete of the same key.
        is_upsert = (~col("is_deleted")).cast("int")
        ranked = (
            layer.withColumn("_rank", 2 * n + is_upsert)
            for n, layer in enumerate(layers)
        )
        df = reduce(DataFrame.union, ranked)
        if among is None:
            return df
        return self._wanted(self._pruned(df, among), among).select(*df.columns)

    def _wanted(self, df: DataFrame, among: DataFrame) -> DataFrame:
        """Semi-join ``df`` with the key values in ``among``.

        Full keys are joined in the deduplication shuffle rather than collected on the driver.
        A partial key may match most of the rows, so its values are broadcast when small enough.
        """
        if set(among.columns) != set(self.keys):
            return df.join(hint_join_by_size(among), among.columns, "left_semi")
        widened_keys = df.select(*among.columns).limit(0).union(among)
        return BloomFilteredTable.of_batch(widened_keys).join(df, "left_semi")

    def _pruned(self, df: DataFrame, among: DataFrame) -> DataFrame:
        """Push down a filter on the first key if ``among`` is small; merges are sorted by it."""
        key_col = self.keys[0]
        if dict(among.dtypes).get(key_col) not in ("int", "bigint", "string"):
            return df
        values = [
            row[0] for row in among.select(key_col).take(MAX_EQUALITY_PREDICATES + 1)
        ]
        return (
            df
            if len(values) > MAX_EQUALITY_PREDICATES
            else df.where(build_in_predicate(key_col, values))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in self.keys)
        latest_values = (max_by(name, "_rank").alias(name) for name in value_cols)
        return df.groupBy(*self.keys).agg(*latest_values).select(*df.columns)

    def _write_snapshot(self, snapshots: list[int], merges: list[int]) -> None:
        """Compact the latest layers. Tombstones are kept as long as an older snapshot remains."""
        n_retained = (len(self._numbers("snapshots")) + 1).bit_count() - 1
        df = self._newest(self._ranked(snapshots[n_retained:], merges)).drop("_rank")
        if not n_retained:
            df = df.where(~col("is_deleted"))
        sort_cols = "_bucket", *self.keys
        df = df.withColumn("_bucket", self._bucket).repartitionByRange(*sort_cols)
        store_table(
            df.sortWithinPartitions(*sort_cols),
            self.folder,
            f"snapshots/{merges[-1] + 1}",
        )

    def _snapshots(
        self, numbers: list[int], among: DataFrame | None
    ) -> list[DataFrame]:
        """Read snapshots, filtered to the hash buckets of the first key if ``among`` contains it.

        Snapshots are sorted by bucket, so selective lookups skip most Parquet pages.
        """
        schema, bucket_filter = f"{self._stored_schema}, _bucket int", lit(True)
        if numbers and among is not None and self.keys[0] in among.columns:
            buckets = [
                row[0] for row in among.select(self._bucket).distinct().collect()
            ]
            bucket_filter = col("_bucket").isin(buckets)
        dfs = (
            read_stored(self.spark, self.folder, f"snapshots/{n}", schema)
            for n in numbers
        )
        return [df.where(bucket_filter).drop("_bucket") for df in dfs]

    def _numbers(self, subfolder: str) -> list[int]:
        return list_output_numbers(self.spark, f"{self.folder}/{subfolder}")
