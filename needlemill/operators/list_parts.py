"""Patterns in shared storage, which tasks read in partitions sized to fit ``index_bytes``."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from needlemill.functions.ragged import run_offsets
from needlemill.functions.sorted_patterns import SortedPatterns
from needlemill.plans.joins import measure_table_size
from needlemill.plans.limits import get_limits
from needlemill.plans.storage import arrow_uri, new_work_folder

# Each sorted pattern is held in memory twice: as the raw value and in the comparison keys.
COPIES = 2


class ListPart:
    """One partition of the pattern lists. Each list is indexed lazily on first access."""

    def __init__(self, rows: pa.Table):
        keys = rows["key"].to_numpy()
        offsets = run_offsets(keys).tolist()
        self._rows = dict(
            zip(keys[offsets[:-1]].tolist(), map(slice, offsets, offsets[1:]))
        )
        self._patterns = rows["pattern"].combine_chunks()
        self._prepared = {}

    def get(self, key: int = 0) -> SortedPatterns | None:
        """Return this partition's patterns for a list, or None if it has none."""
        if key in self._rows and key not in self._prepared:
            self._prepared[key] = SortedPatterns(self._patterns[self._rows[key]])
        return self._prepared.get(key)


class ListParts:
    """Distinct, non-empty patterns: a single list, or one per numeric key in the ``by`` column.

    No patterns pass through the driver. A task caches a single partition, or reads multiple
    partitions sequentially.
    """

    def __init__(self, patterns: DataFrame, by: str | None = None):
        spark, self._sole = patterns.sparkSession, None
        rows = patterns.select((col(by) if by else lit(0)).alias("key"), "pattern")
        size = measure_table_size(rows)
        folder = new_work_folder(spark, "list-parts")
        n_parts = math.ceil(COPIES * size.n_bytes / get_limits(spark).index_bytes)
        self.n_parts = max(min(n_parts, size.n_rows), 1)
        rows.repartition(self.n_parts).sortWithinPartitions(rows.columns).write.parquet(
            folder
        )
        self._uri = arrow_uri(spark, folder)

    def __iter__(self) -> Iterator[ListPart]:
        if self.n_parts == 1:
            self._sole = self._sole or ListPart(
                dataset(self._uri).to_table().sort_by("key")
            )
            return iter([self._sole])
        return (
            ListPart(file.to_table()) for file in dataset(self._uri).get_fragments()
        )
