"""A fixed-size, DataFrame-backed count-min sketch that gives upper bounds on value frequencies."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from needlemill.plans.joins import FIELD_BYTES, ROW_BYTES
from needlemill.plans.limits import get_limits
from needlemill.plans.storage import checkpointed

N_HASHES = 3
CELL_BYTES = ROW_BYTES + 2 * FIELD_BYTES


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with ``N_HASHES`` rows of ``width`` counters, sized to fit ``broadcast_bytes``."""

    cells: DataFrame
    width: int

    @classmethod
    def of(cls, df: DataFrame, value_col: str) -> Self:
        """Build a sketch of a column's values. Each task shuffles at most one row per cell."""
        width = max(
            get_limits(df.sparkSession).broadcast_bytes // (N_HASHES * CELL_BYTES), 1
        )
        hashed = df.select(
            explode(array(*_cell_indexes(value_col, width))).alias("_cell")
        )
        return cls(
            checkpointed(hashed.groupBy("_cell").agg(count("*").alias("_count"))), width
        )

    def with_estimate(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the estimated frequency of each row's value, which is never an underestimate."""
        df = df.withColumn(output_col, lit(None).cast("long"))
        for cell in _cell_indexes(value_col, self.width):
            joined = df.withColumn("_cell", cell).join(
                broadcast(self.cells), "_cell", "left"
            )
            min_count = least(output_col, coalesce("_count", lit(0)))
            df = joined.withColumn(output_col, min_count).drop("_cell", "_count")
        return df


def _cell_indexes(value_col: str, width: int) -> list[Column]:
    return [
        pmod(xxhash64(lit(i), value_col), lit(width)) + i * width
        for i in range(N_HASHES)
    ]
