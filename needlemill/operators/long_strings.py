"""Store strings of any length as fixed-size blocks, so any substring can be fetched by a join."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from needlemill.operators.blocks import split_blocks
from needlemill.operators.pieces import join_pieces
from needlemill.plans.joins import salted_join
from needlemill.plans.partitioning import range_bucket_id, explode_range
from needlemill.plans.storage import checkpointed


@dataclass(frozen=True)
class LongStrings:
    """Stored ``(key, block, text)`` rows; all but a string's last block have ``width`` symbols."""

    blocks: DataFrame
    width: int

    @classmethod
    def of(cls, pieces: DataFrame, width: int) -> Self:
        """Concatenate ``(key, seq, text)`` pieces via :func:`join_pieces` and split into blocks."""
        segments = join_pieces(pieces, "key", 0).select("key", "start", "text")
        offset = col("start") + col("block_start")
        n_remaining = (width - offset % width).cast("int")
        head_and_tail = array(
            struct(offset.alias("at"), F.left("text", n_remaining).alias("text")),
            struct(
                (offset + n_remaining).alias("at"),
                substr("text", n_remaining + 1).alias("text"),
            ),
        )
        chunks = split_blocks(segments, width).rows.select("key", inline(head_and_tail))
        block_id = range_bucket_id(col("at"), width).alias("block")
        blocks = (
            chunks.where(col("text") != "")
            .groupBy("key", block_id)
            .agg(_concat_in_order("text"))
        )
        return cls(checkpointed(blocks), width)

    def common_lengths(self, pairs: DataFrame, max_length: int) -> DataFrame:
        """Add the longest common prefix ``length`` to distinct ``(key, one, other)`` offset pairs.

        ``one`` must be the smaller offset. Up to ``max_length`` symbols are compared, one
        block-sized slice per row.
        """
        width = self.width
        slice_offset = col("slice") * self.width
        position = col("place")
        slices = explode_range(
            pairs.withColumn("last", lit((max_length - 1) // width)), "last", "slice"
        )
        slice_length = least(lit(width), max_length - slice_offset)
        sides = slices.select("*", explode(array("one", "other")).alias("side"))
        sides = sides.withColumn("place", col("side") + slice_offset)
        block_ids = sequence(
            range_bucket_id(position, width),
            range_bucket_id(position + slice_length - 1, width),
        )
        lookups = checkpointed(sides.withColumn("block", explode(block_ids)))

        start = greatest(position, col("block") * width)
        chunk = substring(
            "text",
            (start % width + 1).cast("int"),
            (position + slice_length - start).cast("int"),
        )
        is_left = col("side") == col("one")
        chunks = salted_join(
            lookups, self.blocks, ["key", "block"], "other"
        ).withColumns(
            {"at": start, "early": when(is_left, chunk), "late": when(~is_left, chunk)}
        )
        slice_pairs = chunks.groupBy(*pairs.columns, "slice").agg(
            _concat_in_order("early"), _concat_in_order("late")
        )
        compared_df = slice_pairs.withColumn(
            "n_alike", _common_prefix_length(col("early"), col("late"), width)
        )
        mismatch_offset = when(
            col("n_alike") < slice_length, slice_offset + col("n_alike")
        ).otherwise(max_length)
        return compared_df.groupBy(pairs.columns).agg(
            F.min(mismatch_offset).alias("length")
        )


def _concat_in_order(name: str) -> Column:
    """Return an aggregate that concatenates a column's non-null values, ordered by ``at``."""
    return array_join(sort_array(collect_list(struct("at", name)))[name], "").alias(
        name
    )


def _common_prefix_length(left: Column, right: Column, max_length: int) -> Column:
    """Compute the length of the longest common prefix of two strings by binary search."""

    def extend_prefix(length: Column, step: Column) -> Column:
        is_equal = F.left(left, length + step) == F.left(right, length + step)
        return length + when(is_equal, step).otherwise(0)

    steps = lit([1 << bit for bit in reversed(range(max_length.bit_length()))])
    return when(left == right, F.length(left)).otherwise(
        aggregate(steps, lit(0), extend_prefix)
    )
