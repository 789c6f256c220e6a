"""Search for one short pattern inside the JVM, without a shuffle, a window or a Python worker.

A block is split at the pattern's first symbol wherever a regex lookahead matches the rest, so
overlapping occurrences are all found. The cumulative length of the parts gives the positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    explode,
    length,
    lit,
    size,
    split,
)

from needlemill.functions.strings import first_symbol_regex
from needlemill.operators.blocks import passthrough_columns, split_blocks
from needlemill.operators.columns import PassthroughColumns
from needlemill.plans.limits import get_limits

# On periodic text a lookahead compares the whole pattern at every position; an automaton is faster.
MAX_LOOKAHEAD = 64
# Keep blocks small: appending a match position copies all earlier positions in the block.
MAX_BLOCK_CHARS = 1_024


def find_by_lookahead(texts: DataFrame, pattern: str) -> DataFrame:
    """Return the standard match table for one non-empty pattern. Supports streaming input."""
    passthrough = PassthroughColumns(texts)
    has_pattern = col("text").contains(pattern)
    block_size = min(get_limits(texts.sparkSession).short_block_chars, MAX_BLOCK_CHARS)
    blocks = split_blocks(
        passthrough.texts.where(has_pattern), block_size, len(pattern) - 1
    ).rows
    matches = blocks.where(has_pattern).withColumn(
        "_at", explode(_match_starts(col("text"), pattern))
    )
    position = (col("block_start") + col("_at")).alias("position")
    result = matches.select(
        *passthrough_columns(passthrough.texts), position, lit(pattern).alias("pattern")
    )
    return passthrough.restored(result)


def _match_starts(text: Column, pattern: str) -> Column:
    return aggregate(
        split(text, first_symbol_regex(pattern)),
        array(lit(-1)),
        lambda acc, part: array_append(acc, element_at(acc, -1) + 1 + length(part)),
        lambda acc: F.slice(acc, 2, size(acc) - 2),
    )
