"""Split texts into overlapping blocks to bound the cost per row regardless of text length."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from needlemill.plans.partitioning import repartition_if_small

BLOCK_COLUMNS = ("text", "block_start", "block_lead", "is_split")


class Blocks(NamedTuple):
    """Texts split into blocks of up to ``own_chars`` symbols each, excluding overlap.

    A block's ``text`` may overlap the previous and next blocks. ``block_start`` is the offset of
    that string in the full text, ``block_lead`` is the length of the leading overlap, and
    ``is_split`` indicates whether the text has multiple blocks.
    """

    rows: DataFrame
    own_chars: int


def passthrough_columns(df: DataFrame) -> list[str]:
    """Return the columns of a text or block table that are passed through to the output."""
    return [name for name in df.columns if name not in BLOCK_COLUMNS]


def empty_blocks(texts: DataFrame) -> DataFrame:
    """Return one empty block per text, without reading the ``text`` column."""
    return texts.withColumns(dict(zip(BLOCK_COLUMNS, map(lit, ("", 0, 0, False)))))


def split_blocks(texts: DataFrame, size: int, lead: int = 0, trail: int = 0) -> Blocks:
    """Split texts every ``size`` symbols, overlapping by up to ``lead`` before and ``trail`` after.

    ``size`` is increased if the overlap would dominate it. A null text yields one empty block.
    """
    size = max(size, 2 * lead, 2 * trail)
    # One possessive regex pass is linear; substring would rescan the UTF-8 prefix for every chunk.
    chunks_sql = f"""
        CASE WHEN octet_length(text) > {size} THEN regexp_extract_all(text, '(?s).{{1,{size}}}+', 0)
        ELSE array(coalesce(text, '')) END
    """
    blocks_sql = f"""
        transform(_parts, (part, i) -> struct(
            concat_ws(
                '', right(get(_parts, i - 1), {lead}), part, left(get(_parts, i + 1), {trail})
            ) AS text,
            if(i > 0, i * {size} - {lead}, 0) AS block_start,
            if(i > 0, {lead}, 0) AS block_lead,
            size(_parts) > 1 AS is_split
        ))
    """
    chunked_df = texts.withColumn("_parts", expr(chunks_sql))
    return Blocks(
        repartition_if_small(
            chunked_df.select(*passthrough_columns(texts), inline(expr(blocks_sql)))
        ),
        size,
    )
