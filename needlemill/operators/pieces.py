"""Search texts that are stored as numbered pieces and may not fit on a single machine.

Consecutive pieces are concatenated into segments, which shuffles the text once. Each segment needs
the length and last few symbols of the preceding text. These are computed from small summary rows in
two levels, so no task ever holds a whole text or all of its summaries. This requires mostly
consecutive piece numbers; :func:`number_pieces` generates them from any other ordering.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    get,
    lag,
    length,
    lit,
    max_by,
    right,
    size,
    sort_array,
    struct,
    when,
)

from needlemill.functions.strings import is_filled, match_end
from needlemill.operators.search import PatternSearch
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_row_number
from needlemill.plans.partitioning import range_bucket_id


def number_pieces(pieces: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Return ``(key, seq, text)``, numbering each text's pieces by the ``order_by`` columns."""
    return with_row_number(pieces, [key], order_by, "seq").select(key, "seq", "text")


def join_pieces(pieces: DataFrame, key: str, overlap: int) -> DataFrame:
    """Concatenate ``(key, seq, text)`` pieces into segments in ``seq`` order, allowing gaps.

    Duplicate rows are dropped and null text is treated as empty. A segment's ``text`` starts with
    ``lead_chars`` symbols (``overlap``, or all available) copied from earlier segments, however
    short those are. ``start`` is that string's offset in the whole text. ``piece_seqs`` and
    ``piece_starts`` (offsets within ``text``) describe the segment's own non-empty pieces.
    """
    limits = get_limits(pieces.sparkSession)
    segments = (
        pieces.where(col(key).isNotNull() & is_filled(col("text")))
        .groupBy(
            key, range_bucket_id(col("seq"), limits.segment_pieces).alias("segment")
        )
        .agg(sort_array(collect_set(struct("seq", "text"))).alias("pieces"))
        .withColumn("text", array_join("pieces.text", ""))
    )
    segment_summaries = segments.select(
        key,
        "segment",
        range_bucket_id(col("segment"), limits.bucket_rows).alias("section"),
        length("text").alias("n_chars"),
        _last_chars(col("text"), overlap).alias("tail"),
    )
    local_context = _with_preceding_context(
        segment_summaries, [key, "section"], "segment", overlap
    )
    section_summaries = local_context.groupBy(key, "section").agg(
        F.max("end").alias("n_chars"), max_by("running_tail", "end").alias("tail")
    )
    section_context = _with_preceding_context(
        section_summaries, [key], "section", overlap
    ).select(
        key,
        "section",
        col("start").alias("section_start"),
        col("lead").alias("section_lead"),
    )
    global_context = local_context.join(
        section_context.hint("shuffle_hash"), [key, "section"]
    ).select(
        key,
        "segment",
        (col("section_start") + col("start")).alias("start"),
        _last_chars(concat("section_lead", "lead"), overlap).alias("lead"),
    )
    piece_starts = aggregate(
        F.slice("pieces.text", 1, size("pieces") - 1),
        array(length("lead")),
        lambda starts, text: array_append(
            starts, element_at(starts, -1) + length(text)
        ),
    )
    return segments.join(global_context.hint("shuffle_hash"), [key, "segment"]).select(
        key,
        (col("start") - length("lead")).alias("start"),
        length("lead").alias("lead_chars"),
        concat("lead", "text").alias("text"),
        col("pieces.seq").alias("piece_seqs"),
        piece_starts.alias("piece_starts"),
    )


def as_segments(texts: DataFrame) -> DataFrame:
    """Add the segment columns to whole texts, so they can be searched along with segmented ones."""
    return texts.withColumns(
        {
            "start": lit(0).cast("long"),
            "lead_chars": lit(0),
            "piece_seqs": array(lit(0).cast("long")),
            "piece_starts": array(lit(0)),
        }
    )


def find_in_segments(segments: DataFrame, search: PatternSearch) -> DataFrame:
    """Search segments that were built with an overlap of at least ``search.overlap``.

    Returns each match once, with its ``position`` in the whole text, its ``pattern``, the
    ``end_seq`` of the piece containing its last symbol and whether it ``crosses_pieces``.
    """
    end = col("end")
    end_piece_index = last_piece_before(
        end, get_limits(segments.sparkSession).segment_pieces
    )
    return (
        search.matches(segments)
        .withColumn("end", match_end())
        .where(end > col("lead_chars"))
        .withColumn("piece", end_piece_index)
        .withColumns(
            {
                "position": col("start") + col("position"),
                "end_seq": get("piece_seqs", "piece"),
                "crosses_pieces": col("position") < get("piece_starts", "piece"),
            }
        )
        .drop("start", "end", "lead_chars", "piece_seqs", "piece_starts", "piece")
    )


def find_in_pieces(pieces: DataFrame, key: str, search: PatternSearch) -> DataFrame:
    """Search ``(key, seq, text)`` pieces as whole texts; see :func:`find_in_segments`."""
    return find_in_segments(join_pieces(pieces, key, search.overlap), search)


def last_piece_before(end: Column, max_pieces: int) -> Column:
    """Return the index of the last ``piece_starts`` element below ``end``, using binary search."""
    return aggregate(
        lit([1 << bit for bit in reversed(range(max_pieces.bit_length()))]),
        lit(0),
        lambda idx, step: idx
        + when(get("piece_starts", idx + step) < end, step).otherwise(0),
    )


def _with_preceding_context(
    parts: DataFrame, keys: list[str], order_by: str, overlap: int
) -> DataFrame:
    """Add per-group offsets and preceding text from non-empty parts' ``n_chars`` and ``tail``."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_window = Window.partitionBy(*keys).orderBy("end")
    recent_tails = collect_list("tail").over(end_window.rangeBetween(-overlap, 0))
    return (
        parts.withColumn("end", F.sum("n_chars").over(running_window))
        .withColumn("running_tail", _last_chars(array_join(recent_tails, ""), overlap))
        .withColumns(
            {
                "start": col("end") - col("n_chars"),
                "lead": lag("running_tail", 1, "").over(end_window),
            }
        )
    )


def _last_chars(text: Column, n_chars: int) -> Column:
    return right(text, lit(n_chars))
