"""Operators for text spans derived from multiple matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from needlemill.functions.fixed_width import (
    from_fixed_width,
    slice_fixed_width,
    to_fixed_width,
)
from needlemill.functions.strings import match_end
from needlemill.functions.values import evaluate_once
from needlemill.operators.intervals import merge_intervals
from needlemill.operators.pieces import find_in_pieces
from needlemill.operators.search import PatternSearch
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed
from needlemill.sources.literals import patterns_from_values

POSITION_SENTINEL = 2**62


def covered_spans(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent matches into ``(keys, start, end, n_matches)`` spans."""
    intervals = matches.select(
        *keys,
        col("position").alias("start"),
        match_end().alias("end"),
        lit(1).alias("n_matches"),
    )
    bucket_width = get_limits(matches.sparkSession).bucket_chars
    return merge_intervals(intervals, keys, ["n_matches"], bucket_width)


def highlight(
    texts: DataFrame,
    matches: DataFrame,
    key: str,
    opening: str = "[[",
    closing: str = "]]",
) -> DataFrame:
    """Wrap each text's matched spans in markers and return ``(key, marked, n_covered)``."""
    text, boundaries = col("text"), col("borders")

    def insert_markers(encoded_text: Column) -> Column:
        def segment_with_marker(boundary: Column, index: Column) -> Column:
            start = coalesce(get(boundaries, index - 1), lit(0))
            marker = when(index % 2 == 0, opening).otherwise(closing)
            return concat(
                from_fixed_width(
                    slice_fixed_width(encoded_text, start, boundary - start)
                ),
                marker,
            )

        suffix = substr(text, element_at(boundaries, -1) + 1)
        return concat_ws("", transform(boundaries, segment_with_marker), suffix)

    # Merged spans are never adjacent, so the collected array is bounded by the length of the text,
    # which already fits in one row.
    spans = (
        covered_spans(matches, [key])
        .groupBy(key)
        .agg(
            sort_array(flatten(collect_list(array("start", "end")))).alias("borders"),
            F.sum(col("end") - col("start")).cast("int").alias("n_covered"),
        )
    )
    marked = when(
        boundaries.isNotNull(), evaluate_once(to_fixed_width(text), insert_markers)
    )
    return texts.join(spans, key, "left").select(
        key,
        coalesce(marked, text).alias("marked"),
        coalesce("n_covered", lit(0)).alias("n_covered"),
    )


def find_tandem_repeats(
    pieces: DataFrame, key: str, units: Sequence[str], min_copies: int
) -> DataFrame:
    """Return ``(key, position, pattern, n_copies)`` for the maximal tandem repeats of each unit.

    Searches for seeds of ``min_copies`` consecutive units, which are far more selective than a
    single unit. Seed matches within a repeat are one unit apart, so they share a phase and can be
    merged.
    """
    if min_copies < 1:
        raise ValueError("A run has at least one copy")
    seeds = patterns_from_values(
        pieces.sparkSession, [unit * min_copies for unit in units]
    )
    unit_length = (length("pattern") / min_copies).cast("int")
    first_units = find_in_pieces(pieces, key, PatternSearch(seeds)).select(
        key,
        left("pattern", unit_length).alias("pattern"),
        (col("position") % unit_length).alias("phase"),
        col("position").alias("start"),
        (col("position") + unit_length).alias("end"),
        lit(1).alias("n_seeds"),
    )
    bucket_width = get_limits(pieces.sparkSession).bucket_chars
    return merge_intervals(
        first_units, [key, "pattern", "phase"], ["n_seeds"], bucket_width
    ).select(
        key,
        col("start").alias("position"),
        "pattern",
        (col("n_seeds") + (min_copies - 1)).alias("n_copies"),
    )


def find_shortest_spans(
    matches: DataFrame, key: str, list_sizes: DataFrame, list_key: str
) -> DataFrame:
    """Find the shortest span, leftmost on ties, that contains every pattern in a text's list.

    A span starting at a given match must extend to the end of every pattern's first match and, for
    each earlier match, to the end of that pattern's next match. This is computed as a running
    maximum.

    Args:
        matches: ``(key, list_key, position, pattern)``.
        list_sizes: ``(list_key, n_patterns)``.

    Returns:
        ``(key, n_patterns, start_position, n_chars)`` for texts that contain all their patterns.
    """
    matches = checkpointed(matches.withColumn("end", match_end()))
    fully_matched_texts = (
        matches.groupBy(key, list_key, "pattern")
        .agg(F.min("end").alias("first_end"))
        .groupBy(key, list_key)
        .agg(count("*").alias("n_patterns"), F.max("first_end").alias("least_end"))
        .join(prepare_lookup_table(list_sizes), [list_key, "n_patterns"], "left_semi")
    )
    candidates = checkpointed(
        matches.join(prepare_lookup_table(fully_matched_texts), [key, list_key])
    )

    start = col("position")
    bucket = range_bucket_id(start, get_limits(matches.sparkSession).bucket_chars)
    with_next_end = with_preceding_aggregates(
        candidates,
        [key, "pattern"],
        [-start],
        bucket=-bucket,
        maxima={"negated": -col("end")},
    ).withColumn("next_end", coalesce(-col("negated"), lit(POSITION_SENTINEL)))
    spans = with_preceding_aggregates(
        with_next_end, [key], [start], bucket=bucket, maxima={"reach": col("next_end")}
    )
    n_chars = greatest("reach", "least_end") - start
    return (
        spans.groupBy(key, "n_patterns")
        .agg(F.min(struct(n_chars.alias("n_chars"), start)).alias("best"))
        .select(
            key,
            "n_patterns",
            col("best.position").alias("start_position"),
            col("best.n_chars").cast("int").alias("n_chars"),
        )
    )
