"""Exact match counts by text, pattern, list and window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    least,
    length,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from needlemill.functions.strings import count_occurrences, first_position
from needlemill.operators.blocks import passthrough_columns
from needlemill.operators.patterns import distinct_patterns
from needlemill.operators.pieces import find_in_segments, join_pieces
from needlemill.operators.search import PatternSearch
from needlemill.plans.partitioning import range_bucket_id, repartition_if_small
from needlemill.plans.storage import checkpointed


def text_count_aggregates() -> tuple[Column, Column, Column]:
    """Return ``n_texts``, ``n_texts_matched`` and ``n_matches`` aggregates over per-text totals."""
    return (
        count("n_matches").alias("n_texts"),
        count_if(col("n_matches") > 0).alias("n_texts_matched"),
        coalesce(F.sum("n_matches"), lit(0)).alias("n_matches"),
    )


def rollup_totals(text_totals: DataFrame, levels: list[str]) -> DataFrame:
    """Roll up per-text totals along a hierarchy of columns, ordered from coarsest to finest.

    ``level`` is the name of the row's finest grouping column, or 'all' for the grand total. The
    grand total row is returned even for empty input.
    """
    placeholder_row = text_totals.sparkSession.range(1).select(
        lit(None).cast("long").alias("n_matches")
    )
    level_exprs = (when(grouping(name) == 0, name) for name in reversed(levels))
    level = coalesce(*level_exprs, lit("all"))
    return (
        text_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*levels)
        .agg(level.alias("level"), *text_count_aggregates())
        .where((col("n_texts") > 0) | (col("level") == "all"))
        .select("level", *levels, "n_texts", "n_texts_matched", "n_matches")
    )


def compute_pattern_totals(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``(pattern, n_matches, n_texts)``, with zero counts for unmatched patterns."""
    totals = PatternSearch(patterns).pattern_totals(texts)
    return distinct_patterns(patterns).join(totals, "pattern", "left").fillna(0)


def compute_text_profiles(texts: DataFrame, search: PatternSearch) -> DataFrame:
    """Return each text's ``n_matches``, ``n_patterns`` and ``top_pattern`` (smallest on ties)."""
    sort_key = struct(-col("n_matches"), "pattern")
    return (
        search.tallies(texts, keep_unmatched=True)
        .groupBy(*passthrough_columns(texts))
        .agg(
            F.sum("n_matches").alias("n_matches"),
            count("pattern").alias("n_patterns"),
            F.min(sort_key)["pattern"].alias("top_pattern"),
        )
    )


def rank_top_texts(match_counts: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` texts per pattern by match count, breaking ties by the lowest key.

    Spark applies the ``top_n`` limit within each partition before shuffling by pattern.
    """
    rank_window = Window.partitionBy("pattern").orderBy(desc("n_matches"), key)
    ranked = match_counts.select(
        "pattern", row_number().over(rank_window).alias("rank"), key, "n_matches"
    )
    return ranked.where(col("rank") <= top_n)


def compute_list_hit_rates(
    texts: DataFrame, patterns: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return each pattern list's hit rate on its own texts and its number of unused patterns."""
    block_counts = PatternSearch(patterns, by="set_id").block_tallies(texts)
    text_patterns = checkpointed(block_counts.select("set_id", "doc_id", "pattern"))
    coverage = text_patterns.groupBy("set_id", "doc_id").agg(
        count("pattern").alias("n_matches")
    )
    pattern_counts = distinct_patterns(patterns, "set_id").groupBy("set_id").count()
    used_counts = distinct_patterns(text_patterns, "set_id").groupBy("set_id").count()
    return (
        sets.select("set_id")
        .join(pattern_counts.withColumnRenamed("count", "n_patterns"), "set_id", "left")
        .join(used_counts.withColumnRenamed("count", "n_used"), "set_id", "left")
        .join(
            coverage.groupBy("set_id").agg(*text_count_aggregates()), "set_id", "left"
        )
        .fillna(0)
        .select(
            "set_id",
            "n_patterns",
            (col("n_patterns") - col("n_used")).alias("n_unused"),
            "n_texts",
            "n_texts_matched",
            try_divide("n_texts_matched", "n_texts").alias("hit_rate"),
        )
    )


def count_literal_matches(texts: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return ``n_matches`` and ``first_position`` per text and pattern for a small set of literals.

    Individual matches are not needed, so this runs entirely in the JVM, with one pass per literal.
    """
    text = col("text")
    counts = (
        struct(
            lit(pattern).alias("pattern"),
            count_occurrences(text, pattern).alias("n_matches"),
            first_position(text, lit(pattern)).alias("first_position"),
        )
        for pattern in dict.fromkeys(patterns)
    )
    return repartition_if_small(texts).select(
        *passthrough_columns(texts), inline(array(*counts))
    )


def compute_window_density(
    pieces: DataFrame, key: str, search: PatternSearch, width: int
) -> DataFrame:
    """Count the matches that start in each tumbling window of texts stored as pieces.

    Returns ``(key, window_start, n_chars, n_matches, n_patterns)``, including windows with no
    matches.
    """
    segments = join_pieces(pieces, key, search.overlap)
    first = col("first")
    end = col("end")
    window = col("window")
    window_ids = sequence(
        range_bucket_id(first, width), range_bucket_id(end - 1, width)
    )
    window_sizes = (
        segments.select(
            key,
            (col("start") + col("lead_chars")).alias("first"),
            (col("start") + length("text")).alias("end"),
        )
        .withColumn("window", explode(window_ids))
        .select(key, window, least(end - window * width, lit(width)).alias("n_chars"))
    )
    matches = find_in_segments(segments, search).select(
        key, range_bucket_id(col("position"), width).alias("window"), "pattern"
    )
    return (
        window_sizes.unionByName(matches, allowMissingColumns=True)
        .groupBy(key, (window * width).alias("window_start"))
        .agg(
            F.max("n_chars").cast("int").alias("n_chars"),
            count("pattern").alias("n_matches"),
            count_distinct("pattern").alias("n_patterns"),
        )
    )
