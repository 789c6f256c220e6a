"""Pattern co-occurrence, within the same text or within a maximum distance."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from needlemill.functions.strings import match_end
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.limits import get_limits
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.storage import checkpointed

TEXTS_PER_PRODUCT = 1_024


def compute_cooccurrence(
    match_counts: DataFrame, key: str, tile_patterns: int = 2_048
) -> DataFrame:
    """Return ``(pattern_a, pattern_b, n_both, jaccard)`` for patterns that occur in the same text.

    The counts are the product of the transposed text-by-pattern incidence matrix with the matrix
    itself. It is computed in tiles of about ``tile_patterns`` columns and ``group_rows`` entries,
    so per-text pairs are never materialized and task memory is independent of the pattern count.

    Args:
        match_counts: one row per text (``key``) and ``pattern`` that it contains.
    """
    spark = match_counts.sparkSession
    text_patterns = checkpointed(
        match_counts.select(col(key).alias("text_id"), "pattern")
    )
    supports = checkpointed(
        text_patterns.groupBy("pattern").agg(count("*").alias("n_texts"))
    )
    n_patterns, n_entries = supports.agg(count("*"), F.sum("n_texts")).first()
    n_tiles = max(math.ceil(n_patterns / tile_patterns), 1)
    n_partitions = max(
        math.ceil((n_entries or 0) / n_tiles / get_limits(spark).group_rows),
        spark.sparkContext.defaultParallelism,
    )
    partial_counts = (
        text_patterns.withColumn("tile", pmod(xxhash64("pattern"), n_tiles))
        .withColumn("partner", explode(sequence(lit(0), lit(n_tiles - 1))))
        .select(
            "text_id",
            "pattern",
            "tile",
            least("tile", "partner").alias("low_tile"),
            greatest("tile", "partner").alias("high_tile"),
            pmod(xxhash64("text_id"), n_partitions).cast("int").alias("stripe"),
        )
        .repartitionById(n_partitions, "stripe")
        .groupBy("low_tile", "high_tile", "stripe")
        .applyInArrow(
            _count_tile_cooccurrences,
            "pattern_a string, pattern_b string, n_both bigint",
        )
    )
    pairs = partial_counts.groupBy("pattern_a", "pattern_b").agg(
        F.sum("n_both").alias("n_both")
    )
    supports = hint_join_by_size(supports)
    union_size = col("n_a") + col("n_b") - col("n_both")
    return (
        pairs.join(supports.toDF("pattern_a", "n_a"), "pattern_a")
        .join(supports.toDF("pattern_b", "n_b"), "pattern_b")
        .select(
            "pattern_a",
            "pattern_b",
            "n_both",
            (col("n_both") / union_size).alias("jaccard"),
        )
    )


def _count_tile_cooccurrences(entries: pa.Table) -> pa.Table:
    """Count the texts containing each pattern pair, within one tile or across two tiles."""
    patterns = pc.unique(entries["pattern"]).sort()
    columns = pc.index_in(entries["pattern"], patterns).to_numpy()
    text_indices = pc.index_in(
        entries["text_id"], pc.unique(entries["text_id"])
    ).to_numpy()
    batch_ids, rows = np.divmod(text_indices, TEXTS_PER_PRODUCT)
    pair_counts = np.zeros((len(patterns), len(patterns)), np.int64)
    for batch_id in range(batch_ids.max() + 1):
        incidence = np.zeros((TEXTS_PER_PRODUCT, len(patterns)), np.float32)
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        pair_counts += (incidence.T @ incidence).astype(np.int64)
    if entries["low_tile"][0] != entries["high_tile"][0]:
        tiles = np.zeros(len(patterns), np.int64)
        tiles[columns] = entries["tile"].to_numpy()
        pair_counts[tiles[:, None] == tiles] = 0
    indices_a, indices_b = np.nonzero(np.triu(pair_counts, 1))
    return pa.table(
        {
            "pattern_a": patterns.take(indices_a),
            "pattern_b": patterns.take(indices_b),
            "n_both": pair_counts[indices_a, indices_b],
        }
    )


def count_nearby_pattern_pairs(matches: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Count how often one pattern starts at most ``max_gap`` symbols after another ends.

    Matches are joined on buckets of ``max_gap + 1`` positions, so the cost per match does not grow
    with text length. Returns ``(first_pattern, second_pattern, n_pairs, n_texts, min_gap)``.
    """
    matches = checkpointed(matches.select(key, "position", "pattern"))
    width = max_gap + 1
    buckets = sequence(
        range_bucket_id(match_end(), width),
        range_bucket_id(match_end() + max_gap, width),
    )
    left_matches = matches.select(
        key,
        col("pattern").alias("first_pattern"),
        match_end().alias("end"),
        explode(buckets).alias("cell"),
    )
    right_matches = matches.select(
        key,
        col("pattern").alias("second_pattern"),
        "position",
        range_bucket_id(col("position"), width).alias("cell"),
    )
    gap = col("position") - col("end")
    return (
        left_matches.join(right_matches.hint("merge"), [key, "cell"])
        .where(gap.between(0, max_gap))
        .groupBy("first_pattern", "second_pattern")
        .agg(
            count("*").alias("n_pairs"),
            count_distinct(key).alias("n_texts"),
            F.min(gap).alias("min_gap"),
        )
    )
