"""Approximate queries with bounded error that use far less memory or shuffle than exact ones."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from needlemill.functions.fixed_width import to_fixed_width
from needlemill.operators.anchors import AnchorIndex, length_classes
from needlemill.operators.blocks import passthrough_columns, split_blocks
from needlemill.operators.patterns import distinct_patterns
from needlemill.operators.search import PatternSearch
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.limits import get_limits
from needlemill.plans.ordered import with_preceding_aggregates
from needlemill.plans.partitioning import range_bucket_id
from needlemill.plans.sieve import BloomFilteredTable
from needlemill.plans.storage import checkpointed

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000


def build_daily_sketches(matches: DataFrame, value_col: str) -> DataFrame:
    """Build an HLL sketch of the non-null values in ``value_col`` per ``day`` and ``pattern``."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(value_col), SKETCH_BITS)
    non_null = matches.where(col(value_col).isNotNull() & col("pattern").isNotNull())
    return non_null.groupBy("day", "pattern").agg(sketch.alias("sketch"))


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of :func:`build_daily_sketches` into ``(pattern, n_days, n_distinct)``."""
    return sketches.groupBy("pattern").agg(
        count("*").alias("n_days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    )


def find_frequent_patterns(
    partial_counts: DataFrame, share: float, error: float
) -> DataFrame:
    """Sum ``(pattern, n_matches)`` rows and return patterns with at least ``share`` of the total.

    Each task builds a Misra-Gries summary of about ``1 / error`` counters, and only the summaries
    are shuffled. Counts are underestimated by less than ``error`` times the total match count, and
    no pattern with a frequency below ``share - error`` is reported.
    """
    if not 0 < error < share <= 1:
        raise ValueError("Expected 0 < error < share <= 1")
    n_counters = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"pattern": pa.string(), "n_matches": pa.int64()})
        counters, total = schema.empty_table(), 0
        for batch in batches:
            total += batch["n_matches"].sum().as_py() or 0
            merged = pa.concat_tables([counters, pa.table(batch).cast(schema)])
            sums = merged.group_by("pattern", use_threads=False).aggregate(
                [("n_matches", "sum")]
            )
            counts = sums["n_matches_sum"].to_numpy()
            if len(counts) > n_counters:
                counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
            counters = pa.table([sums["pattern"], counts], schema=schema).filter(
                counts > 0
            )
        yield from counters.to_batches()
        # Emit the exact total in a sentinel row with a null pattern.
        yield pa.record_batch([[None], [total]], schema=schema)

    is_total = col("pattern").isNull()
    counts = checkpointed(
        partial_counts.mapInArrow(
            summarize_partition, "pattern string, n_matches bigint"
        )
        .groupBy("pattern")
        .agg(F.sum("n_matches").alias("n_matches"))
    )
    total_matches = counts.where(is_total).select("n_matches").scalar()
    return counts.where(
        ~is_total & (col("n_matches") > total_matches * (share - error))
    )


def compute_gap_quantiles(
    matches: DataFrame, keys: list[str], quantiles: dict[str, float]
) -> DataFrame:
    """Return ``n_gaps`` and the named approximate gap quantiles for each pattern.

    A gap is the distance between the start positions of consecutive matches. Each quantile is an
    observed gap with a rank error of at most ``n_gaps / 1000``.
    """
    position = col("position")
    with_previous = with_preceding_aggregates(
        matches.select(*keys, "pattern", position),
        [*keys, "pattern"],
        [position],
        bucket=range_bucket_id(position, get_limits(matches.sparkSession).bucket_chars),
        maxima={"previous": position},
    )
    gap = position - col("previous")
    estimates = percentile_approx(gap, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        with_previous.where(gap.isNotNull())
        .groupBy("pattern")
        .agg(
            count("*").alias("n_gaps"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def is_sampled(key: str, sampling_factor: int, seed: int = 0) -> Column:
    """Sample rows by key hash at a rate of ``1 / sampling_factor``, independent of partitioning."""
    return pmod(xxhash64(key, lit(seed)), sampling_factor) == 0


def estimate_from_sample(
    texts: DataFrame,
    search: PatternSearch,
    key: str,
    group_col: str,
    sampling_factor: int,
) -> DataFrame:
    """Return each sampled text's ``n_matches`` and the extrapolated ``estimate`` for its group."""
    totals = checkpointed(
        search.text_totals(texts.where(is_sampled(key, sampling_factor)))
    )
    estimates = totals.groupBy(col(group_col).alias("_group")).agg(
        (F.sum("n_matches") * sampling_factor).alias("estimate")
    )
    join_condition = col(group_col).eqNullSafe(col("_group"))
    return totals.join(prepare_lookup_table(estimates), join_condition).drop("_group")


def filter_candidate_texts(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Prefilter texts to those that may contain a pattern, with no false negatives.

    This avoids building an automaton and shipping or comparing patterns. Sampled substrings are
    looked up by 64-bit fingerprint, so false positives occur only on hash collisions.
    """
    passthrough_cols = passthrough_columns(texts)
    patterns = checkpointed(distinct_patterns(patterns))
    classes = length_classes(patterns)
    if not classes:
        return texts.select(*passthrough_cols).where(lit(False))
    block_size = get_limits(texts.sparkSession).short_block_chars
    blocks = split_blocks(texts, block_size, lead=classes[-1].longest - 1)
    candidates = AnchorIndex.of(patterns, [], classes).candidates(blocks)
    fingerprints = patterns.select(
        xxhash64(to_fixed_width("pattern")).alias("fingerprint")
    )
    probes = candidates.select(
        *passthrough_cols, xxhash64("symbols").alias("fingerprint")
    )
    return (
        BloomFilteredTable.of(fingerprints, ["fingerprint"])
        .join(probes)
        .select(*passthrough_cols)
        .distinct()
    )
