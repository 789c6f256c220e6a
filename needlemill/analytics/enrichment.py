"""Compare observed DNA pattern counts with those expected under a first-order Markov model."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    create_map,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    try_divide,
)

from needlemill.analytics.summaries import compute_pattern_totals
from needlemill.functions.dna import BASES, is_dna
from needlemill.plans.partitioning import repartition_if_small

N_BASES = len(BASES)
N_PAIRS = N_BASES**2


@dataclass(frozen=True)
class BackgroundModel:
    """An unsmoothed first-order Markov model of the base composition of a set of sequences.

    Attributes:
        start: the relative frequency of each base.
        step: the transition probabilities from each base to the next.
        n_places: element ``n - 1`` is the number of length-``n`` windows with only valid bases.
    """

    start: list[float]
    step: list[list[float]]
    n_places: list[int]

    def expected(self, pattern: Column) -> Column:
        """Return the expected number of occurrences of a DNA pattern."""
        start_probs = _literal_map(dict(zip(BASES, self.start)))
        transition_probs = _literal_map(
            {
                a + b: prob
                for a, probs in zip(BASES, self.step)
                for b, prob in zip(BASES, probs)
            }
        )
        window_counts = from_json(lit(str(self.n_places)), "array<bigint>")
        pairs = regexp_extract_all(pattern, lit("(?=(..))"), 1)
        initial_value = (
            get(window_counts, length(pattern) - 1) * start_probs[left(pattern, lit(1))]
        )
        return aggregate(
            pairs, initial_value, lambda acc, pair: acc * transition_probs[pair]
        )


def fit_background(sequences: DataFrame, max_length: int) -> BackgroundModel:
    """Fit the model in one pass over a ``text`` column, for patterns of up to ``max_length`` bases.

    Each task reduces its partition to a single vector of ``20 + max_length`` counts.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_BASES + N_PAIRS + max_length, np.int64)
        for batch in batches:
            totals += _count_base_composition(batch["text"], max_length)
        yield pa.record_batch({"slot": np.arange(len(totals)), "n": totals})

    texts = repartition_if_small(
        sequences.select("text").where(col("text").isNotNull())
    )
    sums = (
        texts.mapInArrow(summarize_partition, "slot bigint, n bigint")
        .groupBy("slot")
        .sum("n")
    )
    counts = np.zeros(N_BASES + N_PAIRS + max_length, np.int64)
    for slot, total in sums.collect():
        counts[slot] = total
    base_counts, pair_counts, window_counts = np.split(
        counts, [N_BASES, N_BASES + N_PAIRS]
    )
    return BackgroundModel(
        _normalize_counts(base_counts),
        _normalize_counts(pair_counts.reshape(N_BASES, N_BASES)),
        window_counts.tolist(),
    )


def compute_enrichment(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``(pattern, observed, expected, enrichment)`` for patterns with only valid bases."""
    patterns = patterns.where(is_dna(col("pattern")))
    max_length = patterns.agg(F.max(length("pattern"))).first()[0] or 1
    expected = fit_background(sequences, max_length).expected(col("pattern"))
    return (
        compute_pattern_totals(sequences, patterns)
        .select(
            "pattern", col("n_matches").alias("observed"), expected.alias("expected")
        )
        .withColumn("enrichment", try_divide("observed", "expected"))
    )


def _count_base_composition(texts: pa.Array, max_length: int) -> np.ndarray:
    """Count bases, dinucleotides and valid windows of each length, never across text boundaries."""
    byte_to_code = np.full(256, N_BASES, np.uint8)
    byte_to_code[list(BASES.encode())] = range(N_BASES)
    joined = "\n".join(["", *texts.to_pylist(), ""]).encode()
    codes = byte_to_code[np.frombuffer(joined, np.uint8)]
    n_codes = N_BASES + 1
    pair_counts = np.bincount(
        codes[:-1] * n_codes + codes[1:], minlength=n_codes**2
    ).reshape(n_codes, n_codes)

    run_lengths = np.diff(np.flatnonzero(codes == N_BASES)) - 1
    cumulative_runs = np.bincount(
        np.minimum(run_lengths, max_length), minlength=max_length + 1
    )[:0:-1].cumsum()
    window_counts = (
        cumulative_runs.cumsum()[::-1] + np.maximum(run_lengths - max_length, 0).sum()
    )
    return np.concatenate(
        [pair_counts[:-1].sum(axis=1), pair_counts[:-1, :-1].ravel(), window_counts]
    )


def _normalize_counts(counts: np.ndarray) -> list:
    return (counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)).tolist()


def _literal_map(values: dict[str, float]) -> Column:
    return create_map(*(lit(item) for entry in values.items() for item in entry))
