"""Find where a very long pattern matches its own prefix, using distributed prefix doubling.

Each iteration tests the occurrences of a prefix against a prefix twice as long. Within a window of
half the prefix length, occurrences are evenly spaced by the prefix's period, so they are stored as
one row, a *chain*. Two comparisons find where the periodicity breaks: one from the start of the
pattern and one after the chain. Each chain member matches up to the nearer break, and only a member
for which both breaks are equally far needs a direct comparison.

Each iteration therefore compares a small multiple of the pattern's length, however periodic the
pattern is, and uses no hashing.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, least, lit, nullif, when

from needlemill.operators.long_strings import LongStrings
from needlemill.plans.partitioning import range_bucket_id, explode_range
from needlemill.plans.storage import checkpointed, written


def find_prefix_matches(
    patterns: LongStrings, starts: DataFrame, prefix_length: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(key, start, end)`` spans that match a prefix of their pattern.

    Args:
        starts: ``(key, start)`` for every later occurrence of the first ``prefix_length`` symbols
            (at least 2). Each yields its maximal span, unless an earlier span contains it.
    """
    active_chains = _init_chains(starts)
    window = prefix_length // 2
    while not (chains := written(_merge_chains(active_chains, window))).isEmpty():
        prefix_length = 2 * prefix_length
        window = 2 * window
        evaluated = checkpointed(
            _evaluate_chains(patterns, chains.where("n_members > 1"), prefix_length)
        )
        singletons = chains.where("n_members = 1").select("key", "first")
        unresolved_starts = singletons.union(
            evaluated.select("key", "undecided").dropna()
        )
        pairs = unresolved_starts.toDF("key", "other").withColumn(
            "one", lit(0).cast("long")
        )
        matches = checkpointed(patterns.common_lengths(pairs, prefix_length))
        matches = matches.withColumnRenamed("other", "start")
        yield matches.select(
            "key", "start", (col("start") + col("length")).alias("end")
        )
        yield _get_resolved_matches(evaluated)
        active_chains = _get_remaining_chains(evaluated).union(
            _init_chains(matches.where(col("length") == prefix_length))
        )


def _init_chains(starts: DataFrame) -> DataFrame:
    singletons = starts.select("key", "start", "start", lit(1))
    return singletons.toDF("key", "first", "last", "n_members")


def _merge_chains(chains: DataFrame, window: int) -> DataFrame:
    merged = chains.groupBy(
        "key", range_bucket_id(col("first"), window).alias("window")
    ).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_members").alias("n_members"),
    )
    n_gaps = nullif(col("n_members") - 1, lit(0))
    period = call_function("div", col("last") - col("first"), n_gaps)
    return merged.withColumn("period", period)


def _evaluate_chains(
    patterns: LongStrings, chains: DataFrame, max_length: int
) -> DataFrame:
    """Find each chain's two breaks, its ``undecided`` member and its ``max_length`` match count."""
    first = col("first")
    last = col("last")
    period = col("period")
    head_pairs = chains.withColumns({"one": lit(0).cast("long"), "other": period})
    tail_offsets = {"one": last - period, "other": last}
    pair_key = ["key", "one", "other"]
    pairs = (
        head_pairs.union(chains.withColumns(tail_offsets)).select(pair_key).distinct()
    )
    lengths = patterns.common_lengths(pairs, max_length)
    with_breaks = (
        head_pairs.join(lengths, pair_key)
        .withColumns(
            {
                "head_break": least(period + col("length"), lit(max_length)),
                **tail_offsets,
            }
        )
        .drop("length")
        .join(lengths, pair_key)
        .withColumn("text_break", last + col("length"))
    )
    tie_position = col("text_break") - col("head_break")
    is_fully_periodic = col("head_break") == max_length
    is_member = tie_position.between(first, last) & (
        (tie_position - first) % period == 0
    )
    n_early = when(
        tie_position >= first,
        call_function("div", least(tie_position, last) - first, period) + 1,
    )
    return with_breaks.withColumns(
        {
            "n_early": n_early.otherwise(0),
            "n_surviving": when(is_fully_periodic, n_early.otherwise(0)).otherwise(0),
            "undecided": when(is_member & ~is_fully_periodic, tie_position),
        }
    )


def _get_remaining_chains(evaluated: DataFrame) -> DataFrame:
    n_members = col("n_surviving")
    last = _member_position(n_members - 1).alias("last")
    return evaluated.where(n_members > 0).select(
        "key", "first", last, n_members.alias("n_members")
    )


def _get_resolved_matches(evaluated: DataFrame) -> DataFrame:
    """Return the matches bounded by ``head_break``, plus the first bounded by ``text_break``."""
    n_resolved = least(col("n_early") + 1, "n_members") - col("n_surviving")
    members = explode_range(
        evaluated.withColumn("last", n_resolved - 1), "last", "number"
    )
    start = _member_position(col("n_surviving") + col("number"))
    end = least(start + col("head_break"), "text_break")
    return members.select("key", start.alias("start"), end.alias("end"))


def _member_position(number: Column) -> Column:
    return col("first") + number * col("period")
