"""Pattern lists: cleaning, validation against build options, and change feeds."""

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from needlemill.functions.strings import (
    distinct_symbols,
    symbols_outside_alphabet,
    is_filled,
    null_to_empty,
)
from needlemill.plans.joins import prepare_lookup_table

SINGLE_PATTERN = "kmp"
MULTI_PATTERN = "aho-corasick"
ALGORITHMS = (SINGLE_PATTERN, MULTI_PATTERN)


class IgnoredPatternsWarning(UserWarning):
    """Single-pattern mode was requested for a list with multiple patterns."""


def check_algorithm(algorithm: str) -> None:
    """Raise ``ValueError`` if the algorithm is unknown."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"Unknown algorithm {algorithm!r}; choose from {', '.join(ALGORITHMS)}"
        )


def warn_of_ignored_patterns(n_lists: int) -> None:
    """Emit one warning covering all lists truncated to their first pattern."""
    if n_lists:
        message = (
            f"{n_lists} list(s) in single-pattern mode hold several patterns; "
            "only the first of each is used"
        )
        warnings.warn(message, IgnoredPatternsWarning, stacklevel=3)


def distinct_patterns(patterns: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct non-empty patterns, per list if ``keys`` are given."""
    return patterns.where(is_filled(col("pattern"))).select(*keys, "pattern").distinct()


def patterns_by_set_name(
    patterns: DataFrame, pattern_sets: DataFrame, set_name: str
) -> DataFrame:
    """Return the entries of all lists with the given ``set_name``."""
    set_ids = pattern_sets.where(col("set_name") == set_name).select("set_id")
    return patterns.join(set_ids, "set_id", "left_semi")


def classify_entries(patterns: DataFrame) -> DataFrame:
    """Return each entry's ``status`` (null, empty, repeat or ok) and the id of the copy to keep."""
    pattern = col("pattern")
    duplicates = (
        patterns.where(is_filled(pattern))
        .groupBy("set_id", "pattern")
        .agg(F.min("pattern_id").alias("first_id"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    status = (
        when(pattern.isNull(), "null")
        .when(pattern == "", "empty")
        .when(col("first_id") < col("pattern_id"), "repeat")
        .otherwise("ok")
    )
    return patterns.join(
        prepare_lookup_table(duplicates), ["set_id", "pattern"], "left"
    ).select(
        "pattern_id",
        "set_id",
        status.alias("status"),
        when(is_filled(pattern), coalesce("first_id", "pattern_id")).alias("kept_id"),
        length(pattern).alias("n_chars"),
    )


def used_symbols(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return ``(key, symbols)``: the distinct code points of a string column, as one string."""
    return (
        df.select(key, explode(distinct_symbols(col(column))).alias("symbol"))
        .distinct()
        .groupBy(key)
        .agg(array_join(sort_array(collect_list("symbol")), "").alias("symbols"))
    )


def describe_lists(patterns: DataFrame, key: str) -> DataFrame:
    """Aggregate ``(key, pattern_id, pattern)`` to one row per list, for :func:`check_options`.

    The columns are ``n_entries``, ``first_id``, ``first_pattern``, ``has_empty`` and the list's
    :func:`used_symbols`.
    """
    pattern = col("pattern")
    list_stats = patterns.groupBy(key).agg(
        count("*").alias("n_entries"),
        F.min("pattern_id").alias("first_id"),
        min_by(pattern, "pattern_id").alias("first_pattern"),
        bool_or(~is_filled(pattern)).alias("has_empty"),
    )
    return list_stats.join(used_symbols(patterns, key, "pattern"), key, "left")


def describe_inline(patterns: Column) -> dict[str, Column]:
    """Return the columns :func:`check_options` needs for a list stored in an array column."""
    return {
        "n_entries": array_size(patterns),
        "first_pattern": get(patterns, 0),
        "has_empty": exists(patterns, lambda pattern: ~is_filled(pattern)),
        "symbols": array_join(patterns, ""),
    }


def check_options(list_stats: DataFrame) -> DataFrame:
    """Validate list summaries against their ``algorithm`` and ``alphabet`` options.

    Adds ``is_single`` (only the first entry is used), ``warned`` (extra entries are ignored),
    ``allowed`` (the explicit alphabet, defaulting to the symbols of the used entries) and
    ``problem``: no_patterns, empty_pattern, foreign_symbol or null.
    """
    is_single = col("algorithm").eqNullSafe(SINGLE_PATTERN)
    n_entries = coalesce(col("n_entries"), lit(0))
    first_pattern = col("first_pattern")
    alphabet = col("alphabet")
    symbols = null_to_empty(when(is_single, first_pattern).otherwise(col("symbols")))
    has_invalid_symbols = is_filled(alphabet) & (
        symbols_outside_alphabet(symbols, alphabet) != ""
    )
    validation_error = (
        when(n_entries == 0, "no_patterns")
        .when(
            when(is_single, ~is_filled(first_pattern)).otherwise(col("has_empty")),
            "empty_pattern",
        )
        .when(has_invalid_symbols, "foreign_symbol")
    )
    return list_stats.withColumns(
        {
            "is_single": is_single,
            "warned": is_single & (n_entries > 1),
            "allowed": when(is_filled(alphabet), alphabet).otherwise(symbols),
            "problem": validation_error,
        }
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit, by timestamp and then id, of each non-empty ``(set_id, pattern)``."""
    return (
        edits.where(is_filled(col("pattern")))
        .groupBy("set_id", "pattern")
        .agg(F.max(struct("edited_at", "edit_id", "active")).alias("edit"))
        .select("set_id", "pattern", "edit.*")
    )


def apply_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert a change feed into distinct ``(set_id, pattern, active)`` entries.

    An unknown pattern is inserted even if its edit deactivates it. No entries are deleted.
    """
    updates = latest_edits(edits).select(
        "set_id", "pattern", col("active").alias("edited")
    )
    return entries.join(updates, ["set_id", "pattern"], "full").select(
        "set_id", "pattern", coalesce("edited", "active").alias("active")
    )


def active_entries(patterns: DataFrame) -> DataFrame:
    """Return a pattern table as distinct ``(set_id, pattern, active)`` entries, all active."""
    return distinct_patterns(patterns, "set_id").withColumn("active", lit(True))
