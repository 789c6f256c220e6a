"""Resolve the alphabets of pattern lists, and validate texts and patterns against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    inline,
    left,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
    when,
)

from needlemill.functions.strings import (
    count_disjoint,
    distinct_symbols,
    first_position,
    symbols_outside_alphabet,
    is_filled,
    null_to_empty,
    symbols,
)
from needlemill.operators.blocks import passthrough_columns, split_blocks
from needlemill.operators.patterns import distinct_patterns, used_symbols
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.limits import get_limits


def explicit_alphabets(sets: DataFrame) -> DataFrame:
    """Return ``(set_id, alphabet)`` for the lists that declare an alphabet."""
    return sets.where(is_filled(col("alphabet"))).select("set_id", "alphabet")


def resolve_alphabets(sets: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``(set_id, alphabet)`` for every list, inferred from its patterns if null or empty."""
    alphabet = when(is_filled(col("alphabet")), col("alphabet")).otherwise(
        col("symbols")
    )
    return sets.join(
        used_symbols(patterns, "set_id", "pattern"), "set_id", "left"
    ).select("set_id", null_to_empty(alphabet).alias("alphabet"))


def alphabet_usage(sets: DataFrame, patterns: DataFrame) -> DataFrame:
    """List each alphabet's symbols, with ``is_explicit`` and ``n_uses`` in distinct patterns."""
    pattern_symbols = distinct_patterns(patterns, "set_id").select(
        "set_id",
        explode(symbols(col("pattern"))).alias("symbol"),
        lit(False).alias("named"),
    )
    explicit_symbols = explicit_alphabets(sets).select(
        "set_id",
        explode(symbols(col("alphabet"))).alias("symbol"),
        lit(True).alias("named"),
    )
    usage = (
        pattern_symbols.unionByName(explicit_symbols)
        .groupBy("set_id", "symbol")
        .agg(
            bool_or("named").alias("is_explicit"),
            count_if(~col("named")).alias("n_uses"),
        )
    )
    explicit_flags = sets.select(
        "set_id", is_filled(col("alphabet")).alias("is_explicit")
    )
    return usage.join(explicit_flags, ["set_id", "is_explicit"], "left_semi").select(
        *usage.columns
    )


def find_text_violations(texts: DataFrame, alphabets: DataFrame) -> DataFrame:
    """Return each text's invalid ``symbol`` values with ``first_position`` and ``n_occurrences``.

    A text is validated against the row of ``alphabets`` with its ``set_id``, if there is one.
    """
    blocks = split_blocks(texts, get_limits(texts.sparkSession).short_block_chars).rows
    text = col("text")
    invalid_symbols = col("foreign")
    violations = transform(
        distinct_symbols(invalid_symbols),
        lambda symbol: struct(
            symbol.alias("symbol"),
            first_position(text, symbol).alias("position"),
            count_disjoint(invalid_symbols, symbol).alias("n_occurrences"),
        ),
    )
    return (
        blocks.join(prepare_lookup_table(alphabets), "set_id")
        .withColumn("foreign", symbols_outside_alphabet(text, col("alphabet")))
        .select("*", inline(violations))
        .groupBy(*passthrough_columns(texts), "symbol")
        .agg(
            F.min(col("block_start") + col("position")).alias("first_position"),
            F.sum("n_occurrences").alias("n_occurrences"),
        )
    )


def find_pattern_violations(patterns: DataFrame, alphabets: DataFrame) -> DataFrame:
    """Return every pattern ``symbol`` that is not in its list's alphabet, with its ``position``."""
    pattern = col("pattern")
    alphabet = col("alphabet")
    return (
        patterns.join(alphabets, "set_id")
        .where(symbols_outside_alphabet(pattern, alphabet) != "")
        .select("*", posexplode(symbols(pattern)).alias("position", "symbol"))
        .where(~alphabet.contains(col("symbol")))
        .select("pattern_id", "set_id", "position", "symbol")
    )


def with_first_violation(texts: DataFrame) -> DataFrame:
    """Add ``bad_symbol`` and ``bad_position`` for the first ``text`` symbol not in ``alphabet``.

    Both are null if the text is valid, or if the text or alphabet is null.
    """
    first_invalid = left(symbols_outside_alphabet(col("text"), col("alphabet")), lit(1))
    symbol = col("bad_symbol")
    return texts.withColumn("bad_symbol", first_invalid).withColumns(
        {
            "bad_symbol": nullif(symbol, lit("")),
            "bad_position": first_position(col("text"), symbol),
        }
    )
