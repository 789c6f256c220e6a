"""String expressions that stay inside the JVM."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
    split,
    to_json,
    when,
)

# The Unicode White_Space code points and the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"


def is_filled(text: Column) -> Column:
    """Whether a string is neither null nor empty; never null itself."""
    return text.isNotNull() & (text != "")


def null_to_empty(text: Column) -> Column:
    """The string, with null read as empty."""
    return coalesce(text, lit(""))


def symbols(text: Column) -> Column:
    """The code points of a string, as an array of strings; null if there are none."""
    return split(nullif(text, lit("")), "")


def distinct_symbols(text: Column) -> Column:
    """The distinct code points of a string, in order of first appearance."""
    return array_distinct(symbols(text))


def symbols_outside_alphabet(text: Column, alphabet: Column) -> Column:
    """What is left of a string when all symbols of an alphabet are taken out."""
    return call_function("translate", text, alphabet, lit(""))


def first_position(text: Column, pattern: Column) -> Column:
    """Where a pattern first starts; null if it is empty or does not occur."""
    found = when(pattern != "", call_function("instr", text, pattern))
    return nullif(found, lit(0)) - 1


def first_symbol_regex(pattern: str) -> str:
    """A regex for the first symbol of each occurrence of a non-empty literal, overlaps included."""
    first, *others = (rf"\x{{{ord(symbol):x}}}" for symbol in pattern)
    return f"{first}(?={''.join(others)})"


def count_occurrences(text: Column, pattern: str) -> Column:
    """How often a literal occurs, overlaps included; 0 for null text."""
    if not pattern:
        raise ValueError("The pattern must not be empty")
    if any(pattern.startswith(pattern[shift:]) for shift in range(1, len(pattern))):
        count = regexp_count(text, lit(first_symbol_regex(pattern)))
    else:
        count = count_disjoint(text, lit(pattern))
    return coalesce(count.cast("long"), lit(0))


def count_disjoint(text: Column, pattern: Column) -> Column:
    """How often a non-empty pattern that cannot overlap itself occurs."""
    removed_bytes = octet_length(text) - octet_length(replace(text, pattern))
    return call_function("div", removed_bytes, octet_length(pattern))


def normalize_line_endings(text: Column) -> Column:
    """Replace each CRLF and each other CR by one LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def strip_white_space(text: Column) -> Column:
    """Remove outer Unicode white space. A byte-order mark is not white space."""
    return btrim(text, lit(WHITE_SPACE))


def quote_csv_field(text: Column) -> Column:
    """Quote a value as RFC 4180 asks, if it holds a comma, a quote or a line end."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def to_json_text(value: Column) -> Column:
    """Any value as JSON; ``to_json`` itself takes neither scalars nor null."""
    return regexp_extract(to_json(array(value)), r"(?s)\A\[(.*)]\z", 1)


def fill_template(template: str, *values: Column) -> Column:
    """Put values in the place of a template's ``{}``; much faster than ``format_string``."""
    first, *gaps = (lit(part) for part in template.split("{}"))
    return concat(first, *chain.from_iterable(zip(values, gaps, strict=True)))


def match_end() -> Column:
    """The position just after a match, from a match table's ``position`` and ``pattern``."""
    return col("position") + length("pattern")
