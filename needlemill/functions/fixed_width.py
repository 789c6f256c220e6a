"""Fixed-width (UTF-32) string encoding for constant-time substring access.

``substring`` scans a UTF-8 string from the start, which is too slow to do once per position.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, decode, encode, greatest, lit, substring

SYMBOL_BYTES = 4
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def to_fixed_width(text: Column | str) -> Column:
    """Encode a string as UTF-32 bytes."""
    return encode(text, "UTF-32")


def from_fixed_width(encoded: Column | str) -> Column:
    """Decode UTF-32 bytes, prepending a byte order mark because the decoder strips one."""
    return decode(concat(lit(BYTE_ORDER_MARK), encoded), "UTF-32")


def slice_fixed_width(
    encoded: Column | str, start: Column, length: Column | int
) -> Column:
    """Return up to ``length`` symbols from position ``start``, without decoding them."""
    return substring(encoded, start * SYMBOL_BYTES + 1, length * SYMBOL_BYTES)


def context_columns(
    encoded: str, start: Column, end: Column, context: int
) -> dict[str, Column]:
    """Return up to ``context`` symbols ``before`` and ``after`` a span; no columns if it is 0."""
    if not context:
        return {}
    context_start = greatest(start - context, lit(0))
    return {
        "before": slice_fixed_width(encoded, context_start, start - context_start),
        "after": slice_fixed_width(encoded, end, context),
    }
