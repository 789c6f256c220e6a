"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, hour, make_dt_interval

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts times in DST gaps."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
