"""Size limits that control how work is distributed. They never affect query results."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.needlemill."


@dataclass(frozen=True)
class Limits:
    """Tuning limits, each overridable with the session config ``spark.needlemill.<field>``.

    Attributes:
        broadcast_chars: maximum pattern characters compiled into automata in each Python worker.
        broadcast_bytes: maximum measured size at which a lookup table is broadcast, not shuffled.
        index_bytes: the equivalent threshold for tables probed at every position of every text.
        list_chars: maximum size of a pattern list attached to its texts as a single array.
        spelled_chars: maximum pattern length for building numbered states from explicit prefixes.
        block_chars: block size, in characters, for scanning texts with automata.
        short_block_chars: block size when SQL expressions iterate over a block's positions.
        bucket_chars: text positions per window partition.
        bucket_rows: consecutive row numbers per window partition.
        piece_bytes: size of the pieces in which files are read.
        segment_pieces: consecutive pieces of a long text that are concatenated into one row.
        salt_rows: rows of a skewed key per replica of the payload they are joined to.
        group_rows: rows passed to one call of a grouped Arrow function or written to one file.
        bundle_batches: completed micro-batches of an append table that are compacted into one.
    """

    broadcast_chars: int = 4_000_000
    broadcast_bytes: int = 32 * 1024 * 1024
    index_bytes: int = 256 * 1024 * 1024
    list_chars: int = 16_384
    spelled_chars: int = 1_024
    block_chars: int = 65_536
    short_block_chars: int = 4_096
    bucket_chars: int = 262_144
    bucket_rows: int = 8_192
    piece_bytes: int = 65_536
    segment_pieces: int = 64
    salt_rows: int = 128
    group_rows: int = 500_000
    bundle_batches: int = 100


def get_limits(spark: SparkSession) -> Limits:
    """Return the effective limits for a session."""
    values = {
        field.name: int(spark.conf.get(SETTING_PREFIX + field.name, str(field.default)))
        for field in fields(Limits)
    }
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{SETTING_PREFIX}{name} must be at least 1, not {value}")
    return Limits(**values)
